"""Legacy rule-based card matcher and price parser, kept to reproduce earlier results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.market import availability
from scentlake.functions.parsing import ML_PER_OUNCE
from scentlake.functions.text import (
    DIGITS,
    OPTIONAL_SPACES,
    SPACE,
    WORD_END,
    WORD_START,
    all_matches,
    first_match,
    is_blank,
)
from scentlake.matching.sizes import AMOUNT
from scentlake.matching.targets import requested_variant, search_query
from scentlake.operators.keyed import first_per_key, splittable_join
from scentlake.operators.rows import filter_not_null
from scentlake.schemas import SEARCH_KEY_SCHEMA

# Number of top result positions eligible for strict and loose matches, respectively.
STRICT_POSITIONS, LOOSE_POSITIONS = 15, 5
OUNCE_TOLERANCE_ML = 5

# Captions that precede the store's own price and third-party offers.
FEATURED_CAPTION = "Price, product page"
OFFERS_CAPTION = "More Buying Choices"


def _title_matches_size(title: Column, target_ml: Column) -> Column:
    sizes_ml = all_matches(
        title, rf"{WORD_START}([1-9][0-9]*+){OPTIONAL_SPACES}ml{WORD_END}"
    ).cast("array<double>")
    ounces = first_match(title, rf"({AMOUNT}){OPTIONAL_SPACES}oz").cast("double")
    return F.array_contains(sizes_ml, target_ml) | (
        F.abs(ounces * ML_PER_OUNCE - target_ml) <= OUNCE_TOLERANCE_ML
    )


def find_first_hits(cards: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each search's first card matching brand, line, variant and size (tier 1), else brand and line (tier 2)."""
    query = F.lower(search_query())
    targets = catalogue.filter(F.col("brand").isNotNull() & ~is_blank("name")).select(
        "entry_id",
        F.lower("brand").alias("brand"),
        first_match(F.lower("name"), f"[^{SPACE}]+", 0).alias("line"),
        requested_variant(query).alias("variant"),
        F.coalesce(
            first_match(query, rf"({DIGITS}){OPTIONAL_SPACES}(?:ml|oz)").cast("double"),
            F.lit(0.0),
        ).alias("size"),
    )
    title = F.lower("title")
    variant = F.col("variant")
    size = F.col("size")
    position = F.col("card_pos")

    def matches_product(text: Column) -> Column:
        return text.contains(F.col("brand")) & text.contains(F.col("line"))

    matches_variant = variant.isNull() | title.contains(variant)
    matches_size = (size == 0) | _title_matches_size(title, size)
    is_strict_match = matches_product(title) & matches_variant & matches_size
    is_loose_match = (position < LOOSE_POSITIONS) & matches_product(
        F.lower("card_text")
    )
    pairs = splittable_join(
        cards.filter(position < STRICT_POSITIONS), targets, ["entry_id"]
    )
    tiers = pairs.select(
        *SEARCH_KEY_SCHEMA,
        "card_id",
        "card_pos",
        F.when(is_strict_match, 1).when(is_loose_match, 2).alias("tier"),
    )
    return first_per_key(
        filter_not_null(tiers, "tier"),
        list(SEARCH_KEY_SCHEMA),
        ["tier", "card_pos", "card_id"],
    )


def extract_text_prices(cards: DataFrame) -> DataFrame:
    """Extract each card's dollar or dirham price from its displayed text, with the number of the matching rule."""
    usd_pattern, aed_pattern = (
        rf"({currency}{SPACE}?[0-9][0-9,.]*+)" for currency in (r"\$", "AED")
    )
    text = F.col("card_text")
    has_only_offers = text.contains(OFFERS_CAPTION) & ~text.contains(FEATURED_CAPTION)
    rules_by_priority = [
        first_match(text, FEATURED_CAPTION + OPTIONAL_SPACES + usd_pattern),
        first_match("price_text", r"\A" + usd_pattern),
        F.when(
            has_only_offers,
            first_match(text, rf"{usd_pattern}{OPTIONAL_SPACES}\([0-9]+ new offers\)"),
        ),
        first_match(text, aed_pattern),
        first_match(text, usd_pattern),
    ]
    extracted = cards.select("card_id", F.array(*rules_by_priority).alias("amounts"))
    amount = F.coalesce(
        *(F.get("amounts", index) for index in range(len(rules_by_priority)))
    )
    return extracted.select(
        "card_id",
        F.array_position("amounts", amount).cast("int").alias("rule"),
        F.regexp_replace(amount, SPACE, "").alias("price_raw"),
        availability(amount).alias("availability"),
    )
