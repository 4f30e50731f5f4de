"""Parse and validate bottle sizes in product titles and search texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.parsing import ML_PER_OUNCE
from scentlake.functions.text import DIGITS, OPTIONAL_SPACES, all_matches, first_match

AMOUNT = DIGITS + r"(?:\.[0-9]++)?+"

# A unit price, such as '$25.00/100 ml' or '25,00 €/100 ml'. '3.4 oz/100 ml' has no currency, so it is two sizes.
_CURRENCY = "(?:[$£€]|AED|USD|EUR|GBP)"
_UNIT_PRICE = rf"(?i)(?:{_CURRENCY}{OPTIONAL_SPACES}[0-9][0-9.,]*+|{_CURRENCY}){OPTIONAL_SPACES}/{OPTIONAL_SPACES}[0-9.]++"

# Relative tolerance for matching an allowed size, to account for rounding and ounce conversion.
SIZE_TOLERANCE = 0.12


def extract_integer_millilitres(text: Column | str) -> Column:
    """Extract the first digit sequence followed by 'ml'."""
    return first_match(text, rf"(?i)({DIGITS}){OPTIONAL_SPACES}ml").cast("double")


def extract_size_text(text: Column | str) -> Column:
    """Extract the first size in the text verbatim, including its unit."""
    return first_match(
        text, rf"(?i){AMOUNT}{OPTIONAL_SPACES}(?:ml|fl{OPTIONAL_SPACES}oz|oz)", 0
    )


def extract_card_sizes() -> Column:
    """Extract all sizes, in millilitres, from a card's title and badges. Its other text lists sizes not on offer."""
    text = F.regexp_replace(F.concat_ws("|", "title", "badge_texts"), _UNIT_PRICE, "|")
    millilitres = all_matches(text, rf"(?i)({AMOUNT}){OPTIONAL_SPACES}ml").cast(
        "array<double>"
    )
    ounces = all_matches(
        text, rf"(?i)({AMOUNT}){OPTIONAL_SPACES}(?:fl{OPTIONAL_SPACES})?oz"
    ).cast("array<double>")
    return F.concat(
        millilitres, F.transform(ounces, lambda amount: amount * ML_PER_OUNCE)
    )


def with_size_verdict(pairs: DataFrame) -> DataFrame:
    """Add closest_ml and size_verdict to rows that have a card's sizes and an entry's target_ml and allowed_ml."""
    target = F.col("target_ml")
    size_distances = F.transform(
        "sizes", lambda size: F.struct(F.abs(size - target), size.alias("size"))
    )
    within_tolerance = F.exists(
        "sizes",
        lambda size: F.exists(
            "allowed_ml",
            lambda allowed: F.abs(size - allowed) / allowed <= SIZE_TOLERANCE,
        ),
    )
    verdict = (
        F.when(F.size("sizes") == 0, "unknown")
        .when(within_tolerance, "match")
        .otherwise("conflict")
    )
    return pairs.withColumns(
        {
            "closest_ml": F.when(
                target.isNotNull(), F.array_min(size_distances)["size"]
            ),
            "size_verdict": F.when(F.size("allowed_ml") > 0, verdict),
        }
    )
