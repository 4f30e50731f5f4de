"""Build store search terms and match targets for each catalogue entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.columns import lookup
from scentlake.functions.text import (
    DIGITS,
    OPTIONAL_SPACES,
    SPACE,
    WORD_END,
    all_matches,
    normalised,
    trimmed,
)
from scentlake.matching.sizes import AMOUNT, extract_integer_millilitres
from scentlake.schemas import PRODUCT_KEY

# Generic words that do not help identify a perfume.
STOP_WORDS = "the by for of and eau de parfum toilette cologne edp edt men women mens womens spray perfume ml oz fl".split()

# Concentrations, in order of precedence, mapped to the query phrases that identify them.
VARIANTS = {
    "edt": ["eau de toilette", "edt"],
    "edp": ["eau de parfum", "edp"],
    "parfum": ["parfum"],
    "elixir": ["elixir"],
}

# Common bottle sizes in millilitres, mapped to the labels that US stores use.
OUNCE_LABELS = {
    30: "1 oz",
    50: "1.7 oz",
    60: "2 oz",
    100: "3.4 oz",
    125: "4.2 oz",
    150: "5 oz",
    200: "6.7 oz",
}


def search_query() -> Column:
    """Return the entry's search_text, falling back to its brand and name."""
    return F.coalesce("search_text", F.concat("brand", F.lit(" "), "name"))


def requested_variant(query: Column) -> Column:
    """Extract the concentration from a lower-cased query, or null if it has none."""
    return F.coalesce(
        *(
            F.when(query.rlike("|".join(phrases)), variant)
            for variant, phrases in VARIANTS.items()
        )
    )


def limit_catalogue(catalogue: DataFrame, limit: int | None) -> DataFrame:
    """Return the first `limit` entries for a trial run, or the whole catalogue if `limit` is None."""
    return catalogue if limit is None else catalogue.orderBy("entry_id").limit(limit)


def build_search_terms(catalogue: DataFrame) -> DataFrame:
    """Build URL-ready search terms for each entry in both markets.

    Including a size in a US search favours imitations that list it, so search_term omits it in that
    market. ounce_term is the legacy format, which converts the size to ounces.
    """
    query = trimmed(search_query())
    size_pattern = rf"(?i)(?<!{SPACE}){OPTIONAL_SPACES}{AMOUNT}{OPTIONAL_SPACES}(?:ml|oz|fl{OPTIONAL_SPACES}\.?{OPTIONAL_SPACES}oz|ounce)s?{WORD_END}"
    query_without_size = trimmed(F.regexp_replace(query, size_pattern, ""))
    ounce_label = lookup(
        {float(size): text for size, text in OUNCE_LABELS.items()},
        extract_integer_millilitres(query),
    )
    ounce_query = F.coalesce(
        F.regexp_replace(
            query, F.lit(rf"(?i){DIGITS}{OPTIONAL_SPACES}ml"), ounce_label
        ),
        query,
    )

    markets = F.stack(
        F.lit(2),
        F.lit("USA"),
        query_without_size,
        ounce_query,
        F.lit("UAE"),
        query,
        query,
    )
    term_cols = ["search_term", "ounce_term"]
    raw_terms = catalogue.dropna(subset=PRODUCT_KEY).select(
        "entry_id", markets.alias("country", *term_cols)
    )
    return raw_terms.withColumns(
        {col_name: F.translate(col_name, " ", "+") for col_name in term_cols}
    )


def prepare_targets(catalogue: DataFrame) -> DataFrame:
    """Normalise each entry that has a usable brand and name into a target for card matching."""
    valid_entries = catalogue.withColumns(
        {
            "brand_norm": normalised("brand"),
            "name_norm": normalised("name"),
            "query": F.lower(search_query()),
        }
    ).filter((F.col("brand_norm") != "") & (F.col("name_norm") != ""))

    def filter_positive(sizes: Column) -> Column:
        return F.filter(sizes.cast("array<double>"), lambda size: size > 0)

    size_candidates = F.array(
        "size_ml",
        "bottle_ml",
        extract_integer_millilitres("size_text"),
        extract_integer_millilitres("query"),
    )
    entries_with_size = valid_entries.withColumn(
        "target_ml", F.get(filter_positive(size_candidates), 0)
    )
    alternatives = F.coalesce(
        F.col("size_alternatives").cast("array<double>"), F.array()
    )
    return entries_with_size.select(
        "entry_id",
        "brand_norm",
        "name_norm",
        F.sort_array(
            F.array_except(all_matches("name_norm", "[a-z]{2,}", 0), F.lit(STOP_WORDS))
        ).alias("tokens"),
        requested_variant(F.col("query")).alias("variant"),
        "target_ml",
        F.sort_array(
            filter_positive(F.array_union(F.array("target_ml"), alternatives))
        ).alias("allowed_ml"),
    )
