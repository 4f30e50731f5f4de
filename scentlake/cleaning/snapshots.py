"""Parse and merge daily listing and community snapshots. Parsing is row-wise and requires no shuffle."""

from collections.abc import Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.cleaning.exchange import fill_missing_currency, with_euro_rate
from scentlake.functions import parsing
from scentlake.functions.market import UNKNOWN
from scentlake.functions.numbers import finite, rounded
from scentlake.functions.text import trim_and_lower, null_as_empty, trimmed
from scentlake.operators.day_layout import DayPartitioner
from scentlake.operators.group_layout import GroupPartitioner
from scentlake.operators.rows import with_pushdown_barrier
from scentlake.operators.skew import has_hot_keys, salted_join
from scentlake.operators.weights import WEIGHT_COLUMN, with_weights
from scentlake.schemas import (
    COMMUNITY_KEY,
    MERGED_KEY,
    NOTE_COLUMNS,
    PRODUCT_KEY,
    SCENT_COLUMNS,
    SEASONS,
    SENTIMENTS,
    TABLE_SCHEMAS,
    TIMES_OF_DAY,
    VOTE_COLUMNS,
    with_missing_columns,
)
from scentlake.sources.scratch import materialised

SHARED_COLUMNS = ["scrape_date", *PRODUCT_KEY, "category"]
LISTING_VALUES = [
    "country",
    "currency",
    "price",
    "price_eur",
    "bottle_size_ml",
    "price_per_ml",
    "store_rating",
    "store_reviews",
    "availability",
    "listing_url",
]
COMMUNITY_VALUES = [
    "page_url",
    "year",
    "rating",
    "votes",
    "gender",
    *SCENT_COLUMNS,
    *VOTE_COLUMNS.values(),
]


def is_usable_listing() -> Column:
    """Check whether a parsed listing has a price or a store rating."""
    return F.col("price").isNotNull() | F.col("store_rating").isNotNull()


def is_usable_community_snapshot() -> Column:
    """Check whether a parsed community snapshot has a rating or a vote count."""
    return F.col("rating").isNotNull() | F.col("votes").isNotNull()


@cache
def _listing_parsers() -> dict[str, Column]:
    return {
        "currency": fill_missing_currency(),
        "price": parsing.parse_price("price_raw"),
        "bottle_size_ml": parsing.parse_bottle_ml("bottle_size_raw"),
        "store_reviews": parsing.parse_grouped_integer("store_reviews_raw"),
    }


@cache
def _count_parsers(*labels: str) -> dict[str, Column]:
    return {
        VOTE_COLUMNS[label]: parsing.parse_abbreviated_count(
            f"{VOTE_COLUMNS[label]}_raw"
        )
        for label in labels
    }


@cache
def _description_parsers() -> dict[str, Column]:
    return {
        "year": parsing.parse_year("year_raw"),
        "gender": F.coalesce(trim_and_lower("gender_raw"), F.lit(UNKNOWN)),
        **{name: null_as_empty(trimmed(name)) for name in ("family", "perfumers")},
        **{
            name: null_as_empty(trimmed(f"{name}_raw"))
            for name in ("main_accords", *NOTE_COLUMNS)
        },
    }


def parse_listings(
    raw: DataFrame, rates: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse all raw listings, including empty ones, and add euro prices. `keep` lists pass-through columns."""
    typed = with_missing_columns(raw, TABLE_SCHEMAS["raw_listings"]).withColumns(
        _listing_parsers()
    )
    converted = with_pushdown_barrier(
        with_euro_rate(typed, rates), "price"
    ).withColumns(
        {
            "price_eur": finite(rounded(F.col("price") * F.col("rate_to_eur"), 2)),
            "store_rating": parsing.parse_star_rating("store_rating_raw"),
        }
    )
    price_per_ml = finite(rounded(F.try_divide("price_eur", "bottle_size_ml"), 4))
    columns = ["row_id", "saved_at", *SHARED_COLUMNS, *LISTING_VALUES, *keep]
    return converted.withColumn("price_per_ml", price_per_ml).select(*columns)


def _with_rating_and_votes(raw: DataFrame) -> DataFrame:
    with_rating = with_pushdown_barrier(
        raw.withColumn("rating", parsing.parse_rating("rating_raw")), "rating"
    )
    return with_rating.withColumn("votes", parsing.parse_grouped_integer("votes_raw"))


def filter_usable_raw_community(raw: DataFrame) -> DataFrame:
    """Return the community snapshots that pass the cleaning filter, in their raw form."""
    return (
        _with_rating_and_votes(raw)
        .filter(is_usable_community_snapshot())
        .drop("rating", "votes")
    )


def parse_community(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse all raw community snapshots, including empty ones. `keep` lists pass-through columns."""
    # Parsing the rating ends a codegen method. Split the other fields around it, or the generated
    # method would be too large for the JVM to compile.
    before_rating = _description_parsers() | _count_parsers(*SENTIMENTS)
    after_rating = _count_parsers(*SEASONS, *TIMES_OF_DAY)
    conformed = with_missing_columns(raw, TABLE_SCHEMAS["raw_community"])
    typed = _with_rating_and_votes(conformed.withColumns(before_rating)).withColumns(
        after_rating
    )
    return typed.select("row_id", "saved_at", *SHARED_COLUMNS, *COMMUNITY_VALUES, *keep)


def cleaned_listings(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Return parsed listings that have a price or a store rating. Duplicates are retained."""
    return parse_listings(raw, rates).filter(is_usable_listing()).drop("saved_at")


def cleaned_community(raw: DataFrame) -> DataFrame:
    """Return parsed community snapshots that have a rating or a vote count. Duplicates are retained."""
    return parse_community(raw).filter(is_usable_community_snapshot()).drop("saved_at")


def choose_merge_layout(
    listings: DataFrame, community: DataFrame
) -> DayPartitioner | None:
    """Return a day partitioner for the merge, or None if hot keys require a salted join."""
    return (
        None
        if has_hot_keys(community, COMMUNITY_KEY)
        else DayPartitioner.of(COMMUNITY_KEY, listings, community)
    )


def product_layout(
    listings: DataFrame, community: DataFrame
) -> GroupPartitioner | None:
    """Return a product partitioner for merging raw or cleaned rows, or None if a hot key must be split across tasks."""
    return (
        None
        if has_hot_keys(community, PRODUCT_KEY)
        else GroupPartitioner.of(PRODUCT_KEY, listings, community)
    )


def merged_snapshots(
    listings: DataFrame,
    community: DataFrame,
    keep: Sequence[str] = (),
    layout: DayPartitioner | GroupPartitioner | None = None,
) -> DataFrame:
    """Left join cleaned listings to community snapshots on product and scrape date.

    `keep` lists pass-through columns from either side. The output is partitioned by day if `layout` comes from
    `choose_merge_layout`, and by product if it comes from `product_layout`.
    """
    left = listings.withColumnRenamed("row_id", "listing_row_id")
    right = community.withColumnsRenamed(
        {"row_id": "community_row_id", "category": "community_category"}
    )
    if layout is None:
        joined = salted_join(
            left, right, COMMUNITY_KEY, "left", salt_by=["community_row_id"]
        )
    else:
        joined = layout.join(left, right, COMMUNITY_KEY, "left")
    with_category = joined.withColumn(
        "category", F.coalesce("category", "community_category")
    )
    return with_category.select(
        *MERGED_KEY, *SHARED_COLUMNS, *LISTING_VALUES, *COMMUNITY_VALUES, *keep
    )


def weighted_snapshots(
    listings: DataFrame, community: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Return the keys and requested columns of the merged snapshots as weighted rows for aggregation.

    A product with many rows in both sources causes a many-to-many join explosion. If there are hot
    keys, duplicates on each side are first aggregated into one row with their count and minimum row ID.
    """

    def select_join_columns(df: DataFrame, row_id_col: str) -> DataFrame:
        value_columns = [
            name
            for name in df.columns
            if name in columns and name not in SHARED_COLUMNS
        ]
        return df.select(
            F.col("row_id").alias(row_id_col), *COMMUNITY_KEY, *value_columns
        )

    def deduplicate_with_count(df: DataFrame, count_col: str) -> DataFrame:
        row_id_col, *group_columns = df.columns
        return df.groupBy(*group_columns).agg(
            F.min(row_id_col).alias(row_id_col), F.count("*").alias(count_col)
        )

    left = select_join_columns(listings, "listing_row_id")
    right = select_join_columns(community, "community_row_id")
    if not has_hot_keys(community, COMMUNITY_KEY):
        return with_weights(left.join(right, COMMUNITY_KEY, "left"))
    left = deduplicate_with_count(left, "_listings")
    right = materialised(deduplicate_with_count(right, "_snapshots"))
    joined = salted_join(
        left, right, COMMUNITY_KEY, "left", salt_by=["community_row_id"]
    )
    n_pairs = F.col("_listings") * F.coalesce("_snapshots", F.lit(1))
    return joined.withColumn(WEIGHT_COLUMN, n_pairs).drop("_listings", "_snapshots")
