"""Deduplicate cleaned snapshots to the grain of the fact tables.

`product` lists the product key columns, so deduplication can run before or after the product lookup.
`last` is the deduplication function, with the same arguments and result as `last_per_key`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from scentlake.functions.text import meaningful
from scentlake.operators.day_layout import TASK_COLUMN, DayPartitioner
from scentlake.operators.keyed import last_per_key
from scentlake.operators.rows import filter_not_null
from scentlake.operators.shared_keys import split_by_key_uniqueness
from scentlake.schemas import PRODUCT_KEY, SCENT_COLUMNS, VOTE_COLUMNS

COMMUNITY_MEASURES = {
    "rating": "double",
    "votes": "bigint",
    **dict.fromkeys(SCENT_COLUMNS, "string"),
    **dict.fromkeys(VOTE_COLUMNS.values(), "bigint"),
}
PRICE_MEASURES = {
    "currency": "string",
    **dict.fromkeys(["price", "price_eur", "price_per_ml", "store_rating"], "double"),
    "store_reviews": "bigint",
    "availability": "string",
}


def last_in_place(
    layout: DayPartitioner, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply `last_per_key` while preserving partitioning by day. Only rows with duplicate keys are shuffled."""
    unique_rows, duplicate_rows = split_by_key_uniqueness(rows, keys)
    return unique_rows.unionByName(
        last_per_key(layout.deal(duplicate_rows), [*keys, TASK_COLUMN], order).drop(
            TASK_COLUMN
        )
    )


def daily_community(
    community: DataFrame,
    product: Sequence[str] = PRODUCT_KEY,
    last: Callable = last_per_key,
) -> DataFrame:
    """Return the last saved community snapshot per product and day."""
    grain = ["scrape_date", *product]
    latest = last(
        community.select(*grain, "row_id", *COMMUNITY_MEASURES), grain, ["row_id"]
    )
    return latest.withColumns({name: meaningful(name) for name in SCENT_COLUMNS})


def daily_listings(
    listings: DataFrame,
    product: Sequence[str] = PRODUCT_KEY,
    last: Callable = last_per_key,
) -> DataFrame:
    """Return the last saved listing per product, day and country, ignoring rows missing a country or currency."""
    grain = ["scrape_date", "country", *product]
    normalised = listings.withColumns(
        {name: meaningful(name) for name in ("country", "currency", "availability")}
    )
    rows = filter_not_null(
        normalised.select(*grain, "row_id", *PRICE_MEASURES), "country", "currency"
    )
    return last(rows, grain, ["row_id"])
