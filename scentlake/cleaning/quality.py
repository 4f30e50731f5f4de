"""Daily data quality counters for the raw sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.cleaning import snapshots
from scentlake.functions.dates import utc_date
from scentlake.schemas import COMMUNITY_KEY, LISTING_KEY


def _daily_counters(
    source: str, parsed: DataFrame, keys: list[str], usable: Column, unconverted: Column
) -> DataFrame:
    flags = {
        "n_raw": F.lit(True),
        "n_dropped": ~usable,
        "n_late": utc_date("saved_at") > F.col("scrape_date"),
        "n_no_key": F.col("name").isNull() | F.col("brand").isNull(),
        "n_unconverted": unconverted,
    }
    totals = [F.sum(name).alias(name) for name in flags]
    per_batch = parsed.groupBy(*keys, "saved_at").agg(
        *(F.count_if(flag).alias(name) for name, flag in flags.items())
    )
    n_superseded = F.sum("n_raw") - F.max_by("n_raw", "saved_at")
    per_key = per_batch.groupBy(*keys).agg(*totals, n_superseded.alias("n_replaced"))
    per_day = per_key.groupBy("scrape_date").agg(
        *totals, F.sum("n_replaced").alias("n_replaced")
    )
    return per_day.withColumn("source", F.lit(source))


def quality_counters(
    raw_listings: DataFrame, raw_community: DataFrame, rates: DataFrame
) -> DataFrame:
    """Count rows per source and day that are empty, superseded by re-runs, late, missing a key or not converted to euros."""
    listings = _daily_counters(
        "listings",
        snapshots.parse_listings(raw_listings, rates),
        LISTING_KEY,
        usable=snapshots.is_usable_listing(),
        unconverted=F.col("price").isNotNull() & F.col("price_eur").isNull(),
    )
    community = _daily_counters(
        "community",
        snapshots.parse_community(raw_community),
        COMMUNITY_KEY,
        usable=snapshots.is_usable_community_snapshot(),
        unconverted=F.lit(False),
    )
    return listings.unionByName(community).select(
        "source",
        "scrape_date",
        "n_raw",
        "n_dropped",
        "n_replaced",
        "n_late",
        "n_no_key",
        "n_unconverted",
    )
