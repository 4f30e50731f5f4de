"""Coverage checks for catalogue entries missing from each collection run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.schemas import PRODUCT_KEY

RUN_KEY = ["source", "country", "scrape_date"]


def collected_products(
    raw_listings_df: DataFrame, raw_community_df: DataFrame
) -> DataFrame:
    """Return the run and product keys of every raw row. Community data is collected once for all countries."""
    listings_df = raw_listings_df.withColumn("source", F.lit("listings"))
    community_df = raw_community_df.withColumns(
        {"source": F.lit("community"), "country": F.lit("all")}
    )
    return listings_df.select(*RUN_KEY, *PRODUCT_KEY).union(
        community_df.select(*RUN_KEY, *PRODUCT_KEY)
    )


def find_missing_entries(
    catalogue_df: DataFrame, collected_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Return one row per run and catalogue entry missing from that run.

    To avoid cross joining entries with runs, each entry's collection dates are subtracted from the run
    dates per source and country, and only the missing dates are exploded. The run list sent to every
    task grows with the number of markets and days, not with catalogue size.
    """
    dates = F.collect_set("scrape_date")
    source_key = ["source", "country"]
    run_dates = (
        runs_df.groupBy(*source_key)
        .agg(dates.alias("run_days"))
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    expected_df = catalogue_df.withColumn("calendars", run_dates).select(
        "entry_id", *PRODUCT_KEY, F.inline("calendars")
    )
    actual_df = collected_df.groupBy(*PRODUCT_KEY, *source_key).agg(
        dates.alias("seen_days")
    )
    joined_df = expected_df.join(actual_df, [*PRODUCT_KEY, *source_key], "left")
    missing_dates = F.coalesce(F.array_except("run_days", "seen_days"), "run_days")
    return joined_df.select(
        "source",
        "country",
        F.explode(missing_dates).alias("scrape_date"),
        "entry_id",
        *PRODUCT_KEY
    )


def summarise_run_coverage(
    catalogue_df: DataFrame, missing_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Count the collected and skipped catalogue entries for each run."""
    skipped_df = runs_df.join(
        missing_df.groupBy(*RUN_KEY).agg(F.count("*").alias("n_skipped")),
        RUN_KEY,
        "left",
    ).fillna(0)
    n_collected = catalogue_df.agg(F.count("*")).scalar() - F.col("n_skipped")
    return skipped_df.select(*RUN_KEY, n_collected.alias("n_collected"), "n_skipped")
