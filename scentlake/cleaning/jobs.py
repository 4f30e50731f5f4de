"""Cleaning jobs for a data directory. Jobs that write output use `out_dir`, defaulting to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from scentlake.cleaning import checkpoints
from scentlake.cleaning.exchange import summarise_rate_usage
from scentlake.cleaning.market_data import MarketData
from scentlake.cleaning.quality import quality_counters
from scentlake.sources.inputs import read_input
from scentlake.sources.store import Store


def clean_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw store listings, convert prices to euros at each day's rate, and write the checkpoint.

    price_eur is comparable across markets, and price_per_ml across bottle sizes.
    Unparseable values become null. A row is dropped only if it has neither a price nor a store rating.
    """
    data = MarketData(spark, data_dir)
    return checkpoints.save_clean_listings(
        Store(spark, out_dir), data.raw_listings, data.rates, by_day=False
    ).read()


def clean_community(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw community snapshots, drop those with neither a rating nor votes, and write the checkpoint.

    Formatted numbers such as '15,234' and '10.5k' become integers, and out-of-range ratings and years
    become null. Missing lists become empty strings.
    """
    raw = MarketData(spark, data_dir).raw_community
    return checkpoints.save_clean_community(
        Store(spark, out_dir), raw, by_day=False
    ).read()


def merge_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Left join cleaned listings to same-day community snapshots, and write the checkpoint.

    Combines prices with ratings. Name and brand must match exactly. An unmatched listing is kept
    with nulls, and a listing with several matching snapshots produces one row per match.
    """
    return Store(spark, out_dir).save(
        checkpoints.MERGED_TABLE, MarketData(spark, data_dir).merged
    )


def fx_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exchange rate applied to each listing date and currency.

    Used to audit euro prices. source is 'exact' for same-day rates, 'earlier' for the most recent prior
    rates, and 'fallback' for the built-in rates that apply before the first stored date.
    """
    return summarise_rate_usage(
        read_input(spark, data_dir, "raw_listings"),
        read_input(spark, data_dir, "fx_rates"),
    )


def cleaning_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per source and day that are empty, superseded, late, missing a key or not convertible to euros.

    A spike in a counter is often the first sign that a site has changed or a collector is failing. A
    row can contribute to several counters.
    """
    data = MarketData(spark, data_dir)
    return quality_counters(data.raw_listings, data.raw_community, data.rates)
