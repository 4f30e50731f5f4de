"""Streaming jobs. Output is written to `out_dir`, or to a scratch directory if it is not set.

Each stream_ job is a backfill: it replays the raw tables in the data directory as micro-batches and
returns the stored result. `follow_stream` runs the same streams against a live landing directory.
"""

from pyspark.sql import DataFrame, SparkSession

from scentlake.sources.store import Store
from scentlake.streaming.listings import ListingUpserts, SnapshotMerge
from scentlake.streaming.prices import ArbitrageAlerts, PriceTrend, PriceWatch

STREAMS = {
    stream_cls.name: stream_cls
    for stream_cls in (
        ListingUpserts,
        SnapshotMerge,
        PriceTrend,
        ArbitrageAlerts,
        PriceWatch,
    )
}


def stream_listing_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert cleaned, euro-priced listings, with re-runs replacing earlier rows.

    The result matches cleaning the upserted history, regardless of how the batches are ordered or
    split on arrival. An empty re-run removes the earlier price.
    """
    return ListingUpserts(Store(spark, out_dir), data_dir).replay()


def stream_merge_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join listings and community snapshots as they arrive, quarantining rows over three days late.

    Either side may arrive first. A listing is emitted immediately, and its unmatched row is replaced
    when a match arrives. Late rows are written to the stream's too_late table.
    """
    return SnapshotMerge(Store(spark, out_dir), data_dir).replay()


def stream_price_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily price statistics per market and brand origin, ignoring duplicate deliveries.

    Returns the count, mean, minimum and maximum price per millilitre. Late rows are aggregated under
    their event date.
    """
    return PriceTrend(Store(spark, out_dir), data_dir).replay()


def stream_arbitrage_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on large cross-market price gaps per product and day, retracting alerts after corrections.

    An alert is active while the day's last saved prices in the USA and the UAE differ by 25% or more.
    Returns the active alerts.
    """
    return ArbitrageAlerts(Store(spark, out_dir), data_dir).replay()


def stream_price_watch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a product is offered at least 10% below its previous low in a market.

    Rows are processed in save order. A row dated before the product's latest reported day is stale
    and ignored. Alerts are written once and never retracted.
    """
    return PriceWatch(Store(spark, out_dir), data_dir).replay()


def follow_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Ingest Parquet files as they land in the raw_listings and raw_community directories of `landing_dir`.

    `name` is clean_listings, merged_snapshots, price_trend, arbitrage_alerts or price_watch. `every` is the
    trigger interval, e.g. '5 minutes'. If set, the stream runs until stopped; otherwise it exits once caught up.
    """
    stream = STREAMS[name](Store(spark, out_dir), data_dir)
    stream.start(landing_dir, every).awaitTermination()
    return stream.read()
