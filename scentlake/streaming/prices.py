"""Price monitoring streams: daily statistics, cross-market price gaps and new-low alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.analytics.trends import (
    PRODUCT_DAY,
    daily_market_prices,
    filter_priced_listings,
)
from scentlake.cleaning.snapshots import cleaned_listings, parse_listings
from scentlake.defaults import MARKET_CURRENCIES
from scentlake.features.derived import with_brand_origin
from scentlake.functions import market
from scentlake.operators.concurrency import run_concurrently
from scentlake.operators.keyed import last_per_key
from scentlake.operators.rows import filter_not_null
from scentlake.operators.running import with_range_buckets, with_preceding_aggregates
from scentlake.schemas import LISTING_SNAPSHOT_SCHEMA, SERIES_KEY
from scentlake.sources.scratch import materialised, materialise_small
from scentlake.sources.store import Store
from scentlake.streaming.base import TableStream

# A price triggers an alert if it is at most this percentage of the previous low.
NEW_LOW_THRESHOLD_PERCENT = 90

# Series state is hash-partitioned into this many buckets, so a small micro-batch reads only part of it.
SERIES_BUCKETS = 64


class PriceTrend(TableStream):
    """Aggregate price statistics per day, country and brand origin, ignoring duplicate deliveries.

    A digest of each counted row is stored under its event date, so batches can arrive out of order
    and arbitrarily late.
    """

    name = "price_trend"

    _GROUP = ["scrape_date", "country", "brand_origin"]
    _SEEN = ["scrape_date", "digest"]

    def __init__(self, store: Store, data_dir: str):
        super().__init__(store, data_dir)
        self.digests = self.journal("digests", DataFrame.distinct)

    def prepare(self, raw_listings: DataFrame) -> DataFrame:
        row_json = F.to_json(
            F.struct(F.unix_micros("saved_at"), *LISTING_SNAPSHOT_SCHEMA)
        )
        parsed = parse_listings(
            raw_listings.withColumn("digest", F.unhex(F.md5(row_json))),
            self.rates(),
            keep=["digest"],
        )
        priced = with_brand_origin(
            filter_not_null(parsed, "price_per_ml"), self.input_table("brand_origins")
        )
        return priced.select(*self._GROUP, "digest", "price_per_ml")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_digests = self.digests.earlier(
            batch_df.select(*self._SEEN), self._SEEN, batch_id
        )
        new_rows = materialised(
            batch_df.distinct().join(seen_digests, self._SEEN, "left_anti")
        )
        run_concurrently(
            self.spark,
            lambda: self.digests.append(new_rows.select(*self._SEEN), batch_id),
            lambda: self._add_to_trend(new_rows, batch_id),
        )

    def _add_to_trend(self, new_rows: DataFrame, batch_id: int) -> None:
        """Merge new rows into the aggregates. Each aggregate records its last batch_id, so retries are idempotent."""
        price = F.col("price_per_ml")
        trend_table = self.table("trend")
        literal_columns = {
            "n": F.lit(1).cast("bigint"),
            "batch_id": F.lit(batch_id).cast("bigint"),
        }
        increments = new_rows.withColumns(
            literal_columns | dict.fromkeys(["mean_ppm", "min_ppm", "max_ppm"], price)
        )
        increments = increments.drop("digest", "price_per_ml")
        existing = trend_table.touched_by(increments)
        unapplied = increments.join(
            existing.filter(F.col("batch_id") == batch_id), self._GROUP, "left_anti"
        )
        aggregates = (
            existing.unionByName(unapplied)
            .groupBy(*self._GROUP)
            .agg(
                F.sum("n").alias("n"),
                F.max("batch_id").alias("batch_id"),
                (F.sum(F.col("mean_ppm") * F.col("n")) / F.sum("n")).alias("mean_ppm"),
                F.min("min_ppm").alias("min_ppm"),
                F.max("max_ppm").alias("max_ppm"),
            )
        )
        trend_table.overwrite_partitions(aggregates)

    def read(self) -> DataFrame:
        return self.table("trend").read().drop("batch_id")


def _evaluate_arbitrage_alerts(quotes: DataFrame) -> DataFrame:
    """Return one row per product and day, with each market's last saved price and whether an alert is active."""
    agg_exprs = [F.max("batch_id").alias("batch_id")]
    for country in MARKET_CURRENCIES:
        price_column = f"price_eur_{country.lower()}"
        row_id_column = f"row_id_{country.lower()}"
        agg_exprs += [
            F.max_by(price_column, row_id_column).alias(price_column),
            F.max(row_id_column).alias(row_id_column),
        ]
    latest_quotes = (
        quotes.groupBy(*PRODUCT_DAY).agg(*agg_exprs).withColumns(market.gap_columns())
    )
    is_active = F.coalesce(
        F.col("abs_gap_pct") >= market.ARBITRAGE_THRESHOLD_PCT, F.lit(False)
    )
    return latest_quotes.withColumn("standing", is_active)


class ArbitrageAlerts(TableStream):
    """Maintain one alert per product and day, active while the cross-market price gap meets the threshold."""

    name = "arbitrage_alerts"

    def __init__(self, store: Store, data_dir: str):
        super().__init__(store, data_dir)
        self.alerts = self.journal("alerts", _evaluate_arbitrage_alerts)

    def prepare(self, raw_listings: DataFrame) -> DataFrame:
        priced = filter_priced_listings(cleaned_listings(raw_listings, self.rates()))
        return priced.select("row_id", *PRODUCT_DAY, "country", "price_eur")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes = daily_market_prices(batch_df)
        previous_state = self.alerts.earlier(quotes, PRODUCT_DAY, batch_id)
        self.alerts.append(
            _evaluate_arbitrage_alerts(
                previous_state.unionByName(quotes, allowMissingColumns=True)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        active_alerts = self.alerts.read().filter("standing")
        return active_alerts.select(
            *PRODUCT_DAY, "price_eur_usa", "price_eur_uae", "abs_gap_pct", "cheaper_in"
        )


class PriceWatch(TableStream):
    """Emit an alert when a series drops well below its previous low. Input must arrive in save order.

    Each micro-batch reads the state (latest day, low and row count) of only its own series, as of the
    preceding batches, so a retry starts from the same state.
    """

    name = "price_watch"

    _ORDER = ["saved_at", "row_id"]

    def __init__(self, store: Store, data_dir: str):
        super().__init__(store, data_dir)
        self.lows = self.journal(
            "lows",
            lambda states: last_per_key(states, SERIES_KEY, ["batch_id"]),
            "bucket",
        )

    def prepare(self, raw_listings: DataFrame) -> DataFrame:
        priced = filter_priced_listings(parse_listings(raw_listings, self.rates()))
        return priced.select(
            *SERIES_KEY,
            *self._ORDER,
            "scrape_date",
            "price_eur",
            F.lit(1).cast("bigint").alias("n_rows"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.hash(*SERIES_KEY), F.lit(SERIES_BUCKETS))
        previous_state = self.lows.earlier(
            batch_df.withColumn("bucket", bucket), SERIES_KEY, batch_id
        ).drop("bucket", "batch_id")
        # Each series' state is added as an extra row, which sorts first because its saved_at is null.
        bucketed = with_range_buckets(
            batch_df.unionByName(previous_state, allowMissingColumns=True),
            [*SERIES_KEY, *self._ORDER],
        )
        accepted = materialise_small(self._accepted(materialise_small(bucketed)))
        new_state = accepted.groupBy(*SERIES_KEY).agg(
            F.max("scrape_date").alias("scrape_date"),
            F.min("price_eur").alias("price_eur"),
            F.sum("n_rows").alias("n_rows"),
        )
        alerts = self._alerts(accepted).withColumn("batch_id", F.lit(batch_id))
        run_concurrently(
            self.spark,
            lambda: self.table("alerts", "batch_id").overwrite_partitions(alerts),
            lambda: self.lows.append(new_state.withColumn("bucket", bucket), batch_id),
        )

    def read(self) -> DataFrame:
        return self.table("alerts", "batch_id").read().drop("batch_id")

    def _accepted(self, df: DataFrame) -> DataFrame:
        """Filter out stale rows, dated before the latest day already seen for their series."""
        scrape_date = F.col("scrape_date")
        with_latest_day = with_preceding_aggregates(
            df,
            SERIES_KEY,
            self._ORDER,
            F.col("stretch"),
            latest_day=(F.max, scrape_date),
        )
        return with_latest_day.filter(
            scrape_date >= F.coalesce("latest_day", scrape_date)
        )

    def _alerts(self, accepted: DataFrame) -> DataFrame:
        price = F.col("price_eur")
        previous_low = F.col("previous_low_eur")
        running_aggs = {
            "previous_low_eur": (F.min, price),
            "n_earlier": (F.sum, F.col("n_rows")),
        }
        with_previous_low = with_preceding_aggregates(
            accepted, SERIES_KEY, self._ORDER, F.col("stretch"), **running_aggs
        )
        meets_threshold_in_cents = 100 * F.rint(
            100 * price
        ) <= NEW_LOW_THRESHOLD_PERCENT * F.rint(100 * previous_low)
        return with_previous_low.filter(meets_threshold_in_cents).select(
            "row_id", *SERIES_KEY, "scrape_date", price, *running_aggs
        )
