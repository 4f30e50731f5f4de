"""Store each product's latest features per run date, evolving the schema as new categories appear."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.features.encoding import with_indicators
from scentlake.features.engineering import FEATURE_LAYOUT
from scentlake.functions.columns import column_named
from scentlake.functions.text import trim_and_lower
from scentlake.operators.keyed import last_per_key
from scentlake.operators.sizing import fits_lookup
from scentlake.schemas import MERGED_KEY, PRODUCT_KEY, with_missing_columns
from scentlake.sources.scratch import staged
from scentlake.sources.store import Store
from scentlake.warehouse.star import Warehouse

log = logging.getLogger(__name__)

_NORMALISED_PRODUCT_KEY = ["name_key", "brand_key"]
FIXED_COLUMNS = [
    "run_date",
    *_NORMALISED_PRODUCT_KEY,
    "resolved",
    "product_id",
    "listing_row_id",
    *FEATURE_LAYOUT,
]


def _with_product_key(df: DataFrame) -> DataFrame:
    return df.dropna(subset=PRODUCT_KEY).withColumns(
        {"name_key": trim_and_lower("name"), "brand_key": trim_and_lower("brand")}
    )


@contextmanager
def without_earlier_days(features: DataFrame) -> Iterator[DataFrame]:
    """Prune rows before each product's latest date to reduce sorting. The result is valid only inside the context.

    On a hash collision, the earlier of the products' latest dates is used, so no latest row is lost. If there are
    too many products to broadcast, no rows are pruned.
    """
    product_hash = F.xxhash64(*PRODUCT_KEY)
    latest_dates = features.groupBy(*PRODUCT_KEY).agg(
        F.max("scrape_date").alias("_last_day")
    )
    with staged(
        latest_dates.groupBy(product_hash.alias("_product")).agg(
            F.min("_last_day").alias("_last_day")
        )
    ) as cutoff_dates:
        is_before_cutoff = (product_hash == F.col("_product")) & (
            F.col("scrape_date") < F.col("_last_day")
        )
        yield (
            features.join(F.broadcast(cutoff_dates), is_before_cutoff, "left_anti")
            if fits_lookup(cutoff_dates)
            else features
        )


def get_latest_features(features: DataFrame, products: DataFrame) -> DataFrame:
    """Return the latest feature row per normalised product key, with its warehouse product_id if it has one."""
    order_by = ["scrape_date", *MERGED_KEY]
    aligned = with_missing_columns(
        features, {**dict.fromkeys(MERGED_KEY, "bigint"), **FEATURE_LAYOUT}
    )
    keyed = _with_product_key(
        aligned.select(*PRODUCT_KEY, *order_by, *FEATURE_LAYOUT)
    ).drop(*PRODUCT_KEY)
    product_ids = (
        _with_product_key(products)
        .groupBy(*_NORMALISED_PRODUCT_KEY)
        .agg(F.min("product_id").alias("product_id"))
    )
    latest = last_per_key(keyed, _NORMALISED_PRODUCT_KEY, order_by).join(
        product_ids, _NORMALISED_PRODUCT_KEY, "left"
    )
    return latest.withColumn("resolved", F.col("product_id").isNotNull())


class FeatureStore:
    """A feature table partitioned by run date. Each load rewrites only its own partition."""

    def __init__(self, store: Store):
        self.table = store.table("warehouse/feature_store", "run_date")
        self.warehouse = Warehouse(store)

    def upsert(
        self, features: DataFrame, indicators: dict[str, str], run_date: date
    ) -> int:
        """Upsert the features with the indicator columns their encoders retained; return the number of rows written."""
        products = self.warehouse.migrate().read("products")
        with without_earlier_days(features) as recent:
            latest = get_latest_features(recent, products).withColumn(
                "run_date", F.lit(run_date)
            )
            with staged(latest.select(*FIXED_COLUMNS)) as staged_features:
                self.table.upsert(
                    with_indicators(staged_features, indicators),
                    ["run_date", *_NORMALISED_PRODUCT_KEY],
                )
                row_count = staged_features.count()
        log.info("Feature store: wrote %d rows for %s", row_count, run_date)
        return row_count

    def read_day(self, run_date: date) -> DataFrame:
        """Return one run date's features for products in the warehouse, with their name and brand."""
        return self.warehouse.with_product_names(self.table.read_partitions([run_date]))

    def indicator_counts(self) -> DataFrame:
        """Count ones, zeros and nulls per run date and indicator column. Null means the load lacked the column."""
        features = self.table.read()
        indicator_columns = [
            name for name in features.columns if name not in FIXED_COLUMNS
        ]
        values = F.array(*map(column_named, indicator_columns)).cast("array<int>")
        unpivoted = features.select(
            "run_date", F.posexplode(values).alias("position", "value")
        )
        value = F.col("value")
        counts = unpivoted.groupBy("run_date", "position").agg(
            F.count_if(value == 1).alias("n_ones"),
            F.count_if(value == 0).alias("n_zeros"),
            F.count_if(value.isNull()).alias("n_nulls"),
        )
        column_name = F.lit(indicator_columns).cast("array<string>")[F.col("position")]
        return counts.select(
            "run_date", column_name.alias("column_name"), "n_ones", "n_zeros", "n_nulls"
        )
