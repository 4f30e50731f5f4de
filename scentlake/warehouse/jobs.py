"""Warehouse jobs over a data directory. Output is written to `out_dir`, or to a scratch directory if it is not set.

The single-table jobs run an initial load of the rows up to `initial_until`, followed by a full load.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlake.cleaning.market_data import MarketData
from scentlake.defaults import INITIAL_LOAD_END, RUN_DATE
from scentlake.features import derived, engineering
from scentlake.operators.concurrency import run_concurrently
from scentlake.schemas import LISTING_KEY, MERGED_KEY, PRODUCT_KEY
from scentlake.session import SMALL_PARTITION_SETTINGS, default_settings
from scentlake.sources.scratch import materialised
from scentlake.sources.store import Store, create_summary_df
from scentlake.warehouse.facts import COMMUNITY_MEASURES, PRICE_MEASURES
from scentlake.warehouse.feature_store import FIXED_COLUMNS, FeatureStore
from scentlake.warehouse.star import Warehouse

# The initial load, the current load, and a re-run of the current load.
RUN_DATES = (INITIAL_LOAD_END, RUN_DATE, RUN_DATE)

_DIMENSION_COLUMNS = [
    "row_id",
    "scrape_date",
    *PRODUCT_KEY,
    "category",
    "gender",
    "year",
    "page_url",
]
_MEASURED_COLUMNS = [
    "price_eur",
    "price_per_ml",
    "rating",
    "votes",
    "year",
    "gender",
    "family",
]
_FEATURE_INPUTS = [*MERGED_KEY, *LISTING_KEY, *_MEASURED_COLUMNS, *derived.ROW_FEATURES]


def _filter_as_of(df: DataFrame, as_of: date) -> DataFrame:
    return df.filter(F.col("scrape_date") <= as_of)


def _materialise_tables(spark: SparkSession, *tables: DataFrame) -> list[DataFrame]:
    return run_concurrently(spark, *(partial(materialised, df) for df in tables))


def brand_dimension_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_until: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Load the brand dimension. Each brand keeps its first observed category and a stable id.

    Brands come from the community snapshots. A brand without a category is not inserted until it
    has one.
    """
    community = MarketData(spark, data_dir).community
    warehouse = Warehouse(Store(spark, out_dir)).migrate()
    for snapshots in (_filter_as_of(community, initial_until), community):
        warehouse.load_brands(snapshots)
    return warehouse.read("brands")


def product_dimension_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_until: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Load the product dimension. Each product has a stable id and references an existing brand.

    Attributes come from the product's earliest community snapshot. Later loads only insert new products.
    """
    community = materialised(
        MarketData(spark, data_dir).community.select(*_DIMENSION_COLUMNS)
    )
    warehouse = Warehouse(Store(spark, out_dir)).migrate()
    for snapshots in (_filter_as_of(community, initial_until), community):
        warehouse.load_dimensions(snapshots)
    return warehouse.read("products")


def community_fact_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_until: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Load the community facts: one row of ratings, composition and vote counts per product and day.

    Uses each day's last saved snapshot. Snapshots of unknown products are skipped with a warning.
    Returns the facts with their product's name and brand.
    """
    community = materialised(MarketData(spark, data_dir).community)
    warehouse = Warehouse(Store(spark, out_dir))
    for snapshots in (_filter_as_of(community, initial_until), community):
        warehouse.load(snapshots, listings=None)
    enriched_facts = warehouse.with_product_names(warehouse.read("community_facts"))
    return enriched_facts.select(
        *PRODUCT_KEY, "scrape_date", "product_id", *COMMUNITY_MEASURES
    )


def price_fact_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_until: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Load the price facts: one price per product, day and market.

    Uses each day's last saved listing that has a country, a currency and a known product.
    Returns the facts with their product's name and brand.
    """
    data = MarketData(spark, data_dir)
    warehouse = Warehouse(Store(spark, out_dir)).migrate()
    community, listings = _materialise_tables(
        spark, data.community.select(*_DIMENSION_COLUMNS), data.listings
    )
    for as_of in (initial_until, date.max):
        warehouse.load_dimensions(_filter_as_of(community, as_of))
        warehouse.load_price_facts(_filter_as_of(listings, as_of))
    enriched_facts = warehouse.with_product_names(warehouse.read("price_facts"))
    return enriched_facts.select(
        *PRODUCT_KEY, "scrape_date", "country", "product_id", *PRICE_MEASURES
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all four tables, and report their row counts and the number of fact rows with no matching product.

    Loads brands, then products, then facts, to preserve referential integrity. A high n_unresolved
    means that the two sources spell products differently.
    """
    data = MarketData(spark, data_dir).parsed_once()
    warehouse = Warehouse(Store(spark, out_dir))
    orphan_counts = warehouse.load(data.community, data.listings)
    summary_rows = [
        (name, row_count, orphan_counts.get(name, 0))
        for name, row_count in warehouse.sizes().items()
    ]
    return create_summary_df(
        spark,
        summary_rows,
        {"table_name": "string", "n_rows": "bigint", "n_unresolved": "bigint"},
    )


def warehouse_reset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_until: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Truncate and fully reload the tables, reporting row counts at the start and after each step.

    Loads never delete, so use this to remove obsolete rows after the cleaning rules change. Surrogate
    keys stay the same, and other tables in the store are unaffected. If the warehouse does not exist
    yet, the initial load runs first.
    """
    data = MarketData(spark, data_dir)
    warehouse = Warehouse(Store(spark, out_dir))
    community, listings = _materialise_tables(spark, data.community, data.listings)
    if not warehouse.tables["products"].exists():
        warehouse.load(
            _filter_as_of(community, initial_until),
            _filter_as_of(listings, initial_until),
        )
    counts_before = warehouse.sizes()
    warehouse.truncate()
    counts_after_truncate = warehouse.sizes()
    warehouse.load(community, listings)
    summary_rows = [
        (name, counts_before[name], counts_after_truncate[name], row_count)
        for name, row_count in warehouse.sizes().items()
    ]
    schema = {
        "table_name": "string",
        "n_before": "bigint",
        "n_emptied": "bigint",
        "n_reloaded": "bigint",
    }
    return create_summary_df(spark, summary_rows, schema)


def _backfill_feature_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, run_dates: Sequence[date]
) -> FeatureStore:
    """Load the feature store for each run date in order, using only the rows observed as of that date."""
    data = MarketData(spark, data_dir)
    store = Store(spark, out_dir)
    feature_inputs = derived.merged_features(data, RUN_DATE.year).select(
        *_FEATURE_INPUTS
    )
    community, history = _materialise_tables(
        spark, data.community.select(*_DIMENSION_COLUMNS), feature_inputs
    )
    feature_store = FeatureStore(store)
    warehouse = feature_store.warehouse.migrate()

    def fit_encoders(as_of: date) -> tuple[DataFrame, engineering.Encoders]:
        observed = _filter_as_of(history, as_of)
        features = derived.with_market_gap(
            derived.with_age(observed, as_of.year), observed
        )
        return features, engineering.Encoders.fit(store, features)

    with default_settings(spark, SMALL_PARTITION_SETTINGS):
        for run_date in run_dates:
            load_dimensions = partial(
                warehouse.load_dimensions, _filter_as_of(community, run_date)
            )
            (features, encoders), _ = run_concurrently(
                spark, partial(fit_encoders, run_date), load_dimensions
            )
            feature_store.upsert(
                encoders.apply(features), encoders.indicators, run_date
            )
    return feature_store


def feature_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] = RUN_DATES,
) -> DataFrame:
    """Upsert each product's latest features per run date; re-running a date replaces its rows.

    Encoders are fitted only on the rows observed as of each date, so the store is point-in-time correct.
    Product matching ignores case and surrounding whitespace. Products missing from the warehouse are
    stored with a null product_id.
    """
    return (
        _backfill_feature_store(spark, data_dir, out_dir, run_dates)
        .table.read()
        .select(*FIXED_COLUMNS)
    )


def feature_store_widen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] = RUN_DATES,
) -> DataFrame:
    """Load the feature store and report value counts per run date and indicator column.

    Columns are added as new families and bands appear, and are never dropped. Null means that the column
    was absent from that date's load, which is not the same as 0.
    """
    return _backfill_feature_store(
        spark, data_dir, out_dir, run_dates
    ).indicator_counts()
