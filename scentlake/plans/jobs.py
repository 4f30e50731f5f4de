"""End-to-end jobs that read from `data_dir` and write to `out_dir`, or to a scratch directory if it is omitted."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlake.analytics import publishing
from scentlake.cleaning import checkpoints
from scentlake.defaults import COLLECTION_DATE, RUN_DATE
from scentlake.features import engineering
from scentlake.ingest.catalogue import IMPORTED_CATALOGUE, import_catalogue
from scentlake.ingest.history import History
from scentlake.ingest.jobs import fx_cache_refresh
from scentlake.ingest.landing import read_folder
from scentlake.ingest.rates import current_rates
from scentlake.matching.targets import limit_catalogue
from scentlake.operators.concurrency import run_concurrently
from scentlake.plans import collection, diagnosis
from scentlake.plans.daily import SOURCES, DailyRun, refresh_histories
from scentlake.schemas import PRODUCT_KEY
from scentlake.sources.inputs import read_for_parsing, read_input
from scentlake.sources.scratch import materialised, scratch_scope
from scentlake.sources.store import Store, count_rows, create_summary_df
from scentlake.warehouse.facts import PRICE_MEASURES
from scentlake.warehouse.feature_store import FeatureStore
from scentlake.warehouse.star import Warehouse

log = logging.getLogger(__name__)


def collect_community(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Extract and save raw snapshots from fetched community pages; `limit` restricts a test run to the first entries.

    Returns one row per catalogue entry and day with a usable page, taken from the latest successful
    fetch. Blocked and stub pages are skipped; quality/community_collection records the daily number
    of entries left without a snapshot.
    """
    catalogue = limit_catalogue(read_input(spark, data_dir, "catalogue"), limit)
    pages = read_for_parsing(spark, data_dir, "community_pages")
    return collection.save_community_snapshots(Store(spark, out_dir), catalogue, pages)


def collect_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Extract and save raw listings from fetched result pages; `limit` restricts a test run to the first entries.

    A search returns many products, so each page's cards are scored and the price is taken only from
    the best confident match. Returns one row per entry, country and day. Searches without a confident
    match produce no listing and are recorded in quality/unmatched_searches.
    """
    catalogue = limit_catalogue(read_input(spark, data_dir, "catalogue"), limit)
    pages = read_for_parsing(spark, data_dir, "search_pages")
    selected_pages = (
        pages if limit is None else pages.join(catalogue, "entry_id", "left_semi")
    )
    return collection.save_listing_snapshots(
        Store(spark, out_dir),
        catalogue,
        selected_pages,
        read_input(spark, data_dir, "match_terms"),
    )


def fetch_diagnosis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diagnose missing votes or prices for every fetched page, and report whether a retry succeeded.

    Blocking, layout changes and poor matches each need a different fix. Page counts per source, day
    and outcome are logged and saved to quality/fetch_outcomes.
    """
    pages = (
        read_for_parsing(spark, data_dir, name)
        for name in ("community_pages", "search_pages")
    )
    reference_tables = (
        read_input(spark, data_dir, name) for name in ("catalogue", "match_terms")
    )
    diagnosed = diagnosis.diagnose_pages(*pages, *reference_tables)
    counts = diagnosed.groupBy("source", "scrape_date", "outcome").agg(
        F.count("*").alias("n_pages")
    )
    for row in sorted(
        Store(spark, out_dir).save("quality/fetch_outcomes", counts).collect()
    ):
        log.info("%s on %s, %s: %d pages", *row)
    return diagnosed


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    refresh: Sequence[str] = SOURCES,
    rebuild: bool = False,
) -> DataFrame:
    """Run all stages on new raw batches from the `refresh` sources and return the row count of each output.

    This is the job to schedule. It updates the history tables, refreshes the checkpoints and warehouse
    for dates with new rows or rates, refits the features, publishes the analyses and writes the
    report. Reruns do not create duplicates. The job fails if no community snapshot has ever been
    saved. Set `rebuild` to reprocess all dates after changing the cleaning rules.
    """
    store = Store(spark, out_dir)
    if rebuild:
        checkpoints.discard_cleaned(store)
    with scratch_scope():
        refresh_histories(store, data_dir, refresh)
        outcomes = DailyRun.started(store, data_dir, run_date).finish()

    warehouse_tables = Warehouse(store).tables
    outputs = {
        "listing_history_upsert": History(store, "listings").table,
        "community_history_upsert": History(store, "community").table,
        "clean_listings": store.table(checkpoints.CLEAN_LISTINGS_TABLE),
        "clean_community": store.table(checkpoints.CLEAN_COMMUNITY_TABLE),
        "merge_snapshots": store.table(checkpoints.MERGED_TABLE),
        "engineer_features": store.table(engineering.FEATURES_TABLE),
        "brand_dimension_load": warehouse_tables["brands"],
        "product_dimension_load": warehouse_tables["products"],
        "community_fact_load": warehouse_tables["community_facts"],
        "price_fact_load": warehouse_tables["price_facts"],
        "feature_store_upsert": FeatureStore(store).table,
    }
    row_counts = count_rows(
        {name: table.read() for name, table in outputs.items() if table.exists()}
    )
    rows = [
        *((name, row_counts.get(name, 0)) for name in outputs),
        *((outcome.analysis, outcome.n_rows) for outcome in outcomes),
    ]
    return create_summary_df(spark, rows, {"output": "string", "n_rows": "bigint"})


def collection_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run_date: date | None = None,
    product_list: str | None = None,
    renamed: Sequence[str] = (),
) -> DataFrame:
    """Run the full pipeline on fetched pages and rate feeds, and return all price facts with their change type.

    `run_date` defaults to today in UTC. The catalogue is read from `data_dir`, or from the JSON
    `product_list` if given. `renamed` maps its JSON keys to catalogue columns, each as 'key=column'.

    Earlier dates are backfilled: a newly loaded product gets its historical prices, and new rates
    reprice the dates they cover. `effect` is 'added', 'repriced' or 'kept'; `rating` and `votes` come
    from the community facts for the same date.
    """
    store = Store(spark, out_dir)
    fact_keys = ["product_id", "scrape_date", "country"]
    warehouse = Warehouse(store).migrate()
    previous_prices = materialised(
        warehouse.read("price_facts").select(
            *fact_keys, F.struct("price_eur").alias("before")
        )
    )
    with scratch_scope():
        if product_list:
            import_catalogue(store, read_folder(spark, product_list), renamed)
        catalogue = (
            store.table(IMPORTED_CATALOGUE).read()
            if product_list
            else read_input(spark, data_dir, "catalogue")
        )
        community_pages, search_pages = (
            read_for_parsing(spark, data_dir, name)
            for name in ("community_pages", "search_pages")
        )
        run_concurrently(
            spark,
            lambda: fx_cache_refresh(spark, data_dir, out_dir),
            lambda: collection.save_community_snapshots(
                store, catalogue, community_pages
            ),
            lambda: collection.save_listing_snapshots(
                store,
                catalogue,
                search_pages,
                read_input(spark, data_dir, "match_terms"),
            ),
        )
        DailyRun.started(
            store, data_dir, run_date or datetime.now(timezone.utc).date()
        ).finish()

    ratings = warehouse.read("community_facts").select(
        *fact_keys[:2], "rating", "votes"
    )
    prices = (
        warehouse.read("price_facts")
        .join(ratings, fact_keys[:2], "left")
        .join(previous_prices, fact_keys, "left")
    )
    is_unchanged = F.col("price_eur").eqNullSafe(F.col("before.price_eur"))
    change_type = (
        F.when(F.col("before").isNull(), "added")
        .when(is_unchanged, "kept")
        .otherwise("repriced")
        .alias("effect")
    )
    return warehouse.with_product_names(prices).select(
        *PRODUCT_KEY, *fact_keys[1:], *PRICE_MEASURES, "rating", "votes", change_type
    )


def pages_to_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_date: date = RUN_DATE,
    run_date: date = COLLECTION_DATE,
) -> DataFrame:
    """Bootstrap a store with a daily run on the raw tables, then process the fetched pages in a collection run.

    Use this to migrate an existing history. Returns the result of `collection_run`.
    """
    store = Store(spark, out_dir)
    daily_run(spark, data_dir, store.root.uri, first_date)
    return collection_run(spark, data_dir, store.root.uri, run_date)


def daily_run_community_only(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the daily pipeline on the community table only and return the status of each analysis.

    Use this on days when no retailer listings could be collected. Price columns are absent from every
    checkpoint, and the analyses that need them are reported as skipped.
    """
    outcomes = DailyRun.started(
        Store(spark, out_dir), data_dir, run_date, raw_inputs=["community"]
    ).finish()

    def count_products(published: DataFrame | None) -> int | None:
        return (
            None if published is None else published.agg(F.sum("n_products")).first()[0]
        )

    rows = [
        (
            outcome.analysis,
            outcome.status,
            outcome.n_rows,
            count_products(outcome.published),
        )
        for outcome in outcomes
    ]
    schema = {
        "analysis": "string",
        "status": "string",
        "n_rows": "bigint",
        "n_products": "bigint",
    }
    return create_summary_df(spark, rows, schema)


def warehouse_increment(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load new batches from `data_dir` into the history tables and warehouse only, and return the reloaded dates.

    Use this to keep the facts current between daily runs, which can then skip cleaning those dates.
    """
    store = Store(spark, out_dir)
    refresh_histories(store, data_dir, SOURCES)
    community, listings = (
        History(store, source).table for source in ("community", "listings")
    )
    reloaded_dates = []
    if community.exists():
        rates = current_rates(store, data_dir)
        cleaned_listings = (
            checkpoints.save_clean_listings(store, listings, rates)
            if listings.exists()
            else None
        )
        reloaded_dates = Warehouse(store).follow(
            checkpoints.save_clean_community(store, community), cleaned_listings
        )
    return create_summary_df(
        spark, [(day,) for day in reloaded_dates], {"scrape_date": "date"}
    )


def resume_run(
    spark: SparkSession, data_dir: str, out_dir: str, analyses_only: bool = False
) -> DataFrame:
    """Resume the interrupted run in `out_dir` and return whether each stage was reused or computed.

    If `analyses_only` is set, the warehouse and the report are left unchanged.
    """
    store = Store(spark, out_dir)
    run = DailyRun.resumed(store, data_dir)
    outcomes = (
        publishing.publish(store, run.engineer(run.merge(*run.clean())))
        if analyses_only
        else run.finish()
    )
    row_counts = count_rows({name: store.table(name).read() for name in run.actions})
    rows = [
        (name.rpartition("/")[2], action, row_counts[name])
        for name, action in run.actions.items()
    ]
    rows += [(outcome.analysis, "computed", outcome.n_rows) for outcome in outcomes]
    return create_summary_df(
        spark, rows, {"stage": "string", "action": "string", "n_rows": "bigint"}
    )


def rerun_features(
    spark: SparkSession, data_dir: str, out_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the feature table and update the feature store from the merged checkpoint in `out_dir`."""
    store = Store(spark, out_dir)
    origins = read_input(spark, data_dir, "brand_origins")
    features = engineering.save_features(
        store, store.table(checkpoints.MERGED_TABLE).read(), origins, run_date.year
    )
    FeatureStore(store).upsert(
        features, engineering.Encoders.load(store).indicators, run_date
    )
    return features


def rerun_analyses(spark: SparkSession, out_dir: str) -> DataFrame:
    """Republish the analyses from the feature checkpoint in `out_dir`."""
    store = Store(spark, out_dir)
    return publishing.summary(
        spark, publishing.publish(store, store.table(engineering.FEATURES_TABLE).read())
    )
