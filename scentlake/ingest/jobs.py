"""Ingestion jobs for a data directory. Output goes to `out_dir`, or to a scratch directory if it is omitted.

File-based jobs read from `folder` if it is given, and from the landed_files table otherwise.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlake.defaults import INCREMENT_START
from scentlake.ingest import coverage, csv_files, landing, rates
from scentlake.ingest.catalogue import import_catalogue, find_duplicate_entries
from scentlake.ingest.history import History
from scentlake.operators.concurrency import run_concurrently
from scentlake.schemas import COMMUNITY_SNAPSHOT_SCHEMA, LISTING_SNAPSHOT_SCHEMA
from scentlake.sources.inputs import read_for_parsing, read_input
from scentlake.sources.scratch import staged, materialise_small
from scentlake.sources.store import Store

log = logging.getLogger(__name__)

_CSV_LAYOUTS = {
    "listings": LISTING_SNAPSHOT_SCHEMA,
    "community": COMMUNITY_SNAPSHOT_SCHEMA,
}
_REJECT_COLUMNS = ["file_id", "file_name", "record_no", "problem", "record"]


def _build_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    source: str,
    cutoff: datetime,
) -> DataFrame:
    raw = read_input(spark, data_dir, f"raw_{source}")
    history = History(Store(spark, out_dir), source)
    history.upsert(raw.filter(F.col("saved_at") < cutoff))
    history.upsert(raw.filter(F.col("saved_at") >= cutoff))
    return history.table.read()


def listing_history_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    increment_from: datetime = INCREMENT_START,
) -> DataFrame:
    """Load the initial listing batches, upsert the incremental ones, and return the history.

    Re-running a collector saves the same product, country and date again. Only the rows from the
    latest batch for that key are kept, so re-runs correct the history.
    """
    return _build_history(spark, data_dir, out_dir, "listings", increment_from)


def community_history_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    increment_from: datetime = INCREMENT_START,
) -> DataFrame:
    """Load the initial community batches, upsert the incremental ones, and return the history.

    Only the latest batch's rows are kept for each product and date, even if they are less complete than
    the rows they replace. A batch may add new columns, which are null in older rows.
    """
    return _build_history(spark, data_dir, out_dir, "community", increment_from)


def _read_landed_files(
    spark: SparkSession, data_dir: str, kind: str, folder: str | None = None
) -> DataFrame:
    if folder:
        return landing.read_folder(spark, folder)
    return read_for_parsing(spark, data_dir, "landed_files").filter(
        F.col("kind") == kind
    )


def _read_csv_records(
    spark: SparkSession,
    data_dir: str,
    source: str,
    folder: str | None,
    renamed: Sequence[str] = (),
) -> DataFrame:
    chunks = (
        csv_files.read_in_chunks(spark, folder)
        if folder
        else csv_files.files_to_chunks(_read_landed_files(spark, data_dir, source))
    )
    return csv_files.parse_csv_records(
        chunks, _CSV_LAYOUTS[source], landing.parse_column_aliases(renamed)
    )


def _append_csv(
    store: Store, data_dir: str, source: str, folder: str | None
) -> DataFrame:
    records = _read_csv_records(store.spark, data_dir, source, folder)
    output_columns = ["file_id", "record_no", *_CSV_LAYOUTS[source]]
    return landing.append_with_rejects(
        store, f"landed/{source}", records, output_columns, _REJECT_COLUMNS
    )


def listing_files_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Append valid records from listing CSV files, including legacy schemas, to one raw table.

    Each file is parsed using its own header, and values stay strings so nothing is lost before cleaning.
    Records with the wrong field count, an unclosed quote or no valid date go to landed/listings_rejects
    with the rejection reason.
    """
    return _append_csv(Store(spark, out_dir), data_dir, "listings", folder)


def community_files_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Append valid records from community CSV files, including legacy schemas, to one raw table.

    Collectors added columns over time, so columns missing from a file are set to null. Invalid records
    go to landed/community_rejects with the rejection reason.
    """
    return _append_csv(Store(spark, out_dir), data_dir, "community", folder)


def archive_history_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    renamed: Sequence[str] = (),
) -> DataFrame:
    """Backfill the daily run's raw history tables from archived CSVs and return row counts per source and date.

    `folder` contains the subfolders listings and community. `renamed` maps CSV headers to table
    columns where they differ, as 'header=column' pairs. Invalid records go to
    landed/archived_SOURCE_rejects with the rejection reason; re-importing a file does not duplicate them.
    """
    store = Store(spark, out_dir)

    def import_source(source: str) -> DataFrame:
        history = History(store, source)
        rejects_table = store.table(f"landed/archived_{source}_rejects")
        with staged(
            _read_csv_records(
                spark, data_dir, source, folder and f"{folder}/{source}", renamed
            )
        ) as staged_records:
            records = staged_records.drop("file_name", "record")
            invalid_records = staged_records.dropna(subset="problem").select(
                *_REJECT_COLUMNS
            )
            rejects_table.ensure_columns(invalid_records.schema)
            if rejected_count := invalid_records.count():
                rejects_table.append(
                    invalid_records.join(
                        rejects_table.read(), ["file_id", "record_no"], "left_anti"
                    )
                )
                log.warning(
                    "Set %d bad records aside in landed/archived_%s_rejects",
                    rejected_count,
                    source,
                )
            history.import_records(
                records.filter(F.col("problem").isNull()).drop("problem")
            )
        by_date = history.table.read().groupBy(
            F.lit(source).alias("source"), "scrape_date"
        )
        return by_date.agg(F.count("*").alias("n_rows"))

    return DataFrame.union(
        *run_concurrently(
            spark, *(partial(import_source, source) for source in _CSV_LAYOUTS)
        )
    )


def catalogue_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    renamed: Sequence[str] = (),
) -> DataFrame:
    """Save valid entries from JSON product lists, quarantine the rest, and return both with any validation errors.

    The lists are edited by hand, so an error should reject only its own entry and report why: no_name,
    no_brand, no_url, bad_type, or unreadable for a whole file. `renamed` maps JSON keys to catalogue
    columns where they differ, as 'key=column' pairs.
    """
    return import_catalogue(
        Store(spark, out_dir),
        _read_landed_files(spark, data_dir, "catalogue", folder),
        renamed,
    )


def catalogue_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicates of earlier catalogue entries, which cause a product to be fetched and saved twice."""
    return find_duplicate_entries(read_input(spark, data_dir, "catalogue"))


def _read_with_warning(
    documents: DataFrame, id_column: str, content_column: str
) -> DataFrame:
    materialised = materialise_small(documents)
    invalid_count, last_invalid_id = (
        materialised.filter(F.col(content_column).isNull())
        .agg(F.count("*"), F.max(id_column))
        .first()
    )
    if invalid_count:
        log.warning(
            "Skipped %d unreadable documents; the last has %s %d",
            invalid_count,
            id_column,
            last_invalid_id,
        )
    return materialised


def fx_cache_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Flatten overlapping JSON rate caches and save them as a table with one row per date and currency.

    If several files contain a date, the most recently landed one supplies all rates for that date.
    Malformed files are skipped entirely, with a warning.
    """
    caches = _read_with_warning(
        rates.read_caches(_read_landed_files(spark, data_dir, "fx_cache", folder)),
        "file_id",
        "days",
    )
    return Store(spark, out_dir).save(
        "landed/fx_rates", rates.flatten_rate_caches(caches)
    )


def _read_fx_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_with_warning(
        rates.read_feeds(read_for_parsing(spark, data_dir, "fx_feeds")),
        "feed_id",
        "rates",
    )


def fx_feed_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract EUR exchange rates from each valid XML feed, deriving AED from its USD peg.

    Returns euros per unit of USD, GBP, AED and EUR for the first date quoted in each feed. A feed
    with any rate that is not a positive number is treated as invalid and skipped, with a warning.
    """
    return rates.explode_feed_rates(_read_fx_feeds(spark, data_dir))


def fx_cache_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append newly fetched dates to the rate cache. Cached dates are never updated because prices depend on them.

    Each date uses the first valid feed fetched on that UTC date, unless the fx_rates table already
    covers it. Subsequent daily runs and streams in the same store use the cache.
    """
    cache = Store(spark, out_dir).table(rates.RATE_CACHE)
    input_rates = read_input(spark, data_dir, "fx_rates").withColumn(
        "feed_id", F.lit(None).cast("bigint")
    )
    cache.append(
        input_rates.join(cache.read(), "rate_date", "left_anti")
        if cache.exists()
        else input_rates
    )
    cache.append(rates.uncached_rates(_read_fx_feeds(spark, data_dir), cache.read()))
    return cache.read()


def coverage_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return the catalogue entries missing from each collection run, and save the totals per run.

    A run is a source, country and date with at least one saved row. A product that is repeatedly missing
    has usually been renamed, has moved, or is misspelt in the catalogue.
    """
    store = Store(spark, out_dir)
    catalogue = read_input(spark, data_dir, "catalogue")
    collected = coverage.collected_products(
        read_input(spark, data_dir, "raw_listings"),
        read_input(spark, data_dir, "raw_community"),
    )
    runs = materialise_small(collected.select(*coverage.RUN_KEY).distinct())
    gaps = store.save(
        "quality/coverage_gaps",
        coverage.find_missing_entries(catalogue, collected, runs),
    )
    run_totals = store.save(
        "quality/coverage_totals",
        coverage.summarise_run_coverage(catalogue, gaps, runs),
    )
    grand_totals = (
        run_totals.agg(F.sum("n_collected"), F.sum("n_skipped")).fillna(0).first()
    )
    log.info(
        "Collected %d and skipped %d; quality/coverage_totals has each run",
        *grand_totals,
    )
    return gaps
