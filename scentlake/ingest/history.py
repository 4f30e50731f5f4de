"""Raw history tables with idempotent upserts: a re-run replaces rows instead of duplicating them."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scentlake.functions.dates import utc_midnight
from scentlake.operators.day_layout import TASK_COLUMN, DayPartitioner
from scentlake.operators.keyed import mark_latest
from scentlake.schemas import COMMUNITY_KEY, LISTING_KEY
from scentlake.sources.scratch import staged
from scentlake.sources.store import Store

log = logging.getLogger(__name__)

UPSERT_KEYS = {"listings": LISTING_KEY, "community": COMMUNITY_KEY}


class UpsertResult(NamedTuple):
    """Counts of existing rows replaced and incoming rows added by an upsert."""

    replaced: int
    added: int


class History:
    """Raw snapshot table for one source ('listings' or 'community'), partitioned by scrape date."""

    def __init__(self, store: Store, source: str):
        self.source = source
        self.key = UPSERT_KEYS[source]
        self.table = store.table(f"history/{source}", "scrape_date")

    def upsert(self, batches: DataFrame) -> UpsertResult:
        """Upsert any number of batches, where a batch is the set of rows sharing a saved_at.

        Each key keeps all rows from its latest batch, and a redelivered batch replaces its stored copy.
        Only the affected date partitions are read and overwritten. New columns are added to the schema.
        """
        rows = batches.withColumn("_incoming", F.lit(True))
        if self.table.exists():
            existing = self.table.read_partitions(
                self.table.partitions_of(batches)
            ).withColumn("_incoming", F.lit(False))
            rows = existing.unionByName(rows, allowMissingColumns=True)
        is_incoming = F.col("_incoming")
        is_latest = F.col("is_latest")
        version = 2 * F.unix_micros("saved_at") + is_incoming.cast("int")
        partitioner = DayPartitioner.of(self.key, rows)
        if partitioner is None:
            flagged = mark_latest(rows, self.key, version)
        else:
            min_version, max_version = (
                agg(version).over(Window.partitionBy(*self.key, TASK_COLUMN))
                for agg in (F.min, F.max)
            )
            flagged = partitioner.deal(rows).withColumn(
                "is_latest",
                min_version.eqNullSafe(max_version) | (version == max_version),
            )
        # Counting scans only the keys, and must run before the overwrite replaces the underlying files.
        result = UpsertResult(
            *flagged.agg(
                F.count_if(~is_incoming & ~is_latest),
                F.count_if(is_incoming & is_latest),
            ).first()
        )
        latest_rows = flagged.filter(is_latest).drop(
            "_incoming", "is_latest", TASK_COLUMN
        )
        self.table.overwrite_partitions(latest_rows, rebalance=partitioner is None)
        log.info("History of %s: replaced %d rows, added %d", self.source, *result)
        return result

    def save_batch(
        self, snapshots: DataFrame, saved_at: Column | None = None
    ) -> UpsertResult:
        """Upsert snapshots as one batch (the latest by default), with increasing row ids above the stored maximum."""
        max_row_id = max_saved_micros = None
        if self.table.exists():
            max_row_id, max_saved_micros = (
                self.table.read()
                .agg(F.max("row_id"), F.unix_micros(F.max("saved_at")))
                .first()
            )
        if saved_at is None:
            saved_at = F.greatest(
                F.current_timestamp(),
                F.timestamp_micros(F.lit((max_saved_micros or 0) + 1)),
            )
        row_id = F.monotonically_increasing_id() + (max_row_id or 0) + 1
        # The ids depend on the partitioning, so materialise them to keep them stable across reads.
        with staged(
            snapshots.select(row_id.alias("row_id"), saved_at.alias("saved_at"), "*")
        ) as batch:
            return self.upsert(batch)

    def import_records(self, records: DataFrame) -> UpsertResult:
        """Backfill valid records from archived CSV files, using the most recently landed file for each key.

        saved_at is set to midnight UTC on the scrape date, so these records never overwrite a collected snapshot.
        """
        latest_records = mark_latest(records, self.key, F.col("file_id")).filter(
            "is_latest"
        )
        sorted_records = latest_records.orderBy("file_id", "record_no").drop(
            "file_id", "record_no", "is_latest"
        )
        return self.save_batch(sorted_records, utc_midnight("scrape_date"))
