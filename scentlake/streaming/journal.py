"""A merge-on-read table that streams update by appending changes, so each micro-batch writes only its own keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.operators.keyed import join_null_safe
from scentlake.sources.store import Store

BATCHES_PER_COMPACTION = 96


class MergeOnReadTable:
    """A base table NAME, partitioned by one column, plus a change log of recent micro-batches in NAME_recent.

    Every row carries its batch_id. `resolve` reduces any mix of old and new row versions to the current ones, and
    must ignore duplicates. This makes every step idempotent and lets the change log rotate through a fixed number
    of slots without deletes: a slot is overwritten only after a compaction has merged its rows into the base
    table.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        resolve: Callable[[DataFrame], DataFrame],
        partition_by: str,
    ):
        self.settled = store.table(name, partition_by)
        self.recent = store.table(f"{name}_recent", "slot")
        self.resolve = resolve

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changes, overwriting any left by a failed attempt."""
        batch_changes = changes.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.settled.ensure_columns(batch_changes.schema)
        # All rows go to one slot partition, so a rebalance shuffle would not help.
        slot_changes = batch_changes.withColumn(
            "slot", F.lit(batch_id % BATCHES_PER_COMPACTION)
        )
        self.recent.overwrite_partitions(slot_changes, rebalance=False)

    def earlier(
        self, changes: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Return the state of the changed keys before this micro-batch. Each key must belong to a single partition."""
        if not self.recent.exists():
            return changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")).limit(
                0
            )
        affected_partitions = self.settled.partitions_of(changes)
        recent_changes = self._recent(batch_id).filter(
            self.settled.lies_in(affected_partitions)
        )
        existing = self.settled.read_partitions(affected_partitions).unionByName(
            recent_changes
        )
        return self.resolve(
            join_null_safe(
                existing, changes.select(*keys).distinct(), keys, "left_semi"
            )
        )

    def compact_if_due(self, batch_id: int) -> None:
        """Merge the change log into the affected base partitions when its slots are about to be reused."""
        if batch_id % BATCHES_PER_COMPACTION == 0 and self.recent.exists():
            changes = self._recent(batch_id)
            self.settled.overwrite_partitions(
                self.resolve(self.settled.touched_by(changes).unionByName(changes))
            )

    def read(self) -> DataFrame:
        """Return the current rows, resolving only the partitions with recent changes."""
        changes = self.recent.read().drop("slot")
        affected_partitions = (
            self.settled.partitions_of(changes) if self.settled.has_files() else []
        )
        unchanged = self.settled.read().filter(
            ~self.settled.lies_in(affected_partitions)
        )
        resolved = self.resolve(
            self.settled.read_partitions(affected_partitions).unionByName(changes)
        )
        return unchanged.unionByName(resolved).drop("batch_id")

    def _recent(self, batch_id: int) -> DataFrame:
        return self.recent.read().filter(F.col("batch_id") < batch_id).drop("slot")
