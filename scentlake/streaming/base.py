"""Base class for streams, handling landing folder reads, checkpointing and backfills from stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scentlake.ingest.rates import current_rates
from scentlake.operators.concurrency import run_concurrently
from scentlake.schemas import TABLE_SCHEMAS, to_ddl
from scentlake.sources.inputs import read_for_parsing, read_input
from scentlake.sources.scratch import scratch_scope, staged
from scentlake.sources.store import COMPRESSION, Store, Table
from scentlake.streaming.journal import MergeOnReadTable

NUM_MICRO_BATCHES = 3


class TableStream(ABC):
    """A stream that reads one landing folder per table in `inputs` and writes to tables under streams/NAME.

    Exchange rates and other lookup tables are read from `data_dir` as of the time the stream starts.
    """

    name: str
    inputs: tuple[str, ...] = ("raw_listings",)

    def __init__(self, store: Store, data_dir: str):
        self.store = store
        self.spark = store.spark
        self.data_dir = data_dir
        self._journals: list[MergeOnReadTable] = []

    @abstractmethod
    def prepare(self, *raw_streams: DataFrame) -> DataFrame:
        """Transform the raw streams into the input for `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result. At least one micro-batch must have been applied."""

    def input_table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def rates(self) -> DataFrame:
        return current_rates(self.store, self.data_dir)

    def table(self, name: str, partition_by: str = "scrape_date") -> Table:
        return self.store.table(f"streams/{self.name}/{name}", partition_by)

    def journal(
        self,
        name: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: str = "scrape_date",
    ) -> MergeOnReadTable:
        """Return a merge-on-read table for this stream and register it for periodic compaction."""
        self._journals.append(
            MergeOnReadTable(
                self.store, f"streams/{self.name}/{name}", merge_fn, partition_by
            )
        )
        return self._journals[-1]

    def start(self, landing_dir: str, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. `every` is a trigger interval such as '5 minutes'; omit it for availableNow."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(), staged(batch_df, self.spark) as staged_df:
                for table in self._journals:
                    table.compact_if_due(batch_id)
                self.apply(staged_df, batch_id)

        raw_streams = [
            self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
                f"{landing_dir}/{name}"
            )
            for name in self.inputs
        ]
        checkpoint = self.store.root / f"streams/{self.name}/checkpoint"
        writer = self.prepare(*raw_streams).writeStream.foreachBatch(process_batch)
        writer_with_trigger = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer_with_trigger.start(checkpointLocation=checkpoint.uri)

    def replay(self, num_batches: int = NUM_MICRO_BATCHES) -> DataFrame:
        """Backfill by landing the raw tables in batches ordered by saved_at, restarting the stream for each batch."""
        landing_dir = self.store.root / f"streams/{self.name}/landing"
        if landing_dir.exists():
            raise FileExistsError(
                f"{landing_dir.uri} has been backfilled already; start the stream on it instead"
            )
        tables = {
            name: read_for_parsing(self.spark, self.data_dir, name)
            for name in self.inputs
        }
        saved_at_secs = F.unix_seconds("saved_at")
        for lower, upper in _compute_time_ranges(
            [self.input_table(name) for name in self.inputs], num_batches
        ):
            batches = {
                name: df.filter((saved_at_secs > lower) & (saved_at_secs <= upper))
                for name, df in tables.items()
            }
            run_concurrently(
                self.spark,
                *(
                    partial(_write_to_landing, df, (landing_dir / name).uri)
                    for name, df in batches.items()
                ),
            )
            self.start(landing_dir.uri).awaitTermination()
        return self.read()


def _write_to_landing(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder, compression=COMPRESSION)


def _compute_time_ranges(
    tables: list[DataFrame], num_ranges: int
) -> list[tuple[float, float]]:
    """Return contiguous saved_at ranges (epoch seconds) with similar row counts. The first and last are unbounded."""
    timestamps_df = reduce(
        DataFrame.union,
        (df.select(F.unix_seconds("saved_at").alias("moment")) for df in tables),
    )
    boundaries = sorted(
        set(
            timestamps_df.approxQuantile(
                "moment", [i / num_ranges for i in range(1, num_ranges)], 0.01
            )
        )
    )
    return list(zip([float("-inf"), *boundaries], [*boundaries, float("inf")]))
