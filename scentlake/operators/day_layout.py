"""Partitioning that lets a per-key operation and the subsequent date-partitioned write share one shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlake.functions.columns import constant

TASK_COLUMN = "_task"

# A task can sort this many wide rows without spilling. Below the minimum, an extra task is not worth the overhead.
MAX_ROWS_PER_TASK = 300_000
MIN_ROWS_PER_TASK = 10_000

# Approximate sample size per task for estimating key counts. The estimate only affects partitioning, never results.
_SAMPLES_PER_TASK = 100
_NULL_DAY_SENTINEL = -(1 << 31)


def _day_number() -> Column:
    return F.coalesce(F.unix_date("scrape_date"), F.lit(_NULL_DAY_SENTINEL))


def compute_rows_per_task(spark: SparkSession, n_rows: int) -> int:
    """Return `n_rows` divided by the default parallelism, clamped to the per-task row limits."""
    rows_per_core = ceil(n_rows / spark.sparkContext.defaultParallelism)
    return min(max(rows_per_core, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK)


def any_key_exceeds(keys: DataFrame, n_rows: int) -> bool:
    """Estimate from a sample whether any key has more than `n_rows` rows."""
    fraction = min(_SAMPLES_PER_TASK / n_rows, 1.0)
    return (
        not keys.sample(fraction, seed=0)
        .groupBy(keys.columns)
        .count()
        .filter(F.col("count") > fraction * n_rows)
        .isEmpty()
    )


@dataclass(frozen=True)
class DayPartitioner:
    """Range-partitions one or more tables by day into evenly sized partitions, one per task.

    Low-volume days share a partition, and high-volume days are split by key hash. The partition count scales with
    the row count while partition size stays bounded, and a write produces fewer than (days + partitions) files.
    """

    keys: Sequence[str]
    day_sizes: dict[int, int]
    rows_per_task: int

    @classmethod
    def of(cls, keys: Sequence[str], *tables: DataFrame) -> Self | None:
        """Build a partitioner for keys including `scrape_date`. Return None for empty input or a key too large for one task."""
        keys_df = reduce(DataFrame.union, (table.select(*keys) for table in tables))
        day_sizes = dict(sorted(keys_df.groupBy(_day_number()).count().collect()))
        rows_per_task = compute_rows_per_task(
            keys_df.sparkSession, sum(day_sizes.values())
        )
        if not day_sizes or (
            max(day_sizes.values()) > rows_per_task
            and any_key_exceeds(keys_df, rows_per_task)
        ):
            return None
        return cls(keys, day_sizes, rows_per_task)

    def deal(self, df: DataFrame) -> DataFrame:
        """Add TASK_COLUMN and repartition by it. Joins, windows and groupings whose keys include it need no further shuffle."""
        *offsets, n_rows = accumulate(self.day_sizes.values(), initial=0)
        day_index = (
            F.array_position(
                constant(list(self.day_sizes), "array<int>"), _day_number()
            ).cast("int")
            - 1
        )
        offset, size = (
            F.get(constant(list(values), "array<bigint>"), day_index)
            for values in (offsets, self.day_sizes.values())
        )
        partition_id = (
            (offset + F.pmod(F.xxhash64(*self.keys), size)) / self.rows_per_task
        ).cast("int")
        return df.withColumn(
            TASK_COLUMN, F.coalesce(partition_id, F.lit(0))
        ).repartitionById(ceil(n_rows / self.rows_per_task), TASK_COLUMN)

    def join(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Run a co-partitioned equivalent of `left.join(right, keys, how)`. `keys` must include the partitioner's keys."""
        return (
            self.deal(left)
            .join(self.deal(right).hint("merge"), [*keys, TASK_COLUMN], how)
            .drop(TASK_COLUMN)
        )
