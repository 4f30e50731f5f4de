"""Partitioning that keeps each group's rows contiguous in the output of a join.

Clustering rows that share long strings roughly halves their size in Parquet and speeds up writes and reads.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.operators.day_layout import (
    TASK_COLUMN,
    any_key_exceeds,
    compute_rows_per_task,
)

_GROUP = "_group"


@dataclass(frozen=True)
class GroupPartitioner:
    """Hash-partitions rows by group, scaling the partition count with the row count so that sorts do not spill."""

    columns: Sequence[str]
    n_tasks: int

    @classmethod
    def of(cls, columns: Sequence[str], *tables: DataFrame) -> Self | None:
        """Build a partitioner that groups by `columns`. Return None for empty input or a group too large for one task."""
        keys_df = reduce(DataFrame.union, (table.select(*columns) for table in tables))
        n_rows = keys_df.count()
        rows_per_task = compute_rows_per_task(keys_df.sparkSession, n_rows)
        if not n_rows or (
            n_rows > rows_per_task and any_key_exceeds(keys_df, rows_per_task)
        ):
            return None
        return cls(columns, ceil(n_rows / rows_per_task))

    def join(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Run a co-partitioned equivalent of `left.join(right, keys, how)`. `keys` must include the grouping columns."""
        # Put the group hash first: the join sorts by its first key, and numbers compare much faster than strings.
        return (
            self._deal(left)
            .join(self._deal(right).hint("merge"), [_GROUP, *keys, TASK_COLUMN], how)
            .drop(_GROUP, TASK_COLUMN)
        )

    def _deal(self, df: DataFrame) -> DataFrame:
        group_hash = F.xxhash64(*self.columns)
        assigned = df.withColumns(
            {
                _GROUP: group_hash,
                TASK_COLUMN: F.pmod(group_hash, F.lit(self.n_tasks)).cast("int"),
            }
        )
        return assigned.repartitionById(self.n_tasks, TASK_COLUMN)
