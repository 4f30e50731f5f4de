"""Running aggregates over groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scentlake.operators.keyed import join_null_safe

# Functions that merge two partial aggregates; null represents an aggregate over no rows.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    F.min: F.least,
    F.max: F.greatest,
}


def with_range_buckets(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a `stretch` bucket ID by range-partitioning on `order`, giving similarly sized buckets even on skewed data.

    Range boundaries are resampled on each action, so materialise the result before reusing it.
    """
    return df.repartitionByRange(*order).withColumn("stretch", F.spark_partition_id())


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    totals: bool = False,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add aggregates over the rows that precede each row within its group.

    Each aggregate pairs `F.sum`, `F.min` or `F.max` with an input column. With no preceding rows, a sum is 0
    and the others are null. If `totals` is set, `<name>_total` holds the same aggregate over the whole group.

    A plain window would sort a whole group in one task. Instead, each group is split by `bucket`, a
    coarse value that must be non-decreasing in `order`. Each bucket gets its own window partition,
    and the group-level window only processes one summary row per bucket.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(*preceding_frame)
    )
    bucket_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    bucket_aggs = []
    carry_cols = []
    local_cols = {}
    merged_cols = {}
    for name, (agg_func, value) in aggregates.items():
        carry_name = f"_carried_{name}"
        bucket_aggs.append(agg_func(value).alias(carry_name))
        carry_cols.append(agg_func(carry_name).over(group_window).alias(carry_name))
        if totals:
            carry_cols.append(
                agg_func(carry_name)
                .over(Window.partitionBy(*keys))
                .alias(f"{name}_total")
            )
        local_cols[name] = agg_func(value).over(bucket_window)
        merged_cols[name] = _MERGE_FUNCTIONS[agg_func](F.col(carry_name), F.col(name))

    bucketed = df.withColumn("_stretch", bucket)
    carry_df = (
        bucketed.groupBy(*keys, "_stretch")
        .agg(*bucket_aggs)
        .select(*keys, "_stretch", *carry_cols)
    )
    joined = join_null_safe(
        bucketed.withColumns(local_cols), carry_df, [*keys, "_stretch"]
    )
    return joined.withColumns(merged_cols).drop(
        "_stretch", *(f"_carried_{name}" for name in aggregates)
    )
