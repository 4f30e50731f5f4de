"""Per-key row selection and aggregation. Map-side partial aggregation keeps hot keys cheap."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.columns import column_named


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def splittable_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe inner join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark does not split a skewed join that shares its partitioning with an aggregation directly before
    or after it. A null-safe join uses different partitioning expressions, so that never applies.
    """
    return join_null_safe(rows, other, keys)


def with_key_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row. Unlike a window, this does not send all of a hot key's rows to one task."""
    aggregated = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return splittable_join(rows, aggregated, keys)


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order: Column,
    extras: dict,
) -> DataFrame:
    values = F.struct(
        *(column_named(name) for name in rows.columns if name not in keys)
    )
    selected = rows.groupBy(*keys).agg(
        agg_func(values, order).alias("_row"),
        *(column.alias(name) for name, column in extras.items()),
    )
    return selected.select(*keys, "_row.*", *extras)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **extras: Column,
) -> DataFrame:
    """Return the first row per key by `order`, plus any `extras` aggregated over all of the key's rows."""
    return _select_one_per_key(rows, keys, F.min_by, F.struct(*order), extras)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **extras: Column,
) -> DataFrame:
    """Return the last row per key by `order`, plus any `extras` aggregated over all of the key's rows."""
    return _select_one_per_key(rows, keys, F.max_by, F.struct(*order), extras)


def mark_latest(rows: DataFrame, keys: Sequence[str], version: Column) -> DataFrame:
    """Add `is_latest`, true for every row with its key's highest version. Null keys are grouped like any other.

    A window would send all of a hot key's rows to one task. Spark can split this join, and its
    right side contains only the keys with multiple versions.
    """
    version_ranges = rows.groupBy(*keys).agg(
        F.min(version).alias("_earliest"), F.max(version).alias("_latest")
    )
    multi_version_keys = version_ranges.filter(
        F.col("_earliest") < F.col("_latest")
    ).drop("_earliest")
    is_latest = F.col("_latest").isNull() | (version == F.col("_latest"))
    return (
        join_null_safe(rows, multi_version_keys, keys, "left")
        .withColumn("is_latest", is_latest)
        .drop("_latest")
    )
