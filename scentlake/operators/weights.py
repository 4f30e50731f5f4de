"""Aggregates for weighted and unweighted data. A row's weight is the number of identical rows it represents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_COLUMN = "row_weight"


def with_weights(df: DataFrame) -> DataFrame:
    """Add a default weight of 1 unless the weight column already exists."""
    return df if WEIGHT_COLUMN in df.columns else df.withColumn(WEIGHT_COLUMN, F.lit(1))


def weighted_count(value: Column | str | None = None) -> Column:
    """Return the weighted count of rows where `value` is not null, or of all rows if it is omitted."""
    return F.coalesce(
        F.sum(
            WEIGHT_COLUMN
            if value is None
            else F.when(F.isnotnull(value), F.col(WEIGHT_COLUMN))
        ),
        F.lit(0),
    )


def weighted_mean(value: Column) -> Column:
    """Return the weighted mean of `value`, ignoring nulls."""
    return F.try_divide(F.sum(value * F.col(WEIGHT_COLUMN)), weighted_count(value))
