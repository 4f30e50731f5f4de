"""Min-max scaling with mean imputation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.operators.weights import WEIGHT_COLUMN, weighted_count, with_weights

COLUMNS_TO_SCALE = ["rating", "price_per_ml", "votes"]
SCALED_COLUMNS = [
    *(f"{name}_scaled" for name in COLUMNS_TO_SCALE),
    "value_score_scaled",
]

# Keeps the value score finite for prices just above the minimum.
VALUE_SCORE_EPSILON = 1e-6

# The last digits of a distributed mean depend on summation order. Rounding them off makes refits reproducible.
MEAN_DIGITS = 13


class Range(NamedTuple):
    minimum: float
    maximum: float
    mean: float


Ranges = dict[str, Range | None]


def partial_ranges(df: DataFrame) -> list[Column]:
    """Build a [min, max, weighted sum, weighted count] partial aggregate per column, for use with `merge_ranges`."""
    values = {
        name: F.col(name).cast("double")
        for name in COLUMNS_TO_SCALE
        if name in df.columns
    }
    stats = {
        name: [F.min(x), F.max(x), F.sum(x * F.col(WEIGHT_COLUMN)), weighted_count(x)]
        for name, x in values.items()
    }
    return [F.array(*aggregates).alias(name) for name, aggregates in stats.items()]


def fit_ranges(df: DataFrame) -> Ranges:
    """Fit a range for each of the `COLUMNS_TO_SCALE` present in `df`; empty or all-null columns map to None."""
    return merge_ranges(with_weights(df).agg(*partial_ranges(df)))


def merge_ranges(partials_df: DataFrame) -> Ranges:
    """Merge per-group `partial_ranges` aggregates into global ranges."""

    def merge_stats(name: str) -> Column:
        low, high, total, count = (F.col(name)[index] for index in range(4))
        return F.array(
            F.min(low), F.max(high), F.try_divide(F.sum(total), F.sum(count))
        ).alias(name)

    summary = partials_df.agg(
        *(merge_stats(name) for name in COLUMNS_TO_SCALE if name in partials_df.columns)
    ).first()
    return {
        name: (
            None
            if mean is None
            else Range(low, high, min(max(float(f"{mean:.{MEAN_DIGITS}g}"), low), high))
        )
        for name, (low, high, mean) in summary.asDict().items()
    }


def _scaled(name: str, stats: Range | None) -> Column:
    if stats is None:
        return F.lit(None).cast("double")
    if stats.minimum == stats.maximum:
        return F.lit(0.0)
    return (F.coalesce(name, F.lit(stats.mean)) - stats.minimum) / (
        stats.maximum - stats.minimum
    )


def scale(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Add a `<name>_scaled` column per range, plus the scaled value score. Out-of-range values are not clipped."""
    columns = {f"{name}_scaled": _scaled(name, stats) for name, stats in ranges.items()}
    if {"rating", "price_per_ml"} <= ranges.keys():
        rating = columns["rating_scaled"]
        price = columns["price_per_ml_scaled"]
        columns["value_score_scaled"] = F.when(
            price > 0, F.try_divide(rating, price + VALUE_SCORE_EPSILON)
        )
    return df.withColumns(columns)
