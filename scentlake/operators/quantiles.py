"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.operators.running import with_preceding_aggregates
from scentlake.operators.weights import weighted_count, with_weights

# Values are ranked in log-scale buckets about 1% wide. The offset exceeds every exponent of a double,
# so the buckets for negative values, zero and positive values never overlap.
_BUCKETS_PER_DOUBLING = 64
_EXPONENT_OFFSET = 1100


def magnitude_bucket(value: Column) -> Column:
    """Map a finite number to an order-preserving, log-scale bucket."""
    bucket = F.floor((F.log2(F.abs(value)) + _EXPONENT_OFFSET) * _BUCKETS_PER_DOUBLING)
    return F.coalesce(F.signum(value) * bucket, F.lit(0.0))


def histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count occurrences of each non-null value per group. Return the key columns, `value` and `n`."""
    counts = (
        with_weights(df)
        .groupBy(*keys, F.col(value).alias("value"))
        .agg(weighted_count(value).alias("n"))
    )
    return counts.filter(F.col("n") > 0)


def histogram_quantiles(
    counts: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Compute `n`, `mean` and the named, linearly interpolated quantiles for each group of a `histogram`.

    Spark's `percentile` holds all distinct values of a group in one task's memory. This ranks them
    in parallel instead, then interpolates between the two values around each quantile position.
    """
    value = F.col("value")
    n = F.col("n")
    below = F.col("below")
    total = F.col("below_total")
    ranked = with_preceding_aggregates(
        counts, keys, ["value"], magnitude_bucket(value), totals=True, below=(F.sum, n)
    )
    quantiles = []
    for name, probability in probabilities.items():
        position = (total - 1) * probability
        low = F.max(F.when(below <= F.floor(position), value))
        high = F.max(F.when(below <= F.ceil(position), value))
        weight = F.max(position - F.floor(position))
        quantiles.append(
            F.when(low == high, low)
            .otherwise(low * (1 - weight) + high * weight)
            .alias(name)
        )
    return ranked.groupBy(*keys).agg(
        F.sum(n).alias("n"), (F.sum(value * n) / F.sum(n)).alias("mean"), *quantiles
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **probabilities: float
) -> DataFrame:
    """Compute `n`, `mean` and the named quantiles, such as `median=0.5`, for each group with a non-null value."""
    return histogram_quantiles(histogram(df, keys, value), keys, **probabilities)
