"""A salted join that distributes hot keys on the right side across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.operators.sizing import fits_broadcast
from scentlake.sources.scratch import materialised

ROWS_PER_TILE = 2_000
MAX_BROADCAST_KEYS = 10_000

# Approximate sample size per salt bucket (tile) for estimating key counts. Affects partitioning, never the result.
_SAMPLES_PER_TILE = 20


def _find_hot_keys(df: DataFrame, keys: list[str], rows_per_tile: int) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count in `_tiles`."""
    fraction = min(_SAMPLES_PER_TILE / rows_per_tile, 1.0)
    sampled_keys = df.select(*keys).dropna().sample(fraction, seed=0)
    bucket_counts = sampled_keys.groupBy(*keys).agg(
        F.ceil(F.count("*") / (fraction * rows_per_tile)).alias("_tiles")
    )
    return bucket_counts.filter(F.col("_tiles") > 1)


def has_hot_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether `salted_join` would salt any key in this DataFrame."""
    return (
        not fits_broadcast(df)
        and not _find_hot_keys(df, list(keys), ROWS_PER_TILE).isEmpty()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Join with hot keys salted. Equivalent to `left.join(right, keys, how)` for 'inner' and 'left' joins.

    Adaptive query execution cannot split the right side of a left join, and it detects skew by input
    bytes, so it misses keys whose *output* is huge. For each hot key, right rows are assigned to salt
    buckets by a hash of `salt_by`, and left rows are replicated to every bucket. The hot keys are
    broadcast up to `MAX_BROADCAST_KEYS`; beyond that, a regular join is used.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(right, keys, rows_per_tile)
    collected_keys = (
        None
        if fits_broadcast(right)
        else hot_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    )
    if not collected_keys:
        return left.join(right, keys, how)

    can_broadcast = len(collected_keys) <= MAX_BROADCAST_KEYS
    hot_keys = (
        F.broadcast(right.sparkSession.createDataFrame(collected_keys))
        if can_broadcast
        else materialised(hot_keys)
    )
    n_buckets = F.coalesce("_tiles", F.lit(1))
    salted_right = right.join(hot_keys, keys, "left").withColumn(
        "_tile", F.pmod(F.xxhash64(*salt_by), n_buckets)
    )
    salted_left = left.join(hot_keys, keys, "left").withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    joined = salted_left.join(
        salted_right.drop("_tiles").withColumn("_met", F.lit(True)),
        [*keys, "_tile"],
        how,
    )
    # A hot key always has a match, so drop left rows replicated to an empty bucket rather than treat them as unmatched.
    return joined.filter(F.col("_met") | F.col("_tiles").isNull()).drop(
        "_tiles", "_tile", "_met"
    )
