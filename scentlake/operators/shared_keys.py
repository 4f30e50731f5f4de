"""Split rows by key uniqueness so that rows with unique keys can skip a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.operators.sizing import fits_lookup
from scentlake.sources.scratch import materialised


def split_by_key_uniqueness(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with guaranteed unique keys and the potential duplicates, without shuffling either.

    Only key hashes are shuffled. Keys with colliding hashes are treated as duplicates. If there are too many
    duplicate keys to broadcast, all rows are treated as potential duplicates.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = materialised(
        df.groupBy(key_hash.alias("_digest"))
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    if not fits_lookup(duplicate_hashes):
        return df.limit(0), df
    lookup = F.broadcast(duplicate_hashes)
    join_condition = key_hash == F.col("_digest")
    return df.join(lookup, join_condition, "left_anti"), df.join(
        lookup, join_condition, "left_semi"
    )
