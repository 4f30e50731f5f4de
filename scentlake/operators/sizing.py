"""Size checks that enable small-table optimisations. Every caller has a fallback for large tables."""

from pyspark.sql import DataFrame, Row

# Below this size, scheduling a shuffle costs more than running a single task. Can be overridden per session.
SINGLE_PARTITION_BYTES = 1 << 20
SINGLE_PARTITION_CONF_KEY = "scentlake.oneTaskBytes"

# A broadcast that avoids shuffling full snapshots pays off up to this multiple of the session's broadcast threshold.
LOOKUP_LIMIT_MULTIPLIER = 3


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job. For stored data, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the session's broadcast threshold."""
    return estimated_bytes(df) <= _get_broadcast_threshold(df)


def fits_lookup(stored_df: DataFrame) -> bool:
    """Return whether a narrow stored table is small enough to broadcast in a join with a wide table."""
    return estimated_bytes(
        stored_df
    ) <= LOOKUP_LIMIT_MULTIPLIER * _get_broadcast_threshold(stored_df)


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table passes `fits_lookup`; otherwise return it unchanged."""
    return stored_df.hint("broadcast") if fits_lookup(stored_df) else stored_df


def single_partition_if_small(stored_df: DataFrame) -> DataFrame:
    """Coalesce a stored table to one partition if it is small, so Spark can group and sort it without a shuffle."""
    limit = int(
        stored_df.sparkSession.conf.get(
            SINGLE_PARTITION_CONF_KEY, str(SINGLE_PARTITION_BYTES)
        )
    )
    return stored_df.coalesce(1) if estimated_bytes(stored_df) <= limit else stored_df


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most `limit`; otherwise return None."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None
