"""Helpers for reading corpus tables, building join keys and materialising intermediate results."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlake.session import default_settings
from scentlake.sources.scratch import materialised, scratch_scope

_CHECKPOINT_CONF = {
    # Shuffle files are never reread once the result is materialised, so they can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time, so larger batches would only be buffered in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` using the schema stored in its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_key() -> Column:
    """Return a non-null key for joining results back to documents whose doc_id may be null or duplicated.

    Rows share a key only if they have the same doc_id and text, so any result derived from the text applies to all.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a `doc` struct so that the added working columns cannot collide with the caller's."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns packed by `pack_rows` and append `results`, replacing columns of the same name."""
    original_columns = {
        name: F.col("doc")[name]
        for name in rows.schema["doc"].dataType.names
        if name.lower() not in results
    }
    return rows.select(
        *(column.alias(name) for name, column in (original_columns | results).items())
    )


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns of the same name."""
    rows = pack_rows(docs, result=result)
    return unpack_rows(
        rows,
        **{
            name: F.col("result")[name] for name in rows.schema["result"].dataType.names
        },
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample at most `size` materialised rows by hashing their unique key. Prefiltering keeps the final sort small."""
    sample_score = deterministic_uniform(key, F.lit(seed))
    return (
        rows.filter(sample_score < (2 * size + 30) / max(rows.count(), 1))
        .orderBy(sample_score)
        .limit(size)
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialise the rows as a table in the shared scratch directory."""
    with default_settings(rows.sparkSession, _CHECKPOINT_CONF):
        return materialised(rows)


def materialise_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of `compute` with `stored`, then delete the larger intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stored, compute())
