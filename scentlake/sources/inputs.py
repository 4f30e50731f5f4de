"""Readers for the input tables, each stored as a NAME.parquet file or directory in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from scentlake.schemas import TABLE_SCHEMAS, to_ddl
from scentlake.sources.files import Location

# A Parquet row group is read by one task and usually holds up to 128 MB.
ROW_GROUP_BYTES = 128 << 20
# Minimum compressed bytes needed to justify an additional task.
MIN_TASK_BYTES = 64 << 10


def has_input(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the input table exists in `data_dir`."""
    return Location(spark, f"{data_dir}/{table_name}.parquet").exists()


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Like `read_input`, for tables that are far more expensive to parse than to shuffle.

    A table stored as one small file would be parsed on a single core, so it is repartitioned by its ID
    column first. Larger tables already have enough splits and are not shuffled.
    """
    df = read_input(spark, data_dir, table_name)
    source = Location(spark, f"{data_dir}/{table_name}.parquet")
    if not source.is_file() or source.size() > ROW_GROUP_BYTES:
        return df
    num_partitions = min(
        spark.sparkContext.defaultParallelism, source.size() // MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions, next(iter(TABLE_SCHEMAS[table_name])))
        if num_partitions > 1
        else df
    )
