"""Intermediate results in the shared folder named by spark.checkpoint.dir.

They survive the loss of any executor, and are removed at the end of the enclosing `scratch_scope`, or else when the
application that made them ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from scentlake.operators.sizing import single_partition_if_small
from scentlake.session import is_local
from scentlake.sources.files import Location

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = Location(spark, tempfile.mkdtemp(prefix="scentlake-"))
    temp_dir.file_system.deleteOnExit(temp_dir.path)
    sc.setCheckpointDir(temp_dir.uri)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = Location(
        spark, f"{_get_checkpoint_dir(spark)}/scentlake-{uuid.uuid4().hex}"
    )
    folder.file_system.mkdirs(folder.path)
    folder.file_system.deleteOnExit(folder.path)
    return folder


def _delete_scratch_folder(folder: Location) -> None:
    folder.file_system.delete(folder.path, True)
    folder.file_system.cancelDeleteOnExit(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data `materialised` within the block, so it does not accumulate in long-running sessions."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            _delete_scratch_folder(folder)


def _write_and_read_back(folder: Location, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder.uri)
    return folder.spark.read.schema(rows.schema).parquet(folder.uri)


def materialised(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back, truncating lineage and giving Spark accurate size statistics."""
    folder = create_scratch_folder(rows.sparkSession)
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return _write_and_read_back(folder, rows)


def materialise_small(rows: DataFrame) -> DataFrame:
    """Like `materialised`, but put a small result in a single partition to avoid downstream shuffles."""
    return single_partition_if_small(materialised(rows))


def materialise_sorted(rows: DataFrame) -> DataFrame:
    """Checkpoint a sorted DataFrame, preserving its partitioning and sort order."""
    spark = rows.sparkSession
    checkpoint_dir = _get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialise the rows for the duration of a `with` block. `spark` is the session used to read them back."""
    folder = create_scratch_folder(spark or rows.sparkSession)
    try:
        yield _write_and_read_back(folder, rows)
    finally:
        _delete_scratch_folder(folder)
