"""File utilities built on the Hadoop FileSystem API, so they work with any URI Spark can read."""

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @cached_property
    def path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.path)

    def is_vacant(self) -> bool:
        """Return whether the path is missing or is an empty folder."""
        return (
            not self.exists()
            or not self.file_system.listStatusIterator(self.path).hasNext()
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this folder matches the glob pattern."""
        return bool(self.file_system.globStatus((self / pattern).path))

    def size(self) -> int:
        return self.file_system.getFileStatus(self.path).getLen()

    def read_text(self) -> str:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write to a temporary file and rename it, so that a crash leaves either the old or the new content."""
        temp_file = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        stream = self.file_system.create(temp_file.path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not self.file_system.rename(temp_file.path, self.path):
            self._replace_by(temp_file)

    def _replace_by(self, temp_file: "Location") -> None:
        """Rename `temp_file` over this file. HDFS and object stores require an explicit overwrite option."""
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self.file_system.getUri(), self.file_system.getConf()
        )
        file_context.rename(temp_file.path, self.path, options)
