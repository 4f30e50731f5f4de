"""The output store and its Parquet tables, written with Spark's built-in save modes."""

import hashlib
import json
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scentlake.functions.columns import column_named
from scentlake.operators.keyed import join_null_safe
from scentlake.sources.files import Location
from scentlake.sources.scratch import create_scratch_folder, staged

STORE_MARKER = "_scentlake"
TABLE_MARKER = "_table.json"
COMPRESSION = "zstd"

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_name(value: object) -> str:
    """Format a partition value as it appears in the folder name. `Table` accepts either form."""
    return _NULL_PARTITION if value is None else str(value)


class Table:
    """A folder of Parquet files, optionally partitioned by one column, usually a date.

    A small marker file stores the schema. It keeps an empty table readable, allows adding columns
    without reading or rewriting existing files, and distinguishes a complete table from a partial write.

    Rows are shuffled by the partition column before writing. Pass `rebalance=False` to skip the
    shuffle when each task already holds rows for only a few partitions.
    """

    def __init__(self, folder: Location, partition_by: str | None = None):
        self.folder = folder
        self.spark = folder.spark
        self.partition_by = partition_by
        self._marker = folder / TABLE_MARKER

    def exists(self) -> bool:
        """Return whether the table has been created and is not currently being overwritten."""
        return self._marker.exists()

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._marker.read_text())["schema"])

    def read(self) -> DataFrame:
        return self._scan(self.folder)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema, which the optimiser prunes from any plan."""
        return (
            self.spark.range(0)
            .select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema())
            )
            .limit(0)
        )

    def has_files(self) -> bool:
        """Return whether a partitioned table has any partition folders, without running a Spark job."""
        return self.folder.holds(f"{self.partition_by}=*")

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in `df`. These are dates or batches, so the result is small."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def versions(self) -> dict[str, str]:
        """Map each partition name to a version hash that changes on every write. Requires only a file listing."""
        digests = defaultdict(hashlib.sha256)
        for uri in sorted(self.read().inputFiles()):
            *_, folder, file_name = uri.split("/")
            digests[folder.partition("=")[2]].update(file_name.encode())
        return {name: digest.hexdigest() for name, digest in digests.items()}

    def read_partitions(self, partition_values: Sequence) -> DataFrame:
        """Read the given partitions without scanning or listing any others."""
        folders = [
            folder
            for value in partition_values
            if (folder := self._partition(value)).exists()
        ]
        return self._scan(*folders) if folders else self.no_rows()

    def lies_in(self, partition_values: Sequence) -> Column:
        """Build a null-safe predicate that matches rows in the given partitions."""
        partition_col = F.col(self.partition_by)
        return F.coalesce(
            partition_col.isin(list(partition_values)),
            partition_col.isNull() & F.lit(None in partition_values),
        )

    def touched_by(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in `df`, creating the table or adding columns if needed."""
        self.ensure_columns(df.schema)
        return (
            self.read_partitions(self.partitions_of(df))
            if self.has_files()
            else self.no_rows()
        )

    def ensure_columns(self, schema: StructType) -> None:
        """Create the table or add any missing columns. New columns are null for existing rows."""
        if not self.exists():
            self._mark(schema)
            return
        existing_schema = self.schema()
        new_fields = [
            field for field in schema if field.name not in existing_schema.names
        ]
        if new_fields:
            self._mark(StructType([*existing_schema, *new_fields]))

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table's data and schema. The marker file is written last."""
        self._writer(df, rebalance).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save()
        self._mark(df.schema)

    def append(self, df: DataFrame) -> None:
        self.ensure_columns(df.schema)
        self._writer(df).mode("append").save()

    def overwrite_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Dynamically overwrite the partitions present in `df`, which may be derived from this table."""
        self.ensure_columns(df.schema)
        self._writer(df, rebalance).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    def replace_partitions(
        self, df: DataFrame, partition_values: Sequence, rebalance: bool = True
    ) -> None:
        """Replace the given partitions with `df`, clearing any that have no rows in `df`."""
        old_versions = self.versions()
        self.overwrite_partitions(df, rebalance)
        unchanged = (
            {name for name, _ in old_versions.items() & self.versions().items()}
            if old_versions
            else set()
        )
        for name in unchanged.intersection(map(partition_name, partition_values)):
            self.no_rows().drop(self.partition_by).write.mode("overwrite").parquet(
                self._partition(name).uri
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` on `keys`, which must include the partition column.

        Partitions that exactly match their incoming rows are skipped, so reloading the full
        history rewrites only the partitions that have changed.
        """
        self.ensure_columns(df.schema)
        if not self.has_files():
            self.overwrite_partitions(df)
            return
        with staged(df) as staged_df:
            aligned_df = self.no_rows().unionByName(staged_df, allowMissingColumns=True)
            new_checksums = self._fingerprints(aligned_df)
            old_checksums = self._fingerprints(
                self.read_partitions(list(new_checksums))
            )
            if changed := [
                value
                for value in new_checksums
                if new_checksums[value] != old_checksums.get(value)
            ]:
                updates_df = aligned_df.filter(self.lies_in(changed))
                unmatched_df = join_null_safe(
                    self.read_partitions(changed),
                    updates_df.select(*keys),
                    keys,
                    "left_anti",
                )
                self.overwrite_partitions(unmatched_df.unionByName(updates_df))

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        self.overwrite(self.no_rows())

    def _fingerprints(self, df: DataFrame) -> dict:
        """Compute an order-independent checksum of the rows in each partition."""
        columns = [column_named(name) for name in df.columns]
        # xxhash64 skips nulls, so also hash a null flag for each column.
        row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
        return dict(
            df.groupBy(self.partition_by)
            .agg(F.sum(row_hash.cast("decimal(20, 0)")))
            .collect()
        )

    def _partition(self, value: object) -> Location:
        return self.folder / f"{self.partition_by}={partition_name(value)}"

    def _scan(self, *folders: Location) -> DataFrame:
        schema = self.schema()
        reader = self.spark.read.schema(schema).option("basePath", self.folder.uri)
        df = reader.parquet(*(folder.uri for folder in folders))
        return df if df.columns == schema.names else df.to(schema)

    def _mark(self, schema: StructType) -> None:
        self._marker.write_text(json.dumps({"schema": schema.toNullable().jsonValue()}))

    def _writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        if self.partition_by is not None and rebalance:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            df = df.hint("rebalance", self.partition_by)
        writer = df.write.format("parquet").options(
            path=self.folder.uri, compression=COMPRESSION
        )
        return (
            writer
            if self.partition_by is None
            else writer.partitionBy(self.partition_by)
        )


class Store:
    """The root folder for all job output. Defaults to a new scratch folder if `root` is omitted.

    An existing folder must be empty or already be a store, so that a mistyped path
    cannot overwrite unrelated data.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root) if root else create_scratch_folder(spark)
        marker = self.root / STORE_MARKER
        if not marker.exists():
            if not self.root.is_vacant():
                raise FileExistsError(
                    f"{self.root.uri} is neither empty nor a scentlake store"
                )
            marker.write_text("")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.root / name, partition_by)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with `df` and read it back."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()


def count_rows(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single Spark job."""
    names_df = reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("name")) for name, df in tables.items()),
    )
    return dict.fromkeys(tables, 0) | dict(names_df.groupBy("name").count().collect())


def create_summary_df(
    spark: SparkSession, records: Sequence[tuple], layout: dict[str, str]
) -> DataFrame:
    """Build a small job summary DataFrame from literals, so that reading it needs no Python worker."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(dtype).alias(name)
                for value, (name, dtype) in zip(record, layout.items())
            )
        )
        for record in records or [(None,) * len(layout)]
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*structs)))
        .filter(F.lit(bool(records)))
    )
