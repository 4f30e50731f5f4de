"""Helpers for ingesting whole files, one per row, from the landed_files table or directly from a folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlake.operators.concurrency import run_concurrently
from scentlake.sources.scratch import staged
from scentlake.sources.store import Store

log = logging.getLogger(__name__)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_column_aliases(alias_pairs: Sequence[str]) -> dict[str, str]:
    """Parse 'name=column' strings into a mapping from source field name to target column."""
    return dict(pair.split("=", 1) for pair in alias_pairs)


def file_metadata_columns() -> list[Column]:
    """Return file_id and file_name for a row's source file. Ids increase with modification time, to the second."""
    timestamp_bits = F.shiftleft(F.unix_seconds("_metadata.file_modification_time"), 31)
    file_id = timestamp_bits + F.pmod(F.xxhash64("_metadata.file_path"), 1 << 31)
    return [file_id.alias("file_id"), F.col("_metadata.file_name")]


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at `path` as one row with file_id, file_name and file_text."""
    return spark.read.text(path, wholetext=True).select(
        *file_metadata_columns(), F.col("value").alias("file_text")
    )


def file_content() -> Column:
    """Return file_text with any leading byte-order mark removed."""
    return F.regexp_replace("file_text", r"\A\x{FEFF}", "")


def with_parsed_json(files: DataFrame, schema: str) -> DataFrame:
    """Replace file_text with a parsed document column, null unless the file is one JSON value matching `schema`.

    Spark's parser ignores trailing content after the first value. Wrapping the text in an object that
    ends with a sentinel the text cannot contain (its own checksum) forces the parser to consume all of it.
    """
    checksum = F.md5("file_text")
    wrapped_json = F.concat(
        F.lit('{"values":['), file_content(), F.lit('],"seal":"'), checksum, F.lit('"}')
    )
    parsed = F.from_json(
        wrapped_json,
        f"values array<{schema}>, seal string, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    flattened = files.select("*", F.inline_outer(F.array(parsed)))
    is_valid = (
        F.col("corrupt").isNull()
        & (F.col("seal") == checksum)
        & (F.size("values") == 1)
    )
    document = F.when(is_valid, F.get("values", 0))
    return flattened.withColumn("document", document).drop(
        "file_text", "values", "seal", "corrupt"
    )


def append_with_rejects(
    store: Store,
    name: str,
    rows: DataFrame,
    output_columns: list[str],
    reject_columns: list[str],
) -> DataFrame:
    """Append valid rows to the named table and invalid rows to NAME_rejects, then return the named table."""
    problem = F.col("problem")
    table = store.table(name)
    rejects_table = store.table(f"{name}_rejects")
    with staged(rows) as staged_rows:
        *_, rejected_count = run_concurrently(
            store.spark,
            lambda: table.append(
                staged_rows.filter(problem.isNull()).select(*output_columns)
            ),
            lambda: rejects_table.append(
                staged_rows.filter(problem.isNotNull()).select(*reject_columns)
            ),
            staged_rows.filter(problem.isNotNull()).count,
        )
    if rejected_count:
        log.warning("Set %d bad records aside in %s_rejects", rejected_count, name)
    return table.read()
