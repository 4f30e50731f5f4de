"""Reader for CSV files whose schemas vary from file to file.

Spark's CSV reader maps columns by position and cannot number a file's records, so this module splits
records with regexes and maps fields to columns using each file's own header.

Files are processed as *chunks*: rows with file_id, file_name, header, an array of consecutive records,
and first_no, the number of the chunk's first record. The header is record 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from scentlake.functions.columns import lookup
from scentlake.functions.dates import parse_iso_date
from scentlake.functions.text import all_matches
from scentlake.ingest.landing import file_metadata_columns, file_content
from scentlake.schemas import ColumnTypes
from scentlake.sources.scratch import materialised

LINES_PER_CHUNK = 2_000

# Missing-value markers written by legacy collectors.
NULL_MARKERS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#N/A",
]

# All quantifiers are possessive, so fields of any length are matched in linear time and constant stack space.
_LINE_END = r"(?:\r?\n|\r\z)"
_OPENED_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPENED_QUOTE}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"\G{_LINE_END}*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_ENDS_IN_QUOTES = rf'\A(?:(?:{_OPENED_QUOTE}"|(?!"))[^,\n]*+[,\n])*+{_OPENED_QUOTE}\z'

_CHUNK_KEY = ["file_id", "file_name", "split", "part"]


def files_to_chunks(files_df: DataFrame) -> DataFrame:
    """Convert rows of file_id, file_name and file_text into one chunk per file."""
    terminated_text = F.concat(
        file_content(), F.when(F.col("file_text").endswith("\n"), "").otherwise("\n")
    )
    chunks_df = files_df.select(
        "file_id", "file_name", all_matches(terminated_text, _RECORD).alias("records")
    )
    return chunks_df.withColumns({"header": F.get("records", 0), "first_no": F.lit(0)})


def _read_line_batches(spark: SparkSession, path: str, batch_size: int) -> DataFrame:
    """Read text in batches of up to `batch_size` lines; starts_open flags batches that begin inside a quoted field.

    Each batch is evaluated for both initial states, inside and outside quotes. Its final state is either
    independent of the initial state, equal to it or its inverse, so the per-file window only needs two
    flags per batch rather than the text.
    """
    position_columns = F.col("_metadata.file_block_start").alias(
        "split"
    ), F.monotonically_increasing_id().alias("line")
    lines_df = spark.read.text(path, lineSep="\n").select(
        *file_metadata_columns(), *position_columns, "value"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "value")))["value"]
    batches = lines_df.withColumn(
        "part", F.col("line") - F.col("line") % batch_size
    ).groupBy(*_CHUNK_KEY)
    batches = batches.agg(
        F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text")
    )
    opens_quote, stays_open = (
        F.concat(F.lit(quote), "text").rlike(_ENDS_IN_QUOTES) for quote in ("", '"')
    )
    batches = materialised(
        batches.withColumns({"opens": opens_quote, "stays_open": stays_open})
    )

    opens_quote = F.col("opens")
    stays_open = F.col("stays_open")
    file_window = _file_order_window()
    flags_df = batches.drop("text").withColumn(
        "flips", F.count_if(opens_quote & ~stays_open).over(file_window)
    )
    parity_offset = F.last(
        F.when(opens_quote == stays_open, opens_quote.cast("int") + F.col("flips")),
        ignorenulls=True,
    ).over(file_window)
    flags_df = flags_df.withColumn(
        "ends_open", (F.coalesce(parity_offset, F.lit(0)) + F.col("flips")) % 2 == 1
    )
    return batches.join(
        flags_df.select(
            *_CHUNK_KEY,
            F.lag("ends_open", 1, False).over(file_window).alias("starts_open"),
        ),
        _CHUNK_KEY,
    )


def _file_order_window() -> WindowSpec:
    return Window.partitionBy("file_id", "file_name").orderBy("split", "part")


def read_in_chunks(
    spark: SparkSession, path: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Read the files at `path` as chunks of bounded size, so large files are processed in parallel across tasks."""
    starts_open = F.col("starts_open")
    fragments = F.col("pieces")
    prefixed_text = F.concat(F.when(starts_open, '"').otherwise(""), "text")
    fragments_df = _read_line_batches(spark, path, lines_per_chunk).withColumn(
        "pieces", all_matches(prefixed_text, _RECORD)
    )
    # If a batch starts inside quotes, its first fragment continues a record from an earlier batch.
    continuation = F.when(starts_open, F.substr(F.get(fragments, 0), F.lit(2))).alias(
        "rest"
    )
    records = F.slice(fragments, starts_open.cast("int") + 1, F.size(fragments))
    chunks_df = materialised(
        fragments_df.select(
            *_CHUNK_KEY,
            continuation,
            records.alias("records"),
            F.size(records).alias("n_records"),
        )
    )

    file_window = _file_order_window()
    has_records = F.col("n_records") > 0
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered_df = chunks_df.select(
        *_CHUNK_KEY,
        "n_records",
        F.get("records", 0).alias("opening"),
        (F.sum("n_records").over(file_window) - F.col("n_records"))
        .cast("int")
        .alias("first_no"),
        F.max(F.when(has_records, F.struct(*_CHUNK_KEY)))
        .over(preceding_window)
        .alias("owner"),
    )
    continuations = (
        chunks_df.dropna(subset="rest")
        .join(numbered_df.select(*_CHUNK_KEY, "owner"), _CHUNK_KEY)
        .groupBy("owner")
    )
    sorted_continuations = F.sort_array(
        F.collect_list(F.struct("split", "part", "rest"))
    )["rest"]
    suffixes_df = continuations.agg(
        F.array_join(sorted_continuations, "").alias("ending")
    ).select("owner.*", "ending")
    first_record = F.concat_ws(
        "", "opening", F.when(F.col("n_records") == 1, F.col("ending"))
    )
    metadata_df = numbered_df.filter(has_records).join(suffixes_df, _CHUNK_KEY, "left")
    metadata_df = metadata_df.select(
        *_CHUNK_KEY,
        "first_no",
        "ending",
        F.first(first_record).over(file_window).alias("header"),
    )

    last_record = F.concat_ws("", F.element_at("records", -1), "ending")
    complete_records = F.array_append(
        F.slice("records", 1, F.col("n_records") - 1), last_record
    ).alias("records")
    return chunks_df.join(metadata_df, _CHUNK_KEY).select(
        "file_id", "file_name", "header", "first_no", complete_records
    )


def _split_fields(record: Column | str) -> Column:
    return all_matches(F.concat(F.lit(","), record), rf"\G,({_FIELD})")


def _value(field: Column) -> Column:
    unquoted = F.when(
        field.startswith('"'), F.regexp_replace(field, r'\A"|"("?)', "$1")
    ).otherwise(field)
    return F.when(
        ~field.isin(*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)),
        unquoted,
    )


def parse_csv_records(
    chunks_df: DataFrame, layout: ColumnTypes, aliases: dict[str, str] | None = None
) -> DataFrame:
    """Parse chunks into one row per record: file_id, file_name, record_no, record, problem and the `layout` columns.

    Values remain untrimmed strings, except for scrape_date. problem is null for a valid record, otherwise
    'open_quote', 'field_count' or 'bad_date'. `aliases` maps alternative header names to `layout` columns.
    """

    def resolve_column_name(field: Column) -> Column:
        return (
            F.coalesce(lookup(aliases, _value(field)), _value(field))
            if aliases
            else _value(field)
        )

    with_header_df = chunks_df.withColumn(
        "header", F.transform(_split_fields("header"), resolve_column_name)
    )
    field_indices = F.transform(
        F.lit(list(layout)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    mapped_df = with_header_df.withColumns(
        {"places": field_indices, "width": F.size("header")}
    )
    exploded_df = mapped_df.select(
        "*", F.posexplode("records").alias("place", "record")
    )
    records_df = exploded_df.withColumn(
        "record_no", F.col("first_no") + F.col("place")
    ).filter(F.col("record_no") > 0)

    values = F.transform(
        F.transform("places", lambda index: F.get("fields", index)), _value
    )
    values_df = records_df.withColumn("fields", _split_fields("record")).withColumn(
        "values", values
    )
    flattened_df = values_df.withColumns(
        {name: F.get("values", index) for index, name in enumerate(layout)}
    )
    parsed_df = flattened_df.withColumn(
        "scrape_date", parse_iso_date(F.col("scrape_date"))
    )
    error = (
        F.when(F.element_at("fields", -1).rlike(rf"\A{_OPENED_QUOTE}\z"), "open_quote")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(F.col("scrape_date").isNull(), "bad_date")
    )
    record = F.rtrim("record", F.lit("\r\n")).alias("record")
    return parsed_df.select(
        "file_id", "file_name", "record_no", record, error.alias("problem"), *layout
    )
