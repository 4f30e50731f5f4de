"""Parsing and validation of the manually maintained product catalogue."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.text import trim_and_lower, is_blank
from scentlake.ingest.landing import parse_column_aliases, with_parsed_json
from scentlake.operators.concurrency import run_concurrently
from scentlake.operators.keyed import first_per_key, with_key_aggregates
from scentlake.operators.running import with_preceding_aggregates
from scentlake.schemas import CATALOGUE_ENTRY_SCHEMA, to_ddl
from scentlake.sources.scratch import materialise_small
from scentlake.sources.store import Store

IMPORTED_CATALOGUE = "landed/catalogue"

# Maps each required field to the error code reported when it is missing.
REQUIRED_FIELD_ERRORS = {"name": "no_name", "brand": "no_brand", "page_url": "no_url"}

# Spark variant types accepted for each column type. Strings such as "100" are not coerced to integers.
_JSON_TYPES = {
    "string": ["STRING"],
    "int": ["BIGINT"],
    "boolean": ["BOOLEAN"],
    "array<int>": ["ARRAY<BIGINT>", "ARRAY<VOID>"],
}


def _cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to `data_type`, returning null on a type mismatch or overflow."""
    converted = F.try_variant_get(value, "$", data_type)
    is_compatible = F.schema_of_variant(value).isin(_JSON_TYPES[data_type])
    if data_type == "array<int>":
        is_compatible &= converted.cast("array<bigint>") == F.try_variant_get(
            value, "$", "array<bigint>"
        )
    return F.when(is_compatible, converted)


def parse_catalogue_entries(files_df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Parse the files into one typed row per product, with any validation error in `problem`.

    An unreadable file yields one row with entry_no 0. Fields are first read as variants, so a type
    mismatch affects only that field. `aliases` maps alternative JSON keys to catalogue columns; each
    column takes the first non-null value among its keys.
    """
    fields = {
        "`" + key.replace("`", "``") + "`": "variant"
        for key in [*CATALOGUE_ENTRY_SCHEMA, *aliases]
    }
    documents_df = with_parsed_json(files_df, f"array<struct<{to_ddl(fields)}>>")
    checked_df = documents_df.withColumn(
        "document", F.when(F.forall("document", F.isnotnull), F.col("document"))
    )
    entries_df = checked_df.filter(
        F.col("document").isNull() | (F.size("document") > 0)
    ).select("file_id", F.posexplode_outer("document").alias("position", "entry"))
    entry = F.col("entry")

    def get_field(column: str) -> Column:
        keys = [key for key in [*aliases, column] if aliases.get(key, key) == column]
        values = (F.when(~F.is_variant_null(entry[key]), entry[key]) for key in keys)
        return F.coalesce(*values, F.lit(None).cast("variant"))

    typed_df = entries_df.withColumns(
        {
            name: _cast_variant(get_field(name), dtype)
            for name, dtype in CATALOGUE_ENTRY_SCHEMA.items()
        }
    )

    error = F.when(entry.isNull(), "unreadable")
    for name, error_code in REQUIRED_FIELD_ERRORS.items():
        error = error.when(is_blank(name), error_code)
    cast_failures = (
        get_field(name).isNotNull() & F.col(name).isNull()
        for name in CATALOGUE_ENTRY_SCHEMA
    )
    defaults = {
        "size_alternatives": F.array().cast("array<int>"),
        "size_strict": F.lit(True),
    }
    validated_df = typed_df.withColumns(
        {
            "entry_no": F.coalesce(F.col("position") + 1, F.lit(0)),
            "problem": error.when(reduce(operator.or_, cast_failures), "bad_type"),
            **{
                name: F.when(entry.isNotNull(), F.coalesce(name, default))
                for name, default in defaults.items()
            },
        }
    )
    return validated_df.select(
        "file_id", "entry_no", *CATALOGUE_ENTRY_SCHEMA, "problem"
    )


def import_catalogue(
    store: Store, files_df: DataFrame, aliases: Sequence[str] = ()
) -> DataFrame:
    """Write valid entries to `IMPORTED_CATALOGUE` and invalid ones to its rejects table; return all entries.

    entry_id is the 1-based position across all files, counting rejected entries, so fixing one entry
    does not renumber the others.
    """
    entries_df = materialise_small(
        parse_catalogue_entries(files_df, parse_column_aliases(aliases))
    )
    readable_df = entries_df.filter(F.col("entry_no") > 0)
    numbered_df = with_preceding_aggregates(
        readable_df, [], ["entry_no"], F.col("file_id"), before=(F.sum, F.lit(1))
    )
    is_valid = F.col("problem").isNull()
    catalogue_df = numbered_df.filter(is_valid).select(
        (F.col("before") + 1).alias("entry_id"), *entries_df.drop("problem").columns
    )
    run_concurrently(
        store.spark,
        lambda: store.table(IMPORTED_CATALOGUE).overwrite(catalogue_df),
        lambda: store.table(f"{IMPORTED_CATALOGUE}_rejects").overwrite(
            entries_df.filter(~is_valid)
        ),
    )
    return entries_df


def find_duplicate_entries(catalogue_df: DataFrame) -> DataFrame:
    """Return entries with the same name and brand, or the same page URL, as an earlier entry.

    duplicate_of is the earliest matching entry_id. reason is 'same_name', or 'same_page' if only the
    URL matches. Name and brand comparisons ignore case and surrounding whitespace.
    """
    name_key = F.when(
        ~is_blank("name") & ~is_blank("brand"),
        F.array(trim_and_lower("name"), trim_and_lower("brand")),
    )
    url_key = F.when(~is_blank("page_url"), F.array("page_url"))
    match_keys = F.stack(
        F.lit(2), F.lit("same_name"), name_key, F.lit("same_page"), url_key
    ).alias("reason", "mark")
    keyed_df = catalogue_df.select("entry_id", "name", "brand", match_keys).dropna(
        subset="mark"
    )
    with_first_id_df = with_key_aggregates(
        keyed_df, ["mark"], duplicate_of=F.min("entry_id")
    )
    duplicates_df = with_first_id_df.filter(F.col("duplicate_of") < F.col("entry_id"))
    report_df = duplicates_df.select(
        "entry_id", "name", "brand", "duplicate_of", "reason"
    )
    return first_per_key(report_df, ["entry_id"], ["duplicate_of", "reason"])
