"""Test helpers for building small tables, running jobs, and comparing results."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scentlake import statements
from scentlake.operators.sizing import SINGLE_PARTITION_CONF_KEY
from scentlake.schemas import TABLE_SCHEMAS
from scentlake.sources.store import Table

# Plan small tables like large ones: force shuffle joins and keep rows spread across multiple partitions.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    SINGLE_PARTITION_CONF_KEY: "-1",
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}


def day(day_of_year):
    """Return the date for a 1-based day of the year in 2026."""
    return date(2026, 1, 1) + timedelta(day_of_year - 1)


def moment(day_of_year, hour=6):
    return datetime(2026, 1, 1, hour, tzinfo=timezone.utc) + timedelta(day_of_year - 1)


def listing(row_id, on=1, **fields):
    """Build a raw listing priced in euros, scraped and saved on day `on`."""
    defaults = {
        "country": "USA",
        "currency": "EUR",
        "name": "Aurora",
        "brand": "Norte",
        "price_raw": "100",
    }
    return {
        "row_id": row_id,
        "scrape_date": day(on),
        "saved_at": moment(on),
        **defaults,
        **fields,
    }


def snapshot(row_id, on=1, **fields):
    """Build a raw community snapshot scraped and saved on day `on`."""
    defaults = {
        "name": "Aurora",
        "brand": "Norte",
        "category": "designer",
        "rating_raw": "4.0",
    }
    return {
        "row_id": row_id,
        "scrape_date": day(on),
        "saved_at": moment(on),
        **defaults,
        **fields,
    }


def create_arrow_table(layout, rows):
    layout = TABLE_SCHEMAS[layout] if isinstance(layout, str) else layout
    rows = [
        row if isinstance(row, dict) else dict(zip(layout, row, strict=True))
        for row in rows
    ]
    assert all(row.keys() <= layout.keys() for row in rows)
    return pa.Table.from_pylist(
        rows, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in layout.items()})
    )


def create_df(spark, layout, rows=()):
    """Create a DataFrame from `rows`. `layout` is a schema or an input table name; omitted fields are null."""
    return spark.createDataFrame(create_arrow_table(layout, rows))


def write_inputs(folder, **tables):
    """Write all input tables to `folder` as Parquet and return its path. Unspecified tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def read_input_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of plain values for a single column."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def evaluate(spark, column_func, inputs, dtype="string"):
    """Apply a column function to each input and return the results in order."""
    df = create_df(spark, {"input": dtype}, [(value,) for value in inputs])
    return [value for (value,) in df.select(column_func(df["input"])).collect()]


@contextmanager
def settings(spark, changed):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {
        key: value for key, value in spark.conf.getAll.items() if key in changed
    }
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def capture_write_plans(monkeypatch):
    """Patch table writes to record each table's latest physical plan in the returned dict, keyed by table name."""
    plans, original_writer = {}, Table._writer

    def recording_writer(table, *args):
        writer = original_writer(table, *args)
        plans[table.folder.uri.rpartition("/")[2]] = get_physical_plan(writer._df)
        return writer

    monkeypatch.setattr(Table, "_writer", recording_writer)
    return plans


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def submit_selected_jobs(request, run_job):
    """Return a `run_job(name)` future for the `name` parameter of each selected test using the requesting fixture.

    Jobs run concurrently because a single job on small input leaves most cores idle.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in dict.fromkeys(
                item.callspec.params["name"] for item in test_items
            )
        }


def run_statement(statement_name, data_dir, **filters):
    """Run a library SQL statement in DuckDB. `filters` restricts input tables, e.g. raw_listings='WHERE ...'."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            source = f"'{data_dir}/{table}.parquet' {filters.get(table, '')}"
            connection.execute(f"CREATE VIEW {table} AS FROM {source}")
        return connection.sql(
            statements.build_statement(statement_name)
        ).to_arrow_table()


def _sort_key(row):
    rounded = (
        float(f"{round(value, 9):.6g}") if isinstance(value, float) else value
        for value in row
    )
    return [(0,) if value is None else (1, value) for value in rounded]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts contain the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    sorted_rows = (
        sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {expected_row}"


def assert_matches_statement(actual, statement_name, data_dir):
    """Assert that an Arrow table has the same columns, types and rows as a library SQL statement's result."""
    assert_same_table(actual, run_statement(statement_name, data_dir))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows."""
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
