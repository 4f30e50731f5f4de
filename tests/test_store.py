from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scentlake.operators.concurrency import run_concurrently
from scentlake.sources import scratch
from scentlake.sources.store import Store, count_rows
from tests.support import day, create_df, values

PRICE_SCHEMA = {"key": "string", "scrape_date": "date", "price": "double"}
KEY = ["scrape_date", "key"]


def list_partition_files(table, partition="*"):
    return set(Path(table.folder.uri).glob(f"scrape_date={partition}/*.parquet"))


def test_upsert_replaces_matching_rows_and_rewrites_only_affected_partitions(
    spark, store
):
    table = store.table("prices", "scrape_date")
    initial_rows = [
        ("a", day(1), 1),
        ("a", day(2), 2),
        ("b", day(2), 3),
        (None, day(2), 4),
        ("kept", None, 5),
    ]
    table.upsert(create_df(spark, PRICE_SCHEMA, initial_rows), KEY)
    unchanged_files = list_partition_files(table, day(1))
    for _ in range(2):
        table.upsert(
            create_df(
                spark,
                PRICE_SCHEMA,
                [("a", day(2), 6), (None, day(2), 7), ("new", None, 8)],
            ),
            KEY,
        )
        assert values(table.read(), "price") == [1, 3, 5, 6, 7, 8]
    assert table.read().columns == list(PRICE_SCHEMA)
    assert unchanged_files and list_partition_files(table, day(1)) == unchanged_files
    assert len(table.read_partitions([day(1), day(9)]).inputFiles()) == len(
        unchanged_files
    )


def test_full_reload_rewrites_only_changed_partitions(spark, store):
    table = store.table("prices", "scrape_date")
    schema = {**PRICE_SCHEMA, "list_price": "double"}
    table.upsert(
        create_df(spark, schema, [("a", day(1), 1, None), ("a", day(2), 5, None)]), KEY
    )
    unchanged_files = list_partition_files(table, day(1))
    table.upsert(
        create_df(spark, schema, [("a", day(1), 1, None), ("a", day(2), None, 5)]), KEY
    )
    assert values(table.read(), "price", "list_price") == [(None, 5), (1, None)]
    assert list_partition_files(table, day(1)) == unchanged_files


def test_schema_evolution_fills_missing_columns_with_null(spark, store):
    table = store.table("prices")
    table.append(create_df(spark, PRICE_SCHEMA, [("old", day(1), 1)]))
    table.append(create_df(spark, {"key": "string", "seller": "string"}, [("new", "")]))
    assert values(table.read(), "key", "price", "seller") == [
        ("new", None, ""),
        ("old", 1, None),
    ]


def test_truncate_preserves_schema(spark, store):
    table = store.table("prices", "scrape_date")
    df = create_df(spark, PRICE_SCHEMA, [("a", day(1), 1)])
    table.overwrite(df)
    table.truncate()
    assert table.read().dtypes == df.dtypes
    assert count_rows({"emptied": table.read(), "source": df}) == {
        "emptied": 0,
        "source": 1,
    }


def test_failed_upsert_preserves_rows_and_failed_overwrite_leaves_no_table(
    spark, store
):
    table = store.table("prices", "scrape_date")
    df = create_df(spark, PRICE_SCHEMA, [("a", day(1), 1)])
    failing_df = df.repartition(2).withColumn(
        "price", F.raise_error(F.lit("task lost")).cast("double")
    )
    table.overwrite(df)
    with pytest.raises(Exception, match="task lost"):
        table.upsert(failing_df, KEY)
    assert values(table.read(), "price") == [1]

    store.save("checkpoint", df)
    with pytest.raises(Exception, match="task lost"):
        store.save("checkpoint", failing_df)
    assert not store.table("checkpoint").exists()


def test_store_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("somebody's file")
    with pytest.raises(FileExistsError):
        Store(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_staged_results_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3
        assert all(
            path.exists()
            and path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in files
        )
    assert not any(path.exists() for path in files)


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialised(spark.range(1))
    with scratch.scratch_scope():
        scoped_files = run_concurrently(
            spark, lambda: scratch.materialised(spark.range(2)).inputFiles()
        )[0]
    assert scoped_files and not any(
        Path(uri.removeprefix("file://")).exists() for uri in scoped_files
    )
    assert outer_df.count() == 1


def test_failed_write_text_preserves_previous_content(store):
    path = store.root / "note.json"
    for text in ("first", "second"):
        path.write_text(text)
    with pytest.raises(UnicodeEncodeError):
        path.write_text("\ud800")
    assert path.read_text() == "second"


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
