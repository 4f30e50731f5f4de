import os

import pytest
from pyspark.sql import functions as F

from scentlake.ingest import jobs
from scentlake.ingest.history import History
from scentlake.operators import day_layout
from scentlake.schemas import LISTING_SNAPSHOT_SCHEMA
from tests.support import (
    day,
    create_df,
    listing,
    moment,
    count_shuffles,
    snapshot,
    values,
    capture_write_plans,
)


def test_upsert_replaces_matching_keys_unless_batch_is_older(spark, store):
    history = History(store, "listings")
    initial_df = create_df(
        spark,
        "raw_listings",
        [listing(1), listing(2, on=2), listing(3, on=2, name=None)],
    )
    newer = {"on": 2, "saved_at": moment(5)}
    rerun_df = create_df(
        spark,
        "raw_listings",
        [listing(4, **newer), listing(5, **newer), listing(6, name=None, **newer)],
    )

    assert history.upsert(initial_df) == (0, 3)
    assert history.upsert(rerun_df) == (2, 3)
    assert history.upsert(rerun_df) == (3, 3)
    history.upsert(initial_df)
    assert values(history.table.read(), "row_id") == [1, 4, 5, 6]


def test_upsert_evolves_schema_for_new_column(spark, store):
    history = History(store, "community")
    history.upsert(create_df(spark, "raw_community", [snapshot(1), snapshot(2, on=2)]))
    history.upsert(
        create_df(spark, "raw_community", [snapshot(3, on=2, name="New")]).withColumn(
            "sillage", F.lit("soft")
        )
    )
    assert values(history.table.read(), "row_id", "sillage") == [
        (1, None),
        (2, None),
        (3, "soft"),
    ]


def test_save_batch_assigns_unique_ids_above_existing_max(spark, store):
    history = History(store, "listings")
    history.upsert(create_df(spark, "raw_listings", [listing(500)]))
    batch_df = create_df(
        spark, "raw_listings", [listing(0, on=2, name=name) for name in "abc"]
    ).select(*LISTING_SNAPSHOT_SCHEMA)
    history.save_batch(batch_df, F.lit(moment(2)))
    ids = values(history.table.read(), "row_id")
    assert len(set(ids)) == 4 and min(ids) == 500


def test_archive_import_backfills_history_without_overwriting_collected_rows(
    spark, store, tmp_path
):
    header = "scrape_date,country,name,brand,shown_price\n"
    files = {
        "listings/first.csv": header
        + "2026-01-01,USA,Aurora,Norte,1\n2026-01-02,USA,Aurora,Norte,2\nbroken\n",
        "listings/again.csv": header
        + "2026-01-02,USA,Aurora,Norte,3\n2026-01-02,USA,Aurora,Norte,4\n",
        "community/only.csv": "scrape_date,name,brand\n2026-01-03,Aurora,Norte\n",
    }
    for mtime, (name, text) in enumerate(files.items(), start=1):
        path = tmp_path / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (mtime, mtime))
    history = History(store, "listings")
    history.upsert(
        create_df(spark, "raw_listings", [listing(1, price_raw="collected")])
    )

    for _ in range(2):
        counts_df = jobs.archive_history_import(
            spark, "", store.root.uri, f"{tmp_path}/archive", ["shown_price=price_raw"]
        )
        expected = [
            ("community", day(3), 1),
            ("listings", day(1), 1),
            ("listings", day(2), 2),
        ]
        assert values(counts_df, *counts_df.columns) == expected
        assert [
            price for _, price in values(history.table.read(), "row_id", "price_raw")
        ] == ["collected", "3", "4"]
        rejects_df = store.table("landed/archived_listings_rejects").read()
        assert [row[1:] for row in rejects_df.collect()] == [
            ("first.csv", 3, "field_count", "broken")
        ]


@pytest.mark.parametrize("n_repeats", [2, 60])
def test_large_date_partition_splits_in_one_shuffle_unless_skewed(
    spark, store, as_if_large, monkeypatch, n_repeats
):
    monkeypatch.setattr(day_layout, "MAX_ROWS_PER_TASK", 50)
    history = History(store, "community")
    plans = capture_write_plans(monkeypatch)
    history.upsert(
        create_df(
            spark, "raw_community", [snapshot(n, name=str(n)) for n in range(200)]
        )
    )
    assert len(history.table.read().inputFiles()) == 4

    rerun_rows = [
        snapshot(200 + n, name="0", saved_at=moment(2)) for n in range(n_repeats)
    ]
    assert history.upsert(create_df(spark, "raw_community", rerun_rows)) == (
        1,
        n_repeats,
    )
    assert values(history.table.read(), "row_id") == list(range(1, 200 + n_repeats))
    assert count_shuffles(plans["community"]) == (1 if n_repeats < 50 else 4)
