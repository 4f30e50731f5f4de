"""Test that date-partitioned tables are written with minimal shuffles and bounded task sizes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scentlake.cleaning import checkpoints
from scentlake.ingest.history import History
from scentlake.operators import day_layout, skew
from scentlake.operators.day_layout import DayPartitioner
from tests.support import (
    day,
    create_df,
    listing,
    count_shuffles,
    snapshot,
    values,
    capture_write_plans,
)

KEY = ["scrape_date", "key"]


@pytest.mark.parametrize("n_rows", [4_000, 16_000])
def test_task_count_scales_with_rows_and_task_size_stays_bounded(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(day_layout, "MAX_ROWS_PER_TASK", 1_000)
    key = (F.col("id") / 2).cast("int")
    day_offset = F.when(key % 2 == 0, 0).when(key % 20 > 1, key % 20)
    df = spark.range(n_rows).select(
        F.date_add(F.lit(day(1)), day_offset).alias("scrape_date"), key.alias("key")
    )
    pdf = (
        DayPartitioner.of(KEY, df)
        .deal(df)
        .select(F.spark_partition_id().alias("task"), *KEY)
        .toPandas()
    )
    assert (
        len(pdf) == n_rows
        and pdf.task.nunique() == n_rows / 1_000
        and pdf.task.value_counts().max() < 1_200
    )
    assert len(pdf.drop_duplicates()) == n_rows / 2
    assert len(pdf[["task", "scrape_date"]].drop_duplicates()) < 11 + n_rows / 1_000


def test_partitioner_is_none_for_empty_input_or_hot_key(spark, monkeypatch):
    monkeypatch.setattr(day_layout, "MAX_ROWS_PER_TASK", 1_000)
    key = F.when(F.col("id") > 3_000, F.col("id"))
    df = spark.range(6_000).select(F.lit(day(1)).alias("scrape_date"), key.alias("key"))
    assert (
        DayPartitioner.of(KEY, df) is None
        and DayPartitioner.of(KEY, df.limit(0)) is None
    )


@pytest.mark.parametrize("hot", [False, True])
def test_history_cleaning_avoids_shuffle_and_merge_shuffles_each_side_once(
    spark, store, as_if_large, monkeypatch, hot
):
    if hot:
        monkeypatch.setattr(skew, "ROWS_PER_TILE", 1)
    listing_history = History(store, "listings")
    community_history = History(store, "community")
    listing_history.upsert(
        create_df(
            spark,
            "raw_listings",
            [listing(1), listing(2, name=None), listing(3, scrape_date=None)],
        )
    )
    community_history.upsert(
        create_df(
            spark, "raw_community", [snapshot(7), snapshot(8), snapshot(9, name=None)]
        )
    )
    plans = capture_write_plans(monkeypatch)
    rates_df = create_df(spark, "fx_rates", [(day(1), "EUR", 1.0)])
    listings = checkpoints.save_clean_listings(store, listing_history.table, rates_df)
    merged = checkpoints.save_merged(
        store,
        checkpoints.save_clean_community(store, community_history.table),
        listings,
        {},
    )

    assert values(merged.read(), "listing_row_id", "community_row_id") == [
        (1, 7),
        (1, 8),
        (2, None),
        (3, None),
    ]
    shuffle_counts = {name: count_shuffles(plan) for name, plan in plans.items()}
    assert shuffle_counts == {
        "clean_listings": 0,
        "clean_community": 0,
        "merge_snapshots": 3 if hot else 2,
    }
    files = Path(merged.folder.uri).rglob("*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}


def test_merge_without_listings_uses_community_rows_without_shuffle(
    spark, store, monkeypatch
):
    raw_df = create_df(spark, "raw_community", [snapshot(1), snapshot(2, on=2)])
    community = checkpoints.save_clean_community(store, raw_df)
    plans = capture_write_plans(monkeypatch)
    merged = checkpoints.save_merged(store, community, None, {})
    assert values(merged.read(), "community_row_id", "scrape_date") == [
        (1, day(1)),
        (2, day(2)),
    ]
    assert count_shuffles(plans["merge_snapshots"]) == 0
