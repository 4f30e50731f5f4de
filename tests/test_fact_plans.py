import pytest

from scentlake.cleaning import checkpoints
from scentlake.operators import day_layout
from scentlake.operators.shared_keys import split_by_key_uniqueness
from scentlake.warehouse.star import Warehouse
from tests.support import (
    LARGE_INPUT_SETTINGS,
    create_df,
    listing,
    settings,
    count_shuffles,
    snapshot,
    values,
    capture_write_plans,
)


@pytest.mark.parametrize(("rows_per_task", "n_shuffles"), [(100, 1), (1, 2)])
def test_fact_load_shuffles_once_unless_product_is_hot(
    spark, store, monkeypatch, rows_per_task, n_shuffles
):
    monkeypatch.setattr(day_layout, "MAX_ROWS_PER_TASK", rows_per_task)
    community_rows = [
        snapshot(1),
        snapshot(2, rating_raw="3.0"),
        snapshot(3, on=2),
        snapshot(4, name=None),
    ]
    listing_rows = [
        listing(1),
        listing(2, country=" USA", price_raw="80"),
        listing(3, country="UAE"),
        listing(4, name="X"),
    ]
    community = checkpoints.save_clean_community(
        store, create_df(spark, "raw_community", community_rows)
    )
    listings = checkpoints.save_clean_listings(
        store,
        create_df(spark, "raw_listings", listing_rows),
        create_df(spark, "fx_rates"),
    )
    plans = capture_write_plans(monkeypatch)
    warehouse = Warehouse(store)
    warehouse.follow(community, listings)

    assert values(warehouse.read("community_facts"), "rating") == [3.0, 4.0]
    assert values(warehouse.read("price_facts"), "country", "price") == [
        ("UAE", 100.0),
        ("USA", 80.0),
    ]
    assert (
        count_shuffles(plans["community_facts"])
        == count_shuffles(plans["price_facts"])
        == n_shuffles
    )


def test_fact_load_shuffles_only_rows_with_duplicate_keys(spark, store, monkeypatch):
    rows = [
        snapshot(1),
        snapshot(2, rating_raw="3.0"),
        snapshot(3, on=2),
        *[snapshot(4, on=3, rating_raw="2.0")] * 2,
    ]
    community = checkpoints.save_clean_community(
        store, create_df(spark, "raw_community", rows)
    )
    shuffled_ids = []
    original_repartition = day_layout.DayPartitioner.deal
    warehouse = Warehouse(store)

    def spy_repartition(partitioner, df):
        shuffled_ids.extend(values(df, "row_id"))
        return original_repartition(partitioner, df)

    monkeypatch.setattr(day_layout.DayPartitioner, "deal", spy_repartition)
    warehouse.follow(community, None)
    assert values(warehouse.read("community_facts"), "rating") == [2.0, 3.0, 4.0]
    assert shuffled_ids == [1, 2, 4, 4]


@pytest.mark.parametrize(
    ("changed", "expected"),
    [({}, [[3], [1, 2, 4, 5]]), (LARGE_INPUT_SETTINGS, [[], [1, 2, 3, 4, 5]])],
)
def test_split_by_key_uniqueness_preserves_all_rows(spark, changed, expected):
    df = create_df(
        spark,
        {"id": "int", "key": "string"},
        [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)],
    )
    with settings(spark, changed):
        assert [
            values(split_df, "id") for split_df in split_by_key_uniqueness(df, ["key"])
        ] == expected
