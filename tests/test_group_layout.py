from itertools import groupby

from pyspark.sql import functions as F

from scentlake.cleaning import snapshots
from scentlake.cleaning.market_data import MarketData
from scentlake.features.derived import merged_features
from scentlake.operators import day_layout
from tests.support import (
    assert_same_rows,
    create_df,
    listing,
    collect_rows,
    snapshot,
    write_inputs,
)


def test_merged_rows_are_clustered_by_product_with_bounded_task_size(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(day_layout, "MAX_ROWS_PER_TASK", 20)
    rows = [
        {"row_id": n, "on": 1 + n // 40, "name": f"Scent {n % 40}"} for n in range(200)
    ]
    rows += [
        rows[0],
        {"row_id": 200, "name": None},
        {"row_id": 201, "name": "Scent 1", "scrape_date": None},
    ]
    listings = [listing(**row) for row in rows]
    community = [snapshot(**row) for row in rows if row["row_id"] != 7]
    data = MarketData(
        spark, write_inputs(tmp_path, raw_listings=listings, raw_community=community)
    )

    assignments = (
        merged_features(data, 2026)
        .select("name", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert len(list(groupby(assignments))) == 41
    assert len({row.task for row in assignments}) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_same_rows(
        collect_rows(data.merged),
        collect_rows(snapshots.merged_snapshots(data.listings, data.community)),
    )


def test_product_layout_is_none_when_product_exceeds_task_row_limit(spark, monkeypatch):
    monkeypatch.setattr(day_layout, "MAX_ROWS_PER_TASK", 20)
    listings_df = create_df(
        spark, "raw_listings", [listing(n, on=n, name=None) for n in range(1, 31)]
    )
    assert (
        snapshots.product_layout(
            listings_df, create_df(spark, "raw_community", [snapshot(1)])
        )
        is None
    )
