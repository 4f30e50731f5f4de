"""Test physical plan properties that are not visible in results but determine performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from scentlake.cleaning import snapshots
from scentlake.cli import discover_jobs
from scentlake.features.derived import with_market_gap
from scentlake.operators import keyed, sizing
from scentlake.operators.skew import salted_join
from scentlake.plans.collection import build_listing_snapshots
from scentlake.sources.inputs import read_input
from tests.support import settings

JOBS = discover_jobs()

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_METHOD_BYTES = 8000


def capture_explain_output(rows, capsys, mode="formatted"):
    capsys.readouterr()
    rows.explain(mode)
    return capsys.readouterr().out


def cleaned(spark, data_dir):
    listings_df = snapshots.cleaned_listings(
        *(read_input(spark, data_dir, name) for name in ("raw_listings", "fx_rates"))
    )
    return listings_df, snapshots.cleaned_community(
        read_input(spark, data_dir, "raw_community")
    )


@pytest.fixture
def hot_rows(spark, as_if_large):
    """Yield a DataFrame with a third of its rows on one key, with AQE skew thresholds lowered and forced splitting off."""
    conf_overrides = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000).alias("key")
    )
    with settings(spark, conf_overrides):
        yield spark.range(60_000, numPartitions=8).select(
            "id", skewed_key, F.xxhash64("id").alias("payload")
        )


def test_cleaning_plan_has_no_shuffles_joins_or_python_udfs(spark, small_dir, capsys):
    for df in cleaned(spark, small_dir):
        assert not re.search("Exchange|Join|Python", capture_explain_output(df, capsys))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_codegen_methods_stay_below_jit_size_limit(
    spark, small_dir, capsys, broadcast_limit
):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with settings(spark, conf_overrides):
        codegen_output = capture_explain_output(
            snapshots.merged_snapshots(*cleaned(spark, small_dir)), capsys, "codegen"
        )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        < MAX_METHOD_BYTES
    )


def test_value_leaderboard_prunes_unused_columns(spark, small_dir, capsys):
    read_schemas = re.findall(
        "ReadSchema: (.*)",
        capture_explain_output(JOBS["value_leaderboard"](spark, small_dir), capsys),
    )
    scanned_columns = set(re.findall(r"(\w+_raw):", "".join(read_schemas)))
    assert scanned_columns == {
        "price_raw",
        "bottle_size_raw",
        "store_rating_raw",
        "rating_raw",
        "votes_raw",
    }


def test_filters_are_pushed_down_to_scan(spark, small_dir, capsys):
    expected_filters = {
        "market_arbitrage": "In(country",
        "brand_price_trends": "GreaterThanOrEqual(scrape_date",
    }
    for name, predicate in expected_filters.items():
        assert predicate in "".join(
            re.findall(
                "PushedFilters: .*",
                capture_explain_output(JOBS[name](spark, small_dir), capsys),
            )
        )


def test_result_card_markup_is_not_shuffled(spark, small_dir, as_if_large, capsys):
    tables = (
        read_input(spark, small_dir, name)
        for name in ("catalogue", "search_pages", "match_terms")
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput (.*)",
        capture_explain_output(build_listing_snapshots(*tables), capsys),
    )
    assert exchange_inputs and not re.search(
        r"\b(html|nodes|elements)#", "".join(exchange_inputs)
    )


@pytest.mark.parametrize(
    "name",
    [
        "catalogue_wide_match",
        "approx_similar_products",
        "cheaper_lookalikes",
        "derived_features",
    ],
)
def test_job_uses_only_equi_joins(spark, small_dir, as_if_large, capsys, name):
    plan = capture_explain_output(JOBS[name](spark, small_dir), capsys)
    assert "Join" in plan and not re.search(
        "Cartesian|NestedLoop|Broadcast|Python", plan
    )


def joined_then_grouped(rows):
    keys_df = rows.sparkSession.range(5_000).select(
        F.when(F.col("id") >= 0, F.col("id")).alias("key")
    )
    return keyed.first_per_key(
        keyed.splittable_join(rows, keys_df, ["key"]), ["key"], ["id"]
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda rows: keyed.mark_latest(rows, ["key"], F.col("id")),
        lambda rows: keyed.with_key_aggregates(rows, ["key"], n=F.count("*")),
        joined_then_grouped,
    ],
)
def test_aqe_splits_skewed_partition(hot_rows, capsys, operator):
    result_df = operator(hot_rows)
    result_df.collect()
    assert "skew=true" in capture_explain_output(result_df, capsys, "simple")


def test_salted_left_join_distributes_right_side_hot_key_across_partitions(
    spark, hot_rows
):
    joined_df = salted_join(
        spark.range(5_000).toDF("key"),
        hot_rows,
        ["key"],
        "left",
        salt_by=["id"],
        rows_per_tile=200,
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 5


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("100", True), ("50", False), ("-1", False)]
)
def test_market_gaps_are_broadcast_when_size_is_near_threshold(
    spark, small_dir, capsys, monkeypatch, limit, is_broadcast
):
    listings_df, _ = cleaned(spark, small_dir)
    monkeypatch.setattr(sizing, "estimated_bytes", lambda rows: 200)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            "BroadcastHashJoin"
            in capture_explain_output(with_market_gap(listings_df, listings_df), capsys)
        ) == is_broadcast
