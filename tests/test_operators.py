"""Test the generic operators against plain Python reference implementations, using skewed data with one hot key."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scentlake.operators import keyed, sizing
from scentlake.operators.components import connected_components
from scentlake.operators.concurrency import run_concurrently
from scentlake.operators.phrases import find_phrases
from scentlake.operators.quantiles import exact_quantiles
from scentlake.operators.running import with_preceding_aggregates
from scentlake.operators.set_similarity import generate_signatures, find_similar_sets
from scentlake.operators.skew import salted_join
from tests.support import create_df, values

KEY_VALUE_SCHEMA = {"id": "bigint", "key": "string", "value": "double"}


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    numbers = [
        0.0,
        -1e-300,
        1e300,
        2.5,
        2.5,
        None,
        *(rng.gauss(0, 3) for _ in range(40)),
    ]
    return [
        (id_, rng.choice([*["hot"] * 4, "a", "b", "", None]), rng.choice(numbers))
        for id_ in range(600)
    ]


def test_first_and_last_row_per_key_keep_null_keys_and_values(spark, skewed):
    df = create_df(spark, KEY_VALUE_SCHEMA, skewed).repartition(5)
    key_counts = Counter(key for _, key, _ in skewed)
    first_df = keyed.first_per_key(df, ["key"], ["id"], n=F.count("*"))
    assert set(values(first_df, *KEY_VALUE_SCHEMA, "n")) == {
        (*r, key_counts[r[1]]) for r in {r[1]: r for r in skewed[::-1]}.values()
    }
    assert set(
        values(keyed.last_per_key(df, ["key"], ["id"]), *KEY_VALUE_SCHEMA)
    ) == set({r[1]: r for r in skewed}.values())


def test_mark_latest_flags_all_rows_of_latest_version(spark):
    df = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(1, "a", 1), (2, "a", 2), (3, "a", 2), (4, None, 1), (5, None, 3), (6, "", 0)],
    )
    assert values(
        keyed.mark_latest(df, ["key"], F.col("value")).filter("is_latest"), "id"
    ) == [2, 3, 5, 6]


def test_running_aggregates_accumulate_across_buckets(spark, skewed):
    aggregates = {"n": (F.sum, F.lit(1)), "low": (F.min, F.col("value"))}
    result_df = with_preceding_aggregates(
        create_df(spark, KEY_VALUE_SCHEMA, skewed),
        ["key"],
        ["id"],
        F.floor(F.col("id") / 37),
        True,
        **aggregates,
    )
    expected = []
    for id_, key, _ in skewed:
        preceding = [value for _, other_key, value in skewed[:id_] if other_key == key]
        running_min = min(
            (value for value in preceding if value is not None), default=None
        )
        expected.append(
            (
                id_,
                len(preceding),
                running_min,
                sum(other_key == key for _, other_key, _ in skewed),
            )
        )
    assert values(result_df, "id", "n", "low", "n_total") == expected


def test_quantiles_are_exact(spark, skewed):
    rows = [*skewed, (0, "single", 7.0), (0, "no values", None)]
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "high": 1.0}
    actual = exact_quantiles(
        create_df(spark, KEY_VALUE_SCHEMA, rows), ["key"], "value", **probabilities
    ).collect()
    assert {row.key for row in actual} == {"hot", "a", "b", "", None, "single"}
    for row in actual:
        group_values = [
            value for _, key, value in rows if key == row.key and value is not None
        ]
        assert row.n == len(group_values)
        assert [row[name] for name in probabilities] == pytest.approx(
            np.quantile(group_values, list(probabilities.values()))
        )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("rows_per_tile, broadcast_keys", [(1, 2), (50, 100)])
def test_salted_join_matches_unsalted_join(
    spark, as_if_large, monkeypatch, skewed, how, rows_per_tile, broadcast_keys
):
    monkeypatch.setattr("scentlake.operators.skew.MAX_BROADCAST_KEYS", broadcast_keys)
    left_df = create_df(
        spark,
        {"own": "int", "key": "string"},
        enumerate(["hot", "hot", "a", "", "unmatched", None]),
    )
    right_df = create_df(spark, KEY_VALUE_SCHEMA, skewed)
    salted_df = salted_join(left_df, right_df, ["key"], how, ["id"], rows_per_tile)
    assert salted_df.columns == ["key", "own", "id", "value"]
    assert values(salted_df, *salted_df.columns) == values(
        left_df.join(right_df, "key", how), *salted_df.columns
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (1001, 1000),
        (2000, 2000),
    ]
    labels_df = connected_components(create_df(spark, {"a": "int", "b": "int"}, edges))
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == [list(range(300)), list(range(1000, 1200))]


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 2)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    random_sets = {
        frozenset(["everywhere", *rng.sample("abcdefghijklmn", rng.randint(3, 10))])
        for _ in range(250)
    }
    ranges = [
        range(200),
        range(50, 250),
        *(range(start, end) for start in range(8) for end in range(12, 36)),
    ]
    ranges += [
        range(size) for size in (38, 39, 63, 64, 65, 66, 106, 107, 108, 128, 129)
    ]
    sets = [*random_sets, *(frozenset(map(str, numbers)) for numbers in ranges)]
    sets_df = create_df(
        spark, {"set_id": "int", "items": "array<string>"}, enumerate(map(sorted, sets))
    )
    actual = [
        (min(a, b), max(a, b), overlap)
        for a, b, overlap, _ in find_similar_sets(sets_df, threshold).collect()
    ]
    pairs = combinations(enumerate(sets), 2)
    assert sorted(actual) == [
        (i, j, len(a & b))
        for (i, a), (j, b) in pairs
        if len(a & b) >= threshold * len(a | b)
    ]


def test_large_set_has_fewer_signatures_than_items(spark):
    items = F.sequence(F.lit(1), F.lit(8_000)).cast("array<string>").alias("items")
    large_set_df = spark.range(1).select(
        F.col("id").alias("set_id"), F.col("id").alias("fingerprint"), items
    )
    assert (
        0
        < generate_signatures(large_set_df, Fraction(3, 5), Fraction(3, 5)).count()
        < 8_000
    )


def test_find_phrases_returns_all_whole_word_matches(spark):
    texts_df = create_df(
        spark,
        {"id": "int", "text": "string"},
        enumerate(["a b c a b", "ab c", "", None]),
    )
    phrases_df = create_df(
        spark, {"phrase": "string"}, [("a b",), ("b c",), ("c",), ("a b c a b c",)]
    )
    actual = values(find_phrases(texts_df, "text", phrases_df), "id", "phrase")
    assert actual == [(0, "a b"), (0, "a b"), (0, "b c"), (0, "c"), (1, "c")]


def test_small_data_optimisations_respect_size_limits(spark):
    assert len(sizing.collect_if_small(spark.range(3), 3)) == 3
    assert sizing.collect_if_small(spark.range(4), 3) is None
    large_df = spark.range(10**9)
    assert sizing.single_partition_if_small(large_df) is large_df
    assert sizing.fits_broadcast(spark.range(10)) and not sizing.fits_broadcast(
        large_df
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
