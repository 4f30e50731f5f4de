import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from scentlake.llm import mixing, queries
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import read_input_rows

DOC_SIZE_SCHEMA = "doc_id bigint, source string, words bigint"


def reference_targets(sizes, weights):
    """Allocate the total size by weight, capping each source at three times its size and redistributing the excess."""
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - 3 * sum(map(sizes.get, capped))
        uncapped_weight = sum(map(weights.get, sizes.keys() - capped))
        targets = {
            source: (
                3 * sizes[source]
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {source: sum(row.size for row in by_source[source]) for source in sources}
    for source, target in reference_targets(
        sizes, dict(zip(sources, (5, 2, 1) * len(sources)))
    ).items():
        source_rows, rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.copies in ({math.floor(rate), math.ceil(rate)} if row.size else {0})
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rows = [(doc_id, "Bcdeé"[doc_id % 5], 1 + doc_id % 17) for doc_id in range(900)]
    rows += [
        (1, "A", 4),
        (2, "empty", 0),
        (3, None, 700),
        (4, None, None),
        *[(None, "d", 5)] * 600,
    ]
    docs = spark.createDataFrame(rows, DOC_SIZE_SCHEMA)
    weighting = mixing.round_robin_weights((5, 2, 1))
    first, second = (
        mixing.with_copy_counts(
            docs.repartition(n_partitions), F.col("words"), weighting, fan_in=12
        ).collect()
        for n_partitions in (1, 5)
    )
    assert len(first) == len(rows) and sort_null_safe(first) == sort_null_safe(second)
    assert_meets_targets(first)


def test_sampling_rate_is_independent_of_document_size(spark):
    rows = [
        (doc_id, "ab"[doc_id % 2], 50 if doc_id % 4 < 2 else 2)
        for doc_id in range(8_000)
    ] + [(0, "unnamed", 0)]
    weighting = mixing.weights_by_name({"a": 3, "b": 17})
    copy_counts_df = mixing.with_copy_counts(
        spark.createDataFrame(rows, DOC_SIZE_SCHEMA), F.col("words"), weighting
    ).filter("words > 0")
    for source, _, avg_copies in (
        copy_counts_df.groupBy("source", "words").avg("copies").collect()
    ):
        assert avg_copies == pytest.approx({"a": 0.3, "b": 1.7}[source], abs=0.04)


def test_handles_edge_case_rows(spark, as_if_large):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(*row, None, "a") for row in make_edge_case_rows()] + [(1, "x\xa0y\x0bz")],
        )
    )
    copy_counts_df = mixing.with_copy_counts(
        docs, mixing.word_count(F.col("text")), mixing.round_robin_weights((5, 2, 1))
    )
    rows = copy_counts_df.collect()
    assert sorted(row.size for row in rows) == [
        0,
        0,
        0,
        0,
        2,
        80,
        80,
        80,
        80,
        80,
        30_000,
    ]
    assert {row.row for row in rows} == {"mine"}
    assert_meets_targets(rows)
    assert sorted(
        row["copy"]
        for row in mixing.explode_copies(copy_counts_df).filter("doc_id = 1").collect()
    ) == [1, 2, 3]


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.with_copy_counts(
            documents(spark, []), F.col("n_chars"), mixing.round_robin_weights([1])
        ).collect()
        == []
    )


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes = {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in read_input_rows(sample_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_meets_targets(rows)
