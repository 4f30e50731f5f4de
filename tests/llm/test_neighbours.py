import math

import numpy as np
import pytest

from scentlake.llm import neighbours, queries, routing
from tests.support import read_input_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, 12))[rng.integers(40, size=count)] + 0.4 * rng.normal(
        size=(count, 12)
    )


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_recall(results, matrix):
    """Validate all ranks and scores, then return recall@5 against the exact nearest neighbours."""
    similarities = unit(matrix) @ unit(matrix).T
    hits = 0
    np.fill_diagonal(similarities, -2)
    for query_id in {row.query_id for row in results}:
        query_rows = sorted(row for row in results if row.query_id == query_id)
        ids = [row.vec_id for row in query_rows]
        assert [row.rank for row in query_rows] == [1, 2, 3, 4, 5]
        assert [row.score for row in query_rows] == pytest.approx(
            sorted(similarities[query_id, ids], reverse=True), abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-similarities[query_id])[:5]))
    return hits / len(results)


def test_graph_partitions_are_balanced_and_router_colocates_neighbours():
    unit_vectors = unit(make_clustered_vectors(3_000))
    graph = routing.build_knn_graph(unit_vectors)
    partition_ids = routing.partition_graph(
        unit_vectors, graph, 10, np.random.default_rng(0)
    )
    assert np.bincount(partition_ids).max() <= math.ceil(routing.MAX_IMBALANCE * 300)
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9
    predicted_ids = (
        routing.train_router(unit_vectors, 10, seed=0)
        .log_chances(unit_vectors)
        .argmax(axis=1)
    )
    assert (
        predicted_ids[graph] == predicted_ids[:, None]
    ).mean() > 0.85 and np.bincount(predicted_ids).max() < 450


def test_routes_rank_home_partition_first_then_by_joint_probability():
    def make_constant_router(*probabilities):
        return routing.Router(np.zeros((1, len(probabilities))), np.log(probabilities))

    tree = routing.RouterTree(
        make_constant_router(0.4, 0.5, 0.1),
        [
            make_constant_router(1.0),
            make_constant_router(0.1, 0.5, 0.4),
            make_constant_router(0.3, 0.7),
        ],
    )
    assert tree.homes(np.ones((1, 1))).tolist() == [2]
    assert tree.routes(np.ones((1, 1))).tolist() == [[2, 0, 3, 5, 1, 4]]


def test_partition_count_exceeds_single_sample_limit_and_near_duplicates_are_split(
    spark, as_if_large
):
    near_duplicates = 1 + 1e-3 * np.random.default_rng(1).normal(size=(2_000, 12))
    matrix = np.concatenate([make_clustered_vectors(4_000), near_duplicates])
    sample_rows = 400
    embeddings_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), EMBEDDING_SCHEMA
    )
    index = neighbours.build_index(embeddings_df, 5, sample_rows=sample_rows)
    sizes = [count for _, count in index.members.groupBy("part").count().collect()]
    assert (
        sum(sizes) == 6_000
        and max(sizes) < 400
        and len(sizes) > 2 * sample_rows // routing.MIN_SAMPLE_PER_PART
    )
    assert (
        compute_recall(
            neighbours.search(
                index, embeddings_df.filter("vec_id % 20 = 0"), 5
            ).collect(),
            matrix,
        )
        > 0.93
    )


def test_few_probes_reach_target_recall_regardless_of_tile_size(spark):
    matrix = make_clustered_vectors(2_000)
    embeddings_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), EMBEDDING_SCHEMA
    )
    index = neighbours.build_index(embeddings_df, 5, sample_rows=1_000)
    query_df = embeddings_df.filter("vec_id % 10 = 0")
    assert index.members.count() == 2_000 and index.probes <= index.router.n_parts / 4
    results, tiled_results = (
        sorted(neighbours.search(index, query_df, 5, tile_rows).collect())
        for tile_rows in (5_000, 20)
    )
    assert (
        results == tiled_results
        and len(results) == 1_000
        and compute_recall(results, matrix) > 0.93
    )


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    matrix = np.concatenate([make_clustered_vectors(600), np.ones((300, 12))])
    embeddings_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), EMBEDDING_SCHEMA
    )
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df, 3),
        embeddings_df.filter("vec_id IN (601, 850)"),
        3,
        tile_rows=100,
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [
        600,
        602,
        603,
        600,
        601,
        602,
    ]


def test_prunes_duplicate_vectors_that_cannot_reach_top_k(spark, as_if_large):
    rows = [(vec_id, [1.0, 2.0]) for vec_id in range(500)] + [
        (vec_id, [2.0, 1.0]) for vec_id in range(500, 504)
    ]
    pruned_df = neighbours.prune_duplicate_vectors(
        spark.createDataFrame([*rows, (600, [1.0])], EMBEDDING_SCHEMA).repartition(5), 3
    )
    assert sorted(row.vec_id for row in pruned_df.collect()) == [
        0,
        1,
        2,
        3,
        500,
        501,
        502,
        503,
        600,
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (1, [3e200, 4e200]),
        (2, [5.0]),
        (2, [9.0, 9.0]),
        (3, [-3.0, -4.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [3.0, 4.0])],
        EMBEDDING_SCHEMA,
    )
    embeddings_df = embeddings_df.selectExpr("*", "'mine' AS part", "'mine' AS score")
    results = neighbours.search(
        neighbours.build_index(embeddings_df, 5),
        embeddings_df.filter("vec_id % 10 = 0"),
        5,
    ).collect()
    assert sorted(results) == [
        (0, 1, 1, pytest.approx(1.0)),
        (0, 2, 2, 0.6),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    rows = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    assert neighbours.search(neighbours.build_index(rows, 5), rows, 5).collect() == []


def test_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(
        read_input_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    results = queries.nearest_embeddings(spark, data_dir).collect()
    assert {row.query_id for row in results} == set(range(0, len(matrix), 50))
    assert compute_recall(results, matrix) >= 0.9
