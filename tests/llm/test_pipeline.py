from pathlib import Path

import pytest

import corpus_pipeline
from scentlake.llm.tables import stored
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    prose,
    with_conflicting_columns,
)
from tests.outages import losing_shuffle_output

CLEAN_DOC_IDS = range(1, 161)
TOXIC_DOC_IDS = range(201, 241)
PASSAGE = prose("passage", 51)
LEAK = prose("leak", 15)
ORIGINAL = prose("original", 3_000)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus with one case per stage and return its directory. The toxic term is an invented word."""
    path = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, prose(doc_id, 60)) for doc_id in CLEAN_DOC_IDS]
    rows += [(doc_id, f"{prose(doc_id, 60)} blörgwit") for doc_id in TOXIC_DOC_IDS]
    rows += [(301, ORIGINAL), (302, ORIGINAL), (303, f"{ORIGINAL} indeed")]
    rows += [
        (doc_id, f"{prose(doc_id, 40)}{doc_id}{PASSAGE}{doc_id % 2}")
        for doc_id in (401, 402)
    ] + [(403, PASSAGE)]
    rows += [(501, f"{prose(501, 40)} {LEAK}")]
    rows_with_source = [
        (*row, "north", ["a", "b", None][i % 3])
        for i, row in enumerate(rows + make_edge_case_rows())
    ]
    with_conflicting_columns(documents(spark, rows_with_source)).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in TOXIC_DOC_IDS))
        for doc_id in (*CLEAN_DOC_IDS, *TOXIC_DOC_IDS)
    ]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame([(1, LEAK)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids = [row.doc_id for row in docs.collect()]
    removed_ids_per_stage = [
        TOXIC_DOC_IDS,
        [302, 303, 9002, 9003, 9005, None],
        [403],
        [501],
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_per_stage):
        filtered_df = stored(stage(spark, docs, folder))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert filtered_df.dtypes == docs.dtypes
        assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )
        docs = filtered_df

    rows = {row.doc_id: row for row in docs.collect()}
    assert rows[401].text == f"{prose(401, 40)}4011" and rows[1].text == prose(1, 60)
    assert all(
        row.n_chars == (row.text and len(row.text)) and row.key == row.doc == "mine"
        for row in rows.values()
    )

    mixed_df = corpus_pipeline.mix_sources(spark, docs.filter("doc_id < 300"), folder)
    size_by_source = dict(mixed_df.groupBy("source").sum("size").collect())
    assert size_by_source == {"a": 6_000, "b": 2_400, None: 1_200}


def test_empty_corpus_returns_no_rows(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stage_leaves_only_filter_decisions_in_checkpoint_dir(spark, folder):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    corpus_pipeline.drop_contaminated(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_result_is_unchanged_after_shuffle_output_loss(spark, folder):
    with losing_shuffle_output(spark):
        recovered_rows = corpus_pipeline.run(spark, folder).collect()
    assert sort_null_safe(recovered_rows) == sort_null_safe(
        corpus_pipeline.run(spark, folder).collect()
    )


def test_full_run_applies_all_stages_and_cleans_up_intermediate_output(spark, folder):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    mixed_df = corpus_pipeline.run(spark, folder)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    sampled_ids = {row.doc_id for row in mixed_df.select("doc_id").collect()}
    assert sampled_ids & set(CLEAN_DOC_IDS) and sampled_ids.isdisjoint(
        [*TOXIC_DOC_IDS, 302, 303, 403, 501]
    )
