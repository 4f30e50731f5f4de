import zlib

import pytest

from scentlake.llm import queries, toxicity
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import read_input_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed, insult="blörgwit"):
    """Generate synthetic text containing a made-up insult."""
    return f"{prose(seed, 30)} {insult} {prose(-seed, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, prose(doc_id, 60) if doc_id % 5 else make_toxic_text(doc_id))
        for doc_id in range(1, 300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1, 300)] + [
        (5, 0),
        (None, 1),
        (7, None),
        (9001, 0),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    return toxicity.fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_detects_obfuscated_and_end_of_document_insults(spark, model):
    texts = [
        make_toxic_text(1_000),
        make_toxic_text(1_001, "***BLÖRGWITS!!!"),
        prose(1, 20_000) + " blörgwit" * 400,
        prose(1_002, 60),
    ]
    scored_df = toxicity.with_toxicity(
        documents(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 1, 0]


def test_scores_and_retains_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (1, make_toxic_text(1))])
    )
    scored_rows = toxicity.with_toxicity(docs_df, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id == 1)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert [
        row.score for row in toxicity.remove_toxic_docs(docs_df, model).collect()
    ] == ["mine"] * len(make_edge_case_rows())
    assert toxicity.with_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, max_labelled, score",
    [
        ([], 9, 0.25),
        ([(1, 0), (2, 0)], 9, 0.125),
        ([(1, 1), (2, 1)], 9, 0.625),
        ([(1, 1), (2, 1), (7, 1)], 1, 0.5),
    ],
)
def test_single_class_training_falls_back_to_smoothed_prior(
    spark, labels, max_labelled, score
):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = toxicity.fit(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_labelled
    )
    assert [
        row.score for row in toxicity.with_toxicity(docs_df, model).collect()
    ] == pytest.approx([score] * 2)


def test_held_out_precision_and_recall_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        label["doc_id"]: label["toxic"] for label in read_input_rows(data_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    label_pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        label_pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.85
        and true_positives / (true_positives + false_positives) > 0.95
    )
