import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from scentlake.llm import language, queries
from scentlake.llm.chains import forward_backward
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import read_input_rows


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    label_marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        emission_scores = np.array(
            [emissions[range(start, end), path].sum() for path in paths]
        )
        path_weights = np.exp(
            emission_scores + [transitions[path[:-1], path[1:]].sum() for path in paths]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            label_marginals[range(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, transitions, lengths)
    assert np.allclose(actual.labels, label_marginals) and np.allclose(
        actual.transitions, transition_counts
    )


def make_text_with_shared_word(seed, n_words, lang):
    """Generate text with `n_words` words on each side of a word shared by all languages."""
    return f"{prose(seed, n_words, lang)} ok {prose(seed + 1_000, n_words, lang)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_text_with_shared_word(seed, 40, lang), lang)
        for seed in range(60)
        for lang in SYLLABLES
    ]
    rows += [*make_edge_case_rows(), (1, None, "mute"), (2, "4", "digits")]
    return language.fit(with_conflicting_columns(documents(spark, rows)))


def predict_languages(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)), partitions=1)
    return (
        language.with_language(docs, model)
        .orderBy("doc_id")
        .select("lang_pred", "score", "spans")
        .collect()
    )


def test_detects_language_switch_and_labels_shared_word_from_context(spark, model):
    north_text = make_text_with_shared_word(100, 5, "north")
    south_text = make_text_with_shared_word(100, 14, "south")
    (prediction,) = predict_languages(
        spark, model, [f"{north_text} 2024 {south_text.upper()}"]
    )
    assert prediction.spans == [("north", 0, 11), ("south", 11, 29)]
    assert (prediction.lang_pred, prediction.score) == (
        "south",
        pytest.approx(29 / 40, abs=0.02),
    )
    assert (np.diag(model.transitions) == model.transitions.max(axis=1)).all()


def test_long_text_is_scored_without_truncation(spark, model):
    (prediction,) = predict_languages(
        spark, model, [f"{prose(1, 20_000)} {prose(2, 21_000, 'east')}"]
    )
    assert (prediction.lang_pred, prediction.score) == (
        "east",
        pytest.approx(21 / 41, abs=0.01),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", "12 + 3 — € ½"])
        == [("und", 0.0, [])] * 3
    )
    assert all(
        row.lang_pred in SYLLABLES
        for row in predict_languages(spark, model, ["x", "漢字", "«é»"])
    )
    assert predict_languages(spark, model, []) == []


def test_handles_edge_case_rows(spark, model):
    predictions = language.with_language(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    ).collect()
    assert sorted(row.lang_pred for row in predictions) == ["north"] * 6 + ["und"] * 4
    assert {row.label for row in predictions} == {"mine"}


def test_empty_training_set_predicts_undetermined(spark):
    assert predict_languages(spark, language.fit(documents(spark, [])), ["word"]) == [
        ("und", 0.0, [("und", 0, 1)])
    ]


def test_fit_rejects_too_many_languages(spark):
    docs = documents(spark, [(0, prose(0, 40, lang), lang) for lang in SYLLABLES])
    assert language.fit(docs, max_languages=3).languages == sorted(SYLLABLES)
    with pytest.raises(ValueError, match="more than 2 values"):
        language.fit(docs, max_languages=2)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_input_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
