import os
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scentlake.llm import queries
from scentlake.llm.automaton import SuffixAutomaton
from scentlake.llm.licence_texts import PHRASES, TEMPLATES
from scentlake.llm.licences import LicenceScanner, with_licences
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    prose,
    with_conflicting_columns,
)
from tests.support import read_input_rows

SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=10)


def common_suffix_length(left, right):
    return len(os.path.commonprefix([left[::-1], right[::-1]]))


@settings(deadline=None, database=None)
@given(
    st.lists(SEQUENCES, min_size=1, max_size=4),
    st.lists(st.integers(0, 3), max_size=15),
)
def test_suffix_automaton_finds_all_occurrences(sequences, tokens):
    automaton = SuffixAutomaton(sequences)
    for n_consumed, (state, length) in enumerate(
        automaton.matching_statistics(tokens), 1
    ):
        expected = [
            (
                sequence_id,
                end,
                common_suffix_length(sequence[:end], tokens[:n_consumed]),
            )
            for sequence_id, sequence in enumerate(sequences)
            for end in range(1, len(sequence) + 1)
        ]
        assert length == max(suffix_length for _, _, suffix_length in expected)
        assert sorted(automaton.occurrences(state, length, 2)) == [
            match for match in expected if match[2] >= 2
        ]


def notices(text, scanner=None):
    return (scanner or LicenceScanner()).scan(pa.array([text]))[0].as_py()["notices"]


@pytest.mark.parametrize("label, text", TEMPLATES)
def test_each_template_matches_only_its_own_licence(label, text):
    assert [
        (notice["label"], notice["coverage"])
        for notice in notices(text.upper().replace(" ", "\n# "))
    ] == [(label, 1)]


def test_matches_are_chained_across_substitutions_and_insertions():
    scanner = LicenceScanner([], [("letters", " ".join("abcdefghijklmnopqrst"))])
    (notice,) = notices(" ".join("zzabcdefzhijklzzzzmnopqrsz"), scanner)
    assert (notice["first_word"], notice["last_word"], notice["coverage"]) == (
        2,
        24,
        0.9,
    )
    assert [tuple(span.values()) for span in notice["template_spans"]] == [
        (0, 6),
        (7, 12),
        (12, 19),
    ]
    for non_match in (
        "klmnopqrstabcdefghij",
        "abcdefghij" + "z" * 13 + "klmnopqrst",
        "abcdefghij" * 3,
    ):
        assert notices(" ".join(non_match), scanner) == []


def test_short_notice_requires_full_match():
    assert (
        notices(
            "Licensed under the Apache License, Version 1.1, and not under the MIT flag"
        )
        == []
    )


def reference_findings(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for label, phrase in PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_findings_match_reference_on_edge_case_rows(spark, tmp_path):
    texts = [
        "cc cc BY cc-by-nc",
        "ends in cc",
        "by chance",
        "all rights reservedé",
        prose(1, 50_000) + " CC_BY",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows, partitions=1))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    findings = queries.licence_findings(spark, str(tmp_path)).collect()
    assert sort_null_safe(row[:6] for row in findings) == sort_null_safe(
        reference_findings(*row) for row in rows
    )
    assert {row.doc_id: row[6:] for row in findings if row.score} == {
        0: ("cc-by,cc-by-nc", 1.0),
        4: ("cc-by", 0.5),
    }
    assert (
        with_licences(docs.filter("text IS NULL")).select("result", "n_words").collect()
        == [("mine", 0)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert with_licences(documents(spark, [])).collect() == []


def test_findings_match_reference_on_sample_data(spark, sample_dir):
    docs = read_input_rows(sample_dir, "documents")
    findings = queries.licence_findings(spark, sample_dir).collect()
    assert sort_null_safe(row[:6] for row in findings) == sort_null_safe(
        reference_findings(doc["doc_id"], doc["text"]) for doc in docs
    )
    mit_doc_ids = {
        doc["doc_id"] for doc in docs if "under the MIT License" in doc["text"]
    }
    assert mit_doc_ids and mit_doc_ids == {
        row.doc_id for row in findings if "mit" in row.labels.split(",")
    }
