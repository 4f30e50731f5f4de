import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from scentlake.llm import queries
from scentlake.llm.repeats import remove_repeated_substrings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    prose,
    with_conflicting_columns,
)
from tests.support import read_input_rows


def brute_force_deduplicate(texts, window):
    """Yield the retained bytes and number of removed spans for each text by counting every byte window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\x01" * window
        yield bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        ), sum(removed for removed, _ in groupby(removal_mask))


def assert_equals_brute_force(spark, rows, window, **options):
    result_df = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows)), window, **options
    )
    expected = [
        (*row, *deduplicated, "mine")
        for row, deduplicated in zip(
            rows, brute_force_deduplicate([text for _, text in rows], window)
        )
    ]
    actual = result_df.selectExpr(
        "doc_id", "text", "kept_bytes", "size(removed_spans)", "spans"
    ).collect()
    assert sort_null_safe(actual) == sort_null_safe(expected)


def test_handles_boundaries_overlaps_and_edge_cases(spark, as_if_large):
    passage = prose("shared", 100)
    texts = [
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"[{passage[401:800]}]",
        f"{{{passage[401:800]}}}",
        "a" * 400,
        "b" * 401,
        "xyz" * 2_000,
        f"{prose(1, 70)}|{prose(2, 70)}|{prose(1, 70)}",
        "short copy",
        "short copy",
    ]
    assert_equals_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 400)


@pytest.mark.parametrize("window, max_pieces", [(1, 2_000), (12, 2_000), (40, 1)])
def test_removes_dense_repeats_regardless_of_shard_size(spark, window, max_pieces):
    rng = random.Random(window)
    parts = ["a", "b", "é", "ab" * 9, prose("common", 6), prose("usual", 4)]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(25))))
        for doc_id in range(150)
    ]
    assert_equals_brute_force(spark, rows, window, max_pieces_per_anchor=max_pieces)


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, [(1, "0123abcd"), (2, "efgh4567"), (3, "abcdefgh")], partitions=1
    )
    assert (
        remove_repeated_substrings(docs_df, 8).filter("kept_text = text").count() == 3
    )


def test_kept_text_drops_partial_utf8_characters(spark):
    result = (
        remove_repeated_substrings(documents(spark, [(1, "1abcé!"), (2, "2abcè?")]), 4)
        .orderBy("doc_id")
        .first()
    )
    assert (result.removed_spans, result.kept_bytes, result.kept_text) == (
        [(1, 5)],
        b"1\xa9!",
        "1!",
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_documents(spark, small_dir):
    docs = read_input_rows(small_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size := len(doc["text"].encode()),
            size - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (kept_bytes, span_count) in zip(
            docs, brute_force_deduplicate([doc["text"] for doc in docs], 400)
        )
    ]
    assert any(row[2] for row in expected)
    assert sort_null_safe(
        queries.repeated_passages(spark, small_dir).collect()
    ) == sort_null_safe(expected)


def test_deduplicates_common_passage_across_shards(spark):
    passage = prose("everywhere", 70)
    rows = [
        (doc_id, f"{prose(doc_id, 20)} {passage} {prose(-doc_id, 20)}")
        for doc_id in range(1, 200)
    ]
    assert_equals_brute_force(spark, rows, 400, max_pieces_per_anchor=20)
