import random
from collections import Counter
from itertools import combinations

import duckdb
import pytest

from scentlake.llm import postings, queries
from scentlake.llm.contamination import measure_contamination, remove_contaminated_docs
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_null_safe,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"
NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def brute_force_matches(texts, phrase, slop):
    """Yield the shortest match around each occurrence of the phrase's rarest word, using exhaustive search."""
    terms = phrase.split()
    counts = Counter(word for text in texts for word in text.split())
    pivot = min(range(len(terms)), key=lambda position: counts[terms[position]])
    for doc_id, words in enumerate(map(str.split, texts)):
        spans = {}
        for first in range(len(words)):
            for rest in combinations(
                range(first + 1, min(first + len(terms) + slop, len(words))),
                len(terms) - 1,
            ):
                positions = (first, *rest)
                if [words[position] for position in positions] == terms:
                    spans.setdefault(positions[pivot], []).append(
                        (positions[-1] - first, first, positions[-1])
                    )
        yield from (
            (doc_id, phrase, *min(candidates)[1:]) for candidates in spans.values()
        )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_over_many_segments_and_blocks(
    spark, as_if_large, slop
):
    rng = random.Random(slop)
    texts = [
        " ".join(rng.choices("aaaabbbccd", k=rng.randrange(30))) for _ in range(40)
    ] + ["x y", "z"]
    phrases = {
        " ".join(rng.choices("abcd", k=rng.randint(1, 4))) for _ in range(40)
    } | {"a q", "x y z", "y x"}
    index = postings.build_index(
        documents(spark, list(enumerate(texts))), segment_bytes=150
    )
    phrases_df = spark.createDataFrame(
        [(phrase,) for phrase in [*phrases, None, ""]], "phrase string"
    )
    matches_df = postings.search(index, phrases_df, slop, phrases_per_block=15)
    expected = [
        match
        for phrase in phrases
        for match in brute_force_matches(texts, phrase, slop)
    ]
    assert sort_null_safe(
        matches_df.select("key.doc_id", "phrase", "first_word", "last_word").collect()
    ) == sort_null_safe(expected)


def test_finds_expected_hits_and_removes_contaminated_docs(spark):
    rows = [
        (1, f"Zero: {NUMBER_WORDS_TEXT.upper()}!"),
        (2, "one two three four five six seven eight nine"),
        (3, "so, Größe-7? größe 7, and größe_7"),
        (4, "unlisted"),
        (5, None),
    ]
    items = [
        (10, NUMBER_WORDS_TEXT),
        (10, NUMBER_WORDS_TEXT),
        (9, "größe 7"),
        (11, "Größe"),
        (None, "unlisted"),
        (12, None),
        (13, "?"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = spark.createDataFrame(items, ITEM_SCHEMA)
    assert sorted(
        measure_contamination(postings.build_index(docs), items).collect()
    ) == [
        (1, 13, [(1, 13)], 12, [10]),
        (2, 9, [], 0, []),
        (3, 8, [(1, 5), (6, 8)], 6, [9, 11]),
        (4, 1, [(0, 1)], 1, []),
        (5, 0, [], 0, []),
    ]
    assert sorted(
        remove_contaminated_docs(docs, items).select("doc_id", "key").collect()
    ) == [(2, "mine"), (5, "mine")]


def assert_overlap_matches_sql(spark, data_dir, glob_suffix):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet{glob_suffix}'"
            )
        expected = (
            connection.sql(queries.BENCHMARK_OVERLAP_SQL).to_arrow_table().to_pylist()
        )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_rows(queries.benchmark_overlap(spark, str(data_dir))), expected
    )


def test_overlap_matches_sql_on_sample_data(spark, sample_dir):
    assert_overlap_matches_sql(spark, sample_dir, "")


def test_overlap_matches_sql_on_edge_case_rows(spark, tmp_path):
    items = [
        (2, prose("twice", 30)),
        (10, prose("twice", 9)),
        (3, prose("one of two", 12)),
        (4, prose("nameless", 10)),
    ]
    documents(spark, [*make_edge_case_rows(), (1, "la " * 5_000)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(
        [*items, (5, "la " * 11), (6, None)], ITEM_SCHEMA
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert_overlap_matches_sql(spark, tmp_path, "/*.parquet")


@pytest.mark.parametrize(
    "rows, items",
    [
        ([], [(1, NUMBER_WORDS_TEXT)]),
        ([(1, NUMBER_WORDS_TEXT)], []),
        ([(1, None)], [(1, NUMBER_WORDS_TEXT)]),
    ],
)
def test_empty_tables_and_null_text_have_no_hits(spark, rows, items):
    result_df = measure_contamination(
        postings.build_index(documents(spark, rows)),
        spark.createDataFrame(items, ITEM_SCHEMA),
    )
    assert [row.n_hit for row in result_df.collect()] == [0] * len(rows)
