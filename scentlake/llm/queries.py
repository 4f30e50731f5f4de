"""Queries that run each corpus operator on a full table in a data directory and return a compact, auditable result."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlake.llm import (
    chat_trees,
    language,
    mixing,
    neighbours,
    postings,
    simhash,
    toxicity,
)
from scentlake.llm.contamination import measure_contamination
from scentlake.llm.licences import with_licences
from scentlake.llm.main_text import main_text
from scentlake.llm.repeats import remove_repeated_substrings
from scentlake.llm.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
NEIGHBOURS = 5
QUERY_ID_MODULUS = 50
CHAT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether doc_id hashes to `fold` out of `n_folds` deterministic folds. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _to_sorted_csv(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language switch points, holding out a third of documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "text", "lang"
    )
    return language.with_language(
        docs, language.fit(docs.filter(~F.col("held_out")))
    ).drop("text", "lang")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix with round-robin source weights of 5, 2 and 1."""
    size = mixing.word_count(F.col("text")).alias("size")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", size
    )
    copy_counts = mixing.with_copy_counts(
        doc_sizes, F.col("size"), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text(F.col("html")).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five approximate nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.search(
        neighbours.build_index(vectors, NEIGHBOURS), queries, NEIGHBOURS
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode conversations as prefix trees and compute a digest of each one as decoded from the tokens.

    The vocabulary is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable. If neither
    is set, tokens are raw bytes.
    """
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    return chat_trees.compute_round_trip_digests(
        turns, Path(vocab_dir, CHAT_VOCABULARY) if vocab_dir else None
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated 400-byte substrings, and hash the remaining bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its connected component of near duplicates."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on `docs` using the labels in `data_dir`, holding out a fifth for evaluation."""
    return toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "text"
    )
    return toxicity.with_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and hash the matching item ids."""
    index = postings.build_index(read_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(_to_sorted_csv(F.col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


# DuckDB equivalent of `benchmark_overlap` that compares all sliding windows. Expects views named after the tables.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT kind, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT row_no, width, start, string_agg(word, ' ') OVER (
        PARTITION BY row_no, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts WHERE kind = 'document'),
         (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT row_no, item_id, unnest(range(start, start + width)) AS place
          FROM passages JOIN windows USING (width, phrase))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE kind = 'document'
"""


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of known licence phrases in each document, along with any licence notices detected.

    The score is the highest template coverage of any notice, 0.5 if only phrases match, and 0 if nothing matches.
    """
    phrase_labels = F.col("phrases.label")
    phrase_starts = F.col("phrases.first_word")
    score = F.coalesce(
        F.array_max("notices.coverage"), F.when(F.size("phrases") > 0, 0.5), F.lit(0.0)
    )
    return with_licences(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(phrase_starts).alias("first_word"),
        F.array_max(phrase_starts).alias("last_word"),
        _to_sorted_csv(phrase_labels).alias("base_labels"),
        _to_sorted_csv(F.concat(phrase_labels, "notices.label")).alias("labels"),
        score.alias("score"),
    )
