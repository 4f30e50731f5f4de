"""Benchmark decontamination: find passages from test items in a training corpus using its inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.llm import postings
from scentlake.llm.spans import merge_spans
from scentlake.llm.tables import (
    materialise_and_clean_up,
    pack_rows,
    stored,
    text_key,
    unpack_rows,
)

WINDOW_WORDS = 10


def extract_item_ngrams(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return item_id and phrase for each item's distinct n-grams of `window` words. A shorter item is one n-gram."""
    tokenized = items.select(
        "item_id", postings.words(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window), " ")
    )
    return tokenized.select("item_id", F.explode(phrases).alias("phrase")).distinct()


def measure_contamination(
    index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Measure the n-gram overlap between each indexed document and the benchmark `items` (item_id, text).

    Returns doc_id, n_words, hit_spans (start and exclusive end of the merged word spans covered by n-gram matches),
    n_hit (the number of words in those spans) and item_ids (the items with a matching n-gram, sorted). A match may
    contain up to `slop` intervening words.

    Null texts have no words, and items without words have no n-grams. Every corpus row gets a result, including
    duplicates. Duplicate items count once; an item with a null ID produces hits but is omitted from item_ids.
    """
    ngrams = stored(extract_item_ngrams(items, window))
    matches = postings.search(index, ngrams, slop).join(ngrams, "phrase")
    hits = matches.groupBy("key").agg(
        merge_spans(F.col("first_word"), F.col("last_word") + 1).alias("hit_spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    spans, item_ids = (
        F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")
    )
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    docs_with_hits = postings.get_indexed_documents(index).join(
        stored(hits), "key", "left"
    )
    return docs_with_hits.select(
        "key.doc_id",
        "n_words",
        spans.alias("hit_spans"),
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
    )


def remove_contaminated_docs(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the rows of `docs` (doc_id, text) in which `measure_contamination` finds no hits, keeping all columns."""
    ngrams = extract_item_ngrams(items, window)
    contaminated_keys = materialise_and_clean_up(
        lambda: postings.search(postings.build_index(docs), ngrams, slop)
        .select("key")
        .distinct()
    )
    return unpack_rows(
        pack_rows(docs, key=text_key()).join(contaminated_keys, "key", "left_anti")
    )
