"""Classify cards to separate perfumes from toiletries, imitations, bundles and samples."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.columns import constant
from scentlake.functions.text import empty_as_null, normalised, pad_with_spaces
from scentlake.operators.phrases import find_phrases
from scentlake.operators.sizing import collect_if_small
from scentlake.sources.scratch import materialised

SAMPLE_WORDS = ["sample", "vial", "mini", "decant"]

# A card that mentions at least this many well-known product lines is classified as a bundle.
MIN_BUNDLE_LINES = 3

# Up to this many terms are inlined as literals; longer lists are matched with a join.
MAX_INLINE_TERMS = 500


def _contains_any_phrase(padded_text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any normalised phrase. The regex branches on initials to limit comparisons."""
    by_initial = groupby(sorted(phrases), key=lambda phrase: phrase[0])
    suffix_patterns = {
        initial: "|".join(phrase[1:] for phrase in group)
        for initial, group in by_initial
    }
    pattern = "|".join(
        f"{initial}(?:{suffixes})" for initial, suffixes in suffix_patterns.items()
    )
    return (
        padded_text.rlike(f" (?=[{''.join(suffix_patterns)}])(?:{pattern}) ")
        if suffix_patterns
        else F.lit(False)
    )


def _with_inlined_terms(
    cards: DataFrame, reject_terms: set[str], line_terms: set[str]
) -> DataFrame:
    text = F.col("_padded")
    padded_lines = constant(
        [f" {line} " for line in sorted(line_terms)], "array<string>"
    )
    matched_lines = F.filter(padded_lines, lambda line: text.contains(line))
    match_cols = {
        "_rejected": _contains_any_phrase(text, reject_terms),
        "n_lines": F.when(
            _contains_any_phrase(text, line_terms), F.size(matched_lines)
        ).otherwise(0),
    }
    return (
        cards.withColumn("_padded", pad_with_spaces("text_norm"))
        .withColumns(match_cols)
        .drop("_padded")
    )


def _with_joined_terms(cards: DataFrame, phrases: DataFrame) -> DataFrame:
    texts = (
        cards.select("text_norm").distinct().withColumn("_digest", F.md5("text_norm"))
    )
    matches_by_text = find_phrases(texts, "text_norm", phrases.distinct()).groupBy(
        "_digest"
    )
    line_phrase = F.when(F.col("kind") == "line", F.col("phrase"))
    match_stats = matches_by_text.agg(
        F.bool_or(F.col("kind") == "reject"), F.count_distinct(line_phrase)
    )
    match_lookup = materialised(match_stats.toDF("_digest", "_rejected", "n_lines"))
    joined = cards.withColumn("_digest", F.md5("text_norm")).join(
        match_lookup, "_digest", "left"
    )
    return joined.withColumn("n_lines", F.zeroifnull("n_lines").cast("int")).drop(
        "_digest"
    )


def _with_term_matches(cards: DataFrame, terms: DataFrame) -> DataFrame:
    """Add _rejected (text_norm contains a reject term) and n_lines (its count of distinct product line terms)."""
    phrases = terms.select(normalised("term").alias("phrase"), "kind").filter(
        F.col("phrase") != ""
    )
    collected_terms = collect_if_small(phrases, MAX_INLINE_TERMS)
    if collected_terms is None:
        return _with_joined_terms(cards, phrases)
    reject_terms, line_terms = (
        {term.phrase for term in collected_terms if term.kind == kind}
        for kind in ("reject", "line")
    )
    return _with_inlined_terms(cards, reject_terms, line_terms)


def screen_cards(cards: DataFrame, terms: DataFrame) -> DataFrame:
    """Add text_norm, n_lines and verdict, which is 'ok' for a card that may be a perfume bottle."""
    text = normalised(F.coalesce(empty_as_null("card_text"), "title", F.lit("")))
    verdict = (
        F.when(F.col("title").isNull(), "no_title")
        .when(F.col("_rejected"), "not_product")
        .when(F.col("n_lines") >= MIN_BUNDLE_LINES, "bundle")
        .when(
            _contains_any_phrase(pad_with_spaces("text_norm"), SAMPLE_WORDS), "sample"
        )
        .otherwise("ok")
    )
    annotated_cards = _with_term_matches(cards.withColumn("text_norm", text), terms)
    return annotated_cards.withColumn("verdict", verdict).drop("_rejected")
