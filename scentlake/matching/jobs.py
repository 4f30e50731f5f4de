"""Matching jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlake.matching import scoring, sizes, targets
from scentlake.matching.catalogue_search import find_best_entries
from scentlake.matching.first_hit import find_first_hits, extract_text_prices
from scentlake.matching.screening import screen_cards
from scentlake.matching.verdicts import evaluate_thresholds
from scentlake.sources.inputs import read_for_parsing, read_input


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.deduplicate_cards(read_for_parsing(spark, data_dir, "search_cards"))


def _read_match_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "match_terms")


def _score_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_searched_entries(
        _read_cards(spark, data_dir),
        match_targets(spark, data_dir),
        _read_match_terms(spark, data_dir),
    )


def search_requests(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Build store search terms per catalogue entry and market; `limit` keeps the first entries for a trial run.

    Returns one row for the USA and one for the UAE, ready for a fetcher to insert into a URL. US
    searches omit the size because listings for imitations tend to include it.
    """
    return targets.build_search_terms(
        targets.limit_catalogue(read_input(spark, data_dir, "catalogue"), limit)
    )


def match_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue entry's normalised brand and name, name tokens, variant and allowed bottle sizes.

    Cards are matched against these targets. Entries whose brand or name has no Latin letter or digit
    cannot be matched and are excluded.
    """
    return targets.prepare_targets(read_input(spark, data_dir, "catalogue"))


def card_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each result card as a possible perfume bottle or as a toiletry, imitation, bundle or sample.

    These other products use the perfume's name but have very different prices. verdict is ok, no_title,
    not_product, bundle or sample; the screening terms come from the match_terms table.
    """
    return screen_cards(
        _read_cards(spark, data_dir), _read_match_terms(spark, data_dir)
    ).select("card_id", "text_norm", "n_lines", "verdict")


def card_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sizes on each result card against its entry's allowed sizes.

    Only the title and badges are parsed, since the rest of a card lists sizes that are not on offer. size_verdict
    is match (within 12%), conflict, unknown if the card has no size, or null if the entry has none.
    """
    cards = _read_cards(spark, data_dir).withColumn("sizes", sizes.extract_card_sizes())
    validated = sizes.with_size_verdict(
        cards.join(match_targets(spark, data_dir), "entry_id")
    )
    return validated.select(
        "card_id",
        "entry_id",
        F.size("sizes").alias("n_sizes"),
        "closest_ml",
        "size_verdict",
    )


def card_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each result card against the product that was searched for.

    Brand, name, concentration and size add or subtract points. A card that fails screening, lacks the
    brand or has too little name token overlap scores -999. Use this job to debug incorrect matches.
    """
    return _score_cards(spark, data_dir).select(
        "card_id", "entry_id", "overlap", "score"
    )


def best_card_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best card for each search that has at least one confident match.

    Cards in the first 60 positions that score 2 or more are ranked by highest score, then closest size, then
    page position. A missing price is preferable to the price of the wrong product.
    """
    candidates = scoring.filter_candidates(_score_cards(spark, data_dir))
    sort_order = [*scoring.candidate_sort_order(), "card_id"]
    return scoring.winners(
        candidates, sort_order, keep=["card_id", "card_pos", "title", "score"]
    )


def match_threshold_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each possible score threshold against the manual labels."""
    return evaluate_thresholds(
        _score_cards(spark, data_dir), read_input(spark, data_dir, "card_labels")
    )


def catalogue_wide_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each card to a catalogue entry, regardless of which search returned the card.

    A search often returns related products whose prices would otherwise be discarded. Entries are
    candidates if their brand and name appear in the title; own_search indicates whether the best match
    is the entry that was searched for.
    """
    return find_best_entries(
        _read_cards(spark, data_dir),
        match_targets(spark, data_dir),
        _read_match_terms(spark, data_dir),
    )


def first_hit_card_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a card for each search using the legacy first-hit rules.

    Kept to reproduce historical data. Tier 1 is the first of the top 15 cards whose title matches brand, line,
    concentration and size; tier 2 is the first of the top five with brand and line anywhere in its text.
    """
    return find_first_hits(
        read_for_parsing(spark, data_dir, "search_cards"),
        read_input(spark, data_dir, "catalogue"),
    )


def card_text_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's price using the legacy text rules.

    Kept for cards whose markup was not saved. rule ranges from 1 (the store's own captioned price) to 5
    (any dollar amount on the card).
    """
    return extract_text_prices(_read_cards(spark, data_dir))
