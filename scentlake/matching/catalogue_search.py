"""Match cards against the whole catalogue using only equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.matching.scoring import (
    filter_confident_matches,
    with_card_features,
    with_score,
)
from scentlake.operators.keyed import first_per_key
from scentlake.operators.phrases import find_phrases
from scentlake.operators.rows import with_pushdown_barrier
from scentlake.sources.scratch import materialised

_PRODUCT_NAME_KEYS = ["brand_norm", "name_norm"]


def _find_products_in_titles(cards: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return a row per card_id and combination of catalogue brand and name found in the card's title."""
    phrases = profiles.unpivot([], _PRODUCT_NAME_KEYS, "role", "phrase").distinct()
    phrase_matches = find_phrases(
        cards.select("card_id", "title_norm"), "title_norm", phrases
    )
    matches_by_card = phrase_matches.groupBy("card_id").agg(
        *(
            F.collect_set(F.when(F.col("role") == role, F.col("phrase"))).alias(role)
            for role in _PRODUCT_NAME_KEYS
        )
    )
    return matches_by_card.withColumn("brand_norm", F.explode("brand_norm")).withColumn(
        "name_norm", F.explode("name_norm")
    )


def find_best_entries(
    cards: DataFrame, targets: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return each card's highest-scoring entry among those whose brand and name both appear in its title.

    The join key includes both brand and name, which avoids row explosion from large brands or names
    shared by many brands. Entries with identical scoring attributes are deduplicated before scoring.
    """
    profile_cols = [name for name in targets.columns if name != "entry_id"]
    distinct_targets = targets.groupBy(*profile_cols).agg(
        F.min("entry_id").alias("matched_entry_id"), F.count("*").alias("n_entries")
    )
    profiles = materialised(distinct_targets)
    valid_cards = with_pushdown_barrier(
        with_card_features(cards, terms), "verdict"
    ).filter(F.col("verdict") == "ok")
    card_features = materialised(
        valid_cards.select(
            "card_id", "entry_id", "verdict", "text_norm", "title_norm", "sizes"
        )
    )

    pairs = (
        _find_products_in_titles(card_features, profiles)
        .join(profiles, _PRODUCT_NAME_KEYS)
        .join(card_features, "card_id")
    )
    candidates = filter_confident_matches(with_score(pairs)).select(
        "card_id",
        "entry_id",
        "matched_entry_id",
        "score",
        "n_entries",
        F.length("name_norm").alias("name_length"),
    )
    sort_order = [-F.col("score"), -F.col("name_length"), "matched_entry_id"]
    best_matches = first_per_key(
        candidates, ["card_id"], sort_order, n_candidates=F.sum("n_entries")
    )
    is_searched_entry = F.col("matched_entry_id") == F.col("entry_id")
    return best_matches.select(
        "card_id",
        "matched_entry_id",
        "score",
        "n_candidates",
        is_searched_entry.alias("own_search"),
    )
