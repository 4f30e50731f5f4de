"""Score result cards against catalogue entries and select the best match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.columns import lookup
from scentlake.functions.text import normalised, null_as_empty, pad_with_spaces
from scentlake.matching.screening import screen_cards
from scentlake.matching.sizes import extract_card_sizes, with_size_verdict
from scentlake.operators.keyed import first_per_key, splittable_join
from scentlake.operators.rows import with_pushdown_barrier
from scentlake.schemas import SEARCH_KEY_SCHEMA

REJECTED_SCORE = -999
MIN_CONFIDENT_SCORE = 2
MIN_TOKEN_PERCENT = 45

# Only this many top result positions are candidates for the entry that was searched for.
MAX_CANDIDATE_POSITIONS = 60

# Points for match signals in a card's text; each name token in its title adds one more.
BRAND_POINTS = 1
FULL_NAME_POINTS = 8
VARIANT_POINTS = 1
TINY_BOTTLE_POINTS = -8
SIZE_VERDICT_POINTS = {"match": 6, "conflict": -6, "unknown": -2}
# Points when the closest size's relative error is below each threshold; larger errors get the penalty.
SIZE_PROXIMITY_POINTS = {0.05: 4, 0.12: 2}
SIZE_DISTANCE_PENALTY = -3


def deduplicate_cards(cards: DataFrame) -> DataFrame:
    """Deduplicate by card_id; rows that share one are repeated deliveries of the same card."""
    return cards.dropDuplicates(["card_id"])


def with_card_features(cards: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the card-level scoring features, which do not depend on the target entry."""
    return screen_cards(cards, terms).withColumns(
        {
            "title_norm": null_as_empty(normalised("title")),
            "sizes": extract_card_sizes(),
        }
    )


def build_match_signals() -> dict[str, Column]:
    """Build the boolean scoring signals for card features joined to a target."""
    text = F.col("text_norm")
    return {
        "has_brand": text.contains(F.col("brand_norm")),
        "has_name": text.contains(F.col("name_norm")),
        "has_variant": F.col("variant").isNotNull() & text.contains(F.col("variant")),
        "has_tiny_bottle": pad_with_spaces(text).rlike(" (?:5|10) ?ml "),
    }


def size_distance() -> Column:
    """Return the absolute difference between the card's closest size and the target, in millilitres."""
    return F.abs(F.col("closest_ml") - F.col("target_ml"))


def with_score(pairs: DataFrame) -> DataFrame:
    """Add overlap, score and size_verdict to card features that have been joined to targets."""
    signals = build_match_signals()
    overlap = F.col("overlap")
    is_eligible = (
        (F.col("verdict") == "ok")
        & signals["has_brand"]
        & (100 * overlap >= MIN_TOKEN_PERCENT * F.size("tokens"))
    )
    relative_error = size_distance() / F.col("target_ml")
    proximity_points = [
        F.when(relative_error < threshold, points)
        for threshold, points in SIZE_PROXIMITY_POINTS.items()
    ]
    total_points = (
        BRAND_POINTS
        + overlap
        + FULL_NAME_POINTS * signals["has_name"].cast("int")
        + VARIANT_POINTS * signals["has_variant"].cast("int")
        + TINY_BOTTLE_POINTS * signals["has_tiny_bottle"].cast("int")
        + F.coalesce(lookup(SIZE_VERDICT_POINTS, F.col("size_verdict")), F.lit(0))
        + F.coalesce(
            *proximity_points,
            F.when(relative_error.isNotNull(), SIZE_DISTANCE_PENALTY),
            F.lit(0)
        )
    )
    n_shared_tokens = F.size(F.array_intersect("tokens", F.split("title_norm", " ")))
    pair_features = with_size_verdict(pairs).withColumn("overlap", n_shared_tokens)
    return pair_features.withColumn(
        "score", F.when(is_eligible, total_points).otherwise(REJECTED_SCORE)
    )


def score_searched_entries(
    cards: DataFrame, targets: DataFrame, terms: DataFrame
) -> DataFrame:
    """Score each card against the entry that was searched for."""
    return with_score(
        splittable_join(with_card_features(cards, terms), targets, ["entry_id"])
    )


def filter_confident_matches(scored: DataFrame) -> DataFrame:
    """Keep rows that score high enough to be used as a price source."""
    return with_pushdown_barrier(scored, "score").filter(
        F.col("score") >= MIN_CONFIDENT_SCORE
    )


def candidate_sort_order() -> list[Column]:
    """Return the sort keys for candidate cards: highest score, then closest size, then page position."""
    return [
        -F.col("score"),
        size_distance().isNull(),
        size_distance(),
        F.col("card_pos"),
    ]


def filter_candidates(scored: DataFrame) -> DataFrame:
    """Keep confident matches within the first MAX_CANDIDATE_POSITIONS result positions."""
    return filter_confident_matches(
        scored.filter(F.col("card_pos") < MAX_CANDIDATE_POSITIONS)
    )


def winners(
    candidates: DataFrame, sort_order: Sequence[Column | str], keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns of the top candidate by `sort_order`, plus n_candidates, per entry, country and day."""
    ranked = candidates.select(
        *SEARCH_KEY_SCHEMA, *keep, F.struct(*sort_order).alias("rank")
    )
    return first_per_key(
        ranked, list(SEARCH_KEY_SCHEMA), ["rank"], n_candidates=F.count("*")
    ).drop("rank")
