"""Aggregate manual labels on result cards and use them to evaluate the match score."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scentlake.matching.scoring import MIN_CONFIDENT_SCORE, REJECTED_SCORE


def get_majority_labels(labels: DataFrame) -> DataFrame:
    """Return the majority-vote label for each card_id, or null on a tie."""
    net_votes = F.sum(2 * F.col("is_match").cast("int") - 1)
    return labels.groupBy("card_id").agg(
        F.when(net_votes != 0, net_votes > 0).alias("label")
    )


def evaluate_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision and recall using each distinct score of the labelled cards as the minimum score.

    accepted indicates whether that score meets the matcher's current threshold.
    """
    labelled = scored.select("card_id", "score").join(
        get_majority_labels(labels).dropna(), "card_id"
    )
    score_counts = labelled.groupBy("score").agg(
        F.count("*").alias("n_cards"), F.count_if("label").alias("n_matches")
    )
    # Scores are small integers, so these unpartitioned windows process only a few dozen rows.
    cumulative_window = Window.orderBy(F.desc("score"))
    global_window = Window.partitionBy()
    n_accepted = F.sum("n_cards").over(cumulative_window)
    n_true_positives = F.sum("n_matches").over(cumulative_window)
    metrics = score_counts.select(
        F.col("score").alias("min_score"),
        (F.col("score") >= MIN_CONFIDENT_SCORE).alias("accepted"),
        n_accepted.alias("n_cards"),
        (n_true_positives / n_accepted).alias("match_precision"),
        F.try_divide(n_true_positives, F.sum("n_matches").over(global_window)).alias(
            "match_recall"
        ),
    )
    return metrics.filter(F.col("min_score") != REJECTED_SCORE)
