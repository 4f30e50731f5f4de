"""Train a classifier on manual labels to predict whether a result card matches the product searched for."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.text import pad_with_spaces
from scentlake.matching import scoring
from scentlake.matching.targets import STOP_WORDS
from scentlake.matching.verdicts import get_majority_labels
from scentlake.models import linear
from scentlake.models.linear import categorical_feature
from scentlake.sources.scratch import materialised
from scentlake.sources.store import Store

log = logging.getLogger(__name__)

L2_PENALTY = 1.0


def card_features() -> Column:
    """Build a scored card's categorical features from the rule-based score's inputs and additional signals."""
    title = pad_with_spaces("title_norm")
    name = pad_with_spaces("name_norm")
    # 'Aurora Intense' contains the name 'Aurora' but is a different product, so check the word after the name.
    next_word = F.substring_index(F.split_part(title, name, F.lit(2)), " ", 1)
    has_name_suffix = next_word.rlike("^[a-z]") & ~next_word.isin(STOP_WORDS)
    features = {
        **scoring.build_match_signals(),
        "verdict": F.col("verdict"),
        "size": F.col("size_verdict"),
        "size_off": F.floor(
            F.log2(1 + 20 * scoring.size_distance() / F.col("target_ml"))
        ),
        "brand_in_title": title.contains(pad_with_spaces("brand_norm")),
        "name_in_title": title.contains(name),
        "name_goes_on": has_name_suffix,
        "missing_tokens": F.least(F.size("tokens") - F.col("overlap"), F.lit(3)),
        "rejected": F.col("score") == scoring.REJECTED_SCORE,
        "position": F.floor(F.log2(F.col("card_pos") + 1.0)),
    }
    return F.array_compact(
        F.array(*(categorical_feature(name, value) for name, value in features.items()))
    )


def predict_matches(
    store: Store, scored: DataFrame, labels: DataFrame, train_until: date
) -> DataFrame:
    """Fit on the labelled cards up to `train_until`, save the model, and predict a match probability for every card."""
    held_out = (F.col("scrape_date") > train_until).alias("held_out")
    cards = scored.select(
        "card_id", "entry_id", held_out, "score", card_features().alias("traits")
    )
    dataset = materialised(cards.join(get_majority_labels(labels), "card_id", "left"))
    training = (
        dataset.filter(~F.col("held_out"))
        .dropna(subset="label")
        .withColumnRenamed("label", "target")
    )
    model = linear.save_and_reload(
        store, "card_match", linear.fit_classifier(training, L2_PENALTY)
    )

    predictions = linear.with_probability(dataset, model)
    roc_auc = linear.compute_roc_auc(
        predictions.filter("held_out"), "label", "probability", "score"
    )
    log.info(
        "Area under the ROC curve on held-out cards: %(probability)s, against %(score)s for the score",
        roc_auc,
    )
    return predictions.select("card_id", "entry_id", "held_out", "label", "probability")
