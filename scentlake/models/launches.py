"""Price and appeal models for newly tracked products, trained on the brand and scent features of established ones."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.numbers import rounded
from scentlake.functions.sentiment import PLEASER_POLARISATION
from scentlake.functions.text import trim_and_lower
from scentlake.models import linear
from scentlake.models.linear import categorical_feature
from scentlake.schemas import PRODUCT_KEY
from scentlake.sources.scratch import materialised
from scentlake.sources.store import Store

log = logging.getLogger(__name__)

PRICE_L2_PENALTY = 1.0
APPEAL_L2_PENALTY = 10.0

# Clip predicted log prices to this magnitude so that the price stays positive and finite.
_LOG_PRICE_LIMIT = 700.0


def _build_examples(
    products: DataFrame, established_by: date, label: Column
) -> DataFrame:
    is_new = (F.col("first_date") > established_by).alias("is_new")
    return materialised(
        products.select(
            *PRODUCT_KEY,
            is_new,
            label,
            F.array_compact(product_features()).alias("traits")
        )
    )


def product_features() -> Column:
    """Return an array of the categorical features available before a product has any sales or ratings."""
    attributes = F.array(
        categorical_feature("brand", trim_and_lower("brand")),
        categorical_feature("origin", "brand_origin"),
        categorical_feature("family", F.lower("family")),
        categorical_feature("gender", "gender"),
        categorical_feature("decade", F.floor(F.col("year") / 10)),
    )
    accords = F.transform(
        "accords", lambda accord: categorical_feature("accord", accord)
    )
    # Keep only the last word ('pink pepper' -> 'pepper'); most full note names are too rare to learn from.
    ingredients = F.transform(
        "notes",
        lambda note: categorical_feature("note", F.substring_index(note, " ", -1)),
    )
    return F.concat(attributes, accords, ingredients)


def predict_prices(
    store: Store, products: DataFrame, established_by: date
) -> DataFrame:
    """Fit log price per millilitre on established products, save the model, and score all products."""
    examples = _build_examples(products, established_by, F.col("price_per_ml"))
    log_price = F.ln("price_per_ml")
    training = (
        examples.filter(~F.col("is_new"))
        .dropna(subset="price_per_ml")
        .withColumn("target", log_price)
    )
    model = linear.save_and_reload(
        store, "launch_price", linear.fit_regression(training, PRICE_L2_PENALTY)
    )

    clipped = F.greatest(
        F.least("prediction", F.lit(_LOG_PRICE_LIMIT)), F.lit(-_LOG_PRICE_LIMIT)
    )
    predictions = model.transform(examples).withColumn(
        "predicted_ppm", F.exp(rounded(clipped, linear.PREDICTION_DECIMALS))
    )
    holdout = predictions.filter("is_new").withColumn(
        "baseline", training.agg(F.avg("target")).scalar()
    )
    rmse = holdout.agg(
        *(
            F.sqrt(F.avg((F.col(column) - log_price) ** 2))
            for column in ("prediction", "baseline")
        )
    )
    log.info(
        "Log price error on new products: %s, against %s for the geometric mean",
        *rmse.first()
    )
    return predictions.select(*PRODUCT_KEY, "is_new", "price_per_ml", "predicted_ppm")


def predict_appeal(
    store: Store, products: DataFrame, established_by: date
) -> DataFrame:
    """Fit a crowd-pleaser classifier on established products, save the model, and score all products."""
    is_pleaser = (F.col("sentiment_polarisation") >= PLEASER_POLARISATION).alias(
        "is_pleaser"
    )
    examples = _build_examples(products, established_by, is_pleaser)
    training = (
        examples.filter(~F.col("is_new"))
        .dropna(subset="is_pleaser")
        .withColumnRenamed("is_pleaser", "target")
    )
    model = linear.save_and_reload(
        store, "crowd_pleaser", linear.fit_classifier(training, APPEAL_L2_PENALTY)
    )

    predictions = linear.with_probability(examples, model).drop("traits")
    roc_auc = linear.compute_roc_auc(
        predictions.filter("is_new"), "is_pleaser", "probability"
    )
    log.info("Area under the ROC curve on new products: %(probability)s", roc_auc)
    return predictions
