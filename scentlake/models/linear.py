"""Regularised linear models over traits, which are short texts such as 'brand=x' or 'note=rose'.

Every trait is hashed to one of a fixed number of coefficients, so no vocabulary is gathered. A null input has no
effect on a prediction, and neither has a trait that training never saw, unless it shares its coefficient.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.numbers import rounded
from scentlake.operators.quantiles import magnitude_bucket
from scentlake.operators.running import with_preceding_aggregates
from scentlake.sources.scratch import (
    materialise_sorted,
    materialised,
    materialise_small,
)
from scentlake.sources.store import Store

NUM_FEATURES = 1 << 17
EXAMPLES_PER_TASK = 100_000

# Distributed sums differ in their last digits from run to run, so predictions are given to this many decimals.
PREDICTION_DECIMALS = 8

_ESTIMATOR_PARAMS = {
    "labelCol": "target",
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 100,
    "tol": 1e-5,
}


def categorical_feature(name: str, value: Column | str) -> Column:
    """The text 'name=value'; null if the value is."""
    return F.concat(
        F.lit(f"{name}="),
        (F.col(value) if isinstance(value, str) else value).cast("string"),
    )


def _fit(examples: DataFrame, learner: Estimator, penalty: float) -> PipelineModel:
    """Fit on rows with traits and target. `penalty` is how many examples' worth of doubt each trait starts with."""
    alike = examples.groupBy(
        F.sort_array("traits").alias("traits"),
        F.col("target").cast("double").alias("target"),
    )
    weighted = materialised(alike.agg(F.count("*").cast("double").alias("weight")))
    n_distinct, n_examples = weighted.agg(F.count("*"), F.sum("weight")).first()
    # Two nearly weightless examples, one of each outcome, keep the fit defined on one class or no rows.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.lit(["prior"]), F.col("id") * 1.0, F.lit(1e-3)
    )
    # Every iteration is a job, so tasks are sized by the data. A fixed layout also makes the sums repeatable.
    laid_out = weighted.union(prior).repartition(
        1 + n_distinct // EXAMPLES_PER_TASK, "traits"
    )
    training = materialise_sorted(laid_out.sortWithinPartitions("traits", "target"))
    encoder = HashingTF(
        inputCol="traits", outputCol="features", binary=True, numFeatures=NUM_FEATURES
    )
    return Pipeline(
        stages=[encoder, learner.setRegParam(penalty / (n_examples or 1))]
    ).fit(training)


def fit_regression(examples: DataFrame, penalty: float) -> PipelineModel:
    """Ridge regression of a numeric target."""
    return _fit(
        examples, LinearRegression(solver="l-bfgs", **_ESTIMATOR_PARAMS), penalty
    )


def fit_classifier(examples: DataFrame, penalty: float) -> PipelineModel:
    """Logistic regression of a boolean target."""
    return _fit(
        examples,
        LogisticRegression(
            family="binomial", probabilityCol="odds", **_ESTIMATOR_PARAMS
        ),
        penalty,
    )


def with_probability(rows: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Add the probability that the target is true to rows with traits."""
    probability = rounded(vector_to_array(F.col("odds"))[1], PREDICTION_DECIMALS)
    return classifier.transform(rows).select(
        *rows.columns, probability.alias("probability")
    )


def save_and_reload(store: Store, name: str, model: PipelineModel) -> PipelineModel:
    """Store the model under models/NAME and return it as read back.

    Predict with the returned one. A freshly fitted model still refers to its session through the
    training summary, and cannot be sent to executors once that session has observed any metrics.
    """
    path = (store.root / f"models/{name}").uri
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def compute_roc_auc(
    rows: DataFrame, label: str, *scores: str
) -> dict[str, float | None]:
    """For each score, the exact chance that it ranks a true row above a false one, ties counting half."""
    labelled = rows.dropna(subset=label).select(
        label, *(F.col(name).cast("double") for name in scores)
    )
    levels = labelled.unpivot(label, list(scores), "score_name", "value").groupBy(
        "score_name", "value"
    )
    outcomes = F.count_if(label).alias("hits"), F.count_if(~F.col(label)).cast(
        "double"
    ).alias("misses")
    counts = materialise_small(levels.agg(*outcomes))
    hits, misses = F.col("hits"), F.col("misses")
    ranked = with_preceding_aggregates(
        counts,
        ["score_name"],
        ["value"],
        magnitude_bucket(F.col("value")),
        beaten=(F.sum, misses),
    )
    area = F.try_divide(
        F.sum(hits * (F.col("beaten") + misses / 2)), F.sum(hits) * F.sum(misses)
    )
    return dict.fromkeys(scores) | dict(
        ranked.groupBy("score_name").agg(area).collect()
    )
