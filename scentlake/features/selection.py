"""Feature selection: detect low-variance one-hot columns and highly correlated numeric features."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scentlake.features.encoding import INDICATOR_BLOCKS
from scentlake.features.moments import partial_moments
from scentlake.features.scaling import SCALED_COLUMNS
from scentlake.functions.columns import constant
from scentlake.functions.numbers import finite

MIN_VARIANCE = 0.01
MAX_CORRELATION = 0.95

# Order matters: when two features are highly correlated, the later one is dropped.
NUMERIC_FEATURES = [
    "sentiment_polarisation",
    "crowd_pleaser_index",
    "note_count",
    "years_on_market",
    "market_gap",
    *SCALED_COLUMNS,
]


def _bernoulli_variance(n_ones: Column, total: Column) -> Column:
    p = F.try_divide(n_ones, total)
    return p * (1 - p)


def with_variance(counts_df: DataFrame) -> DataFrame:
    """Add `variance` and `kept` columns to the category counts.

    Label-encoded features are always kept, as are all one-hot columns if none passes the threshold.
    Variance is derived from the counts, which avoids building the wide table. A feature's category
    frequencies sum to 1, so its most frequent category has the highest variance.
    """
    is_indicator = F.col("feature").isin(*INDICATOR_BLOCKS)
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("n_rows").alias("total"), F.max("n_rows").alias("top")
    )
    passes_threshold = is_indicator & (
        _bernoulli_variance(F.col("top"), F.col("total")) > MIN_VARIANCE
    )
    summary = totals_df.agg(
        F.struct(
            F.max("total").alias("total"),
            F.bool_or(passes_threshold).alias("any_passes"),
        )
    ).scalar()
    variance = _bernoulli_variance(F.col("n_rows"), summary["total"])
    is_selected = ~is_indicator | (variance > MIN_VARIANCE) | ~summary["any_passes"]
    return counts_df.withColumns({"variance": variance, "kept": is_selected})


def correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each feature pair over rows where both are non-null, and flag features to drop.

    Each task groups its rows by null pattern. A pair's moments are then merged from the few groups
    that have both features, which avoids processing every row once per pair. All moments are centred
    for numerical stability on low-variance features.
    """
    triu_indices = list(combinations_with_replacement(range(len(features)), 2))
    pairs = [
        {
            "a": a,
            "b": b,
            "aa": triu_indices.index((a, a)),
            "ab": triu_indices.index((a, b)),
            "bb": triu_indices.index((b, b)),
        }
        for a, b in combinations(range(len(features)), 2)
    ]
    exploded_pairs = F.inline(
        constant(pairs, "array<struct<a int, b int, aa int, ab int, bb int>>")
    )
    has_both = F.bit_get("known", "a") + F.bit_get("known", "b") == 2
    n_rows = F.sum(F.when(has_both, F.col("n")).otherwise(0))

    def get_stat(name: str, index_column: str) -> Column:
        return F.when(has_both, F.get(name, index_column))

    def mean_offset(x: str) -> Column:
        window = Window.partitionBy("feature_a", "feature_b")
        return get_stat("means", x) - F.try_divide(
            F.sum(get_stat("means", x) * F.col("n")).over(window), n_rows.over(window)
        )

    def comoment(x: str, y: str) -> Column:
        return F.sum(
            F.col("n")
            * (get_stat("covariances", x + y) + F.col(f"off_{x}") * F.col(f"off_{y}"))
        )

    a_varies, b_varies = (
        F.min(get_stat("lows", x)) < F.max(get_stat("highs", x)) for x in "ab"
    )
    r = finite(
        F.try_divide(
            comoment("a", "b"), F.sqrt(comoment("a", "a")) * F.sqrt(comoment("b", "b"))
        )
    )
    names = [F.get(F.lit(list(features)), x).alias(f"feature_{x}") for x in "ab"]
    pair_moments_df = (
        partial_moments(df, features)
        .select("*", exploded_pairs)
        .select("*", *names)
        .repartition("feature_b")
    )
    centred_df = pair_moments_df.withColumns({f"off_{x}": mean_offset(x) for x in "ab"})
    correlations_df = centred_df.groupBy("feature_a", "feature_b").agg(
        n_rows.alias("n_rows"), F.when(a_varies & b_varies, r).alias("r")
    )
    n_correlated = F.count_if(F.abs("r") > MAX_CORRELATION).over(
        Window.partitionBy("feature_b")
    )
    return correlations_df.withColumn("b_dropped", n_correlated > 0)


def find_redundant_features(df: DataFrame) -> list[str]:
    """Return the numeric features in `df` that are highly correlated with an earlier feature."""
    features = [name for name in NUMERIC_FEATURES if name in df.columns]
    correlated_df = correlations(df, features).filter(F.abs("r") > MAX_CORRELATION)
    redundant = {name for (name,) in correlated_df.select("feature_b").collect()}
    return [name for name in features if name in redundant]
