"""Label encoding for gender and brand origin, and one-hot encoding for scent family and price band.

The vocabulary is a table of any size. Small vocabularies are inlined as map literals; larger ones are joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.columns import constant
from scentlake.functions.market import UNKNOWN
from scentlake.functions.text import empty_as_null
from scentlake.operators.running import with_range_buckets, with_preceding_aggregates
from scentlake.operators.sizing import collect_if_small
from scentlake.operators.weights import WEIGHT_COLUMN, weighted_count, with_weights
from scentlake.sources.scratch import materialise_small

LABEL_ENCODED_COLUMNS = ["gender", "brand_origin"]

# For each one-hot block, maps the column holding a row's active indicator name to (source column, name prefix).
INDICATOR_BLOCKS = {
    "family_column": ("family", "fam_"),
    "band_column": ("price_band", "band_"),
}

CATEGORICAL_COLUMNS = [
    *LABEL_ENCODED_COLUMNS,
    *(source for source, _ in INDICATOR_BLOCKS.values()),
]

MAX_INLINE_VALUES = 200


def _categories(df: DataFrame) -> dict[str, Column]:
    """Return the vocabulary value expression for each categorical feature present in `df`."""
    input_columns = df.columns
    values = {
        name: F.coalesce(name, F.lit(UNKNOWN))
        for name in LABEL_ENCODED_COLUMNS
        if name in input_columns
    }
    for block, (source, prefix) in INDICATOR_BLOCKS.items():
        if source in input_columns:
            slug = F.replace(
                F.lower(F.coalesce(empty_as_null(source), F.lit(UNKNOWN))),
                F.lit(" "),
                F.lit("_"),
            )
            values[block] = F.concat(F.lit(prefix), slug)
    return values


def count_categories(df: DataFrame) -> DataFrame:
    """Count the values of all categorical features in a single pass, returning feature, value and n_rows."""
    values = _categories(df)
    wide_df = with_weights(df).select(
        WEIGHT_COLUMN, *(value.alias(name) for name, value in values.items())
    )
    long_df = wide_df.unpivot(WEIGHT_COLUMN, list(values), "feature", "value")
    return long_df.groupBy("feature", "value").agg(weighted_count().alias("n_rows"))


def with_value_ids(counts_df: DataFrame) -> DataFrame:
    """Add value_id: the zero-based index of each value within its feature, in code point order."""
    bucketed_df = materialise_small(with_range_buckets(counts_df, ["feature", "value"]))
    return with_preceding_aggregates(
        bucketed_df,
        ["feature"],
        ["value"],
        F.col("stretch"),
        value_id=(F.sum, F.lit(1)),
    ).drop("stretch")


def _with_vocabulary_ids(
    df: DataFrame, values: dict[str, Column], vocabulary: DataFrame
) -> DataFrame:
    """Add a `{feature}_id` column for each feature. Out-of-vocabulary values map to null."""
    ids_df = vocabulary.select("feature", "value", F.col("value_id").cast("int"))
    collected_rows = collect_if_small(ids_df, MAX_INLINE_VALUES)
    for feature, value in values.items():
        if collected_rows is None:
            id_lookup = (
                ids_df.filter(F.col("feature") == feature)
                .drop("feature")
                .toDF("_value", f"{feature}_id")
            )
            df = df.join(id_lookup, value == F.col("_value"), "left").drop("_value")
        else:
            id_lookup = constant(
                {
                    row.value: row.value_id
                    for row in collected_rows
                    if row.feature == feature
                },
                "map<string, int>",
            )
            df = df.withColumn(f"{feature}_id", F.try_element_at(id_lookup, value))
    return df


def encode(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the label ids and each one-hot block's active indicator name. Out-of-vocabulary values map to null."""
    values = _categories(df)
    blocks = [block for block in INDICATOR_BLOCKS if block in values]
    active_indicators = {
        block: F.when(F.col(f"{block}_id").isNotNull(), values[block])
        for block in blocks
    }
    return (
        _with_vocabulary_ids(df, values, vocabulary)
        .withColumns(active_indicators)
        .drop(*(f"{block}_id" for block in blocks))
    )


def indicator_names(vocabulary: DataFrame) -> dict[str, str]:
    """Map each indicator column name in the vocabulary to its block. These define the schema of the wide table."""
    indicators_df = vocabulary.filter(F.col("feature").isin(*INDICATOR_BLOCKS)).select(
        "value", "feature"
    )
    blocks = list(INDICATOR_BLOCKS)
    return dict(
        sorted(
            indicators_df.collect(),
            key=lambda row: (blocks.index(row.feature), row.value),
        )
    )


def with_indicators(df: DataFrame, indicators: dict[str, str]) -> DataFrame:
    """Expand the encoded blocks into one-hot columns, one for each entry returned by `indicator_names`."""
    return df.select(
        "*",
        *(
            F.col(block).eqNullSafe(name).cast("int").alias(name)
            for name, block in indicators.items()
        ),
    )
