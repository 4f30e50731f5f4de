"""Feature engineering jobs. Jobs that write output use `out_dir`, or a scratch directory if it is not set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scentlake.cleaning.market_data import MarketData
from scentlake.defaults import INITIAL_LOAD_END, RUN_DATE
from scentlake.features import derived, encoding, engineering, scaling, selection
from scentlake.features.engineering import ENCODED_COLUMNS, FEATURE_LAYOUT, Encoders
from scentlake.operators.weights import WEIGHT_COLUMN
from scentlake.schemas import MERGED_KEY, with_missing_columns
from scentlake.session import (
    CODEGEN_SETTINGS,
    SMALL_PARTITION_SETTINGS,
    default_settings,
)
from scentlake.sources.scratch import materialised, materialise_small
from scentlake.sources.store import Store


def _row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.merged_features(MarketData(spark, data_dir), RUN_DATE.year)


def derived_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Derive brand origin, price band, sentiment indices, main season, note count, age and market gap per merged row.

    These features need no fitting. sentiment_polarisation is love minus hate, and crowd_pleaser_index is
    love plus like, both as shares of all sentiment votes. Age is relative to the year of `run_date`.
    """
    data = MarketData(spark, data_dir)
    features_df = derived.with_market_gap(
        derived.merged_features(data, run_date.year), data.listings
    )
    return features_df.select(*MERGED_KEY, *derived.DERIVED_COLUMNS)


def encode_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the vocabularies, write the encoded table, and return it without the one-hot columns.

    Gender and brand origin are label-encoded in sorted order. Scent family and price band are one-hot
    encoded; family_column and band_column hold the names of each row's active indicator columns.
    """
    store = Store(spark, out_dir)
    categories_df = materialised(
        _row_features(spark, data_dir).select(
            *MERGED_KEY, *encoding.CATEGORICAL_COLUMNS
        )
    )
    vocabulary = engineering.save_vocabulary(store, categories_df)
    encoded_df = encoding.encode(categories_df, vocabulary).select(
        *MERGED_KEY, *ENCODED_COLUMNS
    )
    wide_df = encoding.with_indicators(encoded_df, encoding.indicator_names(vocabulary))
    return store.save("checkpoints/encode_categories", wide_df).select(
        *encoded_df.columns
    )


def scale_numbers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Min-max scale rating, price per millilitre and votes to [0, 1], and save the fitted ranges.

    Nulls are imputed with the column mean, and a constant column scales to 0. value_score_scaled is the
    scaled rating divided by the scaled price.
    """
    numeric_df = materialised(
        MarketData(spark, data_dir).merged.select(
            *MERGED_KEY, *scaling.COLUMNS_TO_SCALE
        )
    )
    ranges = engineering.save_ranges(
        Store(spark, out_dir), scaling.fit_ranges(numeric_df)
    )
    return scaling.scale(numeric_df, ranges).select(
        *MERGED_KEY, *scaling.SCALED_COLUMNS
    )


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance of each one-hot column and whether the variance filter keeps it.

    A category covering under about 1% of the rows, or nearly all of them, carries little signal. If no
    column passes the threshold, all are kept.
    """
    weighted_df = derived.weighted_features(
        MarketData(spark, data_dir), ["family", "price_band"]
    ).drop("brand_origin")
    variance_df = selection.with_variance(
        materialise_small(encoding.count_categories(weighted_df))
    )
    return variance_df.filter(F.col("feature").isin(*encoding.INDICATOR_BLOCKS)).select(
        F.col("value").alias("column_name"),
        F.col("n_rows").alias("n_ones"),
        "variance",
        "kept",
    )


def correlation_filter(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the correlation of each pair of numeric features and whether the second one is redundant.

    Each pair uses the rows where both values are non-null. A feature is redundant if its absolute
    correlation with any earlier feature exceeds 0.95.
    """
    unscaled_columns = [
        name for name in selection.NUMERIC_FEATURES if name in derived.DERIVED_COLUMNS
    ]
    data = MarketData(spark, data_dir)
    columns = [*unscaled_columns, *scaling.COLUMNS_TO_SCALE]
    with_age_df = derived.with_age(
        derived.weighted_features(data, ["year", *columns]), run_date.year
    )
    df = materialised(
        derived.with_market_gap(with_age_df, data.listings).select(
            WEIGHT_COLUMN, *columns
        )
    )
    return selection.correlations(
        scaling.scale(df, scaling.fit_ranges(df)), selection.NUMERIC_FEATURES
    )


def engineer_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    sparse: bool = False,
) -> DataFrame:
    """Write the pruned, wide feature table and its encoders; return the features with a fixed schema.

    Derives, encodes and scales all merged rows, then drops near-constant and redundant columns. The
    dropped columns depend on the data, so they are returned as nulls. With `sparse`, the table stores
    the names of each row's active family and band indicators instead of the one-hot columns.
    """
    with default_settings(spark, CODEGEN_SETTINGS | SMALL_PARTITION_SETTINGS):
        derived_df = materialised(
            derived.merged_features(MarketData(spark, data_dir), run_date.year)
        )
    features_df = engineering.save_encoded(Store(spark, out_dir), derived_df, sparse)
    return with_missing_columns(features_df, FEATURE_LAYOUT).select(
        *MERGED_KEY, "brand_origin", *FEATURE_LAYOUT
    )


def apply_saved_encoders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fit_until: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Fit and save encoders on the rows up to `fit_until`, then load them and encode all later rows.

    This prepares new rows for a previously trained model. Categories not seen during fitting are
    encoded as null, and scaled values may fall outside [0, 1].
    """
    store = Store(spark, out_dir)
    columns = [
        *MERGED_KEY,
        "scrape_date",
        *encoding.CATEGORICAL_COLUMNS,
        *scaling.COLUMNS_TO_SCALE,
    ]
    features_df = materialised(_row_features(spark, data_dir).select(*columns))
    Encoders.fit(
        store, features_df.filter(F.col("scrape_date") <= fit_until), prune=False
    )
    encoded_df = Encoders.load(store).apply(
        features_df.filter(F.col("scrape_date") > fit_until)
    )
    return encoded_df.select(*MERGED_KEY, *ENCODED_COLUMNS, *scaling.SCALED_COLUMNS)
