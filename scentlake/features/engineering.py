"""Fit, save and apply the parameters that transform merged snapshots into the feature table."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.features import derived, encoding, scaling, selection
from scentlake.operators.concurrency import run_concurrently
from scentlake.operators.rows import with_pushdown_barrier
from scentlake.operators.weights import WEIGHT_COLUMN, weighted_count, with_weights
from scentlake.session import CODEGEN_SETTINGS, default_settings
from scentlake.sources.scratch import materialise_small
from scentlake.sources.store import Store

log = logging.getLogger(__name__)

FEATURES_TABLE = "checkpoints/engineer_features"
VOCABULARY_TABLE = "encoders/vocabulary"
RANGES_PATH = "encoders/ranges.json"
SELECTION_PATH = "encoders/selection.json"

ENCODED_COLUMNS = ["gender_id", "brand_origin_id", *encoding.INDICATOR_BLOCKS]

# Fixed feature schema. Pruned or unavailable features are null.
FEATURE_LAYOUT = {
    "sentiment_polarisation": "double",
    "crowd_pleaser_index": "double",
    "season_dominant": "string",
    "note_count": "int",
    "years_on_market": "int",
    "market_gap": "double",
    "gender_id": "int",
    "brand_origin_id": "int",
    "family_column": "string",
    "band_column": "string",
    **dict.fromkeys(scaling.SCALED_COLUMNS, "double"),
}


def save_vocabulary(store: Store, df: DataFrame, prune: bool = False) -> DataFrame:
    """Fit and save the vocabulary, and return its retained values. `prune` excludes low-variance indicator columns."""
    counts_df = materialise_small(encoding.count_categories(df))
    flagged_df = (
        selection.with_variance(counts_df)
        if prune
        else counts_df.withColumn("kept", F.lit(True))
    )
    vocabulary = store.save(VOCABULARY_TABLE, encoding.with_value_ids(flagged_df))
    if prune:
        log.info(
            "Dropped %d near-constant 0/1 columns; see %s",
            vocabulary.filter("NOT kept").count(),
            VOCABULARY_TABLE,
        )
    return vocabulary.filter("kept")


def save_ranges(store: Store, ranges: scaling.Ranges) -> scaling.Ranges:
    """Save the minimum, maximum and mean of each scaled column."""
    (store.root / RANGES_PATH).write_text(
        json.dumps({name: stats and stats._asdict() for name, stats in ranges.items()})
    )
    return ranges


@dataclass(frozen=True)
class Encoders:
    """Encoding, scaling and feature selection parameters fitted on one dataset and reusable on others."""

    vocabulary: DataFrame
    indicators: dict[str, str]
    ranges: scaling.Ranges
    dropped: list[str]

    @classmethod
    def fit(
        cls, store: Store, df: DataFrame, prune: bool = True, sparse: bool = False
    ) -> "Encoders":
        """Fit the encoders on a DataFrame with derived features and save them. `prune` enables feature selection.

        If `sparse` is true, rows hold only their active indicator names, without expanding them into one-hot columns.
        """
        # Compute the statistics for both the vocabulary and the ranges in a single pass.
        grouped = with_weights(df).groupBy(
            *(name for name in encoding.CATEGORICAL_COLUMNS if name in df.columns)
        )
        profile_df = materialise_small(
            grouped.agg(
                weighted_count().alias(WEIGHT_COLUMN), *scaling.partial_ranges(df)
            )
        )

        def fit_categorical() -> tuple[DataFrame, dict[str, str]]:
            vocabulary = save_vocabulary(store, profile_df, prune)
            return vocabulary, {} if sparse else encoding.indicator_names(vocabulary)

        def fit_numeric() -> tuple[scaling.Ranges, list[str]]:
            ranges = save_ranges(store, scaling.merge_ranges(profile_df))
            return ranges, (
                selection.find_redundant_features(scaling.scale(df, ranges))
                if prune
                else []
            )

        categorical_params, numeric_params = run_concurrently(
            store.spark, fit_categorical, fit_numeric
        )
        encoders = cls(*categorical_params, *numeric_params)
        log.info("Dropped as redundant: %s", ", ".join(encoders.dropped) or "nothing")
        (store.root / SELECTION_PATH).write_text(
            json.dumps({"indicators": encoders.indicators, "dropped": encoders.dropped})
        )
        return encoders

    @classmethod
    def load(cls, store: Store) -> "Encoders":
        """Load the most recently fitted encoders from the store."""
        saved_ranges = json.loads((store.root / RANGES_PATH).read_text())
        return cls(
            vocabulary=store.table(VOCABULARY_TABLE).read().filter("kept"),
            ranges={
                name: stats and scaling.Range(**stats)
                for name, stats in saved_ranges.items()
            },
            **json.loads((store.root / SELECTION_PATH).read_text()),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Build the wide feature table from a DataFrame with derived features. Each row is transformed independently."""
        encoded_df = scaling.scale(
            encoding.encode(with_pushdown_barrier(df, "brand_origin"), self.vocabulary),
            self.ranges,
        )
        return encoding.with_indicators(encoded_df.drop(*self.dropped), self.indicators)


def save_encoded(store: Store, df: DataFrame, sparse: bool = False) -> DataFrame:
    """Fit and apply the encoders with pruning, overwrite the feature checkpoint, and read it back.

    `df` must contain merged snapshots with their row-level features.
    """
    if "price_eur" in df.columns:
        df = derived.with_market_gap(df, df)
    with default_settings(store.spark, CODEGEN_SETTINGS):
        return store.save(
            FEATURES_TABLE, Encoders.fit(store, df, sparse=sparse).apply(df)
        )


def save_features(
    store: Store, merged: DataFrame, origins: DataFrame, year: int
) -> DataFrame:
    """Derive row-level features for stored merged snapshots, then encode and save them with `save_encoded`."""
    return save_encoded(store, derived.with_row_features(merged, origins, year))
