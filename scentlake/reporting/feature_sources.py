"""Resolve the report's feature source, with fallbacks for missing or corrupt tables."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.cleaning.checkpoints import MERGED_TABLE
from scentlake.features.derived import sentiment_columns, with_row_features
from scentlake.features.engineering import FEATURES_TABLE
from scentlake.schemas import MERGED_KEY, SERIES_KEY
from scentlake.sources.store import Store
from scentlake.warehouse.feature_store import FeatureStore

log = logging.getLogger(__name__)

REPORT_COLUMNS = [
    *MERGED_KEY,
    *SERIES_KEY,
    "scrape_date",
    "brand_origin",
    "price_eur",
    "price_per_ml",
    "rating",
    "family",
    "sentiment_polarisation",
    "crowd_pleaser_index",
]


class FeatureSource(NamedTuple):
    """Features and their source name: 'checkpoint', 'store', 'merged', or 'none' if no source is available."""

    name: str
    features: DataFrame | None


def select_report_columns(features: DataFrame) -> DataFrame:
    """Select the available report columns, recomputing the sentiment columns if `crowd_pleaser_index` was pruned."""
    if (
        "votes_love" in features.columns
        and "crowd_pleaser_index" not in features.columns
    ):
        features = features.withColumns(sentiment_columns())
    return features.select(
        *(name for name in REPORT_COLUMNS if name in features.columns)
    )


def _scan_and_count_rows(features: DataFrame) -> int:
    """Count rows while decoding every value, so corrupt files fail here rather than during report generation."""
    return features.agg(F.count("*"), F.max(F.hash(*features.columns))).first()[0]


def resolve_feature_source(
    store: Store, origins: DataFrame, report_date: date
) -> FeatureSource:
    """Return the first feature source that is non-empty and fully readable."""
    checkpoint = store.table(FEATURES_TABLE)
    feature_store = FeatureStore(store)
    merged = store.table(MERGED_TABLE)

    def read_feature_store() -> DataFrame:
        return feature_store.read_day(report_date).withColumnRenamed(
            "run_date", "scrape_date"
        )

    sources = [
        ("checkpoint", checkpoint, checkpoint.read),
        ("store", feature_store.table, read_feature_store),
        (
            "merged",
            merged,
            lambda: with_row_features(merged.read(), origins, report_date.year),
        ),
    ]
    for name, table, read in sources:
        if not table.exists():
            continue
        try:
            features = select_report_columns(read())
            if _scan_and_count_rows(features):
                return FeatureSource(name, features)
        except Exception as error:
            log.warning(
                "The %s source is unreadable, trying the next: %s",
                name,
                str(error).partition("\n")[0],
            )
    return FeatureSource("none", None)
