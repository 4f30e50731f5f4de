"""Model jobs over a data directory. Models are saved to `out_dir`, or to a scratch directory if it is omitted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scentlake.analytics.jobs import current_products
from scentlake.analytics.products import latest_profiles
from scentlake.analytics.trends import daily_prices
from scentlake.cleaning.market_data import MarketData
from scentlake.defaults import CARD_TRAINING_END, FORECAST_CUT_OFF, INITIAL_LOAD_END
from scentlake.features.derived import with_brand_origin
from scentlake.matching.scoring import deduplicate_cards, score_searched_entries
from scentlake.matching.targets import prepare_targets
from scentlake.models.card_match import predict_matches
from scentlake.models.forecast import forecast_prices
from scentlake.models.launches import predict_appeal, predict_prices
from scentlake.models.premium import estimate_brand_premiums
from scentlake.models.segments import segment_products
from scentlake.sources.inputs import read_for_parsing, read_input
from scentlake.sources.store import Store


def scent_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster products into eight segments of similar scent.

    Runs k-means on the main accords and saves the centroids. `distance` is the distance to the segment's
    centroid, so lower means more typical. Segment IDs are arbitrary.
    """
    return segment_products(
        Store(spark, out_dir),
        latest_profiles(MarketData(spark, data_dir).raw_community),
    )


def brand_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's price premium over products of similar family and rating.

    `raw_ratio` compares the brand's price per millilitre with that of all products, and `premium` is the same
    ratio after controlling for family and rating. Premiums of brands with few products are shrunk towards 1.
    """
    return estimate_brand_premiums(current_products(spark, data_dir))


def price_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = FORECAST_CUT_OFF
) -> DataFrame:
    """Forecast each product's euro price in each market for the week after `cut_off`, to help time purchases.

    Forecasts use no data after the cut-off. Actual prices are included where available, and the
    forecast error is logged against a naive last-price baseline.
    """
    return forecast_prices(daily_prices(MarketData(spark, data_dir).listings), cut_off)


def launch_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    established_by: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Predict each product's price per millilitre, training on products first tracked by `established_by`.

    Suggests a price based on brand and scent. Newer products are held out from training, and the
    error on them is logged against a geometric mean baseline.
    """
    return predict_prices(
        Store(spark, out_dir), current_products(spark, data_dir), established_by
    )


def crowd_pleaser_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    established_by: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Predict each product's crowd-pleaser probability, training on products first tracked by `established_by`.

    Uses only features known before launch: brand, family, audience, year, notes and accords. Logs
    the ROC AUC on the newer products.
    """
    data = MarketData(spark, data_dir)
    products = with_brand_origin(latest_profiles(data.raw_community), data.origins)
    return predict_appeal(Store(spark, out_dir), products, established_by)


def card_match_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_until: date = CARD_TRAINING_END,
) -> DataFrame:
    """Predict whether each result card matches the product searched for, training on labels up to `train_until`.

    Learns weights for the signals behind the rule-based score, plus some additional features. Logs
    performance on later cards, with the rule-based score as the baseline.
    """
    cards = deduplicate_cards(read_for_parsing(spark, data_dir, "search_cards"))
    targets = prepare_targets(read_input(spark, data_dir, "catalogue"))
    scored = score_searched_entries(
        cards, targets, read_input(spark, data_dir, "match_terms")
    )
    return predict_matches(
        Store(spark, out_dir),
        scored,
        read_input(spark, data_dir, "card_labels"),
        train_until,
    )
