"""Pricing analytics: prices by brand origin, gaps between the two markets, and value for money."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scentlake.defaults import HISTORY_DAYS
from scentlake.features.derived import first_market_prices
from scentlake.functions import market
from scentlake.functions.numbers import TOLERANCE, rounded
from scentlake.operators.quantiles import histogram, histogram_quantiles
from scentlake.operators.rows import with_pushdown_barrier, filter_not_null
from scentlake.operators.weights import weighted_count, weighted_mean, with_weights
from scentlake.schemas import PRODUCT_KEY
from scentlake.sources.scratch import materialised, materialise_small

# Box plot fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

LEADERBOARD_SIZE = 10


def summarise_by_brand_origin(features: DataFrame) -> DataFrame:
    """Return mean and exact median price per millilitre and rating by brand origin, highest mean price first."""
    measures = ["price_per_ml", "rating"]
    rated = filter_not_null(with_weights(features), *measures)
    # Use grouping sets to count rows by name, by price and by rating in a single pass.
    grouping_sets = [["brand_origin", column] for column in ("name", *measures)]
    grouped = rated.groupingSets(grouping_sets, "brand_origin", "name", *measures)
    group_counts = materialise_small(grouped.agg(weighted_count().alias("n")))

    value_counts = group_counts.unpivot(
        ["brand_origin", "n"], measures, "measure", "value"
    ).dropna(subset="value")
    stats = histogram_quantiles(value_counts, ["brand_origin", "measure"], median=0.5)
    pivot_exprs = [
        F.max(F.when(F.col("measure") == measure, F.col(stat))).alias(
            f"{stat}_{measure}"
        )
        for measure in measures
        for stat in ("mean", "median")
    ]
    product_counts = group_counts.groupBy("brand_origin").agg(
        F.count_distinct("name").alias("n_products")
    )
    summary = product_counts.join(
        stats.groupBy("brand_origin").agg(*pivot_exprs), "brand_origin"
    )
    return summary.orderBy(F.desc("mean_price_per_ml"), "brand_origin")


def box_statistics(features: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of price per millilitre for each known origin."""
    with_known_origin = features.filter(F.col("brand_origin") != market.UNKNOWN)
    counts = materialise_small(
        histogram(with_known_origin, ["brand_origin"], "price_per_ml")
    )
    quartiles = histogram_quantiles(
        counts, ["brand_origin"], q1=0.25, median=0.5, q3=0.75
    )

    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + TOLERANCE
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    with_quartiles = counts.withColumnRenamed("n", "occurrences").join(
        quartiles, "brand_origin"
    )
    return with_quartiles.groupBy(*quartiles.columns).agg(
        F.least(F.min(F.when(is_inlier, F.col("value"))), "q1").alias("whisker_low"),
        F.greatest(F.max(F.when(is_inlier, F.col("value"))), "q3").alias(
            "whisker_high"
        ),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("occurrences"))).alias("n_outliers"),
    )


def find_arbitrage_opportunities(
    listings: DataFrame,
    threshold_pct: float = market.ARBITRAGE_THRESHOLD_PCT,
    latest: bool = False,
) -> DataFrame:
    """Find products whose first or latest euro price gap between the markets meets the threshold, largest first."""
    gaps = first_market_prices(listings, latest=latest).withColumns(
        market.gap_columns()
    )
    return gaps.filter(F.col("abs_gap_pct") >= threshold_pct).orderBy(
        F.desc("abs_gap_pct"), *PRODUCT_KEY
    )


def compute_market_price_gaps(first_prices: DataFrame) -> DataFrame:
    """Compute every product's price gap, unfiltered. Expects `first_market_prices` output with brand_origin added."""
    usa_price = F.col("price_eur_usa")
    uae_price = F.col("price_eur_uae")
    return first_prices.select(
        *PRODUCT_KEY,
        "brand_origin",
        usa_price,
        uae_price,
        market.percent_of_lower(
            F.abs(usa_price - uae_price), usa_price, uae_price
        ).alias("gap_pct"),
        market.cheaper_market(usa_price, uae_price).alias("cheaper_in"),
    )


def _compute_product_means(features: DataFrame, score: Column) -> DataFrame:
    """Average rating, price and score per product. The score is a mean of ratios, so low-price days get full weight."""
    rated = with_weights(features).dropna(subset=[*PRODUCT_KEY, "rating"])
    priced = with_pushdown_barrier(rated, "price_per_ml").filter(
        F.col("price_per_ml") > 0
    )
    measures = {
        "rating": F.col("rating"),
        "price_per_ml": F.col("price_per_ml"),
        "value_score": score,
    }
    mean_exprs = [weighted_mean(value).alias(name) for name, value in measures.items()]
    return priced.groupBy(*PRODUCT_KEY, "brand_origin").agg(*mean_exprs)


def build_value_leaderboard(
    features: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the `top_n` products by rating per euro in each brand origin. Each task shuffles only its local top N."""
    product_means = _compute_product_means(
        features, rounded(F.col("rating") / F.col("price_per_ml"), 3)
    )
    rank_window = Window.partitionBy("brand_origin").orderBy(
        rounded(F.col("value_score"), 3).desc(), *PRODUCT_KEY
    )
    top_products = product_means.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    columns = [
        "brand_origin",
        "place",
        *PRODUCT_KEY,
        "rating",
        "price_per_ml",
        "value_score",
    ]
    return top_products.select(*columns).orderBy("brand_origin", "place")


def value_profile(features: DataFrame) -> DataFrame:
    """Return each product's mean rating, price and value score, flagging the top three by value score."""
    product_means = materialised(
        _compute_product_means(features, F.col("rating") / F.col("price_per_ml"))
    )
    top_products = product_means.orderBy(
        rounded(F.col("value_score"), 6).desc(), *PRODUCT_KEY
    ).limit(3)
    return product_means.join(
        top_products.select(*PRODUCT_KEY, F.lit(True).alias("top_three")),
        PRODUCT_KEY,
        "left",
    ).fillna(False)


def daily_mean_prices(
    price_facts: DataFrame, report_date: date, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return the mean price per millilitre by day and country, starting `days` before the report date."""
    recent = price_facts.filter(
        F.col("scrape_date") >= report_date - timedelta(days)
    ).dropna(subset="price_per_ml")
    keys = ["scrape_date", "country"]
    return (
        recent.groupBy(*keys)
        .agg(F.avg("price_per_ml").alias("mean_ppm"), F.count("*").alias("n"))
        .orderBy(*keys)
    )
