"""Store review analytics: store versus community ratings, and review counts as a proxy for demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scentlake.features.derived import with_brand_origin
from scentlake.operators.keyed import last_per_key, splittable_join, with_key_aggregates
from scentlake.operators.quantiles import histogram, magnitude_bucket
from scentlake.operators.rows import filter_not_null
from scentlake.operators.running import with_preceding_aggregates
from scentlake.schemas import PRODUCT_KEY, SERIES_KEY
from scentlake.sources.scratch import materialise_small

_RECENCY_COLUMNS = ["scrape_date", "row_id"]


def _with_percentile_rank(
    df: DataFrame, rating_column: str, rank_column: str
) -> DataFrame:
    """Add the percentile rank within each country: the fraction of rows rated lower, with ties counted as half."""
    counts = materialise_small(histogram(df, ["country"], rating_column))
    cumulative = with_preceding_aggregates(
        counts,
        ["country"],
        ["value"],
        magnitude_bucket(F.col("value")),
        True,
        below=(F.sum, F.col("n")),
    )
    percentile_rank = (F.col("below") + F.col("n") / 2) / F.col("below_total")
    ranks = cumulative.select(
        "country",
        F.col("value").alias(rating_column),
        percentile_rank.alias(rank_column),
    )
    return materialise_small(splittable_join(df, ranks, ["country", rating_column]))


def compare_store_and_community_ratings(
    listings: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return percentile ranks of each series' latest store and community ratings, and their correlation by country."""
    store_ratings = filter_not_null(listings, "store_rating").select(
        *SERIES_KEY, *_RECENCY_COLUMNS, "store_rating", "store_reviews"
    )
    community_ratings = profiles.select(*PRODUCT_KEY, "rating").dropna()
    ratings = materialise_small(
        last_per_key(store_ratings, SERIES_KEY, _RECENCY_COLUMNS)
        .drop(*_RECENCY_COLUMNS)
        .join(community_ratings, PRODUCT_KEY)
    )
    ratings = _with_percentile_rank(
        _with_percentile_rank(ratings, "store_rating", "store_standing"),
        "rating",
        "community_standing",
    )
    stddev_product = F.stddev_pop("store_standing") * F.stddev_pop("community_standing")
    correlation = F.try_divide(
        F.covar_pop("store_standing", "community_standing"), stddev_product
    )
    return with_key_aggregates(ratings, ["country"], agreement=correlation)


def review_shares(listings: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each brand's new reviews per country and week, with the brand's and its origin's share of the total.

    A review count that decreases or more than doubles week over week is treated as a scraping error and excluded.
    """
    with_reviews = filter_not_null(listings.dropna(subset=PRODUCT_KEY), "store_reviews")
    by_week = with_reviews.groupBy(
        *SERIES_KEY, F.trunc("scrape_date", "week").alias("week_start")
    )
    weekly_counts = by_week.agg(
        F.max_by("store_reviews", F.struct(*_RECENCY_COLUMNS)).alias("level")
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(series_window)) == 7
    )
    with_previous = weekly_counts.withColumn(
        "before", F.when(is_consecutive_week, F.lag("level").over(series_window))
    )
    review_delta = F.try_subtract("level", "before")

    week_key = ["country", "week_start"]
    new_reviews = F.col("new_reviews").cast("double")
    by_brand = with_previous.filter(review_delta.between(0, F.col("before"))).groupBy(
        *week_key, "brand"
    )
    brand_totals = by_brand.agg(
        F.count("*").alias("n_products"), F.try_sum(review_delta).alias("new_reviews")
    )
    brand_totals = materialise_small(with_brand_origin(brand_totals, origins))
    origin_totals = brand_totals.groupBy(*week_key, "brand_origin").agg(
        F.sum(new_reviews).alias("origin_total")
    )
    totals = origin_totals.withColumn(
        "total", F.sum("origin_total").over(Window.partitionBy(*week_key))
    )
    share_numerators = {
        "share_pct": new_reviews,
        "origin_share_pct": F.col("origin_total"),
    }
    return splittable_join(brand_totals, totals, [*week_key, "brand_origin"]).select(
        *week_key,
        "brand",
        "brand_origin",
        "n_products",
        "new_reviews",
        *(
            F.try_divide(100 * numerator, "total").alias(name)
            for name, numerator in share_numerators.items()
        ),
    )
