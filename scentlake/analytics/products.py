"""Current product profiles and comparisons across products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scentlake.cleaning.snapshots import parse_community, filter_usable_raw_community
from scentlake.features.derived import sentiment_columns
from scentlake.functions.numbers import rounded
from scentlake.functions.sentiment import NEUTRAL_POLARISATION
from scentlake.functions.text import list_items
from scentlake.operators.keyed import last_per_key
from scentlake.operators.quantiles import exact_quantiles
from scentlake.schemas import NOTE_COLUMNS, PRODUCT_KEY
from scentlake.sources.scratch import materialise_small

PROFILE_COLUMNS = [
    *PRODUCT_KEY,
    "brand_origin",
    "first_date",
    "gender",
    "family",
    "year",
    "rating",
    "votes",
    "sentiment_polarisation",
    "crowd_pleaser_index",
    "notes",
    "accords",
    "price_per_ml",
]


def latest_profiles(raw_community: DataFrame) -> DataFrame:
    """Return each product's latest usable snapshot with its first_date, sentiment indices, notes and accords.

    Rows are deduplicated first, so most of the parsing runs only once per product.
    """
    usable = filter_usable_raw_community(raw_community.dropna(subset=PRODUCT_KEY)).drop(
        "category", "page_url", "perfumers"
    )
    latest = last_per_key(
        usable, PRODUCT_KEY, ["scrape_date", "row_id"], first_date=F.min("scrape_date")
    )
    array_columns = {
        "notes": F.sort_array(list_items(*NOTE_COLUMNS)),
        "accords": F.sort_array(list_items("main_accords")),
    }
    return parse_community(latest, keep=["first_date"]).withColumns(
        {**sentiment_columns(), **array_columns}
    )


def with_median_price(profiles: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Add each product's median price per millilitre. Expects one price per product, day and country."""
    price = F.col("price_per_ml")
    median_prices = daily_prices.groupBy(*PRODUCT_KEY).agg(
        F.median(F.when(price > 0, price)).alias("price_per_ml")
    )
    return profiles.join(median_prices, PRODUCT_KEY, "left")


def compare_with_designer_products(products: DataFrame) -> DataFrame:
    """Compare each Arabic brand's median price and mean rating with designer products in the same scent family."""
    eligible = products.filter(
        F.col("brand_origin").isin("arabic", "designer") & (F.col("family") != "")
    )
    is_arabic = F.col("brand_origin") == "arabic"
    # All designer products in a family share one group key.
    group_key = ["family", "is_arabic", "brand"]
    keyed_products = materialise_small(
        eligible.dropna(subset=["price_per_ml", "rating"]).select(
            F.lower("family").alias("family"),
            is_arabic.alias("is_arabic"),
            F.when(is_arabic, F.col("brand")).otherwise("").alias("brand"),
            "price_per_ml",
            "rating",
        )
    )
    ratings = keyed_products.groupBy(*group_key).agg(F.avg("rating").alias("rating"))
    group_stats = materialise_small(
        exact_quantiles(keyed_products, group_key, "price_per_ml", median=0.5).join(
            ratings, group_key
        )
    )
    arabic_stats = group_stats.filter("is_arabic").selectExpr(
        "family",
        "brand",
        "n AS n_products",
        "median AS brand_ppm",
        "rating AS brand_rating",
    )
    designer_stats = group_stats.filter("NOT is_arabic").selectExpr(
        "family", "median AS designer_ppm", "rating AS designer_rating"
    )

    brand_ppm = F.col("brand_ppm")
    designer_ppm = F.col("designer_ppm")
    # Window partitions stay small: one row per Arabic brand, and those brands come from a short curated list.
    rank_window = Window.partitionBy("family").orderBy(
        rounded(F.abs(brand_ppm - designer_ppm), 6), "brand"
    )
    return arabic_stats.join(designer_stats, "family").select(
        "family",
        "brand",
        F.row_number().over(rank_window).alias("place"),
        "n_products",
        brand_ppm,
        designer_ppm,
        (brand_ppm / designer_ppm).alias("price_ratio"),
        "brand_rating",
        "designer_rating",
    )


def note_statistics(products: DataFrame) -> DataFrame:
    """Aggregate product sentiment, mean rating and exact median price by scent note."""
    score = F.col("sentiment_polarisation")
    scored = materialise_small(
        products.select("notes", score, "rating", "price_per_ml")
    ).filter(score.isNotNull())
    product_notes = scored.withColumn("note", F.explode("notes"))
    means = product_notes.groupBy("note").agg(
        F.count("*").alias("n_products"),
        F.avg(score).alias("mean_polarisation"),
        F.avg((score < NEUTRAL_POLARISATION).cast("int")).alias("polarising_share"),
        F.avg("rating").alias("mean_rating"),
    )
    medians = exact_quantiles(
        product_notes, ["note"], "price_per_ml", median_price_per_ml=0.5
    )
    return means.join(medians.select("note", "median_price_per_ml"), "note", "left")
