"""Community sentiment, rating and scent family analytics for listed products."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scentlake.functions import sentiment
from scentlake.functions.text import list_items
from scentlake.operators.keyed import first_per_key, last_per_key
from scentlake.operators.rows import filter_not_null
from scentlake.operators.weights import WEIGHT_COLUMN, weighted_count, with_weights
from scentlake.schemas import MERGED_KEY, PRODUCT_KEY
from scentlake.sources.scratch import materialise_small

# Number of shards used to rank the names in a sentiment bucket, so that no single task sorts a whole bucket.
_NAME_SHARDS = 1024


def _earliest_per_product(df: DataFrame, *value_columns: str) -> DataFrame:
    order_columns = [
        "scrape_date",
        *(name for name in MERGED_KEY if name in df.columns),
    ]
    return first_per_key(
        df.select(*PRODUCT_KEY, *order_columns, *value_columns),
        PRODUCT_KEY,
        order_columns,
    )


def sentiment_buckets(features: DataFrame, n_examples: int = 5) -> DataFrame:
    """Bucket snapshots by polarisation and return each bucket's distinct name count, mean score and example names."""
    score = F.col("sentiment_polarisation")
    scored = filter_not_null(with_weights(features), "sentiment_polarisation")
    name_totals = scored.groupBy(
        sentiment.bucket_by_polarisation(score).alias("bucket"), "name"
    ).agg(
        F.sum(score * F.col(WEIGHT_COLUMN)).alias("total"),
        weighted_count().alias("n_rows"),
    )
    shard_window = Window.partitionBy(
        "bucket", F.pmod(F.hash("name"), _NAME_SHARDS)
    ).orderBy(F.asc_nulls_last("name"))
    with_examples = name_totals.withColumn(
        "example",
        F.when(F.row_number().over(shard_window) <= n_examples, F.col("name")),
    )
    summary = with_examples.groupBy("bucket").agg(
        F.count("name").alias("n_products"),
        (F.sum("total") / F.sum("n_rows")).alias("mean_polarisation"),
        F.array_join(
            F.slice(F.sort_array(F.collect_list("example")), 1, n_examples), ", "
        ).alias("examples"),
    )
    return summary.orderBy(sentiment.bucket_order(F.col("bucket")))


def sentiment_shares(features: DataFrame) -> DataFrame:
    """Return the share of products per bucket, using each product's earliest snapshot with sentiment votes.

    Products are bucketed by crowd_pleaser_index, falling back to polarisation only if no product has an index.
    """
    if "crowd_pleaser_index" not in features.columns:
        features = features.withColumn(
            "crowd_pleaser_index", F.lit(None).cast("double")
        )
    scored = filter_not_null(features, "sentiment_polarisation")
    products = _earliest_per_product(
        scored, "sentiment_polarisation", "crowd_pleaser_index"
    )

    index_bucket = sentiment.bucket_by_index(F.col("crowd_pleaser_index"))
    score_bucket = sentiment.bucket_by_polarisation(F.col("sentiment_polarisation"))
    has_index = F.count("crowd_pleaser_index") > 0
    count_exprs = [
        F.when(has_index, F.count_if(index_bucket == bucket))
        .otherwise(F.count_if(score_bucket == bucket))
        .alias(bucket)
        for bucket in sentiment.BUCKETS
    ]
    totals = products.agg(F.count("*").alias("total"), *count_exprs)
    buckets = totals.unpivot(
        "total", list(sentiment.BUCKETS), "bucket", "n_products"
    ).filter(F.col("n_products") > 0)
    shares = buckets.select(
        "bucket",
        "n_products",
        (100 * F.col("n_products") / F.col("total")).alias("share_pct"),
    )
    return shares.orderBy(sentiment.bucket_order(F.col("bucket")))


def family_shares(merged: DataFrame, places: int = 8) -> DataFrame:
    """Count products by their earliest scent family, returning the top `places` families and the rest as 'Other'."""
    products = _earliest_per_product(merged.filter(F.col("family") != ""), "family")
    counts = materialise_small(
        products.groupBy("family").agg(F.count("*").alias("n_products"))
    )
    top_families = counts.orderBy(F.desc("n_products"), "family").limit(places)
    ranked = F.sort_array(
        F.collect_list(
            F.struct(
                -F.col("n_products"), F.struct("family", "n_products").alias("row")
            )
        )
    )
    top_summary = top_families.agg(
        ranked["row"].alias("top"), F.sum("n_products").alias("shown")
    )
    with_total = top_summary.withColumn(
        "total", counts.agg(F.sum("n_products")).scalar()
    )

    other_row = F.struct(
        F.lit("Other").alias("family"),
        (F.col("total") - F.col("shown")).alias("n_products"),
    )
    exploded = with_total.select(
        "total",
        F.posexplode(F.array_append("top", other_row)).alias("position", "slice"),
    )
    return exploded.filter(F.col("slice.n_products") > 0).select(
        (F.col("position") + 1).alias("place"),
        "slice.*",
        (100 * F.col("slice.n_products") / F.col("total")).alias("share_pct"),
    )


def vote_and_rating_changes(community: DataFrame, as_of: date, days: int) -> DataFrame:
    """Return vote and rating changes between each product's first and last rated day in the `days` up to `as_of`.

    Uses the last saved snapshot of each day. Products rated on only one day are excluded.
    """
    recent = community.filter(
        F.col("scrape_date").between(as_of - timedelta(days), as_of)
    )
    rated = filter_not_null(
        recent.select(*PRODUCT_KEY, "scrape_date", "row_id", "rating", "votes"),
        "rating",
        "votes",
    )
    row_id_desc = F.bitwise_not("row_id")
    endpoints = (
        rated.dropna(subset=PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.min(F.struct("scrape_date", row_id_desc, "rating", "votes")).alias(
                "start"
            ),
            F.max(F.struct("scrape_date", "row_id", "rating", "votes")).alias("end"),
        )
    )
    start, end = F.col("start"), F.col("end")
    elapsed_days = F.datediff(end["scrape_date"], start["scrape_date"])
    votes_gained = F.try_subtract(end["votes"], start["votes"])
    return endpoints.filter(elapsed_days > 0).select(
        *PRODUCT_KEY,
        start["scrape_date"].alias("first_date"),
        end["scrape_date"].alias("last_date"),
        votes_gained.alias("votes_gained"),
        (votes_gained / elapsed_days).alias("votes_per_day"),
        (end["rating"] - start["rating"]).alias("rating_change"),
    )


def perfumer_statistics(community: DataFrame) -> DataFrame:
    """Return product and brand counts, rating and sentiment per lowercased perfumer, from the latest snapshots."""
    order_columns = ["scrape_date", "row_id"]
    scored = community.dropna(subset=PRODUCT_KEY).withColumn(
        "score", sentiment.polarisation()
    )
    latest = last_per_key(
        scored.select(*PRODUCT_KEY, *order_columns, "perfumers", "rating", "score"),
        PRODUCT_KEY,
        order_columns,
    )
    product_perfumers = latest.withColumn(
        "perfumer", F.explode(list_items("perfumers"))
    )
    return product_perfumers.groupBy("perfumer").agg(
        F.count("*").alias("n_products"),
        F.count_distinct("brand").alias("n_brands"),
        F.avg("rating").alias("mean_rating"),
        F.avg((F.col("score") >= sentiment.PLEASER_POLARISATION).cast("int")).alias(
            "pleaser_share"
        ),
    )
