"""Fixed-memory approximate aggregations for histories too large to sort or count exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scentlake.operators.rows import filter_not_null
from scentlake.schemas import PRODUCT_KEY

QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
TRAILING_DAYS = (1, 7, 30)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2^14 registers give distinct counts a standard error of about 0.8%.
SKETCH_PRECISION = 14


def price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate price-per-millilitre quantiles by country and brand origin; null in either column marks a total."""
    priced = filter_not_null(
        listings.select("country", "brand_origin", "price_per_ml"), "price_per_ml"
    )
    quantiles = F.percentile_approx(
        "price_per_ml", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return priced.cube("country", "brand_origin").agg(
        F.count("*").alias("n"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def product_counts(listings: DataFrame) -> DataFrame:
    """Estimate distinct priced products per country over trailing windows by merging daily HyperLogLog sketches."""
    sketch = F.hll_sketch_agg(F.xxhash64(*PRODUCT_KEY), SKETCH_PRECISION)
    priced = listings.dropna(subset=[*PRODUCT_KEY, "price_eur"])
    daily_sketches = priced.groupBy("country", "scrape_date").agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )
    country_window = Window.partitionBy("country").orderBy(F.unix_date("scrape_date"))
    merged = {
        days: F.hll_union_agg("sketch").over(country_window.rangeBetween(1 - days, 0))
        for days in TRAILING_DAYS
    }
    estimates = [
        F.hll_sketch_estimate(union).alias(f"products_{days}d")
        for days, union in merged.items()
    ]
    return daily_sketches.select("country", "scrape_date", "n_rows", *estimates)
