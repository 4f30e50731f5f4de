"""Build the new rows for the insert-only brand and product dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scentlake.functions.text import is_blank, meaningful
from scentlake.operators.keyed import first_per_key
from scentlake.schemas import PRODUCT_KEY

_CHRONOLOGICAL_ORDER = ["scrape_date", "row_id"]


def assign_surrogate_keys(
    candidates: DataFrame, existing: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the candidates that are not in `existing`, each with a unique surrogate key.

    The surrogate key is a hash of the natural key, so it needs no central sequence and is stable across
    warehouse rebuilds. Hashes can collide with billions of keys; new rows that collide are rehashed.
    """
    new_rows = candidates.join(existing, list(keys), "left_anti").withColumn(
        id_column, F.xxhash64(*keys)
    )
    combined = new_rows.withColumn("_new", F.lit(True)).unionByName(
        existing.select(id_column), allowMissingColumns=True
    )
    has_collision = F.count("*").over(Window.partitionBy(id_column)) > 1
    surrogate_key = F.when(has_collision, F.xxhash64(id_column, *keys)).otherwise(
        F.col(id_column)
    )
    return (
        combined.withColumn(id_column, surrogate_key)
        .filter("_new")
        .select(*existing.columns)
    )


def get_new_brands(community: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new brands with their earliest non-blank category. Brands are skipped until they have one."""
    categorised = community.filter(F.col("brand").isNotNull() & ~is_blank("category"))
    earliest = first_per_key(
        categorised.select("brand", "category", *_CHRONOLOGICAL_ORDER),
        ["brand"],
        _CHRONOLOGICAL_ORDER,
    )
    return assign_surrogate_keys(earliest, existing, ["brand"], "brand_id")


def get_new_products(
    community: DataFrame, brands: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return new products of known brands, with the attributes from their earliest snapshot."""
    snapshots = community.dropna(subset=PRODUCT_KEY).select(
        *PRODUCT_KEY, "gender", "year", "page_url", *_CHRONOLOGICAL_ORDER
    )
    earliest = first_per_key(snapshots, PRODUCT_KEY, _CHRONOLOGICAL_ORDER).join(
        brands.select("brand", "brand_id"), "brand"
    )
    normalised = earliest.withColumns(
        {name: meaningful(name) for name in ("gender", "page_url")}
    )
    return assign_surrogate_keys(normalised, existing, PRODUCT_KEY, "product_id")
