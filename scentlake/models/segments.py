"""Scent segments: k-means over unit vectors of the products' main accords.

Products with identical accords are grouped into one weighted point, called a blend. Centroids are stored with a row
per segment and accord and joined to the blends, so there is no limit on the number of distinct accords.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.columns import constant
from scentlake.functions.numbers import rounded
from scentlake.schemas import PRODUCT_KEY
from scentlake.sources.scratch import materialise_small
from scentlake.sources.store import Store

NUM_SEGMENTS = 8
SEED = 1
CANDIDATES_PER_CENTROID = 24

# Convergence threshold: stop once at most this fraction of products would be reassigned to another centroid.
MAX_REASSIGNED_SHARE = 0.005

# Distributed floating-point sums vary slightly between runs, so distances are rounded before comparison.
_DECIMALS = 9


def _unit_vector_component() -> Column:
    return F.pow(F.size("accords"), -0.5)


def _squared_distances_to(blends: list[list[str]]) -> Column:
    """Return the squared distances from a row's accords to each of the given blends."""

    def squared_distance(other: Column) -> Column:
        return 2 - 2 * F.size(
            F.array_intersect("accords", other)
        ) * _unit_vector_component() / F.sqrt(F.size(other))

    return F.transform(
        constant(blends, "array<array<string>>"),
        lambda other: rounded(squared_distance(other), _DECIMALS),
    )


def _argmin(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _init_centroids(blends: DataFrame) -> list[list[str]]:
    """Initialise centroids with greedy k-means++: sample candidates by squared distance and keep the lowest-cost one."""
    centroids = []
    while len(centroids) < NUM_SEGMENTS:
        remaining = blends.withColumn(
            "gap", F.coalesce(F.array_min(_squared_distances_to(centroids)), F.lit(2.0))
        ).filter("gap > 0")
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64("accords", F.lit(SEED + len(centroids))), 11
            )
            + 1
        ) / float(1 << 53)
        candidates = remaining.orderBy(
            -F.ln(uniform) / (F.col("gap") * F.col("n_products"))
        ).take(CANDIDATES_PER_CENTROID)
        if not candidates:
            break
        distances = remaining.select(
            "*",
            F.posexplode(
                _squared_distances_to([row.accords for row in candidates])
            ).alias("place", "own"),
        )
        costs = distances.groupBy("place").agg(
            F.sum(F.least("gap", "own").cast("decimal(12, 9)") * F.col("n_products"))
        )
        centroids.append(
            candidates[min((cost, index) for index, cost in costs.collect())[1]].accords
        )
    return centroids


def _compute_centroids(blends: DataFrame) -> DataFrame:
    """Return the non-zero coordinates of each centroid as (segment, accord, centre) rows."""
    weighted = blends.select(
        "segment",
        (_unit_vector_component() * F.col("n_products")).alias("own"),
        F.explode("accords"),
    )
    sums = weighted.groupBy("segment", F.col("col").alias("accord")).agg(
        F.sum("own").alias("total")
    )
    sizes = dict(blends.groupBy("segment").sum("n_products").collect())
    size = F.lit([sizes.get(segment, 0) for segment in range(NUM_SEGMENTS)])[
        F.col("segment")
    ]
    return materialise_small(
        sums.select("segment", "accord", (F.col("total") / size).alias("centre"))
    )


def _with_centroid_distances(blends: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the squared distance to each centroid c, computed as 1 - 2 x.c + c.c for a unit vector x."""
    squared_norms = dict(
        centroids.groupBy("segment").agg(F.sum(F.col("centre") ** 2)).collect()
    )
    coordinates = F.map_from_entries(F.collect_list(F.struct("segment", "centre")))
    by_accord = centroids.groupBy("accord").agg(coordinates.alias("at"))
    joined = blends.withColumn("accord", F.explode("accords")).join(
        materialise_small(by_accord), "accord"
    )
    dot_products = (
        F.sum(F.coalesce(F.col("at")[segment], F.lit(0.0))) * _unit_vector_component()
        for segment in range(NUM_SEGMENTS)
    )
    distances = (
        1 - 2 * dot + squared_norms.get(segment, float("inf"))
        for segment, dot in enumerate(dot_products)
    )
    return materialise_small(
        joined.groupBy(*blends.columns).agg(F.array(*distances).alias("distances"))
    )


def segment_products(store: Store, profiles: DataFrame) -> DataFrame:
    """Cluster products that have accords, save the centroids, and return each product's segment and centroid distance."""
    products = materialise_small(profiles.select(*PRODUCT_KEY, "accords")).filter(
        F.size("accords") > 0
    )
    blends = materialise_small(
        products.groupBy("accords").agg(F.count("*").alias("n_products"))
    )
    blends = blends.withColumn(
        "segment", _argmin(_squared_distances_to(_init_centroids(blends)))
    )
    nearest_segment = _argmin(
        F.transform("distances", lambda distance: rounded(distance, _DECIMALS))
    )
    reassigned_share = F.sum(
        F.when(nearest_segment != F.col("segment"), F.col("n_products"))
    ) / F.sum("n_products")
    while True:
        centroids = _compute_centroids(blends)
        blend_distances = _with_centroid_distances(blends, centroids)
        if (
            blend_distances.agg(reassigned_share).first()[0] or 0
        ) <= MAX_REASSIGNED_SHARE:
            break
        blends = blend_distances.withColumn("segment", nearest_segment).drop(
            "distances"
        )
    store.save("models/scent_segments", centroids)

    squared_distance = F.col("distances")[F.col("segment")]
    # Treat squared distances below this threshold as floating-point error.
    distance = F.when(squared_distance > 1e-14, F.sqrt(squared_distance)).otherwise(0.0)
    assignments = products.join(blend_distances, "accords")
    return assignments.select(
        *PRODUCT_KEY,
        F.size("accords").alias("n_accords"),
        "segment",
        distance.alias("distance")
    )
