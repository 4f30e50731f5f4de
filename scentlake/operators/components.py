"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.sources.scratch import materialise_small


def _to_undirected(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    return materialise_small(symmetric_edges.distinct())


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    node, neighbour = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("lot"), F.col(endpoint).alias("id")
        )
        for endpoint in "ab"
    )
    min_neighbours = edges.groupBy("a").agg(F.min(neighbour).alias("best"))
    return materialise_small(
        min_neighbours.select(
            F.col("a").alias("node"), F.least("best", node)["id"].alias("component")
        )
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in the (a, b) edge list that is connected to another node.

    Each iteration merges every node into a pseudo-randomly chosen neighbour, which shrinks the graph by
    a constant factor. The iteration count is therefore logarithmic in the size of the largest component,
    even for a long chain, and a high-degree node only costs a map-side minimum.
    """
    edges = _to_undirected(edges)
    contractions = []
    while not contractions or not edges.isEmpty():
        representatives = _find_min_hash_neighbours(edges, seed=len(contractions))
        contractions.append(representatives)
        edges = _to_undirected(
            _relabel(
                _relabel(edges.filter(F.col("a") < F.col("b")), "a", representatives),
                "b",
                representatives,
            )
        )
    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = _relabel(representatives, "component", labels)
    return labels
