"""Approximate nearest neighbours by cosine, through learned partitions.

Every vector is filed in the part that the routers find most probable. A query visits its several most probable
parts and is compared exactly with their members. How many is not guessed: the index measures, against brute force,
how many it takes to reach the wanted recall on its own data.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from scentlake.llm.arrays import (
    run_start_mask,
    to_list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    ranges,
)
from scentlake.llm.routing import Router, RouterTree, train_router
from scentlake.llm.tables import bounded_sample, stored, deterministic_uniform
from scentlake.operators.workers import register_module_by_value
from scentlake.sources.scratch import scratch_scope

register_module_by_value(__name__)
log = logging.getLogger(__name__)

SAMPLE_ROWS = 16_384
CALIBRATION_QUERIES = 1_000
TARGET_RECALL = 0.97
TILE_ROWS = 8_192
ROUTER_WEIGHTS = 1 << 23

_PAIRS_PER_BATCH = 1 << 21
# Far more than the rounding error of a cosine from a matrix product.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class VectorIndex:
    """`members` has vec_id, embedding and part. `recall` is what `probes` parts per query reached in the trial."""

    router: RouterTree
    members: DataFrame
    probes: int
    recall: float


def get_valid_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that have an id and a direction, one per id.

    Vectors that are null, empty or zero, or that hold a null or non-finite component, have no direction. Of rows that
    share an id, the smallest vector stands for it.
    """
    finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    usable = (
        F.col("vec_id").isNotNull()
        & finite
        & F.exists("embedding", lambda value: value != 0)
    )
    ids = F.col("vec_id").cast("bigint").alias("vec_id")
    return rows.filter(usable).groupBy(ids).agg(F.min("embedding").alias("embedding"))


def _to_scaled_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    """The vectors as rows, padded with zeros, each scaled by a power of two, which changes no bit of a cosine."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[sizes_to_group_ids(lengths), ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.cumsum(matrix**2, axis=1)[:, -1])


def _to_unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, width)
    return (matrix / _compute_norms(matrix)[:, None])[:, :width]


def _assign_partition(router: RouterTree) -> Column:
    """The part in which a row is filed."""

    def homes(vectors: pa.Array) -> pa.Array:
        return pa.array(
            router.homes(_to_unit_vectors(vectors, router.dimensions)), pa.int32()
        )

    return F.arrow_udf(homes, "int")("embedding")


def _make_routing_udf(
    router: RouterTree, apply: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A function of an embedding and further columns, which hands `apply` a bounded matrix of routes at a time."""
    step = max(_PAIRS_PER_BATCH // router.n_parts, 1)

    def in_portions(*columns: pa.Array) -> pa.Array:
        cut = (
            [column[start : start + step] for column in columns]
            for start in range(0, len(columns[0]), step)
        )
        results = [
            apply(router.routes(_to_unit_vectors(vectors, router.dimensions)), *rest)
            for vectors, *rest in cut
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(in_portions, returns)


def _select_probe_partitions(
    router: RouterTree, probes: int, sizes: np.ndarray, min_members: int
) -> Column:
    """The first `probes` parts of a row's route, and further ones until their `sizes` add up to `min_members`."""

    def visited(routes: np.ndarray) -> pa.Array:
        members = sizes[routes]
        wanted = (np.arange(router.n_parts) < probes) | (
            np.cumsum(members, axis=1) - members < min_members
        )
        return to_list_array(
            sizes_to_offsets(wanted.sum(axis=1)), routes[wanted].astype(np.int32)
        )

    return _make_routing_udf(router, visited, "array<int>")("embedding")


def _count_required_probes(routes: np.ndarray, parts: pa.Array) -> pa.Array:
    return pa.array((routes == parts.to_numpy()[:, None]).argmax(axis=1) + 1)


def _first_n_per_group_mask(groups: np.ndarray, count: int) -> np.ndarray:
    """True for the first `count` values of each run of equal ones."""
    starts = np.flatnonzero(run_start_mask(groups))
    return ranges(np.zeros_like(starts), np.diff(starts, append=len(groups))) < count


def _rerank(members: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The `k` nearest members of each query."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(members) and len(queries):
        columns = [table["embedding"].combine_chunks() for table in (members, queries)]
        width = max(column.value_lengths().to_numpy().max() for column in columns)
        vectors, targets = (_to_scaled_matrix(column, width) for column in columns)
        ids = members["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        norms = _compute_norms(vectors)
        target_norms = _compute_norms(targets)

        for some in np.array_split(
            np.arange(len(targets)),
            math.ceil(len(targets) * len(ids) / _PAIRS_PER_BATCH),
        ):
            rough = targets[some] @ vectors.T / norms / target_norms[some, None]
            place = max(len(ids) - k - 1, 0)
            shortlisted = (
                rough
                >= np.partition(rough, place)[:, place, None] - _ROUNDING_TOLERANCE
            )
            asked, offered = np.nonzero(shortlisted & (query_ids[some, None] != ids))
            asked = some[asked]
            # Summing in one fixed order gives equal vectors equal scores, whichever tile they lie in.
            products = sum(
                left[asked] * right[offered]
                for left, right in zip(targets.T, vectors.T)
            )
            scores = products / (target_norms[asked] * norms[offered])
            best = np.lexsort((ids[offered], -scores, asked))[
                _first_n_per_group_mask(asked, k)
            ]
            found.append((query_ids[asked[best]], ids[offered[best]], scores[best]))
    return pa.table(
        [np.concatenate(column) for column in zip(*found)],
        ["query_id", "vec_id", "score"],
    )


def prune_duplicate_vectors(members: DataFrame, k: int) -> DataFrame:
    """The members that can be among any query's `k` nearest.

    Ties go to smaller ids, so of identical vectors those are the first k, and one more in case the query is among
    them. Only vectors with more copies are shuffled to find out, and each task sends no more than its own first ones.
    """
    hashed = members.withColumn("likeness", F.xxhash64("embedding"))
    common = stored(hashed.groupBy("likeness").count().filter(F.col("count") > k + 1))
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = (
        hashed.join(common, "likeness", "left_semi")
        .withColumn("place", place)
        .filter(F.col("place") <= k + 1)
    )
    others = hashed.join(common, "likeness", "left_anti")
    return others.select(members.columns).union(stored(copies.select(members.columns)))


def _search_partitions(members: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """The `k` nearest of each query among the members of the parts that it visits.

    Each row says into how many tiles its part's members are cut, and into how many blocks its visitors. A task compares
    one tile with one block, so its work is bounded however full the part is.
    """

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", "part"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    def cells(rows: DataFrame, tile: Column, block: Column) -> GroupedData:
        placed = rows.select(
            "vec_id", "embedding", "part", tile.alias("tile"), block.alias("block")
        )
        return placed.toDF(*placed.columns).groupBy("part", "tile", "block")

    paired = cells(members, own("tiles"), every("blocks")).cogroup(
        cells(visits, every("tiles"), own("blocks"))
    )
    found = paired.applyInArrow(
        lambda left, right: _rerank(left, right, k),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """What `search` would return with perfect recall, by brute force in blocks. Both sides are `usable_vectors`."""
    members = prune_duplicate_vectors(vectors, k)
    tiles, blocks = (
        F.lit(rows.count() // tile_rows + 1) for rows in (members, queries)
    )
    one_part = {"part": F.lit(0), "tiles": tiles, "blocks": blocks}
    return _search_partitions(
        members.withColumns(one_part), queries.withColumns(one_part), k
    )


@scratch_scope()
def _measure_recall_by_probes(
    router: RouterTree, members: DataFrame, trial: DataFrame, k: int
) -> np.ndarray:
    """The share of the trial queries' true neighbours that lies in their first 1, 2, ... parts."""
    truth = F.broadcast(find_exact_neighbours(members, trial, k)).join(
        members.select("vec_id", "part"), "vec_id"
    )
    pairs = truth.join(
        F.broadcast(trial.withColumnRenamed("vec_id", "query_id")), "query_id"
    )
    needed = _make_routing_udf(router, _count_required_probes, "bigint")(
        "embedding", "part"
    ).alias("probes")
    reached = np.zeros(router.n_parts)
    for probes, count in pairs.select(needed).groupBy("probes").count().collect():
        reached[probes - 1 :] += count
    return reached / reached[-1] if reached[-1] else np.ones(router.n_parts)


@scratch_scope()
def _train_branch_routers(
    root: Router, vectors: DataFrame, part_rows: float, sample_rows: int, seed: int
) -> RouterTree:
    """Cut each of the root's regions into parts of about `part_rows` vectors, in a task and from its own sample."""
    width = len(root.weights)
    branches = [Router.undivided(width)] * root.n_parts

    def learn(sample: pa.Table) -> pa.Table:
        directions = _to_unit_vectors(sample["embedding"].combine_chunks(), width)
        branch = train_router(directions, sample["n_parts"][0].as_py(), seed)
        learned = {"weights": [branch.weights.ravel()], "biases": [branch.biases]}
        return pa.table({"region": sample["region"][:1], **learned})

    placed = vectors.withColumns(
        {
            "region": _assign_partition(RouterTree(root, branches)),
            "lot": deterministic_uniform("vec_id", F.lit(seed)),
        }
    )
    sizes = (
        placed.groupBy("region")
        .count()
        .withColumn("n_parts", F.round(F.col("count") / part_rows).cast("int"))
    )
    crowded = stored(sizes.filter(F.col("n_parts") > 1))
    thinned = placed.join(F.broadcast(crowded), "region").filter(
        F.col("lot") * F.col("count") < 2 * sample_rows
    )
    place = F.row_number().over(Window.partitionBy("region").orderBy("lot", "vec_id"))
    samples = (
        thinned.withColumn("place", place)
        .filter(F.col("place") <= sample_rows)
        .groupBy("region")
    )
    learned = samples.applyInArrow(
        learn, "region int, weights array<double>, biases array<double>"
    ).toArrow()
    divided = {
        region.as_py(): Router(
            weights.values.to_numpy().reshape(width, -1), biases.values.to_numpy()
        )
        for region, weights, biases in zip(*learned.columns)
    }
    return RouterTree(
        root, [divided.get(region, branch) for region, branch in enumerate(branches)]
    )


def build_index(
    rows: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    trial_queries: int = CALIBRATION_QUERIES,
    router_weights: int = ROUTER_WEIGHTS,
    seed: int = 0,
) -> VectorIndex:
    """Index all `usable_vectors` of the rows (vec_id, embedding) for searches of about `k` neighbours.

    The number of parts grows with the root of the number of vectors, until the routers, which travel to every task,
    hold about `router_weights` numbers. Each router is learned from at most `sample_rows` vectors. Recall is measured
    with at most `trial_queries` of the vectors as queries, against all of them. Shorter vectors end in zeros.
    """
    vectors = stored(get_valid_vectors(rows))
    varied = prune_duplicate_vectors(vectors, k)
    total, width = varied.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    sample = (
        bounded_sample(varied, "vec_id", sample_rows, seed)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    n_parts = max(min(round(math.sqrt(total) / 2), router_weights // width), 1)
    root = train_router(_to_unit_vectors(sample, width), n_parts, seed)
    router = _train_branch_routers(
        root, varied, max(total / n_parts, 1), sample_rows, seed
    )

    members = stored(vectors.withColumn("part", _assign_partition(router)))
    trial = stored(bounded_sample(vectors, "vec_id", trial_queries, seed + 1))
    recalls = _measure_recall_by_probes(router, members, trial, k)
    probes = int(np.searchsorted(recalls, target_recall)) + 1
    log.info(
        "Probing %d of %d parts reached a recall of %.3f",
        probes,
        n_parts,
        recalls[probes - 1],
    )
    return VectorIndex(router, members, probes, float(recalls[probes - 1]))


def search(
    index: VectorIndex, queries: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the `k` nearest found for each of the queries' `usable_vectors`.

    The score is the cosine of the original vectors in double precision, and ties go to the smaller vec_id. A member
    with the query's own id is no candidate. A query visits further parts until they hold `k` candidates, so it gets
    fewer only if the whole index has fewer.
    """
    sizes = np.zeros(index.router.n_parts, np.int64)
    for part, count in index.members.groupBy("part").count().collect():
        sizes[part] = count
    parts = _select_probe_partitions(
        index.router, index.probes, sizes, min_members=k + 1
    )
    routed = stored(get_valid_vectors(queries).withColumn("parts", parts))
    visits = routed.select("vec_id", "embedding", F.explode("parts").alias("part"))

    members = prune_duplicate_vectors(index.members, k)
    shares = F.ceil(F.count("*") / tile_rows)
    tiles = members.groupBy("part").agg(shares.alias("tiles"))
    blocks = visits.groupBy("part").agg(shares.alias("blocks"))
    grid = F.broadcast(stored(tiles.join(blocks, "part")))
    return _search_partitions(members.join(grid, "part"), visits.join(grid, "part"), k)
