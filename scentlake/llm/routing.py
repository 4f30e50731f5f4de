"""Learn a vector space partitioning from a bounded sample (after Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The sample's k-NN graph is split into balanced partitions with few edges between them. A classifier trained on those
partitions then extends the assignment to every vector. One sample supports only a few hundred partitions, so there
are two levels: the space is split into regions, and each region is split into partitions using its own sample.
"""

import math
from dataclasses import dataclass

import numpy as np

from scentlake.llm.arrays import sizes_to_offsets
from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)

GRAPH_DEGREE = 10
MAX_IMBALANCE = 1.1
MIN_SAMPLE_PER_PART = 32

_ROWS_PER_BATCH = 256
_REFINEMENT_ITERATIONS = 24
_TRAINING_STEPS, _LEARNING_RATE = 1_000, 1.0


def build_knn_graph(points: np.ndarray, degree: int = GRAPH_DEGREE) -> np.ndarray:
    """Return the row indices of each point and its `degree` nearest neighbours."""
    k = min(degree + 1, len(points))
    half_squared_norms = (points**2).sum(axis=1) / 2
    blocks = np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))
    similarities = (block @ points.T - half_squared_norms for block in blocks)
    return np.concatenate(
        [np.argpartition(block, -k)[:, -k:].copy() for block in similarities]
    )


def _bisect_recursively(
    points: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign points to equal-sized partitions by recursive bisection along the first principal component."""
    labels = np.zeros(len(points), np.int64)
    if n_parts > 1:
        centred = points - points.mean(axis=0)
        axis = rng.standard_normal(points.shape[1])
        for _ in range(8):
            axis = centred.T @ (centred @ axis)
            axis /= np.linalg.norm(axis) or 1.0
        half = n_parts // 2
        low, high = np.split(
            np.argsort(centred @ axis), [len(points) * half // n_parts]
        )
        labels[low] = _bisect_recursively(points[low], half, rng)
        labels[high] = half + _bisect_recursively(points[high], n_parts - half, rng)
    return labels


def _votes(nodes: np.ndarray, labels: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Count the occurrences of each (node, partition label) pair."""
    return np.bincount(nodes * shape[1] + labels, minlength=math.prod(shape)).reshape(
        shape
    )


def partition_graph(
    points: np.ndarray, graph: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions by label propagation, capping each at `MAX_IMBALANCE` times the mean size."""
    labels = _bisect_recursively(points, n_parts, rng)
    capacity = math.ceil(len(graph) / n_parts * MAX_IMBALANCE)
    nodes = np.arange(len(graph))
    sources = np.repeat(nodes, graph.shape[1])
    targets = graph.ravel()
    edges = np.stack([sources, targets])[:, sources != targets]
    endpoints, neighbours = np.concatenate([edges, edges[::-1]], axis=1)
    for _ in range(_REFINEMENT_ITERATIONS):
        free_capacity = capacity - np.bincount(labels, minlength=n_parts)
        votes = _votes(endpoints, labels[neighbours], (len(graph), n_parts))
        current_votes = votes[nodes, labels]
        votes[:, free_capacity == 0] = 0
        best_labels = votes.argmax(axis=1)
        gains = votes[nodes, best_labels] - current_votes
        # Only a random half of the nodes may move per iteration, or neighbours would keep swapping labels.
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(graph)) < 0.5))
        candidates = candidates[
            np.lexsort((-gains[candidates], best_labels[candidates]))
        ]
        ranks = np.arange(len(candidates)) - np.searchsorted(
            best_labels[candidates], best_labels[candidates]
        )
        candidates = candidates[ranks < free_capacity[best_labels[candidates]]]
        labels[candidates] = best_labels[candidates]
    return labels


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def undivided(cls, dimensions: int) -> "Router":
        return cls(np.zeros((dimensions, 1)), np.zeros(1))

    @property
    def n_parts(self) -> int:
        return self.weights.shape[1]

    def log_chances(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of each partition for each unit vector."""
        logits = unit_vectors @ self.weights + self.biases
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class RouterTree:
    """A two-level router: the root selects a region and its branch selects a partition. Partition IDs are global."""

    root: Router
    branches: list[Router]

    @property
    def dimensions(self) -> int:
        return len(self.root.weights)

    @property
    def n_parts(self) -> int:
        return sum(branch.n_parts for branch in self.branches)

    def homes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Assign each unit vector to the most probable partition of its most probable region."""
        regions = self.root.log_chances(unit_vectors).argmax(axis=1)
        partition_ids = sizes_to_offsets([branch.n_parts for branch in self.branches])[
            regions
        ]
        for region in np.unique(regions):
            in_region = regions == region
            partition_ids[in_region] += (
                self.branches[region]
                .log_chances(unit_vectors[in_region])
                .argmax(axis=1)
            )
        return partition_ids

    def routes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions per vector: its assigned one, which holds its duplicates, then the rest by probability."""
        region_log_probs = self.root.log_chances(unit_vectors).T[:, :, None]
        log_probs = np.hstack(
            [
                log_prior + branch.log_chances(unit_vectors)
                for log_prior, branch in zip(region_log_probs, self.branches)
            ]
        )
        log_probs[np.arange(len(unit_vectors)), self.homes(unit_vectors)] = np.inf
        return np.argsort(-log_probs, kind="stable")


def train_router(unit_vectors: np.ndarray, n_parts: int, seed: int) -> Router:
    """Train a router to predict how a vector's neighbours are distributed over balanced partitions of the k-NN graph.

    Uses fewer than `n_parts` partitions if the sample has too few distinct vectors. Input order does not matter.
    """
    unit_vectors = np.unique(unit_vectors, axis=0)
    n_parts = min(n_parts, len(unit_vectors) // MIN_SAMPLE_PER_PART)
    if n_parts <= 1:
        return Router.undivided(unit_vectors.shape[1])
    # Centre and rescale the vectors so that even near-duplicates are distinguishable in float32.
    centroid = unit_vectors.mean(axis=0)
    scale = np.linalg.norm(unit_vectors - centroid, axis=1).mean() or 1.0
    rng = np.random.default_rng(seed)
    points = ((unit_vectors - centroid) / scale).astype(np.float32)
    graph = build_knn_graph(points)
    neighbour_labels = partition_graph(points, graph, n_parts, rng)[graph]
    inputs = np.column_stack([points, np.full(len(points), points.shape[1] ** -0.5)])

    weights = np.zeros((inputs.shape[1], n_parts))
    squared_grad_sum = np.full(n_parts, 1e-9)
    row_indices = np.repeat(np.arange(_ROWS_PER_BATCH), graph.shape[1])
    for _ in range(_TRAINING_STEPS):
        batch = rng.integers(len(inputs), size=_ROWS_PER_BATCH)
        target_probs = (
            _votes(
                row_indices, neighbour_labels[batch].ravel(), (_ROWS_PER_BATCH, n_parts)
            )
            / graph.shape[1]
        )
        logits = inputs[batch] @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = inputs[batch].T @ (
            target_probs - exp_logits / exp_logits.sum(axis=1, keepdims=True)
        )
        squared_grad_sum += (gradient**2).mean(axis=0)
        weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    coefficients = weights[:-1] / scale
    return Router(coefficients, weights[-1] * inputs[0, -1] - centroid @ coefficients)
