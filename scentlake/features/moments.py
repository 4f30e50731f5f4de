"""Vectorised computation of central moments for multiple numeric columns.

Each of Spark's covariance aggregates maintains its own means and updates them row by row. When all column pairs are
needed, a single matrix product per batch is much faster.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.operators.weights import WEIGHT_COLUMN, with_weights
from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)

_ARRAY_COLUMNS = ["lows", "highs", "means", "covariances"]


class _Moments(NamedTuple):
    n: int
    lows: np.ndarray
    highs: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray) -> Self:
        """Compute weighted moments from an array of shape (n_features, n_samples)."""
        n = int(weights.sum())
        means = values[:, 0] + ((values - values[:, :1]) * weights).sum(axis=1) / n
        centred = values - means[:, None]
        return cls(
            n,
            values.min(axis=1),
            values.max(axis=1),
            means,
            np.einsum("ar,br->ab", centred * weights, centred),
        )

    def merged(self, other: Self) -> Self:
        n = self.n + other.n
        delta = other.means - self.means
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        minima = np.minimum(self.lows, other.lows)
        maxima = np.maximum(self.highs, other.highs)
        return type(self)(
            n, minima, maxima, self.means + delta * (other.n / n), scatter
        )


def _accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments_by_mask: dict[int, _Moments] = {}
    for batch in batches:
        non_null_masks, weights, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        values = np.stack(columns)
        with np.errstate(all="ignore"):
            for mask in np.unique(non_null_masks).tolist():
                in_group = non_null_masks == mask
                moments = _Moments.of(
                    values.compress(in_group, axis=1), weights[in_group]
                )
                moments_by_mask[mask] = (
                    moments_by_mask[mask].merged(moments)
                    if mask in moments_by_mask
                    else moments
                )
    for mask, (n, minima, maxima, means, scatter) in moments_by_mask.items():
        arrays = minima, maxima, means, scatter[np.triu_indices(len(means))] / n
        yield pa.RecordBatch.from_pylist(
            [{"known": mask, "n": n, **dict(zip(_ARRAY_COLUMNS, arrays))}]
        )


def partial_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the weighted count, minima, maxima, means and covariances per partition and null pattern.

    `known` is a bitmask of the non-null columns; array entries for null columns are undefined. Covariances are the
    matrix's upper triangle in row-major order. A sentinel row with known = 0 and n = 0 keeps the result non-empty.
    """
    values = [F.col(name).cast("double") for name in columns]
    non_null_mask = sum(
        value.isNotNull().cast("int") * (1 << bit) for bit, value in enumerate(values)
    )
    numeric_df = with_weights(df).select(
        non_null_mask.alias("known"), F.col(WEIGHT_COLUMN).cast("bigint"), *values
    )
    schema = ", ".join(
        [
            "known bigint",
            "n bigint",
            *(f"{name} array<double>" for name in _ARRAY_COLUMNS),
        ]
    )
    sentinel_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0), F.lit(0), *[F.lit(None)] * len(_ARRAY_COLUMNS)
    )
    return numeric_df.mapInArrow(_accumulate_moments, schema).union(sentinel_df)
