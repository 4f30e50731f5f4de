"""Solver for symmetric positive definite linear systems stored as DataFrames with one row per unknown."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.sources.scratch import materialise_small

RELATIVE_RESIDUAL = 1e-12


def conjugate_gradient(
    system: DataFrame, matvec: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve A x = b by Jacobi-preconditioned conjugate gradient and return x as (term, value) rows.

    `system` has one row per unknown with `term`, `diagonal` (of A) and `target` (its entry of b). `matvec` takes a
    vector v as (term, value) rows and returns rows whose values, summed per term, give A v. Each iteration
    materialises one DataFrame and collects four sums.
    """
    x, residual, direction, a_direction, diagonal = map(
        F.col, ("x", "residual", "direction", "image", "diagonal")
    )
    initial = {
        "x": F.lit(0.0),
        "residual": F.col("target"),
        "direction": F.col("target") / diagonal,
    }
    state = materialise_small(system.withColumns(initial).drop("target"))
    tolerance = None
    while True:
        product = matvec(state.select("term", direction.alias("value"))).select(
            "term", F.col("value").alias("image")
        )
        by_term = state.unionByName(product, allowMissingColumns=True).groupBy("term")
        state = materialise_small(
            by_term.agg(
                *(F.sum(name).alias(name) for name in ("diagonal", *initial, "image"))
            )
        )
        dot_terms = [
            direction * a_direction,
            residual**2 / diagonal,
            residual * a_direction / diagonal,
            a_direction**2 / diagonal,
        ]
        curvature, residual_norm_sq, cross_term, a_direction_norm_sq = state.agg(
            *map(F.sum, dot_terms)
        ).first()
        tolerance = tolerance or (residual_norm_sq or 0) * RELATIVE_RESIDUAL**2
        if not curvature or residual_norm_sq <= tolerance:
            return state.select("term", x.alias("value"))
        alpha = residual_norm_sq / curvature
        beta = (
            max(
                residual_norm_sq
                - 2 * alpha * cross_term
                + alpha**2 * a_direction_norm_sq,
                0,
            )
            / residual_norm_sq
        )
        next_residual = residual - alpha * a_direction
        updates = {
            "x": x + alpha * direction,
            "residual": next_residual,
            "direction": next_residual / diagonal + beta * direction,
        }
        state = state.withColumns(updates).drop("image")
