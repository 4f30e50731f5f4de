"""Like-for-like price index from a fixed effects model: log price = series effect + day effect (exact least squares).

The series effects are eliminated within each partition. This leaves one linear system per country
with one unknown per day, so its size is independent of the number of products or listings.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.operators.workers import register_module_by_value
from scentlake.schemas import SERIES_KEY

register_module_by_value(__name__)

_TERMS_SCHEMA = "country string, day int, other_day int, weight double, residual double, n_products bigint"
_INDEX_SCHEMA = "country string, day int, n_products bigint, price_index double"


def _compute_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Aggregate each batch of series into normal equation terms per pair of days, with daily sums on the diagonal."""
    for batch in batches:
        for country, series in batch.groupby("country"):
            lengths = series["days"].map(len).to_numpy()
            series_idx = np.repeat(np.arange(len(series)), lengths)
            days, day_idx = np.unique(
                np.concatenate(series["days"].to_numpy()), return_inverse=True
            )
            log_prices = np.concatenate(series["logs"].to_numpy())
            residuals = (
                log_prices - (np.bincount(series_idx, log_prices) / lengths)[series_idx]
            )

            incidence = np.zeros((len(series), len(days)))
            incidence[series_idx, day_idx] = 1.0
            weights = (incidence / lengths[:, None]).T @ incidence
            row, column = np.nonzero(weights)
            yield pd.DataFrame(
                {
                    "country": country,
                    "day": days[row],
                    "other_day": days[column],
                    "weight": weights[row, column],
                    "residual": np.bincount(day_idx, residuals)[row] * (row == column),
                    "n_products": np.bincount(day_idx)[row] * (row == column),
                }
            )


def _solve_day_effects(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve one country's day effects with the first day as the base. Days not connected to it get NaN."""
    diagonal = terms[terms["day"] == terms["other_day"]].sort_values("day")
    days = diagonal["day"].to_numpy()
    weights = np.zeros((len(days), len(days)))
    weights[days.searchsorted(terms["day"]), days.searchsorted(terms["other_day"])] = (
        terms["weight"]
    )

    connected = frontier = np.arange(len(days)) == 0
    while frontier.any():
        frontier = weights[frontier].any(axis=0) & ~connected
        connected = connected | frontier

    free_idx = np.flatnonzero(connected)[1:]
    laplacian = np.diag(weights.sum(axis=1)) - weights
    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], diagonal["residual"].to_numpy()[free_idx]
    )
    return diagonal[["country", "day", "n_products"]].assign(
        price_index=100 * np.exp(effects)
    )


def price_index(daily_prices: DataFrame) -> DataFrame:
    """Compute the price index per country and day, with each country's first day as the base of 100."""
    observations = F.collect_list(
        F.struct(
            F.unix_date("scrape_date").alias("days"), F.ln("price_eur").alias("logs")
        )
    )
    series = (
        daily_prices.groupBy(*SERIES_KEY)
        .agg(observations.alias("points"))
        .select("country", "points.days", "points.logs")
    )
    grouped_terms = series.mapInPandas(_compute_equation_terms, _TERMS_SCHEMA).groupBy(
        "country", "day", "other_day"
    )
    summed_terms = grouped_terms.agg(
        *(F.sum(name).alias(name) for name in ("weight", "residual", "n_products"))
    )
    daily_index = summed_terms.groupBy("country").applyInPandas(
        _solve_day_effects, _INDEX_SCHEMA
    )
    return daily_index.select(
        "country",
        F.date_from_unix_date("day").alias("scrape_date"),
        "n_products",
        "price_index",
    )
