"""Forecast each product's price in each market for the coming days.

Prices rarely change, so the last price is a good forecast unless it is a temporary discount or a product mismatch.
The model estimates mean reversion from the history of all series: the fraction of the gap to the regular price that
closes within a given lead time, conditioned on the size of the gap and on whether the price has just jumped.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scentlake.functions.numbers import array_median, rounded
from scentlake.operators.quantiles import histogram, histogram_quantiles
from scentlake.schemas import SERIES_KEY
from scentlake.sources.scratch import materialised, materialise_small

log = logging.getLogger(__name__)

FORECAST_DAYS = 7
# A series' baseline price is the rolling median of this many most recent observations.
BASELINE_OBSERVATIONS = 15
# Log-price differences: the jump threshold, and the boundaries between gap classes, which are estimated separately.
JUMP_THRESHOLD = 0.08
GAP_CLASS_BOUNDARIES = (0.04, JUMP_THRESHOLD, 0.15, 0.5)
# Lead times are capped here; series whose last observation is older reuse the estimate for this lead time.
MAX_LEAD_DAYS = 10

_STATE_KEYS = ["gap_class", "just_jumped", "lead"]


def _with_price_state(history: DataFrame) -> DataFrame:
    """Add state features from each daily price's history; gap is the regular log price minus the current one."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("scrape_date")
    level = F.col("level")
    prev_level = F.col("before")
    baseline = F.col("usual")
    gap = F.col("gap")
    recent_levels = F.collect_list(level).over(
        series_window.rowsBetween(1 - BASELINE_OBSERVATIONS, 0)
    )
    next_observations = F.collect_list(F.struct("scrape_date", level)).over(
        series_window.rowsBetween(1, MAX_LEAD_DAYS)
    )
    prices = history.withColumn("level", F.ln("price_eur"))
    prices = prices.withColumns(
        {
            "before": F.lag(level).over(series_window),
            "recent": F.sort_array(recent_levels),
            "next": next_observations,
        }
    )
    just_jumped = F.coalesce(F.abs(level - prev_level) > JUMP_THRESHOLD, F.lit(False))
    prices = prices.withColumns(
        {"usual": array_median(F.col("recent")), "just_jumped": just_jumped}
    )
    regular_level = F.when(
        just_jumped & (F.abs(prev_level - baseline) < JUMP_THRESHOLD), prev_level
    ).otherwise(baseline)
    gap_class = F.signum(gap).cast("int") * sum(
        (F.abs(gap) > bound).cast("int") for bound in GAP_CLASS_BOUNDARIES
    )
    return (
        prices.withColumn("gap", regular_level - level)
        .withColumn("gap_class", gap_class)
        .drop("before", "recent", "usual")
    )


def _estimate_recovery_rates(price_states: DataFrame) -> DataFrame:
    """Compute the median fraction of the gap closed per state and lead time. The median minimises absolute error."""
    pairs = price_states.filter(F.col("gap_class") != 0).withColumn(
        "later", F.explode("next")
    )
    recovery_rate = F.greatest(
        F.least((F.col("later.level") - F.col("level")) / F.col("gap"), F.lit(1.0)),
        F.lit(0.0),
    )
    outcomes = pairs.withColumns(
        {
            "lead": F.datediff("later.scrape_date", "scrape_date"),
            "share": rounded(recovery_rate, 2),
        }
    )
    counts = materialise_small(
        histogram(outcomes.filter(F.col("lead") <= MAX_LEAD_DAYS), _STATE_KEYS, "share")
    )
    return materialise_small(
        histogram_quantiles(counts, _STATE_KEYS, recovery=0.5).select(
            *_STATE_KEYS, "recovery"
        )
    )


def _mean_absolute_log_error(forecast_col: str) -> Column:
    return F.avg(F.abs(F.ln(forecast_col) - F.ln("actual_eur")))


def forecast_prices(
    daily_prices: DataFrame, cutoff_date: date, days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast the `days` after `cutoff_date` from the prices up to it, and join the actual prices for backtesting."""
    daily_prices = materialised(
        daily_prices.select(*SERIES_KEY, "scrape_date", "price_eur")
    )
    price_states = materialised(
        _with_price_state(daily_prices.filter(F.col("scrape_date") <= cutoff_date))
    )
    forecast_dates = F.explode(
        F.sequence(
            F.lit(cutoff_date + timedelta(1)), F.lit(cutoff_date + timedelta(days))
        )
    )
    forecast_grid = price_states.filter(F.size("next") == 0).withColumn(
        "forecast_date", forecast_dates
    )
    forecast_grid = forecast_grid.withColumn(
        "lead",
        F.least(F.datediff("forecast_date", "scrape_date"), F.lit(MAX_LEAD_DAYS)),
    )

    recovered_price = F.exp(F.col("level") + F.col("recovery") * F.col("gap"))
    predicted_price = F.when(F.col("recovery") > 0, recovered_price).otherwise(
        F.col("price_eur")
    )
    forecasts = forecast_grid.join(
        F.broadcast(_estimate_recovery_rates(price_states)), _STATE_KEYS, "left"
    ).select(
        *SERIES_KEY,
        "forecast_date",
        predicted_price.alias("forecast_eur"),
        F.col("price_eur").alias("last_eur")
    )
    actuals = daily_prices.filter(F.col("scrape_date") > cutoff_date).toDF(
        *SERIES_KEY, "forecast_date", "actual_eur"
    )
    backtest = materialised(
        forecasts.join(actuals, [*SERIES_KEY, "forecast_date"], "left")
    )
    errors = backtest.agg(
        _mean_absolute_log_error("forecast_eur"), _mean_absolute_log_error("last_eur")
    ).first()
    log.info(
        "Mean absolute log error of the forecast: %s, against %s for the last price",
        *errors
    )
    return backtest
