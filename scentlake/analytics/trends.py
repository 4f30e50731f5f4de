"""Time series analysis of prices and availability.

A series is one product in one country. Rows are first deduplicated to one per series and day, so
window partitions are bounded by the number of days, regardless of how often a product was saved.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scentlake.cleaning.exchange import normalise_currency_code
from scentlake.defaults import MARKET_CURRENCIES
from scentlake.functions import market
from scentlake.functions.numbers import TOLERANCE, array_median
from scentlake.operators.quantiles import exact_quantiles
from scentlake.schemas import PRODUCT_KEY, SERIES_KEY

# Thresholds on the 30-day price factor for classifying a brand as raising or cutting prices.
RAISING_ABOVE, CUTTING_BELOW = 1.02, 0.98
TREND_DAYS = 30

PRODUCT_DAY = [*PRODUCT_KEY, "scrape_date"]


def filter_priced_listings(listings: DataFrame) -> DataFrame:
    """Keep cleaned listings with a non-null product key and a positive euro price."""
    return listings.dropna(subset=PRODUCT_KEY).filter(F.col("price_eur") > 0)


def daily_prices(listings: DataFrame) -> DataFrame:
    """Return the last saved positive price for each series and day."""
    value_columns = ["currency", "price", "price_eur", "price_per_ml"]
    grouped = filter_priced_listings(listings).groupBy(*SERIES_KEY, "scrape_date")
    latest = grouped.agg(
        *(F.max_by(name, "row_id").alias(name) for name in value_columns)
    )
    return latest.withColumn("currency", normalise_currency_code(F.col("currency")))


def price_changes(daily: DataFrame) -> DataFrame:
    """Add each daily price's ratio to the previous one, in local currency to exclude exchange rate effects."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("scrape_date")
    is_same_currency = F.col("currency") == F.lag("currency").over(series_window)
    return daily.withColumns(
        {
            "previous_date": F.lag("scrape_date").over(series_window),
            "price_ratio": F.when(
                is_same_currency,
                F.try_divide("price", F.lag("price").over(series_window)),
            ),
        }
    )


def detect_discounts(
    daily: DataFrame,
    lookback_days: int = 14,
    min_baseline: int = 7,
    min_pct: float = 15.0,
) -> DataFrame:
    """Return daily prices at least `min_pct` percent below the series median over the preceding `lookback_days`."""
    baseline_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("scrape_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily.withColumn(
        "baseline", F.sort_array(F.collect_list("price_eur").over(baseline_window))
    ).select(
        *SERIES_KEY,
        "scrape_date",
        "price_eur",
        array_median(F.col("baseline")).alias("usual_eur"),
        F.size("baseline").alias("n_baseline"),
    )
    discounts = with_baseline.withColumn(
        "discount_pct", 100 * (1 - F.col("price_eur") / F.col("usual_eur"))
    )
    return discounts.filter(
        (F.col("n_baseline") >= min_baseline)
        & (F.col("discount_pct") >= min_pct - TOLERANCE)
    )


def detect_price_outliers(
    daily: DataFrame, factor: float = 3.0, min_days: int = 5
) -> DataFrame:
    """Return daily prices at least `factor` times above or below the median of a series with `min_days` or more days."""
    series_window = Window.partitionBy(*SERIES_KEY)
    median_price = F.when(
        F.count("*").over(series_window) >= min_days,
        F.median("price_eur").over(series_window),
    )
    with_baseline = daily.select(
        *SERIES_KEY, "scrape_date", "price_eur", median_price.alias("usual_eur")
    )
    ratio = F.col("price_eur") / F.col("usual_eur")
    return with_baseline.withColumn("price_ratio", ratio).filter(
        F.greatest(ratio, 1 / ratio) >= factor - TOLERANCE
    )


def decompose_fx_effects(daily: DataFrame) -> DataFrame:
    """Decompose each market's day-over-day euro price change into store price and exchange rate components.

    Only series priced in the same currency on both days are included. The changes are geometric
    means, so the product of the store and exchange rate factors equals the total factor.
    """
    previous_price_eur = F.lag("price_eur").over(
        Window.partitionBy(*SERIES_KEY).orderBy("scrape_date")
    )
    ratios = price_changes(daily).withColumn(
        "euro_ratio", F.col("price_eur") / previous_price_eur
    )
    day_over_day = ratios.filter(
        F.datediff("scrape_date", "previous_date") == 1
    ).dropna(subset="price_ratio")
    euro_log_change = F.avg(F.ln("euro_ratio"))
    store_log_change = F.avg(F.ln("price_ratio"))
    log_changes = {
        "euro_change_pct": euro_log_change,
        "store_change_pct": store_log_change,
        "rate_change_pct": euro_log_change - store_log_change,
    }
    return day_over_day.groupBy("country", "scrape_date").agg(
        F.count("*").alias("n_products"),
        F.count_if(F.col("price_ratio") != 1).alias("n_repriced"),
        *((100 * F.expm1(change)).alias(name) for name, change in log_changes.items()),
    )


def brand_trends(daily: DataFrame, as_of: date, min_days: int = 10) -> DataFrame:
    """Compute brand trends per country from the median log-price slope of products with `min_days` or more days."""
    recent = daily.filter(
        F.col("scrape_date").between(as_of - timedelta(TREND_DAYS), as_of)
    )
    slope = F.regr_slope(F.ln("price_eur"), F.datediff("scrape_date", F.lit(as_of)))
    slopes = recent.groupBy(*SERIES_KEY).agg(
        F.when(F.count("*") >= min_days, slope).alias("slope")
    )
    factor = F.exp(TREND_DAYS * F.col("median"))
    trend = (
        F.when(factor > RAISING_ABOVE, "raising")
        .when(factor < CUTTING_BELOW, "cutting")
        .otherwise("steady")
    )
    return exact_quantiles(slopes, ["brand", "country"], "slope", median=0.5).select(
        "brand",
        "country",
        F.col("n").alias("n_products"),
        factor.alias("factor_30d"),
        trend.alias("trend"),
    )


def _with_run_number(daily: DataFrame, keys: list[str], state: Column) -> DataFrame:
    """Add `next_date` and `run`, a counter that increments when the state differs from the previous observed day."""
    window = Window.partitionBy(*keys).orderBy("scrape_date")
    has_changed = ~state.eqNullSafe(F.lag(state).over(window))
    flagged = daily.withColumns(
        {"changed": has_changed, "next_date": F.lead("scrape_date").over(window)}
    )
    return flagged.withColumn("run", F.count_if("changed").over(window))


def daily_market_prices(listings: DataFrame) -> DataFrame:
    """Return each main market's last saved euro price and its source row ID, per product and day."""
    aggregations = []
    for country in MARKET_CURRENCIES:
        row_id = F.when(F.col("country") == country, F.col("row_id"))
        aggregations.append(
            F.max_by("price_eur", row_id).alias(f"price_eur_{country.lower()}")
        )
        aggregations.append(F.max(row_id).alias(f"row_id_{country.lower()}"))
    return (
        filter_priced_listings(listings)
        .filter(F.col("country").isin(*MARKET_CURRENCIES))
        .groupBy(*PRODUCT_DAY)
        .agg(*aggregations)
    )


def find_price_gap_streaks(
    listings: DataFrame,
    min_days: int = 5,
    threshold_pct: float = market.ARBITRAGE_THRESHOLD_PCT,
) -> DataFrame:
    """Find streaks where the same market stayed cheaper by at least `threshold_pct`, over days priced in both markets."""
    gaps = (
        daily_market_prices(listings)
        .dropna(subset=["price_eur_usa", "price_eur_uae"])
        .withColumns(market.gap_columns())
    )
    meets_threshold = F.col("abs_gap_pct") >= threshold_pct
    runs = _with_run_number(
        gaps, PRODUCT_KEY, F.when(meets_threshold, F.col("cheaper_in"))
    ).filter(meets_threshold)
    streaks = runs.groupBy(*PRODUCT_KEY, "run", "cheaper_in").agg(
        F.min("scrape_date").alias("first_date"),
        F.max("scrape_date").alias("last_date"),
        F.count("*").cast("int").alias("n_days"),
        F.avg("abs_gap_pct").alias("mean_gap_pct"),
        F.bool_or(F.col("next_date").isNull()).alias("ongoing"),
    )
    return streaks.filter(F.col("n_days") >= min_days).select(
        *PRODUCT_KEY,
        "first_date",
        "last_date",
        "cheaper_in",
        "n_days",
        "mean_gap_pct",
        "ongoing",
    )


def find_unavailable_periods(raw_listings: DataFrame) -> DataFrame:
    """Find runs of observed days on which a series was unavailable, with the date it was back in stock."""
    observed = raw_listings.dropna(subset=PRODUCT_KEY).filter(
        F.col("availability").isin("in_stock", "unavailable")
    )
    is_sold_out = F.max_by(F.col("availability") == "unavailable", "row_id")
    daily_status = observed.groupBy(*SERIES_KEY, "scrape_date").agg(
        is_sold_out.alias("sold_out")
    )
    runs = _with_run_number(daily_status, SERIES_KEY, F.col("sold_out")).filter(
        "sold_out"
    )
    periods = runs.groupBy(*SERIES_KEY, "run").agg(
        F.min("scrape_date").alias("first_date"),
        F.max("scrape_date").alias("last_date"),
        F.count("*").cast("int").alias("n_days_seen"),
        F.max_by("next_date", "scrape_date").alias("back_date"),
    )
    return periods.drop("run")
