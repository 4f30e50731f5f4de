"""Price bands and price comparisons between the USA and UAE markets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scentlake.functions.numbers import rounded

UNKNOWN = "unknown"

# Inclusive lower bounds, in euros per millilitre, for each band and for prices treated as data errors.
PRICE_BANDS = {
    "budget": 0.0,
    "affordable": 0.3,
    "mid_range": 0.6,
    "premium": 1.0,
    "luxury": 2.0,
    "ultra_luxury": 5.0,
}
IMPLAUSIBLE_PRICE_PER_ML = 999.0

# Percentage price gap between the markets at which arbitrage becomes worthwhile.
ARBITRAGE_THRESHOLD_PCT = 25.0


def price_band(price_per_ml: Column) -> Column:
    """Map a price per millilitre to its price band."""
    band = F.when(price_per_ml >= IMPLAUSIBLE_PRICE_PER_ML, UNKNOWN)
    for name, lower_bound in reversed(PRICE_BANDS.items()):
        band = band.when(price_per_ml >= lower_bound, name)
    return band.otherwise(UNKNOWN)


def gap_in_euros(usa_price: Column, uae_price: Column) -> Column:
    """Return the absolute price difference, rounded to the cent."""
    return rounded(F.abs(usa_price - uae_price), 2)


def percent_of_lower(gap: Column, usa_price: Column, uae_price: Column) -> Column:
    """Return the gap as a percentage of the lower price, to one decimal place; null if that price is 0."""
    return rounded(F.try_divide(gap, F.least(usa_price, uae_price)) * 100, 1)


def cheaper_market(usa_price: Column, uae_price: Column) -> Column:
    """Return the market with the lower price, or UAE on a tie."""
    return F.when(usa_price < uae_price, "USA").otherwise("UAE")


def gap_columns() -> dict[str, Column]:
    """Build the abs_gap_eur, abs_gap_pct and cheaper_in expressions from price_eur_usa and price_eur_uae."""
    usa = F.col("price_eur_usa")
    uae = F.col("price_eur_uae")
    gap = gap_in_euros(usa, uae)
    return {
        "abs_gap_eur": gap,
        "abs_gap_pct": percent_of_lower(gap, usa, uae),
        "cheaper_in": cheaper_market(usa, uae),
    }


def availability(price: Column) -> Column:
    """Infer stock status from the price, since stores only display prices for available products."""
    return F.when(price.isNotNull(), "in_stock").otherwise("unavailable")
