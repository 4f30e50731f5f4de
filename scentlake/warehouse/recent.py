"""Refresh only recent price facts, for jobs with a lookback window of a few weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.cleaning.market_data import MarketData
from scentlake.defaults import HISTORY_DAYS
from scentlake.sources.store import Store
from scentlake.warehouse.star import Warehouse


def load_recent_price_facts(
    store: Store, data: MarketData, as_of: date, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Load the dimensions, then listings from `lookback_days` before `as_of` onwards; return all stored price facts."""
    warehouse = Warehouse(store).migrate()
    warehouse.load_dimensions(data.community)
    warehouse.load_price_facts(
        data.listings.filter(F.col("scrape_date") >= as_of - timedelta(lookback_days))
    )
    return warehouse.read("price_facts")
