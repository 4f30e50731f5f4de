"""Features that require no fitting: brand origin, price band, sentiment indices and the cross-market price gap."""

from collections.abc import Callable, Collection
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.cleaning.market_data import MarketData
from scentlake.cleaning.snapshots import merged_snapshots, weighted_snapshots
from scentlake.defaults import MARKET_CURRENCIES
from scentlake.functions import sentiment
from scentlake.functions.market import UNKNOWN, price_band
from scentlake.functions.text import trim_and_lower, list_items
from scentlake.operators.sizing import broadcast_if_small, single_partition_if_small
from scentlake.schemas import NOTE_COLUMNS, PRODUCT_KEY
from scentlake.sources.scratch import materialised

# Origins that the curated list can assign, in order of precedence, and the default for all other brands.
LISTED_ORIGINS = ["arabic", "niche"]
DEFAULT_ORIGIN = "designer"

ROW_FEATURES = [
    "brand_origin",
    "price_band",
    "sentiment_polarisation",
    "crowd_pleaser_index",
    "season_dominant",
    "note_count",
    "years_on_market",
]
DERIVED_COLUMNS = [*ROW_FEATURES, "market_gap"]

# Default feature values for listings without a community snapshot.
_MISSING_SNAPSHOT_DEFAULTS = {"season_dominant": UNKNOWN, "note_count": 0}


def with_brand_origin(df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Add brand_origin from the curated list, since the catalogue's manually entered category is unreliable."""
    precedence = F.array_position(F.lit(LISTED_ORIGINS), F.col("origin"))
    valid_origins_df = single_partition_if_small(origins_df).filter(precedence > 0)
    lookup_df = valid_origins_df.groupBy("brand_key").agg(
        F.min_by("origin", precedence).alias("_origin")
    )
    joined_df = df.join(
        lookup_df.withColumnRenamed("brand_key", "_key"),
        trim_and_lower("brand") == F.col("_key"),
        "left",
    )
    origin = F.when(F.col("brand").isNull(), UNKNOWN).otherwise(
        F.coalesce("_origin", F.lit(DEFAULT_ORIGIN))
    )
    return joined_df.withColumn("brand_origin", origin).drop("_key", "_origin")


@cache
def sentiment_columns() -> dict[str, Column]:
    """Return expressions for the two sentiment indices. They require the five sentiment count columns."""
    return {
        "sentiment_polarisation": sentiment.polarisation(),
        "crowd_pleaser_index": sentiment.crowd_pleaser_index(),
    }


@cache
def _listing_features() -> dict[str, Column]:
    return {"price_band": price_band(F.col("price_per_ml"))}


@cache
def _community_features() -> dict[str, Column]:
    note_count = F.size(list_items(*NOTE_COLUMNS))
    return {
        **sentiment_columns(),
        "season_dominant": sentiment.dominant_season(),
        "note_count": note_count,
    }


def precomputed_features() -> dict[str, Column]:
    """Return the community snapshot features that are cheaper to store with the merged rows than to recompute."""
    return {"note_count": _community_features()["note_count"]}


def merge_with_precomputed_features(data: MarketData) -> DataFrame:
    """Return the merged snapshots with their `precomputed_features`, each computed once per community snapshot."""
    features = precomputed_features()
    return merged_snapshots(
        data.listings,
        data.community.withColumns(features),
        list(features),
        data.product_layout,
    )


def with_age(df: DataFrame, year: int) -> DataFrame:
    """Set years_on_market as of the given year."""
    return df.withColumn("years_on_market", year - F.col("year"))


def with_row_features(df: DataFrame, origins_df: DataFrame, year: int) -> DataFrame:
    """Add the row-level features. price_band is omitted if there is no price_per_ml column.

    Any `precomputed_features` derived before the merge are reused.
    """
    features = (
        _listing_features() if "price_per_ml" in df.columns else {}
    ) | _community_features()
    for name in precomputed_features().keys() & df.columns:
        features[name] = F.coalesce(name, F.lit(_MISSING_SNAPSHOT_DEFAULTS[name]))
    return with_age(with_brand_origin(df, origins_df).withColumns(features), year)


def _derive_then_merge(
    merge: Callable[[DataFrame, DataFrame], DataFrame], data: MarketData
) -> DataFrame:
    """Derive each source's features before merging, to avoid shuffling the long text columns they depend on."""
    merged_df = merge(
        data.listings.withColumns(_listing_features()),
        data.community.withColumns(_community_features()),
    )
    defaults = {
        name: value
        for name, value in _MISSING_SNAPSHOT_DEFAULTS.items()
        if name in merged_df.columns
    }
    return with_brand_origin(
        merged_df.fillna(defaults) if defaults else merged_df, data.origins
    )


def merged_features(data: MarketData, year: int) -> DataFrame:
    """Return the merged snapshots with their row-level features."""
    merge = partial(
        merged_snapshots,
        keep=[*_listing_features(), *_community_features()],
        layout=data.product_layout,
    )
    return with_age(_derive_then_merge(merge, data), year)


def weighted_features(data: MarketData, columns: Collection[str]) -> DataFrame:
    """Return `weighted_snapshots` with brand_origin. `columns` may include any row-level feature except years_on_market."""
    return _derive_then_merge(partial(weighted_snapshots, columns=columns), data)


def first_market_prices(
    listings_df: DataFrame, *product_columns: str, latest: bool = False
) -> DataFrame:
    """Return the earliest price per market (price_eur_usa, price_eur_uae) for products priced in both markets.

    Accepts cleaned listings or merged rows; duplicates introduced by the merge do not affect the result.
    `product_columns` must depend only on the product and are passed through to the output. If `latest`
    is true, each market's most recent price is used instead.
    """
    row_id_column = (
        "listing_row_id" if "listing_row_id" in listings_df.columns else "row_id"
    )
    priced_df = listings_df.filter(F.col("country").isin(*MARKET_CURRENCIES)).dropna(
        subset=[*PRODUCT_KEY, "price_eur"]
    )
    observation = F.struct("scrape_date", row_id_column, "price_eur")
    agg_func = F.max if latest else F.min
    price_aggs = [
        agg_func(F.when(F.col("country") == market, observation))["price_eur"].alias(
            f"price_eur_{market.lower()}"
        )
        for market in MARKET_CURRENCIES
    ]
    return (
        priced_df.groupBy(*PRODUCT_KEY, *product_columns)
        .agg(*price_aggs)
        .dropna(subset=["price_eur_usa", "price_eur_uae"])
    )


def with_market_gap(df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Add market_gap: the product's relative price difference in `listings_df`, (USA - UAE) / UAE.

    The gaps are materialised first, so they are computed only once across multiple passes over the
    result and Spark can split skewed join partitions caused by a hot product key.
    """
    usa_price = F.col("price_eur_usa")
    uae_price = F.col("price_eur_uae")
    prices_df = first_market_prices(listings_df).filter(uae_price > 0)
    gaps_df = materialised(
        prices_df.select(
            *PRODUCT_KEY,
            F.try_divide(usa_price - uae_price, uae_price).alias("market_gap"),
        )
    )
    return df.join(broadcast_if_small(gaps_df), PRODUCT_KEY, "left").select(
        *df.columns, "market_gap"
    )
