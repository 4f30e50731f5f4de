"""Analytics jobs over a data directory. Jobs that write output use `out_dir`, defaulting to a scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scentlake.analytics import (
    audience,
    buyers,
    pairings,
    pricing,
    products,
    publishing,
    similarity,
    sketches,
    trends,
)
from scentlake.analytics.identity import identity_groups
from scentlake.analytics.price_index import price_index
from scentlake.cleaning.market_data import MarketData
from scentlake.defaults import HISTORY_DAYS, RUN_DATE
from scentlake.features.derived import (
    first_market_prices,
    weighted_features,
    with_brand_origin,
)
from scentlake.functions.market import ARBITRAGE_THRESHOLD_PCT
from scentlake.sources.inputs import read_input
from scentlake.sources.scratch import materialised
from scentlake.sources.store import Store
from scentlake.warehouse.recent import load_recent_price_facts


def _load_features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return weighted_features(MarketData(spark, data_dir), columns)


def _load_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_prices(MarketData(spark, data_dir).listings)


def positioning_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare designer, Arabic and niche brands by price per millilitre and rating.

    Means and exact medians are computed over all merged rows that have both values, so each product is
    weighted by how often it was listed. Origins are sorted by mean price, descending.
    """
    return pricing.summarise_by_brand_origin(
        _load_features(spark, data_dir, "price_per_ml", "rating")
    )


def market_arbitrage(
    spark: SparkSession,
    data_dir: str,
    threshold_pct: float = ARBITRAGE_THRESHOLD_PCT,
    latest: bool = False,
) -> DataFrame:
    """Find products with a large price gap between the main markets, using their first or `latest` prices.

    Helps decide where to buy. The gap between the USA and the UAE is given in euros and as a percentage
    of the lower price. The two prices may come from different days.
    """
    return pricing.find_arbitrage_opportunities(
        MarketData(spark, data_dir).listings, threshold_pct, latest
    )


def value_leaderboard(
    spark: SparkSession, data_dir: str, top_n: int = pricing.LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the best-value products within each brand origin.

    A row's value score is its rating divided by its price per millilitre, and a product's score is the mean
    over its rows. Origins are ranked separately, as the cheapest would otherwise dominate the ranking.
    """
    return pricing.build_value_leaderboard(
        _load_features(spark, data_dir, "price_per_ml", "rating"), top_n
    )


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crowd-pleasing, neutral and polarising products, with examples.

    Each snapshot is bucketed by its polarisation score, with lower bounds of 0.5 and 0.2, so a product
    whose sentiment has changed can appear in more than one bucket.
    """
    return audience.sentiment_buckets(
        _load_features(spark, data_dir, "sentiment_polarisation")
    )


def run_analyses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the four standard analyses as CSV from one feature set, and return the status of each.

    Output is written to analyses/analysis_NAME, with averages rounded to three decimals. An analysis that
    fails or returns no rows keeps its previous output and does not block the others.
    """
    required_columns = {
        name for analysis in publishing.ANALYSES for name in analysis.needs
    }
    features = materialised(_load_features(spark, data_dir, *required_columns))
    return publishing.summary(
        spark, publishing.publish(Store(spark, out_dir), features)
    )


def arbitrage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USA and UAE prices of every product priced in both markets.

    Feeds the report's parity chart with each market's first euro price and their gap, with no minimum threshold.
    """
    data = MarketData(spark, data_dir)
    return pricing.compute_market_price_gaps(
        with_brand_origin(first_market_prices(data.listings), data.origins)
    )


def price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_date: date = RUN_DATE,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Refresh the stored price facts for the last `days`, and average them by day and market.

    Feeds the report's trend chart. Each product counts once per day and market. The mean is affected
    by changes in product mix; like_for_like_price_index is not.
    """
    price_facts = load_recent_price_facts(
        Store(spark, out_dir), MarketData(spark, data_dir), report_date, days
    )
    return pricing.daily_mean_prices(price_facts, report_date, days)


def product_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating and value score.

    Feeds the report's value chart. top_three flags the highest value scores across all origins.
    """
    return pricing.value_profile(
        _load_features(spark, data_dir, "price_per_ml", "rating")
    )


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of crowd-pleasing, neutral and polarising products, counting each product once.

    Each product is classified by its earliest snapshot with sentiment votes: crowd-pleasing if 70% or more
    of the votes are love or like, and polarising at 40% or less.
    """
    return audience.sentiment_shares(
        _load_features(spark, data_dir, "sentiment_polarisation", "crowd_pleaser_index")
    )


def family_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most common scent families among the listed products.

    Each product counts once, under its earliest recorded family. The remaining families are grouped into
    a ninth row, Other.
    """
    return audience.family_shares(_load_features(spark, data_dir, "family"))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price per millilitre by brand origin.

    Quartiles are exact. Whiskers extend to the most extreme prices within 1.5 interquartile ranges of
    the box, and prices beyond them are counted as outliers.
    """
    return pricing.box_statistics(_load_features(spark, data_dir, "price_per_ml"))


def daily_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per product, market and day, with its change since the previous observation.

    Uses each day's last saved positive price. price_ratio compares prices in local currency, so exchange
    rate movements are not mistaken for repricing. The other price trend jobs build on these rows.
    """
    return trends.price_changes(_load_daily_prices(spark, data_dir))


def hidden_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a product was priced at least 15% below its median over the preceding two weeks.

    Detects unannounced price cuts. The lookback window must contain at least seven observed
    days, and data from later days never changes a result.
    """
    return trends.detect_discounts(_load_daily_prices(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices a factor of three above or below a product's median, which usually indicate a mismatched listing.

    Intended for manual review. The median is computed over the product's daily prices in
    that market and requires at least five observations.
    """
    return trends.detect_price_outliers(_load_daily_prices(spark, data_dir))


def fx_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each day's change in euro prices into store repricing and exchange rate effects.

    Returns one row per country and day, covering products that were also priced the previous day.
    n_repriced counts those whose local price changed.
    """
    return trends.decompose_fx_effects(_load_daily_prices(spark, data_dir))


def brand_price_trends(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Classify each brand's prices as rising, falling or stable over the last 30 days.

    factor_30d is the 30-day price multiplier implied by the current drift of the brand's median product, per
    market; a change beyond 2% in either direction counts as a trend. Products need ten observed days.
    """
    return trends.brand_trends(_load_daily_prices(spark, data_dir), as_of)


def arbitrage_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price gaps between the main markets that lasted at least five observed days.

    A one-day gap is often a mismatched listing, while a persistent one is actionable. Days when either
    market has no price are skipped. ongoing flags streaks that have not ended.
    """
    return trends.find_price_gap_streaks(MarketData(spark, data_dir).listings)


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the out-of-stock periods of each product in each market, with their durations.

    Days without an observation neither extend nor end a period. back_date is the first day the product
    was observed back in stock, if any.
    """
    return trends.find_unavailable_periods(read_input(spark, data_dir, "raw_listings"))


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily price index, controlling for changes in product mix.

    Prices are compared only within a product, and the country's first day is the base of 100. A day that
    is not linked to the base day by shared products, directly or transitively, has no index.
    """
    return price_index(_load_daily_prices(spark, data_dir))


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest rating and composition, with its origin and median price.

    This is the base table for comparisons and models. Notes and accords are sorted lowercase arrays, and
    the price is the median of the daily prices per millilitre across all markets.
    """
    data = MarketData(spark, data_dir)
    profiles = with_brand_origin(
        products.latest_profiles(data.raw_community), data.origins
    )
    return products.with_median_price(
        profiles, trends.daily_prices(data.listings)
    ).select(*products.PROFILE_COLUMNS)


def arabic_designer_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank Arabic brands by how close they are to designer prices in each scent family.

    Compares each brand's median price and mean rating in a family with those of the family's designer
    products. The smallest price difference ranks first.
    """
    return products.compare_with_designer_products(current_products(spark, data_dir))


def note_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise product sentiment and price by scent note.

    Helps choose notes for a new product. Each product with sentiment votes counts once for each of its notes.
    """
    return products.note_statistics(current_products(spark, data_dir))


def note_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent pairs and triples of scent notes across products, with their lift.

    Helps guide a new composition. Returns every itemset that meets the minimum support: at least three
    products and at least one product in a thousand.
    """
    return pairings.find_frequent_note_sets(
        products.latest_profiles(MarketData(spark, data_dir).raw_community)
    )


def store_community_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare store and community ratings for each product.

    The two groups use their scales differently, so each latest rating is converted to a percentile rank from 0 to 1
    among the market's products. agreement is the correlation of the two ranks in that market.
    """
    data = MarketData(spark, data_dir)
    return buyers.compare_store_and_community_ratings(
        data.listings, products.latest_profiles(data.raw_community)
    )


def brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly share of demand for each brand and brand origin in each market.

    Stores do not publish sales, so the increase in review count from one calendar week to the next is
    used as a proxy.
    """
    data = MarketData(spark, data_dir)
    return buyers.review_shares(data.listings, data.origins)


def rating_momentum(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute each product's vote growth and rating change.

    Compares each product's first and last rated day within the `days` up to `as_of`.
    """
    return audience.vote_and_rating_changes(
        MarketData(spark, data_dir).community, as_of, days
    )


def perfumer_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise product ratings by perfumer, to help choose whom to commission.

    Each product counts once for every perfumer listed in its latest snapshot.
    """
    return audience.perfumer_statistics(MarketData(spark, data_dir).community)


def cheaper_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three similar products from other brands at half the price or less, for each product.

    Two products are similar if their notes have a Jaccard similarity of at least 60%; each needs at least four
    notes and a price. Matches are ranked by descending similarity, and the search has no false negatives.
    """
    return similarity.find_cheaper_alternatives(current_products(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that share most of their notes, without an all-pairs comparison.

    Each pair with a note similarity of at least 60% appears once, regardless of brand or price.
    Only candidate generation is approximate: candidates are verified, and the filter has no false negatives.
    """
    return similarity.find_similar_pairs(
        products.latest_profiles(MarketData(spark, data_dir).raw_community)
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants and name changes that refer to the same product.

    Helps merge a history that is split across several names. Products are grouped if matching normalised names
    or shared page URLs link them transitively, and each is returned with its group's representative.
    """
    return identity_groups(read_input(spark, data_dir, "raw_community"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price per millilitre by market and brand origin, with totals.

    Runs in one pass with fixed memory. Each quantile is an observed price with a rank error of at most about
    0.1%. A null country or origin marks a total row.
    """
    data = MarketData(spark, data_dir)
    return sketches.price_quantiles(with_brand_origin(data.listings, data.origins))


def approx_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of priced products in each market per day, trailing week and trailing 30 days.

    Tracks data collection coverage over time. The trailing windows are merged from daily sketches, with a
    typical error below 1%.
    """
    return sketches.product_counts(MarketData(spark, data_dir).listings)
