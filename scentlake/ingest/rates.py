"""Exchange rate ingestion from JSON caches and daily XML feeds."""

from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.functions.dates import parse_iso_date, utc_date
from scentlake.functions.numbers import finite, rounded
from scentlake.functions.text import null_unless_matches, trimmed
from scentlake.ingest.landing import with_parsed_json
from scentlake.operators.keyed import first_per_key, last_per_key
from scentlake.operators.workers import register_module_by_value
from scentlake.sources.inputs import has_input, read_input
from scentlake.sources.store import Store

register_module_by_value(__name__)

RATE_CACHE = "history/fx_rates"

# The dirham is pegged to the dollar and usually not quoted on its own.
DIRHAMS_PER_DOLLAR = 3.6725

_NUMBER = r"\+?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def current_rates(store: Store, data_dir: str) -> DataFrame:
    """Return the store's cached rates, if any, plus the input table's rates for uncached dates."""
    cache = store.table(RATE_CACHE)
    if not cache.exists():
        return read_input(store.spark, data_dir, "fx_rates")
    cached = cache.read().drop("feed_id")
    if not has_input(store.spark, data_dir, "fx_rates"):
        return cached
    return cached.unionByName(
        read_input(store.spark, data_dir, "fx_rates").join(
            cached, "rate_date", "left_anti"
        )
    )


def read_caches(files: DataFrame) -> DataFrame:
    """Parse files into file_id and days, a date -> currency -> rate map that is null on any schema mismatch."""

    def is_numeric_or_null(value: Column) -> Column:
        return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|VOID)")

    def is_valid_rate_map(rates: Column) -> Column:
        return rates.isNotNull() & F.forall(F.map_values(rates), is_numeric_or_null)

    def cast_to_doubles(_: Column, rates: Column) -> Column:
        return F.transform_values(
            rates, lambda _, rate: F.try_variant_get(rate, "$", "double")
        )

    rates_by_date = F.when(
        F.forall(F.map_values("document"), is_valid_rate_map),
        F.transform_values("document", cast_to_doubles),
    )
    return with_parsed_json(files, "map<string, map<string, variant>>").select(
        "file_id", rates_by_date.alias("days")
    )


def flatten_rate_caches(caches: DataFrame) -> DataFrame:
    """Return one row per date and currency, taking all rates for a date from the latest file that contains it."""
    daily_rates = caches.select(
        "file_id", F.posexplode("days").alias("position", "day", "rates")
    )
    dated_rates = daily_rates.withColumn(
        "rate_date", parse_iso_date(F.col("day"))
    ).dropna(subset="rate_date")
    latest = last_per_key(
        dated_rates.drop("day"), ["rate_date"], ["file_id", "position"]
    )
    rates = latest.select(
        "rate_date",
        "file_id",
        F.posexplode("rates").alias("position", "currency", "rate_to_eur"),
    )
    deduplicated = last_per_key(rates, ["rate_date", "currency"], ["position"])
    return deduplicated.select("rate_date", "currency", "rate_to_eur", "file_id")


def _parse_first_dated_cube(xml_text: str | None) -> tuple:
    """Return the time of the first dated Cube element and the currency and rate attributes of its Cube children."""
    try:
        root = ElementTree.fromstring(xml_text or "")
    except ElementTree.ParseError:
        return None, None, None
    for element in root.iter():
        if element.tag.rpartition("}")[2] == "Cube" and "time" in element.attrib:
            quotes = element.findall("{*}Cube")
            return (
                element.get("time"),
                [q.get("currency") for q in quotes],
                [q.get("rate") for q in quotes],
            )
    return None, None, None


def _parse_dated_cubes(documents: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_parse_first_dated_cube, documents),
        columns=["quote_date", "currencies", "quotes"],
        dtype=object,
    )


def read_feeds(feeds: DataFrame) -> DataFrame:
    """Parse feeds into feed_id, fetched_at, quote_date and rates, a currency -> EUR rate map (null if invalid).

    Uses a pandas UDF because Spark's XPath functions fail the job on truncated XML.
    """
    parse_xml_udf = F.pandas_udf(
        _parse_dated_cubes,
        "quote_date string, currencies array<string>, quotes array<string>",
    )
    parsed_feeds = feeds.select(
        "feed_id", "fetched_at", F.inline(F.array(parse_xml_udf("xml_text")))
    )
    numeric_quotes = F.transform(
        "quotes",
        lambda text: finite(null_unless_matches(trimmed(text), _NUMBER).cast("double")),
    )
    # Reverse the arrays so array_position finds the last quote for a duplicated currency.
    feed_quotes = parsed_feeds.withColumns(
        {"currencies": F.reverse("currencies"), "quotes": F.reverse(numeric_quotes)}
    )

    def get_quote(currency: str) -> Column:
        return F.get("quotes", F.array_position("currencies", currency).cast("int") - 1)

    units_per_euro = {
        "USD": get_quote("USD"),
        "GBP": get_quote("GBP"),
        "AED": F.coalesce(DIRHAMS_PER_DOLLAR * get_quote("USD"), get_quote("AED")),
        "EUR": F.lit(1.0),
    }
    euros_per_unit = F.array(
        *(
            rounded(F.try_divide(F.lit(1.0), units), 6)
            for units in units_per_euro.values()
        )
    )
    rates = F.map_filter(
        F.map_from_arrays(F.lit(list(units_per_euro)), euros_per_unit),
        lambda _, rate: rate.isNotNull(),
    )
    all_positive = F.forall("quotes", lambda units: units > 0)
    return feed_quotes.select(
        "feed_id",
        "fetched_at",
        "quote_date",
        F.when(all_positive, rates).alias("rates"),
    )


def explode_feed_rates(parsed_feeds: DataFrame) -> DataFrame:
    """Explode the output of `read_feeds` into one row per feed and currency."""
    exploded = parsed_feeds.select(
        "feed_id", "quote_date", F.explode("rates").alias("currency", "rate_to_eur")
    )
    return exploded.select("feed_id", "currency", "quote_date", "rate_to_eur")


def uncached_rates(parsed_feeds: DataFrame, cache: DataFrame) -> DataFrame:
    """Return rates for each fetch date missing from the cache, using that date's first valid feed."""
    valid_feeds = parsed_feeds.dropna(subset="rates").withColumn(
        "rate_date", utc_date("fetched_at")
    )
    uncached_feeds = first_per_key(
        valid_feeds, ["rate_date"], ["fetched_at", "feed_id"]
    ).join(cache, "rate_date", "left_anti")
    return uncached_feeds.select(
        "rate_date", F.explode("rates").alias("currency", "rate_to_eur"), "feed_id"
    )
