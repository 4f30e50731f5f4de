"""As-of lookup of the exchange rate effective on a listing's scrape date.

Rate dates are forward-filled into a calendar array with one element per day, so the lookup is one
array access per row. It needs no range join or sort, and also works on streaming DataFrames.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scentlake.defaults import MARKET_CURRENCIES
from scentlake.functions.columns import constant, lookup
from scentlake.functions.text import SPACE, trimmed
from scentlake.operators.rows import filter_not_null
from scentlake.operators.sizing import collect_if_small

# Euros per currency unit, used for dates before the first stored rate.
FALLBACK_RATES = {"EUR": 1.0, "USD": 0.853, "GBP": 1.16, "AED": 0.232}

# Maximum number of rates (currencies times calendar days) to inline in the query plan; larger tables are joined.
MAX_INLINE_RATES = 20_000


def market_currency() -> Column:
    """Return the currency of the row's country if it is one of the main markets."""
    return lookup(MARKET_CURRENCIES, F.col("country"))


def _is_common_currency_code(currency: Column) -> Column:
    """Check for a main market currency code, a fast path that lets nearly all rows skip normalisation."""
    return currency.isin(*MARKET_CURRENCIES.values())


def fill_missing_currency() -> Column:
    """Return the row's currency, defaulting to the market currency if it is null, blank or 'nan'."""
    currency = F.col("currency")
    is_present = _is_common_currency_code(currency) | ~currency.rlike(
        rf"(?i)\A(?:nan|{SPACE}*)\z"
    )
    return F.when(is_present, currency).otherwise(market_currency())


def normalise_currency_code(currency: Column) -> Column:
    """Trim and uppercase a currency code to match the rate table."""
    return F.when(_is_common_currency_code(currency), currency).otherwise(
        F.upper(trimmed(currency))
    )


def _calendar_index(calendar: Column) -> Column:
    """Return the calendar index of scrape_date: negative before the start, clamped to the last index after the end."""
    day_offset = F.unix_date("scrape_date") - F.get(calendar, 0)
    return F.when(day_offset >= F.size(calendar), F.size(calendar) - 1).otherwise(
        day_offset
    )


def _with_inlined_quotes(
    df: DataFrame, quotes: Sequence[Row], days: range
) -> DataFrame:
    rate_days = sorted({quote.day for quote in quotes})
    effective_days = [rate_days[bisect_right(rate_days, day) - 1] for day in days]
    rates_by_code = defaultdict(dict)
    for day, code, rate in quotes:
        rates_by_code[code][day] = rate
    calendar = constant(effective_days, "array<int>")
    rate_map = constant(
        {
            code: [*map(rates_by_code[code].get, effective_days)]
            for code in rates_by_code
        },
        "map<string, array<double>>",
    )
    index = _calendar_index(calendar)
    quote = F.get(F.try_element_at(rate_map, F.col("_code")), index)
    return df.withColumns({"_day": F.get(calendar, index), "_quote": quote})


def _with_joined_quotes(df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join quotes by effective date and currency. The calendar's size depends only on the range of rate dates."""
    rate_days = quotes.agg(F.sort_array(F.collect_set("day")).alias("days"))
    spans = F.zip_with(
        "days",
        F.slice("days", 2, F.size("days")),
        lambda start, end: F.array_repeat(start, F.coalesce(end - start, F.lit(1))),
    )
    calendar = rate_days.select(F.flatten(spans)).scalar()
    with_rate_day = df.withColumn("_day", F.get(calendar, _calendar_index(calendar)))
    return with_rate_day.join(
        quotes.distinct().toDF("_day", "_code", "_quote"), ["_day", "_code"], "left"
    )


def _with_quotes(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add _day, the latest rate date on or before scrape_date, and _quote, the rate of _code on that date."""
    quotes = rates.select(
        F.unix_date("rate_date").alias("day"), "currency", "rate_to_eur"
    )
    if collected := collect_if_small(quotes, MAX_INLINE_RATES):
        days = range(
            min(quote.day for quote in collected),
            max(quote.day for quote in collected) + 1,
        )
        if len(days) * len({quote.currency for quote in collected}) <= MAX_INLINE_RATES:
            return _with_inlined_quotes(df, collected, days)
    return _with_joined_quotes(df, quotes)


def with_euro_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add rate_date and rate_to_eur to a DataFrame with scrape_date and currency columns.

    All currencies use the same rate date: one that is missing or zero on that date gets a null rate,
    even if an earlier date has one. rate_date is null where the fallback rates apply.
    """
    quote = F.col("_quote")
    rate = F.when(F.col("_day").isNull(), lookup(FALLBACK_RATES, F.col("_code"))).when(
        quote != 0, quote
    )
    with_quote = _with_quotes(
        df.withColumn("_code", normalise_currency_code(F.col("currency"))), rates
    )
    with_rate = with_quote.withColumns(
        {"rate_date": F.date_from_unix_date("_day"), "rate_to_eur": rate}
    )
    return with_rate.drop("_code", "_day", "_quote")


def summarise_rate_usage(raw_listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the row count, exchange rate and rate source for each scrape date and currency."""
    grouped = raw_listings.groupBy(
        "scrape_date",
        normalise_currency_code(fill_missing_currency()).alias("currency"),
    )
    usage = with_euro_rate(
        filter_not_null(grouped.agg(F.count("*").alias("n_rows")), "currency"), rates
    )
    source = (
        F.when(F.col("rate_date").isNull(), "fallback")
        .when(F.col("rate_date") == F.col("scrape_date"), "exact")
        .otherwise("earlier")
    )
    return usage.select(
        "scrape_date",
        "currency",
        "n_rows",
        "rate_date",
        source.alias("source"),
        "rate_to_eur",
    )
