"""Table-driven tests for the column functions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from scentlake.functions import dates, market, numbers, parsing, sentiment, text
from scentlake.schemas import SEASONS, SENTIMENTS, VOTE_COLUMNS
from tests.support import day, evaluate, create_df, moment

# The malformed strings are synthetic test data.
TEXT_CASES = {
    parsing.parse_rating: {
        **{
            "4.07": 4.07,
            "4": 4.0,
            "0": 0.0,
            "5.": 5.0,
            ".5": 0.5,
            "+3": 3.0,
            "\xa04.2\t": 4.2,
        },
        **dict.fromkeys(
            ["6.5", "-1", "excellent", "4.0d", "4,20", "1e0", "NaN", "٤", "", None]
        ),
    },
    parsing.parse_grouped_integer: {
        **{"15,234": 15234, "500": 500, "4.5": 45, " -7 ": -7},
        **dict.fromkeys(["(12)", "1 000", "1.2K", "9" * 19, ",", "", None]),
    },
    parsing.parse_abbreviated_count: {
        **{
            "10.5k": 10500,
            "8K": 8000,
            "968": 968,
            "1.001k": 1000,
            "2,300": 2300,
            "2.9": 2,
            "-2.9": -2,
        },
        **dict.fromkeys(
            ["k", "1kk", "1e3", "n/a", "9" * 19 + "k", "9" * 400, "", None]
        ),
    },
    parsing.parse_year: {
        **{"2015": 2015, " 1900 ": 1900, "2030": 2030},
        **dict.fromkeys(["1800", "2099", "2015.0", "9" * 12, None]),
    },
    parsing.parse_price: {
        **{
            "GBP 76.50": 76.5,
            "AEDÂ\xa0345.00": 345.0,
            "£89.99": 89.99,
            "$1,234.50": 1234.5,
            "$5 - $9": 5.0,
        },
        **{
            "€1.234,56": 1.23456,
            "-3.": 3.0,
            "no price": None,
            "9" * 400: None,
            None: None,
        },
    },
    parsing.parse_bottle_ml: {
        **{
            "Aurora 50ml": 50.0,
            "7.5\xa0ML": 7.5,
            "3.4 fl oz": 100.5,
            "1.7FL.OZ": 50.3,
            "1 fl oz / 30 ml": 30.0,
        },
        **dict.fromkeys(
            ["no size", "2ml 3.4 fl oz", "501ml", "3.4 oz", "", None], 100.0
        ),
    },
    parsing.parse_star_rating: {
        "4.5 out of 5 stars": 4.5,
        "top 10, 7outof5": 7.0,
        "4 Out Of 5": None,
        None: None,
    },
    text.trimmed: {"\u2003\xa0 a b\t\n": "a b", "\u200b": "\u200b", None: None},
    text.meaningful: {
        " in_stock ": "in_stock",
        "nanny": "nanny",
        " NaN": None,
        "\xa0": None,
        None: None,
    },
    text.normalised: {
        "L’Eau  d'Été -- N°5!": "leau d t n 5",
        " a b ": "a b",
        "a\tb": "a b",
        "香水": "",
        None: None,
    },
    text.list_items: {
        "Rose, oud ,,ROSE,\xa0pink pepper": ["rose", "oud", "pink pepper"],
        " , ": [],
        None: [],
    },
    dates.parse_iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2026-02-29",
                "2026-1-01",
                " 2026-01-01",
                "2026-01-01\n",
                "2026-01-01T00",
                "0000-01-01",
            ]
        ),
    },
}


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_functions(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_long_strings_are_parsed_without_truncation(spark):
    assert evaluate(
        spark, parsing.parse_bottle_ml, ["7" * 200_000 + " then 75 ml"]
    ) == [75.0]
    assert evaluate(spark, text.list_items, ["rose," * 100_000 + "oud"]) == [
        ["rose", "oud"]
    ]


def test_price_bands_include_their_lower_bound(spark):
    cases = {
        0.0: "budget",
        0.15: "budget",
        0.3: "affordable",
        0.6: "mid_range",
        1.0: "premium",
        3.5: "luxury",
    }
    cases |= {7.0: "ultra_luxury", 999.0: "unknown", -1.0: "unknown", None: "unknown"}
    assert evaluate(spark, market.price_band, cases, "double") == list(cases.values())


def test_rounds_half_to_even(spark):
    actual = evaluate(
        spark,
        lambda value: numbers.rounded(value, 2),
        [0.125, 0.375, -0.125, None],
        "double",
    )
    assert actual == [0.12, 0.38, -0.12, None]


def test_date_boundaries_use_utc(spark):
    assert evaluate(
        spark, dates.utc_date, [moment(5, 0), moment(5, 23)], "timestamp"
    ) == [day(5), day(5)]
    seconds = evaluate(
        spark, lambda value: F.unix_seconds(dates.utc_midnight(value)), [day(5)], "date"
    )
    assert seconds == [moment(5, 0).timestamp()]


def evaluate_on_votes(spark, labels, counts, *columns):
    df = create_df(spark, {VOTE_COLUMNS[label]: "bigint" for label in labels}, counts)
    return [tuple(row) for row in df.select(*columns).collect()]


def test_sentiment_indices(spark):
    cases = {
        (100, 0, 0, 0, 0): (1.0, 1.0),
        (0, 0, 0, 0, 100): (-1.0, 0.0),
        (500, 300, 100, 50, 50): (0.45, 0.8),
        (2**62, 2**62, 0, 0, 0): (0.5, 1.0),
        (0, 0, 0, 0, 0): (None, None),
        (5, 5, None, 5, 5): (None, None),
    }
    actual = evaluate_on_votes(
        spark,
        SENTIMENTS,
        cases,
        sentiment.polarisation(),
        sentiment.crowd_pleaser_index(),
    )
    assert actual == list(cases.values())


def test_dominant_season_breaks_ties_by_earliest_season(spark):
    cases = {
        (5, 80, 10, 5): "summer",
        (5, 5, 5, 5): "spring",
        (None, 0, 3, 3): "fall",
        (None,) * 4: "unknown",
    }
    assert evaluate_on_votes(spark, SEASONS, cases, sentiment.dominant_season()) == [
        (name,) for name in cases.values()
    ]


def test_sentiment_bucket_boundaries(spark):
    buckets = ["crowd_pleaser", "neutral", "neutral", "polarising"]
    assert (
        evaluate(
            spark, sentiment.bucket_by_polarisation, [0.5, 0.49, 0.2, 0.19], "double"
        )
        == buckets
    )
    assert (
        evaluate(spark, sentiment.bucket_by_index, [0.7, 0.69, None, 0.4], "double")
        == buckets
    )


def test_market_price_gaps(spark):
    prices_df = create_df(
        spark,
        {"price_eur_usa": "double", "price_eur_uae": "double"},
        [(40, 50), (9, 9), (5, 0)],
    )
    gaps = prices_df.select(*market.gap_columns().values()).collect()
    assert gaps == [(10.0, 25.0, "USA"), (0.0, 0.0, "UAE"), (5.0, None, "UAE")]
