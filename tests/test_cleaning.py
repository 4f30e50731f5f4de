import logging

import pytest

from scentlake.cleaning import checkpoints, exchange, snapshots
from tests.support import day, create_df, listing, collect_rows, snapshot, values

RATES = [
    *[(day(3), "USD", 0.8), (day(3), "AED", 0.25), (day(3), "GBP", 1.17)],
    *[(day(6), "USD", 0.9), (day(6), "GBP", 0.0)],
]


@pytest.mark.parametrize("inline_limit", [exchange.MAX_INLINE_RATES, len(RATES), 0])
def test_fx_lookup_uses_only_latest_rate_set_as_of_each_date(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(exchange, "MAX_INLINE_RATES", inline_limit)
    cases = [
        (2, "USD", None, 0.853),
        (2, "XTS", None, None),
        (3, " usd ", day(3), 0.8),
        (5, "AED", day(3), 0.25),
        (6, "AED", day(6), None),
        (6, "GBP", day(6), None),
        (6, None, day(6), None),
        (400, "USD", day(6), 0.9),
    ]
    df = create_df(
        spark,
        "raw_listings",
        [listing(n, on, currency=code) for n, (on, code, *_) in enumerate(cases)],
    )
    result_df = exchange.with_euro_rate(df, create_df(spark, "fx_rates", RATES))
    assert values(result_df, "row_id", "rate_date", "rate_to_eur") == [
        (n, *case[2:]) for n, case in enumerate(cases)
    ]


def test_cleaning_converts_prices_to_euros_and_logs_dropped_rows(spark, store, caplog):
    raw_fields = {
        "price_raw": "GBP 85.00",
        "bottle_size_raw": "Test 50ml",
        "store_reviews_raw": "2,300",
    }
    raw_rows = [
        listing(1, on=3, country="UK", currency="GBP", **raw_fields),
        listing(2, on=3, country="UAE", currency="nan", price_raw="AED 400"),
        listing(3, price_raw=None, store_rating_raw="4.5 out of 5 stars"),
        listing(4, price_raw="see options"),
    ]
    with caplog.at_level(logging.INFO, "scentlake"):
        rates_df = create_df(spark, "fx_rates", RATES)
        cleaned_df = checkpoints.save_clean_listings(
            store, create_df(spark, "raw_listings", raw_rows), rates_df
        ).read()
    assert values(
        cleaned_df,
        "row_id",
        "currency",
        "price_eur",
        "price_per_ml",
        "store_rating",
        "store_reviews",
    ) == [
        (1, "GBP", 99.45, 1.989, None, 2300),
        (2, "AED", 100.0, 1.0, None, None),
        (3, "EUR", None, None, 4.5, None),
    ]
    assert "dropped 1 of 4 rows" in caplog.text


def test_missing_columns_read_as_null(spark):
    (community,) = collect_rows(
        snapshots.cleaned_community(
            create_df(spark, {"votes_raw": "string"}, [("1,500",)])
        )
    )
    assert [community[name] for name in ("votes", "rating", "gender", "top_notes")] == [
        1500,
        None,
        "unknown",
        "",
    ]

    minimal_df = create_df(
        spark, {"country": "string", "price_raw": "string"}, [("USA", "$100")]
    )
    (cleaned,) = collect_rows(
        snapshots.cleaned_listings(minimal_df, create_df(spark, "fx_rates"))
    )
    assert (cleaned["currency"], cleaned["price_eur"], cleaned["bottle_size_ml"]) == (
        "USD",
        85.3,
        100.0,
    )


def test_merge_left_joins_listings_to_all_matching_snapshots(spark):
    listings = [
        listing(1),
        listing(2, on=2, category="own"),
        listing(3, name="aurora"),
        listing(4, name=None),
    ]
    community = [
        snapshot(10),
        snapshot(11),
        snapshot(12, on=2),
        snapshot(13, name=None),
        snapshot(14, on=9),
    ]
    merged_df = snapshots.merged_snapshots(
        snapshots.cleaned_listings(
            create_df(spark, "raw_listings", listings),
            create_df(spark, "fx_rates", RATES),
        ),
        snapshots.cleaned_community(create_df(spark, "raw_community", community)),
    )
    expected = [
        (1, 10, "designer"),
        (1, 11, "designer"),
        (2, 12, "own"),
        (3, None, None),
        (4, None, None),
    ]
    assert (
        values(merged_df, "listing_row_id", "community_row_id", "category") == expected
    )
