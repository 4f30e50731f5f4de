"""Check analytics against brute-force references where SQL cannot express them or only handles small inputs."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from scentlake.analytics import audience, jobs, similarity
from scentlake.analytics.identity import identity_groups
from scentlake.analytics.price_index import price_index
from scentlake.schemas import SERIES_KEY
from tests.support import (
    day,
    create_df,
    read_input_rows,
    listing,
    run_statement,
    snapshot,
    values,
    write_inputs,
)

DAILY_PRICE_SCHEMA = {
    **dict.fromkeys(SERIES_KEY, "string"),
    "scrape_date": "date",
    "price_eur": "double",
}
PROFILE_SCHEMA = {
    "name": "string",
    "brand": "string",
    "price_per_ml": "double",
    "notes": "array<string>",
}


def test_price_index_matches_least_squares_fit(spark, sample_dir):
    actual = {
        (row.country, row.scrape_date): row
        for row in jobs.like_for_like_price_index(spark, sample_dir).collect()
    }
    for country, prices_pdf in (
        run_statement("daily_price_changes", sample_dir).to_pandas().groupby("country")
    ):
        series_ids = prices_pdf.groupby(["name", "brand"]).ngroup().to_numpy()
        dates, date_indices, counts = np.unique(
            prices_pdf["scrape_date"], return_inverse=True, return_counts=True
        )
        design_matrix = np.hstack(
            [np.eye(len(dates))[date_indices], np.eye(series_ids.max() + 1)[series_ids]]
        )
        effects = np.linalg.lstsq(design_matrix, np.log(prices_pdf["price_eur"]))[0]
        for scrape_date, effect, count in zip(dates, effects - effects[0], counts):
            assert actual.pop((country, scrape_date))[2:] == (
                count,
                pytest.approx(100 * np.exp(effect), rel=1e-9),
            )
    assert not actual


def test_price_index_chains_connected_dates_and_is_null_for_disconnected_dates(spark):
    prices = [
        ("a", 1, 10),
        ("a", 2, 11),
        ("b", 2, 500),
        ("b", 4, 250),
        ("c", 3, 7),
        ("c", 5, 9),
    ]
    rows = [
        *(
            (name, "x", "USA", day(day_of_year), price)
            for name, day_of_year, price in prices
        ),
        ("a", "x", "UK", day(9), 3),
    ]
    actual = values(
        price_index(create_df(spark, DAILY_PRICE_SCHEMA, rows)),
        "country",
        "scrape_date",
        "price_index",
    )
    assert [level for *_, level in actual] == pytest.approx(
        [100, 100, 110, None, 55, None]
    )


def test_identity_groups_link_name_variants_and_urls_transitively(spark, sample_dir):
    renamed_rows = [
        snapshot(0, name=f"v{n}", page_url=f"/p/{n + offset}")
        for n in range(12)
        for offset in (0, 1)
    ]
    edge_case_rows = [
        snapshot(0, name=name, page_url=" ") for name in (" V3\xa0", "", "alone", None)
    ]
    rows = [
        *read_input_rows(sample_dir, "raw_community"),
        *renamed_rows,
        *edge_case_rows,
    ]
    members_by_key = defaultdict(set)
    for row in rows:
        if None not in (member := (row["name"], row["brand"])):
            members_by_key[tuple(part.strip().lower() for part in member)].add(member)
            if (row["page_url"] or "").strip():
                members_by_key[row["page_url"]].add(member)
    groups = {}
    for members in members_by_key.values():
        merged = members.union(*(groups.get(member, ()) for member in members))
        groups |= dict.fromkeys(merged, merged)
    expected = [(*member, *min(group), len(group)) for member, group in groups.items()]
    assert sorted(
        identity_groups(create_df(spark, "raw_community", rows)).collect()
    ) == sorted(expected)


def test_cheaper_alternatives_match_brute_force_with_skewed_notes(spark, as_if_large):
    rng = random.Random(5)
    products = [
        (
            f"p{index}",
            rng.choice(["Big", "Big", " big ", "Mid", "Small"]),
            rng.choice(
                [
                    0.1 * 3,
                    0.6,
                    1.2,
                    None,
                    *(rng.lognormvariate(0, 0.7) for _ in range(4)),
                ]
            ),
            (
                list("abcd")
                if index % 3 == 0
                else sorted(rng.sample("abcdefgh", rng.randint(3, 6)))
            ),
        )
        for index in range(600)
    ]
    eligible_products = [row for row in products if row[2] and len(row[3]) >= 4]
    expected = []
    for name, brand, price, notes in eligible_products:
        candidates = sorted(
            (
                -len({*notes} & {*other_notes}) / len({*notes, *other_notes}),
                other_name,
                other_brand,
                other_price / price,
            )
            for other_name, other_brand, other_price, other_notes in eligible_products
            if other_brand.strip().lower() != brand.strip().lower()
            and other_price / price <= 0.5 + 1e-9
        )
        for rank, (neg_jaccard, other_name, other_brand, price_ratio) in enumerate(
            candidates[:3], start=1
        ):
            expected += (
                [
                    (
                        name,
                        brand,
                        rank,
                        other_name,
                        other_brand,
                        -neg_jaccard,
                        price_ratio,
                    )
                ]
                if -neg_jaccard >= 0.6
                else []
            )
    assert sorted(
        similarity.find_cheaper_alternatives(
            create_df(spark, PROFILE_SCHEMA, products)
        ).collect()
    ) == sorted(expected)


def test_approximate_quantile_rank_error_is_within_one_percent(spark, sample_dir):
    origins = {
        row["brand"]: row["brand_origin"]
        for row in run_statement("origin_of_brand", sample_dir).to_pylist()
    }
    prices_by_group = defaultdict(list)
    for row in run_statement("clean_listings", sample_dir).to_pylist():
        if row["price_per_ml"] is not None:
            for group in product(
                [row["country"], None], [origins.get(row["brand"], "unknown"), None]
            ):
                prices_by_group[group].append(row["price_per_ml"])
    for country, origin, n, *quantiles in jobs.approx_price_quantiles(
        spark, sample_dir
    ).collect():
        prices = np.array(prices_by_group.pop((country, origin)))
        assert n == len(prices) and quantiles == sorted(quantiles)
        for probability, estimate in zip([0.25, 0.5, 0.75, 0.95], quantiles):
            assert estimate in prices
            assert (prices < estimate).sum() <= (probability + 0.01) * n + 1
            assert (prices <= estimate).sum() >= (probability - 0.01) * n - 1
    assert not prices_by_group


def test_approximate_product_counts_are_within_five_percent(spark, sample_dir):
    daily_products = defaultdict(list)
    for row in run_statement("clean_listings", sample_dir).to_pylist():
        if None not in (row["name"], row["brand"], row["price_eur"]):
            daily_products[row["country"], row["scrape_date"]].append(
                (row["name"], row["brand"])
            )
    actual = jobs.approx_product_counts(spark, sample_dir).collect()
    assert {row[:2]: row.n_rows for row in actual} == {
        key: len(rows) for key, rows in daily_products.items()
    }
    for country, scrape_date, _, *estimates in actual:
        for window_days, estimate in zip([1, 7, 30], estimates):
            window_keys = [
                key
                for key in daily_products
                if key[0] == country and 0 <= (scrape_date - key[1]).days < window_days
            ]
            assert estimate == pytest.approx(
                len(
                    {
                        product_key
                        for key in window_keys
                        for product_key in daily_products[key]
                    }
                ),
                rel=0.05,
                abs=2,
            )


def test_sentiment_shares_fall_back_to_polarisation_when_index_is_missing(spark):
    schema = {
        "name": "string",
        "brand": "string",
        "scrape_date": "date",
        "sentiment_polarisation": "double",
    }
    rows = [
        ("a", "x", day(2), 0.9),
        ("a", "x", day(1), 0.1),
        ("b", "x", day(1), None),
        ("b", "x", day(2), 0.5),
    ]
    shares = audience.sentiment_shares(create_df(spark, schema, rows)).collect()
    assert shares == [("crowd_pleaser", 1, 50.0), ("polarising", 1, 50.0)]


def test_market_arbitrage_uses_first_prices_unless_latest_is_set(spark, tmp_path):
    rows = [
        listing(1),
        listing(2, country="UAE", price_raw="50"),
        listing(3, on=2, country="UAE", price_raw="90"),
    ]
    data_dir = write_inputs(tmp_path, raw_listings=rows)
    assert values(jobs.market_arbitrage(spark, data_dir), "abs_gap_pct") == [100.0]
    assert values(
        jobs.market_arbitrage(spark, data_dir, threshold_pct=10, latest=True),
        "abs_gap_pct",
    ) == [11.1]


def test_job_results_are_sorted(spark, sample_dir):
    gap_keys = [
        (-row.abs_gap_pct, row.name, row.brand)
        for row in jobs.market_arbitrage(spark, sample_dir).collect()
    ]
    price_keys = [
        -row.mean_price_per_ml
        for row in jobs.positioning_by_origin(spark, sample_dir).collect()
    ]
    rank_keys = [row[:2] for row in jobs.value_leaderboard(spark, sample_dir).collect()]
    for sort_keys in (gap_keys, price_keys, rank_keys):
        assert len(sort_keys) > 2 and sort_keys == sorted(sort_keys)
