"""Test jobs on small inputs against hand-calculated results."""

from math import sqrt

import pytest
from pytest import approx

from scentlake.cli import discover_jobs
from tests.support import day, listing, moment, snapshot, values, write_inputs

JOBS = discover_jobs()
EUR_RATES = [(day(1), "EUR", 1.0)]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on the given tables and returns sorted rows. FX rates default to EUR_RATES."""

    def run_job(job_name, *job_args, **tables):
        result_df = JOBS[job_name](
            spark,
            write_inputs(tmp_path / "in", **{"fx_rates": EUR_RATES, **tables}),
            *job_args,
        )
        return values(result_df, *result_df.columns)

    return run_job


def make_price_series(prices, first_day=1, **fields):
    """Build one listing per day starting at `first_day`, skipping days whose price is None."""
    daily_prices = [
        (on, price) for on, price in enumerate(prices, first_day) if price is not None
    ]
    return [
        listing(0, on=on, price_raw=str(price), **fields) for on, price in daily_prices
    ]


def add_row_ids(rows):
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def products(*product_specs):
    """Build input tables for 100 ml products from (brand, price, community fields) tuples."""
    listings, community = [], []
    for row_id, (brand, price, fields) in enumerate(product_specs):
        listings.append(
            listing(row_id, name=f"p{row_id}", brand=brand, price_raw=str(price))
        )
        community.append(snapshot(row_id, name=f"p{row_id}", brand=brand, **fields))
    return {"raw_listings": listings, "raw_community": community}


def make_sentiment_votes(love_votes, hate_votes):
    counts = {"love": love_votes, "like": 0, "ok": 0, "dislike": 0, "hate": hate_votes}
    return {f"votes_{label}_raw": str(count) for label, count in counts.items()}


def card(card_id, on=1, **fields):
    return {
        "card_id": card_id,
        "entry_id": 1,
        "country": "USA",
        "scrape_date": day(on),
        "card_pos": 0,
        **fields,
    }


def test_discount_requires_fifteen_percent_drop_and_week_of_history(run):
    listings = make_price_series(
        [90, 100, 100, 100, 100, 110, 120, 85, 86]
    ) + make_price_series([100] * 6 + [50], name="Young")
    expected = [("Aurora", "Norte", "USA", day(8), 85, 100, 7, approx(15))]
    assert run("hidden_discounts", raw_listings=add_row_ids(listings)) == expected


def test_price_change_uses_previous_positive_price_in_same_currency(run):
    listings = (
        make_price_series([90])
        + make_price_series([100, 0, None, 80])
        + make_price_series([40], first_day=5, currency=" usd ")
    )
    actual = run(
        "daily_price_changes",
        raw_listings=add_row_ids(listings),
        fx_rates=[*EUR_RATES, (day(1), "USD", 0.5)],
    )
    assert [row[3:] for row in actual] == [
        (day(1), "EUR", 100, 100, 1.0, None, None),
        (day(4), "EUR", 80, 80, 0.8, day(1), 0.8),
        (day(5), "USD", 40, 20, 0.2, day(4), None),
    ]


def test_brand_trend_uses_median_drift_of_products_with_enough_observations(run):
    doubling = [2**step for step in range(10)]
    halving = [2**step for step in range(10, 0, -1)]
    prices_by_product = {
        "a": doubling,
        "b": doubling,
        "c": halving,
        "too short": halving[:9],
        "also short": halving[:9],
    }
    listings = [
        row
        for name, prices in prices_by_product.items()
        for row in make_price_series(prices, first_day=45, name=name)
    ]
    actual = run(
        "brand_price_trends",
        raw_listings=add_row_ids(
            listings + make_price_series([5] * 10, first_day=45, brand="Sur")
        ),
    )
    assert actual == [
        ("Norte", "USA", 3, approx(2**30), "raising"),
        ("Sur", "USA", 1, approx(1), "steady"),
    ]


def test_arbitrage_streak_skips_missing_days_and_ends_when_gap_reverses(run):
    usa_prices = [125, 150, None, 150, 125, 200, 50, 50, 50, 50]
    uae_prices = [100] * 10
    actual = run(
        "arbitrage_streaks",
        raw_listings=add_row_ids(
            make_price_series(usa_prices) + make_price_series(uae_prices, country="UAE")
        ),
    )
    assert actual == [("Aurora", "Norte", day(1), day(6), "UAE", 5, 50, False)]


def test_stockout_ends_at_next_in_stock_observation(run):
    observations = [(1, False), (2, False), (2, True), (5, True), (7, False), (9, True)]
    listings = [
        listing(0, on=on, availability="unavailable" if out_of_stock else "in_stock")
        for on, out_of_stock in observations
    ]
    actual = run("stockout_spells", raw_listings=add_row_ids(listings))
    assert [row[3:] for row in actual] == [
        (day(2), day(5), 2, day(7)),
        (day(9), day(9), 1, None),
    ]


def test_price_outliers_differ_from_median_by_at_least_factor_of_three(run):
    actual = run(
        "price_outliers",
        raw_listings=add_row_ids(make_price_series([30, 30, 90, 30, 10, 89, 11])),
    )
    assert [row[3:] for row in actual] == [
        (day(3), 90, 30, 3),
        (day(5), 10, 30, approx(1 / 3)),
    ]


def test_eur_price_change_decomposes_into_store_and_fx_effects(run):
    listings = make_price_series([100, 200], currency="USD") + make_price_series(
        [100, 100], currency="USD", name="Brume"
    )
    rates = [(day(1), "USD", 0.8), (day(2), "USD", 1.0)]
    actual = run("fx_price_effect", raw_listings=add_row_ids(listings), fx_rates=rates)
    assert actual == [
        (
            "USA",
            day(2),
            2,
            1,
            approx(125 * sqrt(2) - 100),
            approx(100 * sqrt(2) - 100),
            approx(25),
        )
    ]


def test_arabic_brand_prices_are_compared_to_designer_baseline(run):
    amber = {"family": "Amber"}
    top_rated_amber = {"family": "amber", "rating_raw": "5"}
    tables = products(
        ("Norte", 100, amber),
        ("Sur", 300, top_rated_amber),
        ("Rimal", 20, amber),
        ("Rimal", 80, top_rated_amber),
        ("Qamar", 250, amber),
    )
    assert run(
        "arabic_designer_gap",
        **tables,
        brand_origins=[("rimal", "arabic"), ("qamar", "arabic")],
    ) == [
        ("amber", "Qamar", 1, 1, 2.5, 2.0, 1.25, 4.0, 4.5),
        ("amber", "Rimal", 2, 2, 0.5, 2.0, 0.25, 4.5, 4.5),
    ]


def test_note_sentiment_aggregates_only_products_with_votes(run):
    tables = products(
        (
            "Norte",
            100,
            {
                "top_notes_raw": "Rose, oud",
                "base_notes_raw": "rose",
                **make_sentiment_votes(9, 1),
            },
        ),
        (
            "Norte",
            300,
            {"top_notes_raw": "rose", "rating_raw": "3", **make_sentiment_votes(5, 5)},
        ),
        ("Norte", 900, {"top_notes_raw": "rose, fig"}),
    )
    assert run("note_sentiment", **tables) == [
        ("oud", 1, 0.8, 0, 4, 1),
        ("rose", 2, 0.4, 0.5, 3.5, 2),
    ]


def test_perfumers_are_deduplicated_per_product(run):
    tables = products(
        ("Norte", 1, {"perfumers": "Ana, ana, Bo", **make_sentiment_votes(3, 1)}),
        (
            "Sur",
            1,
            {"perfumers": "Ana", "rating_raw": "3", **make_sentiment_votes(1, 1)},
        ),
    )
    assert run("perfumer_track_record", **tables) == [
        ("ana", 2, 2, 3.5, 0.5),
        ("bo", 1, 1, 4, 1),
    ]


def test_note_pairings_require_three_products_regardless_of_note_count(run):
    rare_notes = ", ".join(f"rare {index}" for index in range(8_000))
    brand_notes = [
        ("A", "Fig, oud, rose"),
        ("A", "rose, oud, fig"),
        ("B", f"fig, {rare_notes}, oud, rose"),
        ("C", "fig, oud"),
    ]
    brand_notes += [("C", "fig, tea"), ("C", "tea, fig"), ("C", "")]
    assert run(
        "note_pairings",
        **products(
            *((brand, 1, {"top_notes_raw": notes}) for brand, notes in brand_notes)
        ),
    ) == [
        ("fig, oud", 2, 4, 3, approx(1)),
        ("fig, oud, rose", 3, 3, 2, approx(1.5)),
        ("fig, rose", 2, 3, 2, approx(1)),
        ("oud, rose", 2, 3, 2, approx(1.5)),
    ]


def test_rating_momentum_compares_first_and_last_rated_days_in_month(run):
    observations = [
        (10, "1", "1"),
        (40, "4.0", "100"),
        (45, "5", "120"),
        (50, "4.5", "150"),
        (55, None, "900"),
    ]
    rows = add_row_ids(
        snapshot(0, on=on, rating_raw=rating, votes_raw=votes)
        for on, rating, votes in observations
    )
    assert run("rating_momentum", raw_community=rows) == [
        ("Aurora", "Norte", day(40), day(50), 50, 5, 0.5)
    ]


def test_tied_ratings_share_percentile_rank(run):
    ratings = {"a": (3, 2), "b": (4, 4), "c": (4, 3), "d": (5, 5)}
    listings = [
        listing(0, name=name, store_rating_raw=f"{stars} out of 5")
        for name, (stars, _) in ratings.items()
    ]
    community = [
        snapshot(0, name=name, rating_raw=str(rating))
        for name, (_, rating) in ratings.items()
    ]
    uae_listing = listing(0, name="a", country="UAE", store_rating_raw="1 out of 5")
    tables = {
        "raw_listings": add_row_ids([*listings, uae_listing]),
        "raw_community": add_row_ids(community),
    }
    actual = run("store_community_agreement", **tables)
    correlation = approx(sqrt(0.9))
    expected = [
        (0.125, 0.125, correlation),
        (0.5, 0.625, correlation),
        (0.5, 0.375, correlation),
        (0.875, 0.875, correlation),
    ]
    assert [row[6:] for row in actual] == [(0.5, 0.5, None), *expected]


def test_market_share_counts_only_plausible_week_over_week_review_gains(run):
    sunday, monday = 4, 5
    review_counts = {
        ("a", "Norte"): {sunday: 100, monday: 500, monday + 6: 130, monday + 14: 140},
        ("misread", "Norte"): {sunday: 10, monday: 21},
        ("b", "Sur"): {sunday: 10, monday: 20},
        ("c", "Rimal"): {sunday: 70, monday: 80, monday + 7: 79},
    }
    listings = [
        listing(0, on=on, name=name, brand=brand, store_reviews_raw=str(count))
        for (name, brand), counts_by_day in review_counts.items()
        for on, count in counts_by_day.items()
    ]
    assert run(
        "brand_market_share",
        raw_listings=add_row_ids(listings),
        brand_origins=[("rimal", "arabic")],
    ) == [
        ("USA", day(monday), "Norte", "designer", 1, 30, 60, 80),
        ("USA", day(monday), "Rimal", "arabic", 1, 10, 20, 20),
        ("USA", day(monday), "Sur", "designer", 1, 10, 20, 80),
    ]


def test_cleaning_quality_reports_all_counters(run):
    listings = [
        listing(1),
        listing(2, saved_at=moment(2, 0)),
        listing(3, name=None, price_raw=None),
    ]
    listings += [
        listing(4, name="Brume", currency="XYZ"),
        listing(5, name="Cedre", price_raw="none"),
    ]
    assert run(
        "cleaning_quality",
        raw_listings=listings,
        raw_community=[snapshot(1, rating_raw="9.1")],
    ) == [
        ("community", day(1), 1, 1, 0, 0, 0, 0),
        ("listings", day(1), 5, 2, 1, 1, 1, 1),
    ]


def test_coverage_gaps_report_missing_catalogue_entries_per_run(run, store):
    catalogue = [
        {"entry_id": n, "name": name, "brand": "Norte"}
        for n, name in enumerate(["Aurora", "Brume"])
    ]
    listings = [listing(1), listing(2, name="Brume")]
    community = [snapshot(1, on=2, name="aurora")]
    tables = {"raw_listings": listings, "raw_community": community}
    actual = run("coverage_gaps", store.root.uri, catalogue=catalogue, **tables)
    assert [row[:4] for row in actual] == [
        ("community", "all", day(2), 0),
        ("community", "all", day(2), 1),
    ]
    totals = values(
        store.table("quality/coverage_totals").read(),
        "source",
        "n_collected",
        "n_skipped",
    )
    assert totals == [("community", 0, 2), ("listings", 2, 0)]


def test_catalogue_duplicates_reference_earliest_matching_entry(run):
    entries = [
        ("Aurora", "/a"),
        (" AURORA", "/b"),
        ("Brume", "/b"),
        ("Cedre", " "),
        ("Dune", " "),
    ]
    catalogue = [
        dict(entry_id=n, name=name, brand="Norte", page_url=url)
        for n, (name, url) in enumerate(entries)
    ]
    actual = run("catalogue_duplicates", catalogue=catalogue)
    assert actual == [
        (1, " AURORA", "Norte", 0, "same_name"),
        (2, "Brume", "Norte", 1, "same_page"),
    ]


def test_legacy_matcher_prefers_full_match_over_earlier_partial_match(run):
    entry = {
        "entry_id": 1,
        "name": "Aurora Intense",
        "brand": "Norte",
        "search_text": "Norte Aurora 100ml",
    }
    partial_match = {"title": "Norte Aurora 50ml", "card_text": "Norte Aurora"}
    full_match = {"title": "Norte Aurora 3.4 oz"}
    cards = [card(1, **partial_match), card(2, card_pos=14, **full_match)]
    cards += [
        card(3, 2, card_pos=4, **partial_match),
        card(4, 2, card_pos=15, **full_match),
    ]
    actual = run(
        "first_hit_card_match",
        catalogue=[entry],
        search_cards=[*cards, card(5, 3, card_pos=5, **partial_match)],
    )
    assert [row[3:] for row in actual] == [(2, 14, 1), (3, 4, 2)]


def test_legacy_price_rules_apply_in_priority_order(run):
    texts = [
        ("$1 Price, product page $2.50", "$3"),
        ("AED 4", "$ 1,200.00 each"),
        ("$5 More Buying Choices $6 (2 new offers)", None),
        ("$7 or AED\xa08.10", "from $9"),
        ("only $7", None),
        (None, None),
    ]
    cards = [
        card(card_id, card_text=text, price_text=price)
        for card_id, (text, price) in enumerate(texts)
    ]
    actual = [row[1:3] for row in run("card_text_prices", search_cards=cards)]
    assert actual == [
        (1, "$2.50"),
        (2, "$1,200.00"),
        (3, "$6"),
        (4, "AED8.10"),
        (5, "$7"),
        (None, None),
    ]


def test_reports_precision_and_recall_per_match_threshold(run):
    titles = [
        "Norte Aurora 100ml",
        "Norte Aurora",
        "Norte Aurora",
        "Norte Aurora 50ml",
        "Sur Aurora",
    ]
    actual = run(
        "match_threshold_quality",
        catalogue=[
            {"entry_id": 1, "name": "Aurora", "brand": "Norte", "bottle_ml": 100}
        ],
        search_cards=[
            card(card_id, title=title) for card_id, title in enumerate(titles)
        ],
        card_labels=list(enumerate([True, True, False, False, True])),
    )
    assert actual == [
        (1, False, 4, 0.5, 2 / 3),
        (8, True, 3, 2 / 3, 2 / 3),
        (20, True, 1, 1, 1 / 3),
    ]


def test_price_watch_alerts_on_new_low_unless_stale_or_drop_is_below_threshold(run):
    stale_listing = listing(0, on=1, saved_at=moment(3, 12), price_raw="1")
    actual = run(
        "stream_price_watch",
        raw_listings=add_row_ids(
            [*make_price_series([100, 91, 120, 81.9]), stale_listing]
        ),
    )
    assert actual == [(3, "Aurora", "Norte", "USA", day(4), 81.9, 91, 3)]
