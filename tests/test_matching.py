import pytest

from scentlake.matching import jobs, screening
from tests.awkward import write_edge_case_inputs
from tests.support import assert_matches_statement, day, values, write_inputs

CATALOGUE = [
    {"entry_id": 1, "name": "Aurora", "brand": "Norte", "bottle_ml": 100},
    {
        "entry_id": 2,
        "name": "Aurora Intense",
        "brand": "Norte",
        "search_text": "Norte Aurora Intense EDP 50 ml",
    },
    {"entry_id": 3, "name": "aurora", "brand": "NORTE", "bottle_ml": 100},
    {"entry_id": 4, "name": "香水", "brand": "Norte"},
]

# Card titles in page order, mapped to their expected match score against the first catalogue entry.
EXPECTED_SCORES = {
    "Norte Aurora Eau de Parfum 3.4 Fl Oz": 20,
    "Norte Aurora Eau de Parfum 100ml": 20,
    "Norte Aurora Eau de Parfum 90 ML": 18,
    "Norte Aurora Eau de Parfum": 8,
    "Norte Aurora Intense 50ml": 1,
    "Norte Aurora 10 ml": -7,
    "Norte Aurora 30ml ($25.00/100 ml)": 1,
    "Norte Aurora 30ml, 25,00 € / 3.4 oz": 1,
    "Our impression of Norte Aurora": -999,
    "Sur Aurora 100ml": -999,
    "Norte Boreal 100ml": -999,
    None: -999,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    search_fields = {"entry_id": 1, "country": "USA", "scrape_date": day(1)}
    cards = [
        {"card_id": pos, "card_pos": pos, "title": title, **search_fields}
        for pos, title in enumerate(EXPECTED_SCORES)
    ]
    terms = [("Our Impression", "reject")]
    return write_inputs(
        tmp_path_factory.mktemp("in"),
        catalogue=CATALOGUE,
        search_cards=2 * cards,
        match_terms=terms,
    )


def test_card_match_scores(spark, data_dir):
    assert values(jobs.card_match_scores(spark, data_dir), "card_id", "score") == list(
        enumerate(EXPECTED_SCORES.values())
    )


def test_best_match_breaks_score_ties_by_closest_size(spark, data_dir):
    assert values(jobs.best_card_match(spark, data_dir), "card_id", "n_candidates") == [
        (1, 4)
    ]


def test_catalogue_wide_match_is_not_limited_to_searched_entry(spark, data_dir):
    matches_df = jobs.catalogue_wide_match(spark, data_dir)
    actual = values(
        matches_df, "card_id", "matched_entry_id", "n_candidates", "own_search"
    )
    assert actual == [
        *((card_id, 1, 2, True) for card_id in range(4)),
        (4, 2, 1, False),
    ]


def test_usa_search_requests_drop_or_convert_size(spark, data_dir):
    requests_df = jobs.search_requests(spark, data_dir, limit=2)
    assert values(requests_df, *requests_df.columns)[2:] == [
        (2, "UAE", "Norte+Aurora+Intense+EDP+50+ml", "Norte+Aurora+Intense+EDP+50+ml"),
        (2, "USA", "Norte+Aurora+Intense+EDP", "Norte+Aurora+Intense+EDP+1.7+oz"),
    ]


def test_screening_matches_reference_when_terms_exceed_inline_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(screening, "MAX_INLINE_TERMS", 1)
    edge_case_dir = write_edge_case_inputs(tmp_path)
    assert_matches_statement(
        jobs.card_screening(spark, edge_case_dir).toArrow(),
        "card_screening",
        edge_case_dir,
    )
