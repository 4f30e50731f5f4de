"""Test that very long pages, files and titles are fully parsed. Inputs are synthetic and sized so quadratic code hangs."""

import json

import pytest

from scentlake.extraction import jobs as extraction
from scentlake.ingest import jobs as ingest
from scentlake.matching import jobs as matching
from tests.support import day, values, write_inputs

REPEAT_COUNT = 20_000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    reviews = "".join(
        f"<p>Lasts all day é <a href='/shop/{n}'>link {n}</a> for ${n}</p>"
        for n in range(REPEAT_COUNT)
    )
    partial_matches = (
        "is a " * 3 * REPEAT_COUNT
        + "top notes are " * REPEAT_COUNT
        + "1," * 5 * REPEAT_COUNT
    )
    description = (
        f"<p id=perfume-description-content>{partial_matches} from 1999 for men</p>"
    )
    title = (
        "filler 5 oz " * REPEAT_COUNT + " " * 5 * REPEAT_COUNT + "Norte Aurora 100ml"
    )
    query = "a" + " " * 5 * REPEAT_COUNT + "b 100 ml"
    return write_inputs(
        tmp_path_factory.mktemp("long"),
        community_pages=[(1, day(1), "/p", reviews + description)],
        catalogue=[
            {"entry_id": 1, "name": "Aurora", "brand": "Norte", "search_text": query}
        ],
        search_cards=[{"card_id": 1, "entry_id": 2, "title": title}],
        landed_files=[
            (
                1,
                "listings",
                "a.csv",
                "scrape_date,name\n"
                + "".join(f"2026-01-01,{n}\n" for n in range(REPEAT_COUNT)),
            ),
            (
                2,
                "catalogue",
                "a.json",
                json.dumps([{"name": str(n)} for n in range(REPEAT_COUNT)]),
            ),
        ],
    )


def test_extracts_all_links_and_prices_from_large_page(spark, data_dir):
    links = values(
        extraction.page_retailer_links(spark, data_dir), "link_no", "link_text"
    )
    assert links == [(n + 1, f"link {n}") for n in range(REPEAT_COUNT)]
    mentions = values(
        extraction.page_currency_mentions(spark, data_dir), "mention_no", "mention"
    )
    assert mentions == [(n + 1, f"${n}") for n in range(REPEAT_COUNT)]


def test_parses_description_with_many_partial_matches(spark, data_dir):
    fields_df = extraction.community_page_fields(spark, data_dir)
    assert values(fields_df, "family", "year_raw", "gender_raw") == [
        (None, "1999", "male")
    ]
    assert values(
        extraction.community_page_notes(spark, data_dir), "top_notes_raw"
    ) == [None]


def test_long_title_and_search_text_are_not_truncated(spark, data_dir):
    assert values(
        matching.catalogue_wide_match(spark, data_dir), "matched_entry_id", "score"
    ) == [(1, 20)]
    assert [
        term[-8:]
        for term in values(matching.search_requests(spark, data_dir), "search_term")
    ] == [
        "+++++++b",
        "b+100+ml",
    ]


def test_ingests_all_records_from_large_files(spark, data_dir):
    expected = [(n + 1, str(n)) for n in range(REPEAT_COUNT)]
    assert (
        values(ingest.listing_files_append(spark, data_dir), "record_no", "name")
        == expected
    )
    assert (
        values(ingest.catalogue_import(spark, data_dir), "entry_no", "name") == expected
    )
