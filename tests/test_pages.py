"""Test page extraction and collection against reference parsers, using sample pages and synthetic malformed HTML."""

import re
import tracemalloc

import pyarrow as pa
import pytest

from scentlake.extraction import jobs, markup
from scentlake.extraction.markup import parse_html
from scentlake.ingest.history import History
from scentlake.plans.jobs import collect_community, collect_listings, fetch_diagnosis
from scentlake.schemas import VOTE_COLUMNS
from tests import page_readers as readers
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    read_input_rows,
    collect_rows,
    run_statement,
    values,
    write_inputs,
)

PADDING = f"<!-- perfume-description-content {'x' * 5000} -->"
VOTE_BLOCK_TEMPLATE = "<div class='items-center flex-col'>{}<div><span class=tabular-nums>{}</span></div></div>"
CARD = "<div data-component-type=s-search-result>{}</div>"
PRICE_TEMPLATE = '<span class="a-price"><span class="a-offscreen">{}</span></span>'

EDGE_CASE_COMMUNITY_PAGES = [
    "",
    "<P ID='perfume-description-content'>No.21999 😀 IS A  Cuir &amp; Oud Fragrance. Top note is Fig and Tea; "
    "base notes are Musk</P></b>Released in 1921 for men and women "
    "<a HREF='/go?a=1&amp;b=SHOP'></a><a>buy</a><a href>Offers</a>",
    "<div class=tw-rating-card><b class=tw-rating-card-label>Longevity</b><b class=tw-rating-card-label>Rating</b>"
    + VOTE_BLOCK_TEMPLATE.format("<span>love</span>", "1")
    + "</div><div class=tw-rating-card><b class=tw-rating-card-label>Rating</b>"
    + VOTE_BLOCK_TEMPLATE.format("<span>day</span><span>LOVE</span>", "2")
    + VOTE_BLOCK_TEMPLATE.format("<span>love</span>", "1,200.5k")
    + VOTE_BLOCK_TEMPLATE.format("<p><span>like</span></p>", "3")
    + VOTE_BLOCK_TEMPLATE.format("<span>hate</span>", ""),
    "<p><h6>Main accords</h6></p><div><span class=truncate>no sibling</span></div><span itemprop=ratingValue></span>"
    "<div class=pyramid-level-container></div><div class=pyramid-level-container><span class=pyramid-note-label/>"
    "<span class=pyramid-note-label>Rose<br>Water</span><a href=/noses/a>Ana</a><a href=/noses/b><span></span>x</a>",
    "😀" * 70
    + "$1$2 €\xa03,5. 4\n usd 5Usd £  6 "
    + "$7" * 40
    + "<script>'</div>$8'</script><style>a{}</STYLE>end",
]
EDGE_CASE_SEARCH_PAGES = [
    CARD.format(""),
    CARD.format(
        "<h2></h2><span class='a-size-base s-underline-text'>1,2</span>"
        + PRICE_TEMPLATE.format("n/a")
    ),
    CARD.format(
        "<h2>😀 one</h2><i class=a-star-4><span>4 Out Of 5</span></i>"
        + CARD.format(PRICE_TEMPLATE.format("£ 5"))
    ),
    CARD.format(
        PRICE_TEMPLATE.format("US$Â\xa07.50")
        + "<div data-cy=secondary-offer-recipe></div>"
    ),
    "<div data-component-type='s-search-result'><h2>never closed <span class=my-size-badge>50 ml",
]


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    table_names = ["community_pages", "search_pages", "catalogue", "match_terms"]
    tables = {name: read_input_rows(sample_dir, name) for name in table_names}
    for page_id, html in enumerate(EDGE_CASE_COMMUNITY_PAGES, start=10**9):
        tables["community_pages"].append((page_id, day(70), "/odd", PADDING + html))
    for page_id, html in enumerate(EDGE_CASE_SEARCH_PAGES, start=10**9):
        tables["search_pages"].append((page_id, 1, "UK", day(70), "/odd", html))
    return write_inputs(tmp_path_factory.mktemp("pages"), **tables)


@pytest.fixture(scope="module")
def usable_pages(data_dir):
    rows = sorted(
        read_input_rows(data_dir, "community_pages"), key=lambda row: row["fetch_id"]
    )
    return [
        (row, readers.tree(row["html"]))
        for row in rows
        if readers.is_usable(row["html"])
    ]


def test_extracts_text_from_malformed_and_deeply_nested_html(spark):
    cases = {
        "a < b <b title='>'>c</b><!-- <i>d</i>": "a < b c",
        "<p>cut <a href='x": "cut",
        "one<script>if (a<b) '</scripts>'": "one",
        "<!DOCTYPE html><?xml x?></>&euro;&nbsp;": "€",
        "<div>" * 30_000 + "deep" + "</p>" * 30_000 + "end": "deep end",
        None: "",
    }
    parsed_df = parse_html(
        create_df(spark, {"html": "string"}, [(html,) for html in cases])
    )
    assert [" ".join(row.nodes) for row in parsed_df.collect()] == list(cases.values())


def test_page_fields(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir, "community_pages"):
        is_usable = readers.is_usable(row["html"])
        fields = readers.extract_basic_fields(
            readers.tree(row["html"] if is_usable else None)
        )
        expected.append({"fetch_id": row["fetch_id"], "usable": is_usable, **fields})
    assert_same_rows(
        collect_rows(jobs.community_page_fields(spark, data_dir)), expected
    )


def test_page_votes(spark, data_dir, usable_pages):
    expected = [
        {"fetch_id": row["fetch_id"], "label": label, "card": card, "n_votes": count}
        for row, page in usable_pages
        for label, (card, count) in readers.votes(page).items()
    ]
    assert_same_rows(collect_rows(jobs.community_page_votes(spark, data_dir)), expected)


def test_page_notes(spark, data_dir, usable_pages):
    expected = [
        {"fetch_id": row["fetch_id"], **readers.extract_composition(page)}
        for row, page in usable_pages
    ]
    assert_same_rows(collect_rows(jobs.community_page_notes(spark, data_dir)), expected)


@pytest.mark.parametrize(
    ("job", "table", "key", "read"),
    [
        (
            jobs.page_currency_mentions,
            "community_pages",
            "fetch_id",
            readers.price_mentions,
        ),
        (jobs.page_retailer_links, "community_pages", "fetch_id", readers.shop_links),
        (jobs.search_page_cards, "search_pages", "search_id", readers.card_texts),
        (jobs.search_page_prices, "search_pages", "search_id", readers.card_prices),
    ],
)
def test_extracted_rows_match_reference_parser(spark, data_dir, job, table, key, read):
    pages = read_input_rows(data_dir, table)
    expected = [
        {key: page[key], **row}
        for page in pages
        for row in read(readers.tree(page["html"]))
    ]
    assert_same_rows(collect_rows(job(spark, data_dir)), expected)


def test_collect_community_matches_reference_and_is_idempotent(
    spark, data_dir, usable_pages, store
):
    catalogue = read_input_rows(data_dir, "catalogue")
    expected = {}
    for row, page in usable_pages:
        vote_counts = {
            label: str(count)
            for label, (_, count) in readers.votes(page).items()
            if count is not None
        }
        for entry in (
            entry for entry in catalogue if entry["page_url"] == row["page_url"]
        ):
            expected[entry["entry_id"], row["scrape_date"]] = {
                **{
                    name: entry[name]
                    for name in ("entry_id", "name", "brand", "page_url")
                },
                **{
                    "fetch_id": row["fetch_id"],
                    "scrape_date": row["scrape_date"],
                    "category": entry["category"] or "",
                },
                **readers.extract_basic_fields(page),
                **readers.extract_composition(page),
                **{
                    f"{column}_raw": vote_counts.get(label)
                    for label, column in VOTE_COLUMNS.items()
                },
            }
    for _ in range(2):
        assert_same_rows(
            collect_rows(collect_community(spark, data_dir, store.root.uri)),
            list(expected.values()),
        )
        assert History(store, "community").table.read().count() == len(expected)
    totals = values(
        store.table("quality/community_collection").read(), "n_collected", "n_skipped"
    )
    assert {sum(counts) for counts in totals} == {len(catalogue)}


def reference_best_cards(data_dir, work_dir):
    """Return each page's best-matching card using the matcher's SQL, treating every page as a separate search."""
    cards = []
    for row in sorted(
        read_input_rows(data_dir, "search_pages"), key=lambda row: row["search_id"]
    ):
        page = readers.tree(row["html"])
        cards += [
            row | texts | price
            for texts, price in zip(readers.card_texts(page), readers.card_prices(page))
        ]
    columns = [
        "entry_id",
        "scrape_date",
        "card_pos",
        "title",
        "badge_texts",
        "card_text",
    ]
    search_cards = [
        {
            "card_id": card_id,
            "country": str(card["search_id"]),
            **{name: card[name] for name in columns},
        }
        for card_id, card in enumerate(cards)
    ]
    lookup_tables = {
        name: read_input_rows(data_dir, name) for name in ("catalogue", "match_terms")
    }
    best_matches = run_statement(
        "best_card_match",
        write_inputs(work_dir, search_cards=search_cards, **lookup_tables),
    )
    return [cards[card_id] for card_id in sorted(best_matches["card_id"].to_pylist())]


def test_collect_listings_matches_reference(spark, data_dir, store, tmp_path):
    entries_by_id = {
        entry["entry_id"]: entry for entry in read_input_rows(data_dir, "catalogue")
    }
    expected = {}
    for card in reference_best_cards(data_dir, tmp_path / "cards"):
        entry = entries_by_id[card["entry_id"]]
        size_match = re.search(
            r"[0-9]+(\.[0-9]+)?\s*(ml|fl\s*oz|oz)", card["title"], re.IGNORECASE
        )
        expected[card["entry_id"], card["country"], card["scrape_date"]] = {
            **{
                name: card[name]
                for name in (
                    "entry_id",
                    "search_id",
                    "scrape_date",
                    "country",
                    "price_raw",
                )
            },
            **{name: entry[name] for name in ("name", "brand")},
            "currency": {"USA": "USD", "UAE": "AED"}.get(card["country"]),
            "category": "fragrance" if entry["category"] is None else entry["category"],
            "bottle_size_raw": entry["size_text"] or (size_match and size_match[0]),
            "store_rating_raw": card["rating_text"],
            "store_reviews_raw": card["review_text"],
            "title_raw": card["title"],
            "listing_url": card["search_url"],
            "availability": "in_stock" if card["price_raw"] else "unavailable",
        }
    assert_same_rows(
        collect_rows(collect_listings(spark, data_dir, store.root.uri)),
        list(expected.values()),
    )
    assert History(store, "listings").table.read().count() == len(expected)
    search_keys = {
        (row["entry_id"], row["country"], row["scrape_date"])
        for row in read_input_rows(data_dir, "search_pages")
    }
    assert (
        set(store.table("quality/unmatched_searches").read().collect())
        == search_keys - expected.keys()
    )


def test_limited_run_reports_only_attempted_searches(spark, small_dir, store):
    collect_listings(spark, small_dir, store.root.uri, limit=2)
    attempted_ids = sorted(
        entry["entry_id"] for entry in read_input_rows(small_dir, "catalogue")
    )[:2]
    assert set(
        values(store.table("quality/unmatched_searches").read(), "entry_id")
    ) <= set(attempted_ids)


def test_fetch_diagnosis_reports_first_failure_per_page(spark, store, tmp_path):
    def build_vote_card(heading, labels):
        count_html = '<span class="tabular-nums">5</span>'
        blocks = (
            f'<div class="flex-col items-center"><span>{label}</span>{count_html}</div>'
            for label in labels
        )
        return f'<div class="tw-rating-card"><p class="tw-rating-card-label">{heading}</p>{"".join(blocks)}</div>'

    def build_result_card(title, price=""):
        price_html = (
            f'<span class="a-price"><span class="a-offscreen">{price}</span></span>'
        )
        return f'<div data-component-type="s-search-result"><h2>{title}</h2>{price_html}</div>'

    base_html = '<p id="perfume-description-content"></p>' + " " * 5_000
    labels = list(VOTE_COLUMNS)
    rating_card = build_vote_card("Rating", labels[:5])
    wear_card = build_vote_card("When to wear", labels[5:])
    community_pages = [
        None,
        rating_card,
        base_html,
        base_html + build_vote_card("Rating", []),
        base_html + rating_card + wear_card,
        base_html + rating_card,
    ]
    priced_card = build_result_card("Norte Aurora", "$9")
    unpriced_card = build_result_card("Norte Aurora 100ml")
    search_pages = [
        (1, ""),
        (2, priced_card),
        (1, build_result_card("Soap", "$1")),
        (1, priced_card),
        (1, priced_card + unpriced_card),
        (1, "<p>"),
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        catalogue=[
            {"entry_id": 1, "name": "Aurora", "brand": "Norte", "bottle_ml": 100}
        ],
        community_pages=[
            {
                "fetch_id": fetch_id,
                "scrape_date": day(1),
                "page_url": "/a",
                "html": html,
            }
            for fetch_id, html in enumerate(community_pages)
        ],
        search_pages=[
            {
                "search_id": search_id,
                "entry_id": entry_id,
                "country": "USA",
                "scrape_date": day(1),
                "html": html,
            }
            for search_id, (entry_id, html) in enumerate(search_pages)
        ],
    )
    assert [
        row[3:]
        for row in sorted(fetch_diagnosis(spark, data_dir, store.root.uri).collect())
    ] == [
        (0, "no_response", True),
        (1, "blocked", True),
        (0, "no_cards", True),
        (1, "unrendered", True),
        (2, "ok", False),
        (1, "incomplete", False),
        (0, "no_response", True),
        (1, "no_entry", False),
        (1, "no_match", True),
        (1, "ok", False),
        (2, "no_price", False),
        (0, "no_cards", False),
    ]
    assert values(store.table("quality/fetch_outcomes").read(), "n_pages") == [1] * 12


def test_search_pages_diagnosed_ok_are_those_with_priced_best_match(
    spark, data_dir, tmp_path
):
    ok_pages_df = fetch_diagnosis(spark, data_dir).filter(
        "source = 'listings' AND outcome = 'ok'"
    )
    priced_search_ids = [
        card["search_id"]
        for card in reference_best_cards(data_dir, tmp_path)
        if card["price_raw"]
    ]
    assert values(ok_pages_df, "page_id") == priced_search_ids


def test_parser_peak_memory_does_not_scale_with_batch_size(monkeypatch):
    monkeypatch.setattr(markup, "PORTION_BYTES", 20_000)

    def measure_peak_memory(n_pages):
        batch = pa.record_batch({"html": ["<p>some words</p>" * 100] * n_pages})
        tracemalloc.start()
        try:
            assert (
                sum(
                    map(
                        len,
                        markup._parse_batches([markup.Selector("p")], iter([batch])),
                    )
                )
                == n_pages
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_memory(1)
    assert measure_peak_memory(500) < 2 * measure_peak_memory(50)


def test_links_stay_aligned_with_pages_across_chunks(monkeypatch):
    monkeypatch.setattr(markup, "PORTION_BYTES", 100)
    links = [
        [f"/shop/{page}/{link}" for link in range(count)]
        for page, count in enumerate([1, 0, 50, 2, 3, 0])
    ]
    pages = [
        "".join(f"<a href={href}>{href}</a>" for href in hrefs) or None
        for hrefs in links
    ]
    batch = pa.record_batch({"fetch_id": range(len(pages)), "html": pages})
    chunks = list(
        markup._parse_batches([markup.Selector("a")], iter([batch.slice(0, 0), batch]))
    )
    parsed = pa.Table.from_batches(chunks).to_pydict()
    assert [len(chunk) for chunk in chunks] == [3, 2, 1] and parsed["fetch_id"] == list(
        range(len(pages))
    )
    assert (
        [[link["href"] for link in page] for page in parsed["elements"]]
        == parsed["nodes"]
        == links
    )


@pytest.fixture
def batch_limits(spark, monkeypatch):
    """Record the Arrow batch byte limit in effect each time pages are parsed."""
    limits = []
    original_materialised = markup.materialised

    def record_limit_and_materialise(df):
        limits.append(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch"))
        return original_materialised(df)

    monkeypatch.setattr(markup, "materialised", record_limit_and_materialise)
    return limits


def test_fetch_diagnosis_limits_arrow_batch_size_for_both_sources(
    spark, tmp_path, batch_limits
):
    pages = {
        "community_pages": [(1, day(1), "/a", PADDING)],
        "search_pages": [(1, 1, "UK", day(1), "/s", "<p>")],
    }
    assert (
        values(fetch_diagnosis(spark, write_inputs(tmp_path, **pages)), "outcome")
        == ["no_cards"] * 2
    )
    assert batch_limits == ["4m", "4m"]


def test_collect_listings_limits_arrow_batch_size_and_restores_session_config(
    spark, tmp_path, batch_limits
):
    assert collect_listings(
        spark, write_inputs(tmp_path, search_pages=[(1, 1, "UK", day(1), "/s", "<p>")])
    ).isEmpty()
    assert (
        batch_limits == ["4m"]
        and spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
    )
