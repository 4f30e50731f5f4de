"""Small input tables randomly sampled from edge-case values. All text, including the malformed text, is synthetic."""

import random

from scentlake.schemas import VOTE_COLUMNS
from tests.support import day, moment, write_inputs

NAMES = [
    *["Aurora", "Brume Noire", "Cèdre 7"] * 4,
    " aurora ",
    'Two, "Quoted"\nLines',
    "香水",
    "",
    None,
]
BRANDS = [*["Norte", "Al Sahra", "L'Atelier"] * 4, "NORTE\xa0", "", None]
DAYS = [1, 2, 31, *range(48, 61)]
COUNTS = [
    *map(str, range(0, 900, 70)),
    "10.5k",
    " 1.001K ",
    "2,300",
    "2.9",
    "-3",
    "k",
    "1e3",
    "",
    None,
]
NOTES = [
    "Rose, Oud",
    "rose,\xa0oud , ,Fig",
    "Amber, Musk",
    "Amber, Musk, Tea",
    "Fig",
    " ",
    None,
]

LISTING_VALUE_POOLS = {
    "country": [*["USA", "UAE"] * 6, "UK", " USA ", "nan"],
    "currency": [*[None] * 12, "USD", " aed ", "GBP", "EUR", "NaN", " ", "XTS"],
    "name": NAMES,
    "brand": BRANDS,
    "category": ["designer", "", None],
    "price_raw": [
        *(f"${amount}.25" for amount in range(40, 130, 6)),
        *[
            "AED\xa01,234.50",
            "AEDÂ\xa0345",
            "€9,99",
            "$5 - $9",
            "0",
            "-7.",
            "see options",
            "١٢٣",
            "",
            None,
        ],
    ],
    "bottle_size_raw": [
        "100ml",
        "50 ML",
        "3.4 Fl Oz",
        "1.7fl.\xa0oz",
        "2ml 3.4 fl oz",
        "0 fl oz",
        "3.4 oz",
        None,
    ],
    "store_rating_raw": [
        "4.5 out of 5 stars",
        "4\u2003outof5",
        "4 OUT OF 5",
        None,
        None,
    ],
    "store_reviews_raw": ["2,300", " 4.5 ", "(12)", "9" * 30, None],
    "availability": [
        "in_stock",
        "in_stock",
        "unavailable",
        "unavailable",
        " nan",
        None,
    ],
}
COMMUNITY_VALUE_POOLS = {
    "name": NAMES,
    "brand": BRANDS,
    "category": ["designer", "niche", " ", None],
    "page_url": ["/p/1", "/p/2", " ", "nan", None],
    "year_raw": ["2015", " 1999\t", "+2020", "2015.0", "1800", None],
    "gender_raw": ["Male", " female ", "unisex", " ", None],
    "family": [
        "Amber Woody",
        "amber woody",
        "Floral",
        "Other",
        "Cuir `No.5`",
        "NaN",
        " ",
        None,
    ],
    "rating_raw": [
        "4.07",
        "3",
        "5.",
        ".5",
        "\xa04.4 ",
        "0",
        "4,20",
        "9.1",
        "4.10d",
        "nan",
        None,
    ],
    "votes_raw": ["15,234", "4.5", "80", "0", "many", "9" * 30, None],
    **dict.fromkeys(
        ["top_notes_raw", "middle_notes_raw", "base_notes_raw", "main_accords_raw"],
        NOTES,
    ),
    "perfumers": ["Ana Lume", "ana lume, Bo Rell,Ana Lume", "nan", None],
    **{f"{column}_raw": COUNTS for column in VOTE_COLUMNS.values()},
}
CATALOGUE_VALUE_POOLS = {
    "name": [*NAMES, "Eau de Parfum", "1881"],
    "brand": BRANDS,
    "page_url": ["/p/1", "/p/2", "/p/3", " ", None, None],
    "search_text": [
        None,
        None,
        "Norte Aurora EDT 100 ML",
        " Brume 3.4 fl. oz elixir 50ml",
        "Aurora 2 ounces",
        "",
    ],
    "bottle_ml": [100, 50, 0, -1, None],
    "size_ml": [None, None, 0, 125],
    "size_text": [None, "100 ML", "0ml", "large"],
    "size_alternatives": [None, [], [50, None, 50], [0, 200]],
}
_TITLES = [
    f"{brand} {name}{suffix}"
    for brand in ("Norte", "AL-SAHRA", "L’Atelier")
    for name in ("Aurora", "Brume Noire", "Brume", "Cèdre 7")
    for suffix in (
        "",
        " EDT 100ml",
        " 3.4 Fl Oz",
        " 1.7oz / 50 mL",
        " 10 ml",
        " mini",
        " Roll-On",
        " refillable",
    )
]
CARD_VALUE_POOLS = {
    "entry_id": range(1, 45),
    "country": ["USA", "UAE"],
    "scrape_date": [day(40), day(50)],
    "card_pos": [0, 0, 1, 4, 5, 14, 15, 59, 60],
    "title": [*_TITLES, *["", None] * 5],
    "badge_texts": [None, [], ["100", "ml"], ["125ml", None], ["$3.20/fl oz"]],
    "card_text": [
        *[None, ""] * 4,
        "Norte Aurora Brume Noire Price, product page\xa0$ 70.58 AED 3",
        "al sahra aurora More Buying Choices $9 $1,061.78 (6 new offers)",
        "Norte Aurora, Brume Noire and Cedar Line set AED\xa0345.00",
    ],
    "price_text": ["$12.50", " $3", "US$ 4", None],
}


def _generate_random_rows(rng, pools, count):
    return [
        {column: rng.choice(pool) for column, pool in pools.items()}
        for _ in range(count)
    ]


def _snapshots(rng, pools, count):
    """Generate on-time, re-run and late-arriving snapshot rows, duplicating every tenth row."""
    rows = _generate_random_rows(rng, pools, count)
    for row in rows:
        scrape_day = rng.choice(DAYS)
        saved_at = moment(
            scrape_day + rng.choice([0, 0, 0, 1, 3, 4]), rng.choice([0, 6, 23])
        )
        row.update(scrape_date=day(scrape_day), saved_at=saved_at)
    sorted_rows = sorted(rows + rows[::10], key=lambda row: row["saved_at"])
    return [{"row_id": 3 * i, **row} for i, row in enumerate(sorted_rows)]


def write_skewed_inputs(data_dir):
    """Write listing and community snapshots skewed towards one hot key (product and scrape date)."""
    rng = random.Random(8)
    hot_key = {"name": "Aurora", "brand": "Norte", "scrape_date": day(60)}
    listings = _snapshots(rng, LISTING_VALUE_POOLS, 300)
    community = _snapshots(rng, COMMUNITY_VALUE_POOLS, 200)
    for rows, copies in ((listings, 3), (community, 500)):
        rows += [
            {**row, **hot_key, "row_id": -i}
            for i, row in enumerate(rows[:12] * copies, start=1)
        ]
    return write_inputs(
        data_dir,
        raw_listings=listings,
        raw_community=community,
        brand_origins=[("norte", "niche")],
    )


def write_edge_case_inputs(data_dir):
    rng = random.Random(7)
    cards = [
        {"card_id": card_id, **card}
        for card_id, card in enumerate(
            _generate_random_rows(rng, CARD_VALUE_POOLS, 1500)
        )
    ]
    return write_inputs(
        data_dir,
        raw_listings=_snapshots(rng, LISTING_VALUE_POOLS, 1500),
        raw_community=_snapshots(rng, COMMUNITY_VALUE_POOLS, 400),
        catalogue=[
            {"entry_id": entry_id, **entry}
            for entry_id, entry in enumerate(
                _generate_random_rows(rng, CATALOGUE_VALUE_POOLS, 40)
            )
        ],
        search_cards=cards + cards[::7],
        card_labels=_generate_random_rows(
            rng, {"card_id": range(1500), "is_match": [True, False, None]}, 1500
        ),
        fx_rates=[
            *[
                (day(2), "USD", 0.9),
                (day(2), "AED", 0.25),
                (day(2), "EUR", 1.0),
                (day(2), "GBP", None),
            ],
            *[
                (day(49), "USD", 0.0),
                (day(50), "USD", 0.85),
                (day(50), "AED", 0.6),
                (day(50), "EUR", 1.0),
            ],
        ],
        brand_origins=[
            ("al sahra", "arabic"),
            ("al sahra", "niche"),
            ("l'atelier", "niche"),
            ("norte", "other"),
        ],
        match_terms=[
            *[
                ("roll on", "reject"),
                ("Roll-on!", "reject"),
                ("refill", "reject"),
                ("?", "reject"),
                ("norte", "other"),
            ],
            *[
                ("aurora", "line"),
                ("AURORA", "line"),
                ("brume", "line"),
                ("brume noire", "line"),
            ],
        ],
    )
