"""Test CSV, JSON and XML ingestion against Python's standard library parsers. The malformed files are synthetic."""

import csv
import io
import json
import random
from collections import Counter
from datetime import date
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest
from pyspark.sql import functions as F

from scentlake.ingest import jobs
from scentlake.ingest.csv_files import (
    NULL_MARKERS,
    files_to_chunks,
    parse_csv_records,
    read_in_chunks,
)
from scentlake.ingest.history import UPSERT_KEYS
from scentlake.ingest.landing import read_folder
from scentlake.schemas import (
    CATALOGUE_ENTRY_SCHEMA,
    COMMUNITY_SNAPSHOT_SCHEMA,
    LISTING_SNAPSHOT_SCHEMA,
)
from tests.support import (
    assert_same_rows,
    day,
    read_input_rows,
    moment,
    collect_rows,
    settings,
    values,
    write_inputs,
)

SNAPSHOT_SCHEMAS = {
    "listings": LISTING_SNAPSHOT_SCHEMA,
    "community": COMMUNITY_SNAPSHOT_SCHEMA,
}

EDGE_CASE_CSVS = [
    '\ufeffname,"scrape_date",extra\r\n"a ""b"",\r\nc\\",2026-01-01,x\r\n\r\n 2015 ,2026-01-02,\r\n"N/A",2026-01-03,',
    'scrape_date,name\n2026-01-01\n2026-01-01,a,b\n2026-02-30,a\n2026-01-04,5" bottle\n2026-01-05,"cut\noff',
    'scrape_date,name\n2026-01-06,"' + 'long, ""text""\n' * 5_000 + '"\n',
    "name\nno date\n",
    "scrape_date,name",
]
EDGE_CASE_CATALOGUES = [
    '[{"name": "A", "brand": "B", "page_url": "/a", "size_alternatives": [50, null], "size_strict": false, "x": {}}]',
    '[{"name": "A", "brand": "B", "page_url": "/a", "bottle_ml": "100", "size_ml": 50}, {"name": 5}, {"name": " "}]',
    '[{"name": "A", "bottle_ml": 1.5, "size_ml": 3000000000}, {"name": "A", "brand": "B", "size_alternatives": ["5"]}]',
    '[{"name": "A", "brand": "B", "page_url": "/a", "size_strict": 1, "size_alternatives": [3000000000]}]',
    '[{"name": "A", "brand": "B", "page_url": "/a", "size_text": null, "size_alternatives": [], "name": "last"}]',
    '[{"name": "A", "brand": "B", "page_url": "/a", "bottle_ml": 100.0, "category": ["x"], "size_alternatives": 5}]',
    *[
        "[]",
        '{"name": "A"}',
        '[{"name": "A"}, 5]',
        '[{"name": "A"}, null]',
        '[{"name": "A"}] more',
        "[{'name': 'A'}]",
    ],
]
EDGE_CASE_RATE_CACHES = [
    '{"2030-01-01": {"USD": 1, "AED": 2}, "2030-01-02": {"USD": 1}, "2030-13-01": {"USD": 1}, "2030-01-03": {"X": 1}}',
    '{"2030-01-01": {"USD": 3}, "2030-01-01": {"usd ": 0, "GBP": 5, "GBP": null, "EUR": 1e0}, "2030-01-03": {}}',
    *[
        '{"2030-01-02": {"USD": "9"}}',
        '{"2030-01-02": {"USD": 9}, "x": 1}',
        '{"2030-01-02": {"USD": 9}}}',
        "[]",
    ],
]


def feed(feed_id, quotes, on=200, hour=6):
    cubes = "".join(
        f'<q:Cube rate="{rate}" currency="{currency}"/>' for currency, rate in quotes
    )
    return (
        feed_id,
        moment(on, hour),
        f'<r xmlns:q="urn:q"><q:Cube><q:Cube time="today">{cubes}</q:Cube></q:Cube></r>',
    )


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    """Return an input directory with the sample files and feeds, followed by edge cases."""
    edge_cases = {
        "listings": EDGE_CASE_CSVS,
        "community": EDGE_CASE_CSVS,
        "catalogue": EDGE_CASE_CATALOGUES,
        "fx_cache": EDGE_CASE_RATE_CACHES,
    }
    texts = [
        (kind, text)
        for kind, files in edge_cases.items()
        for text in [*files, "", None]
    ]
    files = [
        (10**9 + i, kind, f"odd-{i}", text) for i, (kind, text) in enumerate(texts)
    ]
    quote_sets = [
        [("USD", 9), ("AED", 7), ("USD", 1.25)],
        [("AED", 4)],
        [],
        [("USD", 1), ("JPY", 0)],
        [("USD", "NaN")],
    ]
    feeds = [feed(10**9 + i, quotes) for i, quotes in enumerate(quote_sets)]
    return write_inputs(
        tmp_path_factory.mktemp("landed"),
        landed_files=read_input_rows(sample_dir, "landed_files") + files,
        fx_feeds=read_input_rows(sample_dir, "fx_feeds") + feeds,
    )


def read_file_texts(data_dir, kind):
    files = [
        row for row in read_input_rows(data_dir, "landed_files") if row["kind"] == kind
    ]
    return sorted(
        (row["file_id"], (row["file_text"] or "").removeprefix("\ufeff"))
        for row in files
    )


def parse_iso_date(text):
    try:
        parsed = date.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text else None


def parse_csv_rows(data_dir, kind):
    for file_id, text in read_file_texts(data_dir, kind):
        # The sentinel line is either its own record or part of an unclosed quoted field; drop the last record either way.
        header, *records = [
            record
            for record in csv.reader(io.StringIO(text + "\nend", newline=""))
            if record
        ]
        for record_no, record in enumerate(records[:-1], start=1):
            fields = {
                name: None if value in NULL_MARKERS else value
                for name, value in zip(header, record)
            }
            if len(record) == len(header) and (
                scrape_date := parse_iso_date(fields.get("scrape_date"))
            ):
                schema_fields = {
                    name: fields.get(name) for name in SNAPSHOT_SCHEMAS[kind]
                }
                yield {
                    "file_id": file_id,
                    "record_no": record_no,
                    **schema_fields,
                    "scrape_date": scrape_date,
                }


def json_or_none(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


@pytest.mark.parametrize("kind", SNAPSHOT_SCHEMAS)
def test_csv_records(spark, data_dir, kind):
    job = {
        "listings": jobs.listing_files_append,
        "community": jobs.community_files_append,
    }[kind]
    assert_same_rows(
        collect_rows(job(spark, data_dir)), list(parse_csv_rows(data_dir, kind))
    )


def test_folder_load_appends_valid_records_and_quarantines_invalid_ones(
    spark, store, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "old.csv").write_text(EDGE_CASE_CSVS[1])
    for load_count in (1, 2):
        listings_df = jobs.listing_files_append(
            spark, "", store.root.uri, folder=str(tmp_path / "in")
        )
        assert (
            values(listings_df, "record_no", "name") == [(4, '5" bottle')] * load_count
        )
    rejects = values(
        store.table("landed/listings_rejects").read().distinct(),
        "file_name",
        "record_no",
        "problem",
    )
    reasons = {1: "field_count", 2: "field_count", 3: "bad_date", 5: "open_quote"}
    assert rejects == [("old.csv", *reason) for reason in reasons.items()]


def test_archive_import_keeps_rows_from_latest_file_per_key(spark, data_dir):
    expected = Counter()
    for source, key_cols in UPSERT_KEYS.items():
        key_file_pairs = [
            (tuple(row[name] for name in key_cols), row["file_id"])
            for row in parse_csv_rows(data_dir, source)
        ]
        latest_file_by_key = dict(key_file_pairs)
        expected.update(
            (source, key[0])
            for key, file_id in key_file_pairs
            if file_id == latest_file_by_key[key]
        )
    assert {
        (source, scrape_date): n
        for source, scrape_date, n in jobs.archive_history_import(
            spark, data_dir
        ).collect()
    } == expected


def has_type(value, dtype):
    if dtype == "array<int>":
        return isinstance(value, list) and all(
            item is None or has_type(item, "int") for item in value
        )
    return type(value) is {"string": str, "boolean": bool, "int": int}[dtype] and (
        dtype != "int" or abs(value) < 2**31
    )


def catalogue_entry(given):
    entry = {
        name: given[name] if has_type(given.get(name), dtype) else None
        for name, dtype in CATALOGUE_ENTRY_SCHEMA.items()
    }
    missing_field_codes = {"name": "no_name", "brand": "no_brand", "page_url": "no_url"}
    problems = [
        problem
        for name, problem in missing_field_codes.items()
        if not (entry[name] or "").strip()
    ]
    problems += [
        "bad_type"
        for name in entry
        if entry[name] is None and given.get(name) is not None
    ]
    defaults = {
        "size_alternatives": entry["size_alternatives"] or [],
        "size_strict": entry["size_strict"] is not False,
    }
    return {**entry, **defaults, "problem": next(iter(problems), None)}


def test_catalogue_entries(spark, data_dir, store):
    expected = []
    for file_id, text in read_file_texts(data_dir, "catalogue"):
        parsed = json_or_none(text)
        if isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed):
            entries = enumerate(map(catalogue_entry, parsed), start=1)
        else:
            entries = [
                (0, {**dict.fromkeys(CATALOGUE_ENTRY_SCHEMA), "problem": "unreadable"})
            ]
        expected += [
            {"file_id": file_id, "entry_no": entry_no, **entry}
            for entry_no, entry in entries
        ]
    assert_same_rows(
        collect_rows(jobs.catalogue_import(spark, data_dir, store.root.uri)), expected
    )
    invalid = [entry for entry in expected if entry["problem"]]
    assert_same_rows(
        collect_rows(store.table("landed/catalogue_rejects").read()), invalid
    )
    assert store.table("landed/catalogue").read().count() == len(expected) - len(
        invalid
    )


def test_rate_caches(spark, data_dir, caplog):
    def is_valid_rate_map(rates):
        return isinstance(rates, dict) and all(
            rate is None or type(rate) in (int, float) for rate in rates.values()
        )

    latest_by_date = {}
    for file_id, text in read_file_texts(data_dir, "fx_cache"):
        cache = json_or_none(text)
        if isinstance(cache, dict) and all(map(is_valid_rate_map, cache.values())):
            latest_by_date |= {
                parse_iso_date(key): (file_id, rates)
                for key, rates in cache.items()
                if parse_iso_date(key)
            }
    expected = [
        {
            "rate_date": rate_date,
            "currency": currency,
            "rate_to_eur": rate,
            "file_id": file_id,
        }
        for rate_date, (file_id, rates) in latest_by_date.items()
        for currency, rate in rates.items()
    ]
    assert_same_rows(collect_rows(jobs.fx_cache_import(spark, data_dir)), expected)
    assert "unreadable" in caplog.text


def parse_feed_rows(feed_id, xml_text):
    try:
        cubes = minidom.parseString(xml_text or "").getElementsByTagNameNS("*", "Cube")
        date_cube = next(cube for cube in cubes if cube.hasAttribute("time"))
        quotes = [
            (c.getAttribute("currency"), float(c.getAttribute("rate")))
            for c in cubes
            if c.parentNode is date_cube
        ]
    except (ExpatError, StopIteration, ValueError):
        return []
    units_per_eur = dict(quotes) | {"EUR": 1}
    if "USD" in units_per_eur:
        units_per_eur["AED"] = 3.6725 * units_per_eur["USD"]
    common_fields = {"feed_id": feed_id, "quote_date": date_cube.getAttribute("time")}
    currencies = (
        {"USD", "GBP", "AED", "EUR"} & units_per_eur.keys()
        if all(units > 0 for _, units in quotes)
        else []
    )
    return [
        {
            **common_fields,
            "currency": code,
            "rate_to_eur": round(1e6 / units_per_eur[code]) / 1e6,
        }
        for code in currencies
    ]


def test_quote_feeds(spark, data_dir):
    feeds = read_input_rows(data_dir, "fx_feeds")
    actual = collect_rows(jobs.fx_feed_import(spark, data_dir))
    assert_same_rows(
        actual,
        [
            row
            for fx_feed in feeds
            for row in parse_feed_rows(fx_feed["feed_id"], fx_feed["xml_text"])
        ],
    )
    assert {
        "feed_id": 10**9,
        "currency": "AED",
        "quote_date": "today",
        "rate_to_eur": 0.217835,
    } in actual


def test_fx_cache_refresh_adds_new_dates_without_overwriting_cached_ones(
    spark, store, tmp_path
):
    feeds = [
        feed(1, [("GBP", 4)], on=1),
        feed(2, [("GBP", 0)], on=2, hour=0),
        feed(3, [("GBP", 5)], on=2, hour=23),
        feed(4, [("GBP", 2)], on=2, hour=20),
    ]
    expected = [
        (day(1), "USD", 0.0, None),
        (day(2), "EUR", 1.0, 4),
        (day(2), "GBP", 0.5, 4),
    ]
    for run, run_feeds in enumerate(
        [feeds, [*feeds, feed(5, [("GBP", 8)], on=2, hour=1)]]
    ):
        data_dir = write_inputs(
            tmp_path / str(run), fx_rates=[(day(1), "USD", 0.0)], fx_feeds=run_feeds
        )
        cache_df = jobs.fx_cache_refresh(spark, data_dir, store.root.uri)
        assert values(cache_df, *cache_df.columns) == expected


@pytest.mark.parametrize("lines_per_part", [1, 7])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, lines_per_part):
    rng = random.Random(lines_per_part)
    fuzz_texts = [
        "".join(
            rng.choices(['"', '""', ",", ',"', "\n", "\r\n", "a", "2026-01-01"], k=300)
        )
        for _ in range(20)
    ]
    for i, text in enumerate([*EDGE_CASE_CSVS, *fuzz_texts, "", "\n\n"]):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    expected = collect_rows(
        parse_csv_records(
            files_to_chunks(read_folder(spark, str(tmp_path))), LISTING_SNAPSHOT_SCHEMA
        )
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = collect_rows(
            parse_csv_records(
                read_in_chunks(spark, str(tmp_path), lines_per_part),
                LISTING_SNAPSHOT_SCHEMA,
            )
        )
    assert_same_rows(actual, expected)


def test_large_file_is_split_across_partitions(spark, as_if_large, tmp_path):
    lines = (f'2026-01-01,"{i}\nsecond line"\n' for i in range(1, 20_001))
    (tmp_path / "all.csv").write_text("scrape_date,name\n" + "".join(lines))
    records_df = parse_csv_records(
        read_in_chunks(spark, str(tmp_path), 500), LISTING_SNAPSHOT_SCHEMA
    )
    actual = records_df.select("record_no", "name", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (i, f"{i}\nsecond line") for i in range(1, 20_001)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 20_000 / 3


def test_catalogue_import_supports_field_aliases(spark, tmp_path):
    base_entry = {"name": "A", "brand": "B"}
    entries = [
        {**base_entry, "link": "/a", "ml.": 50},
        {**base_entry, "page_url": "/c", "ml.": "x"},
    ]
    (tmp_path / "list.json").write_text(json.dumps(entries))
    catalogue_df = jobs.catalogue_import(
        spark, "", folder=str(tmp_path), renamed=["link=page_url", "ml.=size_ml"]
    )
    assert values(catalogue_df, "page_url", "size_ml", "problem") == [
        ("/a", 50, None),
        ("/c", None, "bad_type"),
    ]
