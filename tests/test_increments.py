"""Tests for incremental jobs that build on earlier job outputs in the same store."""

import json
from datetime import datetime, timezone
from pathlib import Path

import pytest

from scentlake.cleaning import checkpoints
from scentlake.ingest.jobs import fx_cache_refresh
from scentlake.plans import jobs
from scentlake.plans.daily import DailyRun
from scentlake.sources.store import Store
from scentlake.warehouse.star import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    read_input_rows,
    listing,
    moment,
    collect_rows,
    run_statement,
    snapshot,
    values,
    write_inputs,
)

DATE_PARTITIONED_TABLES = [
    checkpoints.CLEAN_COMMUNITY_TABLE,
    checkpoints.CLEAN_LISTINGS_TABLE,
    checkpoints.MERGED_TABLE,
    "warehouse/community_facts",
    "warehouse/price_facts",
]


def test_incremental_load_rewrites_only_affected_partitions(spark, store, tmp_path):
    first_dir = write_inputs(
        tmp_path / "1",
        raw_community=[snapshot(1)],
        raw_listings=[listing(1), listing(2, on=2)],
    )
    jobs.warehouse_increment(spark, first_dir, store.root.uri)
    first_day_files = set(
        Path(store.root.uri).glob(f"*/*/scrape_date={day(1)}/*.parquet")
    )

    new_listings = [
        listing(3, on=2, saved_at=moment(3), price_raw="80"),
        listing(4, on=3, price_raw="70"),
    ]
    second_dir = write_inputs(tmp_path / "2", raw_listings=new_listings)
    assert values(
        jobs.warehouse_increment(spark, second_dir, store.root.uri), "scrape_date"
    ) == [day(2), day(3)]
    prices = values(Warehouse(store).read("price_facts"), "scrape_date", "price_eur")
    assert prices == [(day(1), 100.0), (day(2), 80.0), (day(3), 70.0)]
    assert len(first_day_files) == 6 and all(path.exists() for path in first_day_files)


def test_incremental_runs_match_single_full_run(spark, store, tmp_path):
    late_arriving = {"name": "Latecomer"}
    uncategorised = {"brand": "Sur", "category": None}
    batch_1 = {
        "raw_community": [
            snapshot(1),
            snapshot(2, on=2),
            snapshot(3, on=6, **uncategorised),
        ],
        "raw_listings": [
            listing(1),
            *(listing(2, on=2), listing(3, on=2, country="UAE")),
            listing(4, on=3),
            listing(5, on=4, **late_arriving),
            listing(6, on=6, **uncategorised),
            listing(7, on=7, currency="USD"),
        ],
        "fx_rates": [(day(1), "EUR", 1.0), (day(1), "USD", 0.5)],
    }
    null_price = {"saved_at": moment(8), "price_raw": None}
    batch_2 = {
        "raw_community": [
            snapshot(4, on=2, saved_at=moment(8), rating_raw=None),
            snapshot(5, on=8, **late_arriving),
            snapshot(6, on=8, name="Other", brand="Sur"),
        ],
        "raw_listings": [
            listing(8, on=2, **null_price),
            listing(9, on=3, **null_price),
        ],
        "fx_rates": [(day(7), "USD", 0.8)],
    }
    first_dir = write_inputs(tmp_path / "1", **batch_1)
    second_dir = write_inputs(tmp_path / "2", **batch_2)
    fx_cache_refresh(spark, first_dir, store.root.uri)
    jobs.daily_run(spark, first_dir, store.root.uri)
    first_day_files = {
        path
        for name in DATE_PARTITIONED_TABLES
        for path in Path(store.root.uri, name).glob(f"*={day(1)}/*.parquet")
    }
    assert values(
        fx_cache_refresh(spark, second_dir, store.root.uri), "rate_to_eur"
    ) == [0.5, 0.8, 1.0]
    jobs.daily_run(spark, second_dir, store.root.uri)

    prices = values(Warehouse(store).read("price_facts"), "scrape_date", "price_eur")
    assert prices == [
        (day(1), 100),
        (day(2), 100),
        (day(4), 100),
        (day(6), 100),
        (day(7), 80),
    ]
    assert len(first_day_files) == len(DATE_PARTITIONED_TABLES) and all(
        path.exists() for path in first_day_files
    )
    full_run_store = Store(spark, str(tmp_path / "fresh"))
    combined_dir = write_inputs(
        tmp_path / "all", **{name: batch_1[name] + batch_2[name] for name in batch_1}
    )
    jobs.daily_run(spark, combined_dir, full_run_store.root.uri)
    for name in [*DATE_PARTITIONED_TABLES, "warehouse/products"]:
        assert_same_rows(
            collect_rows(store.table(name).read()),
            collect_rows(full_run_store.table(name).read()),
        )


@pytest.mark.parametrize(
    "damage", [checkpoints.discard_cleaned, lambda store: Warehouse(store).truncate()]
)
def test_incremental_load_rebuilds_partitions_cleared_by_another_job(
    spark, store, tmp_path, damage
):
    data_dir = write_inputs(
        tmp_path / "in", raw_community=[snapshot(1)], raw_listings=[listing(1, on=2)]
    )
    jobs.warehouse_increment(spark, data_dir, store.root.uri)
    empty_input_dir = write_inputs(tmp_path / "empty")
    assert jobs.warehouse_increment(spark, empty_input_dir, store.root.uri).isEmpty()
    damage(store)
    assert values(
        jobs.warehouse_increment(spark, empty_input_dir, store.root.uri), "scrape_date"
    ) == [day(1), day(2)]
    assert set(Warehouse(store).sizes().values()) == {1}


def test_fetched_pages_add_prices_and_new_rates_reprice_existing_facts(
    spark, small_dir, store, tmp_path
):
    actual = collect_rows(jobs.pages_to_report(spark, small_dir, store.root.uri))
    history_tables = {
        "raw_listings": "listings",
        "raw_community": "community",
        "fx_rates": "fx_rates",
    }
    inputs = {
        name: collect_rows(store.table(f"history/{table}").read().drop("feed_id"))
        for name, table in history_tables.items()
    }
    history_dir = write_inputs(tmp_path / "histories", **inputs)

    def get_facts_by_key(name, data_dir):
        rows = run_statement(name, data_dir).to_pylist()
        return {
            (row["name"], row["brand"], row["scrape_date"], row.get("country")): row
            for row in rows
        }

    initial_inputs = {
        "raw_listings": run_statement("listing_history_upsert", small_dir).to_pylist(),
        "raw_community": run_statement(
            "community_history_upsert", small_dir
        ).to_pylist(),
        "fx_rates": read_input_rows(small_dir, "fx_rates"),
    }
    initial_facts = get_facts_by_key(
        "price_facts", write_inputs(tmp_path / "first", **initial_inputs)
    )
    ratings = get_facts_by_key("community_facts", history_dir)
    expected = []
    for key, fact in get_facts_by_key("price_facts", history_dir).items():
        community = ratings.get((*key[:3], None), {})
        effect = "added"
        if key in initial_facts:
            effect = (
                "kept"
                if initial_facts[key]["price_eur"] == fact["price_eur"]
                else "repriced"
            )
        expected.append(
            {
                **fact,
                "rating": community.get("rating"),
                "votes": community.get("votes"),
                "effect": effect,
            }
        )
    assert_same_rows(actual, expected)
    assert {row["effect"] for row in actual} == {"added", "repriced", "kept"}
    assert max(row["scrape_date"] for row in actual) > day(60)
    assert (store.root / f"reports/report_{day(63)}.html").exists()


def test_collection_run_accepts_product_list_and_defaults_to_today(
    spark, small_dir, store, tmp_path
):
    entries = read_input_rows(small_dir, "catalogue")[:6]
    products = [
        dict(
            title=entry["name"], brand="Norte", category="niche", link=entry["page_url"]
        )
        for entry in entries
    ]
    (tmp_path / "list.json").write_text(json.dumps(products))
    valid_dates = [datetime.now(timezone.utc).date()]
    renames = ["title=name", "link=page_url"]
    jobs.collection_run(
        spark,
        small_dir,
        store.root.uri,
        product_list=f"{tmp_path}/list.json",
        renamed=renames,
    )
    valid_dates.append(datetime.now(timezone.utc).date())
    assert values(Warehouse(store).read("brands"), "brand") == ["Norte"]
    assert DailyRun.resumed(store, small_dir).run_date in valid_dates
