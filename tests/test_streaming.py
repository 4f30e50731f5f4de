"""Test that streaming results are unaffected by micro-batch boundaries or a crash between write and commit."""

import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scentlake.sources.store import Store
from scentlake.streaming import journal
from scentlake.streaming.jobs import follow_stream
from scentlake.streaming.listings import ListingUpserts, SnapshotMerge
from scentlake.streaming.prices import ArbitrageAlerts, PriceTrend, PriceWatch
from tests.awkward import write_edge_case_inputs
from tests.support import (
    create_arrow_table,
    assert_matches_statement,
    day,
    read_input_rows,
    listing,
    moment,
    submit_selected_jobs,
    count_shuffles,
    snapshot,
    values,
    write_inputs,
    capture_write_plans,
)

STREAMS = {
    "stream_listing_upsert": ListingUpserts,
    "stream_merge_snapshots": SnapshotMerge,
    "stream_price_trend": PriceTrend,
    "stream_arbitrage_alerts": ArbitrageAlerts,
    "stream_price_watch": PriceWatch,
}
ORDER_SENSITIVE_STREAMS = {PriceWatch}


def write_landing_files(landing_dir, **tables):
    """Write each table to a hidden file, then rename it so a running stream never reads a partial file."""
    for name, rows in tables.items():
        table_dir = landing_dir / name
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(name, rows), table_dir / "_writing")
        (table_dir / "_writing").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )


def write_and_process_batch(stream, landing_dir, **tables):
    write_landing_files(landing_dir, **tables)
    stream.start(str(landing_dir)).awaitTermination()


def inject_crash_after_write(stream):
    original_apply = stream.apply

    def apply_and_crash(batch_df, batch_id):
        stream.apply = original_apply
        original_apply(batch_df, batch_id)
        raise RuntimeError("lost before the commit")

    stream.apply = apply_and_crash


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def interrupted_results(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_stream_with_crash(name):
        stream_cls = STREAMS[name]
        landing_dir = root / name / "landing"
        stream = stream_cls(Store(spark, f"{root}/{name}/out"), awkward_dir)
        tables = {table: read_input_rows(awkward_dir, table) for table in stream.inputs}
        if stream_cls not in ORDER_SENSITIVE_STREAMS:
            tables = {
                table: random.Random(1).sample(rows, len(rows))
                for table, rows in tables.items()
            }

        write_and_process_batch(
            stream, landing_dir, **{table: rows[:40] for table, rows in tables.items()}
        )
        write_and_process_batch(
            stream,
            landing_dir,
            **{table: rows[40 : len(rows) // 2] for table, rows in tables.items()},
        )
        inject_crash_after_write(stream)
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            write_and_process_batch(
                stream,
                landing_dir,
                **{table: rows[len(rows) // 2 : -40] for table, rows in tables.items()},
            )
        write_and_process_batch(stream, landing_dir, **dict.fromkeys(tables, []))
        write_and_process_batch(
            stream, landing_dir, **{table: rows[-40:] for table, rows in tables.items()}
        )
        return stream.read().toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(journal, "BATCHES_PER_COMPACTION", 2)
        return submit_selected_jobs(request, run_stream_with_crash)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_batch_boundaries_and_crash_recovery(
    interrupted_results, awkward_dir, name
):
    result = interrupted_results[name].result()
    assert result.num_rows > 0
    assert_matches_statement(result, name, awkward_dir)


@pytest.fixture
def data_dir(tmp_path):
    return write_inputs(tmp_path / "lookups", fx_rates=[(day(1), "EUR", 1.0)])


def test_running_stream_emits_and_retracts_alert(store, data_dir, tmp_path):
    stream = ArbitrageAlerts(store, data_dir)
    write_landing_files(
        tmp_path, raw_listings=[listing(1), listing(2, country="UAE", price_raw="50")]
    )
    query = stream.start(str(tmp_path), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert values(stream.read(), "abs_gap_pct", "cheaper_in") == [(100.0, "UAE")]
        write_landing_files(
            tmp_path,
            raw_listings=[
                listing(3, country="UAE", price_raw="95", saved_at=moment(300))
            ],
        )
        time.sleep(0.5)
        query.processAllAvailable()
        assert stream.read().isEmpty()
    finally:
        query.stop()


def test_late_arriving_duplicates_are_counted_once(store, data_dir, tmp_path):
    stream = PriceTrend(store, data_dir)
    for row_id, day_number in enumerate([10, 11, 5, 5]):
        write_and_process_batch(
            stream, tmp_path, raw_listings=[listing(row_id, on=day_number)]
        )
    assert values(stream.read(), "scrape_date", "n") == [
        (day(5), 1),
        (day(10), 1),
        (day(11), 1),
    ]


@pytest.mark.parametrize("kind", STREAMS.values())
def test_single_row_batch_writes_one_row_per_table(store, data_dir, tmp_path, kind):
    stream = kind(store, data_dir)
    product_names = [str(i) for i in range(50)]
    listings, community = (
        [make_row(row_id, name=name) for row_id, name in enumerate(product_names)]
        for make_row in (listing, snapshot)
    )
    write_and_process_batch(
        stream, tmp_path, raw_listings=listings, raw_community=community
    )
    existing_files = set(Path(store.root.uri).rglob("*.parquet"))
    write_and_process_batch(
        stream,
        tmp_path,
        raw_listings=[listing(50, name="7", price_raw="10", saved_at=moment(2))],
    )
    assert {
        pq.read_metadata(path).num_rows
        for path in set(Path(store.root.uri).rglob("*.parquet")) - existing_files
    } == {1}


def test_stream_join_matches_rows_up_to_three_days_late(
    spark, store, data_dir, tmp_path
):
    late_snapshots = [
        snapshot(10, saved_at=moment(4, 23)),
        snapshot(11, name="Brume", saved_at=moment(5, 0)),
    ]
    for listings, community in [
        ([listing(1), listing(2, name="Brume")], []),
        ([], late_snapshots),
    ]:
        write_landing_files(tmp_path, raw_listings=listings, raw_community=community)
        merged_df = follow_stream(
            spark, "merged_snapshots", data_dir, str(tmp_path), store.root.uri
        )
    assert values(merged_df, "listing_row_id", "community_row_id") == [
        (1, 10),
        (2, None),
    ]
    too_late_df = SnapshotMerge(store, data_dir).table("too_late", "batch_id").read()
    assert values(too_late_df, "side", "row_id") == [("community", 11)]


def test_journal_write_adds_no_shuffle(store, data_dir, tmp_path, monkeypatch):
    stream = SnapshotMerge(store, data_dir)
    plans = capture_write_plans(monkeypatch)
    write_and_process_batch(
        stream,
        tmp_path,
        raw_listings=[listing(1), listing(2, on=2)],
        raw_community=[snapshot(10, on=3)],
    )
    write_and_process_batch(
        stream,
        tmp_path,
        raw_listings=[listing(3, on=3)],
        raw_community=[snapshot(11), snapshot(12)],
    )
    assert values(stream.read(), "listing_row_id", "community_row_id") == [
        (1, 11),
        (1, 12),
        (2, None),
        (3, 10),
    ]
    assert (
        count_shuffles(plans["arrivals_recent"]) == 0
        and "REBALANCE" not in plans["merged_recent"]
    )
