import shutil
from pathlib import Path
from xml.etree import ElementTree

import pytest
from scentlake.cleaning.checkpoints import MERGED_TABLE
from scentlake.defaults import RUN_DATE
from scentlake.features import derived, engineering
from scentlake.plans import daily, jobs
from scentlake.reporting.feature_sources import resolve_feature_source
from scentlake.reporting.jobs import daily_report, rebuild_report
from scentlake.sources.inputs import read_input
from scentlake.sources.store import Store
from tests.outages import losing_shuffle_output
from tests.support import (
    assert_same_rows,
    day,
    read_input_rows,
    listing,
    collect_rows,
    run_statement,
    snapshot,
    write_inputs,
)

# Maps output names to SQL statement names where the two differ.
STATEMENTS = {
    "brand_dimension_load": "known_brands",
    "product_dimension_load": "known_products",
    "community_fact_load": "community_facts",
    "price_fact_load": "price_facts",
    "feature_store_upsert": "latest_product_features",
}


def fail(*_):
    raise RuntimeError("stopped")


def read_lookup_tables(data_dir):
    return {
        name: read_input_rows(data_dir, name) for name in ("fx_rates", "brand_origins")
    }


def read_report_page(root, run_date=RUN_DATE):
    return ElementTree.fromstring(
        Path(root, f"reports/report_{run_date}.html").read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def first_run(spark, small_dir, tmp_path_factory):
    """Run the daily job and return its output directory and the reported row count for each output."""
    out_dir = tmp_path_factory.mktemp("daily")
    return out_dir, dict(jobs.daily_run(spark, small_dir, str(out_dir)).collect())


@pytest.fixture
def finished(spark, first_run, tmp_path):
    """Return a copy of the completed run's store that a test can safely modify."""
    return Store(spark, str(shutil.copytree(first_run[0], tmp_path / "copy")))


def test_every_stage_uses_deduplicated_histories(first_run, small_dir, tmp_path):
    histories = {
        "raw_listings": run_statement("listing_history_upsert", small_dir).to_pylist(),
        "raw_community": run_statement(
            "community_history_upsert", small_dir
        ).to_pylist(),
    }
    data_dir = write_inputs(tmp_path, **histories, **read_lookup_tables(small_dir))
    row_counts = first_run[1]
    assert len(row_counts) == 15 and all(row_counts.values())
    assert row_counts == {
        name: run_statement(STATEMENTS.get(name, name), data_dir).num_rows
        for name in row_counts
    }


def test_precomputed_and_recomputed_note_counts_give_same_features(
    spark, first_run, small_dir
):
    merged = Store(spark, str(first_run[0])).table(MERGED_TABLE).read()
    origins = read_input(spark, small_dir, "brand_origins")
    assert {row.note_count is None for row in merged.collect()} == {True, False}
    reused, recomputed = (
        derived.with_row_features(df, origins, 2026)
        for df in (merged, merged.drop("note_count"))
    )
    assert_same_rows(collect_rows(reused), collect_rows(recomputed))


def test_repeated_shuffle_output_loss_does_not_change_results(
    spark, first_run, small_dir, store
):
    with losing_shuffle_output(spark):
        row_counts = dict(jobs.daily_run(spark, small_dir, store.root.uri).collect())
    assert row_counts == first_run[1]
    baseline_store = Store(spark, str(first_run[0]))
    for name in (
        engineering.FEATURES_TABLE,
        "warehouse/products",
        "warehouse/price_facts",
    ):
        assert_same_rows(
            collect_rows(store.table(name).read()),
            collect_rows(baseline_store.table(name).read()),
        )


def test_report_is_single_self_contained_page(first_run):
    page = read_report_page(first_run[0])
    sections = [section.get("id") for section in page.iter("section")]
    assert len(sections) == len(list(page.iter("svg"))) == 6
    assert all(
        Path(first_run[0], f"reports/{RUN_DATE}/{name}").is_dir() for name in sections
    )
    assert not any({"src", "href"} & element.attrib.keys() for element in page.iter())


def test_value_chart_highlights_top_three_and_shows_metrics_in_tooltips(first_run):
    chart = read_report_page(first_run[0]).find(
        ".//section[@id='product_value_profile']/svg"
    )
    marker_tooltips = [
        tooltip
        for marker in chart.iter("circle")
        if (tooltip := marker.findtext("title"))
    ]
    tooltips = [
        *marker_tooltips,
        *(cell.findtext("title") for cell in chart.iter("rect")),
    ]
    assert len(marker_tooltips) == 3 and all(
        "rating: " in tooltip and "value score: " in tooltip for tooltip in tooltips
    )


def test_rerun_is_idempotent_and_tolerates_report_failure(
    spark, small_dir, finished, monkeypatch, caplog
):
    root = Path(finished.root.uri)
    names = [
        str(path.relative_to(root))
        for layer in ("history", "warehouse")
        for path in (root / layer).iterdir()
    ]
    before = {
        name: collect_rows(finished.table(name).read())
        for name in [*names, engineering.FEATURES_TABLE]
    }
    monkeypatch.setattr(daily, "report_from_store", fail)
    jobs.daily_run(spark, small_dir, finished.root.uri)
    for name, rows in before.items():
        assert_same_rows(collect_rows(finished.table(name).read()), rows)
    assert "could not be built" in caplog.text


def test_report_falls_back_to_next_available_feature_source(
    spark, small_dir, first_run, finished, store, caplog
):
    origins = read_input(spark, small_dir, "brand_origins")
    assert resolve_feature_source(finished, origins, RUN_DATE).name == "checkpoint"

    max(
        Path(finished.root.uri, engineering.FEATURES_TABLE).glob("*.parquet")
    ).write_text("damage made up for the test")
    assert resolve_feature_source(finished, origins, RUN_DATE).name == "store"
    assert "checkpoint source is unreadable" in caplog.text
    assert (
        rebuild_report(spark, small_dir, finished.root.uri).first().sections
        == "sentiment_share,price_history"
    )

    name, features_df = resolve_feature_source(finished, origins, day(46))
    assert (name, features_df.count()) == ("merged", first_run[1]["merge_snapshots"])
    assert resolve_feature_source(store, origins, RUN_DATE) == ("none", None)


def test_missing_community_history_raises(spark, small_dir, store):
    with pytest.raises(daily.MissingHistoryError):
        jobs.daily_run(spark, small_dir, store.root.uri, refresh=[])


def test_unknown_refresh_source_raises(spark, small_dir, store):
    with pytest.raises(ValueError, match="listing"):
        jobs.daily_run(spark, small_dir, store.root.uri, refresh=["listing"])


def test_report_escapes_names_and_omits_trends_for_single_date(spark, store, tmp_path):
    product = {"on": 60, "name": "<b>Salt & Pepper"}
    listings = [
        listing(1, **product),
        listing(2, country="UAE", price_raw="0", **product),
    ]
    data_dir = write_inputs(
        tmp_path / "in", raw_listings=listings, raw_community=[snapshot(1, **product)]
    )
    summary = daily_report(spark, data_dir, store.root.uri).first()
    assert summary.sections == "price_box_stats,arbitrage_pairs,product_value_profile"
    assert product["name"] in [
        cell.text for cell in read_report_page(store.root.uri).iter("td")
    ]
