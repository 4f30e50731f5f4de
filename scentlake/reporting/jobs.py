"""Report jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scentlake.cleaning.market_data import MarketData
from scentlake.defaults import RUN_DATE
from scentlake.features.derived import weighted_features
from scentlake.operators.concurrency import run_concurrently
from scentlake.reporting.feature_sources import REPORT_COLUMNS
from scentlake.reporting.page import parity_axis_max
from scentlake.reporting.report import Report, build_report, report_from_store
from scentlake.sources.inputs import read_input
from scentlake.sources.scratch import materialised
from scentlake.sources.store import Store, create_summary_df
from scentlake.warehouse.recent import load_recent_price_facts

_SUMMARY_SCHEMA = {
    "report_date": "date",
    **dict.fromkeys(["n_products", "n_priced", "n_rated"], "bigint"),
    "sections": "string",
    "axis_max": "double",
}


def _build_summary(spark: SparkSession, report: Report | None) -> DataFrame:
    if report is None:
        return create_summary_df(spark, [], _SUMMARY_SCHEMA)
    pairs_df = report.sections.get("arbitrage_pairs")
    axis_max = None if pairs_df is None else parity_axis_max(pairs_df)
    record = (
        report.report_date,
        report.n_products,
        report.n_priced,
        report.n_rated,
        ",".join(report.sections),
        axis_max,
    )
    return create_summary_df(spark, [record], _SUMMARY_SCHEMA)


def daily_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_date: date = RUN_DATE,
) -> DataFrame:
    """Build the report from the raw tables and return its headline counts and section names.

    Writes a self-contained reports/report_DATE.html, with each section's data stored alongside it.
    Empty sections are omitted, and no report is written if there are no rows.
    """
    market_data = MarketData(spark, data_dir).parsed_once()
    store = Store(spark, out_dir)
    features, price_facts = run_concurrently(
        spark,
        lambda: materialised(weighted_features(market_data, REPORT_COLUMNS)),
        lambda: load_recent_price_facts(store, market_data, report_date),
    )
    return _build_summary(
        spark, build_report(store, features, price_facts, report_date)
    )


def rebuild_report(
    spark: SparkSession, data_dir: str, out_dir: str, report_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild a report from the outputs of previous runs in `out_dir`.

    Features are loaded from the first readable, non-empty source, in this order: the feature
    checkpoint, the feature store, the merged checkpoint.
    """
    origins_df = read_input(spark, data_dir, "brand_origins")
    return _build_summary(
        spark, report_from_store(Store(spark, out_dir), origins_df, report_date)
    )
