"""Build the daily report from features and stored price facts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.analytics import audience, pricing
from scentlake.features.derived import first_market_prices
from scentlake.operators.concurrency import run_concurrently
from scentlake.operators.weights import weighted_count, with_weights
from scentlake.reporting import page
from scentlake.reporting.feature_sources import resolve_feature_source
from scentlake.schemas import PRODUCT_KEY
from scentlake.sources.scratch import materialise_small
from scentlake.sources.store import Store
from scentlake.warehouse.star import Warehouse

log = logging.getLogger(__name__)

# Section name -> (compute function, required feature columns). A section is skipped if any of them is missing.
FEATURE_SECTIONS = {
    "price_box_stats": (pricing.box_statistics, {"brand_origin", "price_per_ml"}),
    "arbitrage_pairs": (
        lambda features: pricing.compute_market_price_gaps(
            first_market_prices(features, "brand_origin")
        ),
        {"brand_origin", "country", "price_eur"},
    ),
    "product_value_profile": (
        pricing.value_profile,
        {"brand_origin", "price_per_ml", "rating"},
    ),
    "sentiment_share": (audience.sentiment_shares, {"sentiment_polarisation"}),
    "family_composition": (audience.family_shares, {"family"}),
}


@dataclass(frozen=True)
class Report:
    """A report's headline counts, the stored data of each rendered section, and the page URI."""

    report_date: date
    n_products: int
    n_priced: int
    n_rated: int
    sections: dict[str, DataFrame]
    page_uri: str


def _compute_headline_counts(features: DataFrame) -> tuple[int, int, int]:
    counts = [
        weighted_count(name) if name in features.columns else F.lit(0)
        for name in ("price_eur", "rating")
    ]
    return tuple(
        with_weights(features)
        .agg(F.count_distinct(F.struct(*PRODUCT_KEY)), *counts)
        .first()
    )


def _compute_price_trend(price_facts: DataFrame, report_date: date) -> DataFrame:
    """Return the daily price history, or an empty DataFrame if it covers only one day and so has no trend."""
    history_df = materialise_small(pricing.daily_mean_prices(price_facts, report_date))
    return history_df.filter(
        history_df.agg(F.count_distinct("scrape_date")).scalar() > 1
    )


def build_report(
    store: Store,
    features: DataFrame | None,
    price_facts: DataFrame | None,
    report_date: date,
) -> Report | None:
    """Write each section's data and an HTML page of the non-empty sections. Return None if there are no features."""
    if features is None or features.isEmpty():
        log.warning("No features for %s, so there is nothing to report", report_date)
        return None
    columns = set(features.columns)
    builders = {
        name: partial(compute, features)
        for name, (compute, required) in FEATURE_SECTIONS.items()
        if required <= columns
    }
    if price_facts is not None:
        builders["price_history"] = partial(
            _compute_price_trend, price_facts, report_date
        )

    def save_and_render(
        name: str, compute: Callable[[], DataFrame]
    ) -> tuple[DataFrame, str] | None:
        section_df = store.save(f"reports/{report_date}/{name}", compute())
        return (
            None
            if section_df.isEmpty()
            else (section_df, page.render_section(name, section_df))
        )

    jobs = [
        partial(save_and_render, name, compute) for name, compute in builders.items()
    ]
    headline_counts, *results = run_concurrently(
        store.spark, partial(_compute_headline_counts, features), *jobs
    )
    sections = {name: section for name, section in zip(builders, results) if section}
    page_file = store.root / f"reports/report_{report_date}.html"
    page_file.write_text(
        page.render_page(
            report_date, *headline_counts, [html for _, html in sections.values()]
        )
    )
    log.info("Wrote %s with %d sections", page_file.uri, len(sections))
    return Report(
        report_date,
        *headline_counts,
        {name: df for name, (df, _) in sections.items()},
        page_file.uri,
    )


def report_from_store(
    store: Store, origins_df: DataFrame, report_date: date
) -> Report | None:
    """Build the report from the highest-priority stored feature source, plus the price facts if they exist."""
    source = resolve_feature_source(store, origins_df, report_date)
    log.info("Features for the report of %s come from: %s", report_date, source.name)
    price_facts = Warehouse(store).tables["price_facts"]
    return build_report(
        store,
        source.features,
        price_facts.read() if price_facts.exists() else None,
        report_date,
    )
