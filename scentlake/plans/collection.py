"""Build raw daily snapshots of catalogue products from fetched pages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.cleaning.exchange import market_currency
from scentlake.extraction import community, results
from scentlake.extraction.markup import materialise_extracted
from scentlake.functions.market import availability
from scentlake.functions.text import empty_as_null, null_as_empty
from scentlake.ingest.history import History
from scentlake.matching import scoring
from scentlake.matching.sizes import extract_size_text
from scentlake.matching.targets import prepare_targets
from scentlake.operators.concurrency import run_concurrently
from scentlake.operators.keyed import last_per_key, splittable_join
from scentlake.operators.rows import with_pushdown_barrier
from scentlake.schemas import (
    COMMUNITY_SNAPSHOT_SCHEMA,
    LISTING_SNAPSHOT_SCHEMA,
    PRODUCT_KEY,
    SEARCH_KEY_SCHEMA,
    VOTE_COLUMNS,
)
from scentlake.sources.store import Store

log = logging.getLogger(__name__)

DEFAULT_LISTING_CATEGORY = "fragrance"


def build_community_snapshots(catalogue: DataFrame, pages: DataFrame) -> DataFrame:
    """Build one raw snapshot per entry and day from the latest usable fetch of the entry's page.

    Pages are parsed in their input partitions; only the extracted fields are shuffled, never the HTML.
    """
    parsed = community.parse_pages(pages.filter(community.is_usable()))
    extracted = community.with_composition(
        community.with_votes(community.with_basic_fields(parsed))
    )
    vote_counts = [
        F.try_element_at("label_votes", F.lit(label))
        .cast("string")
        .alias(f"{column}_raw")
        for label, column in VOTE_COLUMNS.items()
    ]
    dedup_keys = ["page_url", "scrape_date"]
    fields = extracted.select(
        *dedup_keys,
        "fetch_id",
        *community.BASIC_FIELDS,
        *community.COMPOSITION_FIELDS,
        *vote_counts,
    )
    entries = catalogue.select(
        "entry_id",
        *PRODUCT_KEY,
        null_as_empty("category").alias("category"),
        "page_url",
    )
    snapshots = last_per_key(fields, dedup_keys, ["fetch_id"]).join(entries, "page_url")
    return snapshots.select("entry_id", "fetch_id", *COMMUNITY_SNAPSHOT_SCHEMA)


def compute_community_totals(
    catalogue: DataFrame, pages: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count the collected and skipped catalogue entries for each day with fetched pages."""
    collected = snapshots.groupBy("scrape_date").agg(F.count("*").alias("n_collected"))
    daily_counts = (
        pages.select("scrape_date")
        .distinct()
        .join(collected, "scrape_date", "left")
        .fillna(0)
    )
    return daily_counts.withColumn(
        "n_skipped", catalogue.agg(F.count("*")).scalar() - F.col("n_collected")
    )


def match_offers(cards: DataFrame, catalogue: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the result cards that confidently match the target entry, with their score, price and reviews.

    All required fields are extracted before the catalogue join, so card markup is never shuffled.
    """
    candidates = cards.filter(F.col("card_pos") < scoring.MAX_CANDIDATE_POSITIONS)
    card_features = with_pushdown_barrier(
        scoring.with_card_features(results.with_title(candidates), terms), "verdict"
    )
    offers = results.with_price(
        results.with_reviews(card_features.filter(F.col("verdict") == "ok"))
    ).drop("nodes", "elements")
    return scoring.filter_confident_matches(
        scoring.with_score(
            splittable_join(offers, prepare_targets(catalogue), ["entry_id"])
        )
    )


def build_listing_snapshots(
    catalogue: DataFrame, pages: DataFrame, terms: DataFrame
) -> DataFrame:
    """Build one raw listing per entry, country and day from the best card on the latest page with a confident match."""
    offers = match_offers(
        results.split_cards(
            pages, keep=["search_id", *SEARCH_KEY_SCHEMA, "search_url"]
        ),
        catalogue,
        terms,
    )
    column_renames = {
        "search_url": "listing_url",
        "title": "title_raw",
        "rating_text": "store_rating_raw",
        "review_text": "store_reviews_raw",
    }
    best_offers = scoring.winners(
        offers,
        [-F.col("search_id"), *scoring.candidate_sort_order()],
        ["search_id", "price_raw", *column_renames],
    )
    listings = best_offers.join(
        catalogue.select("entry_id", *PRODUCT_KEY, "category", "size_text"), "entry_id"
    ).withColumns(
        {
            "currency": market_currency(),
            "category": F.coalesce("category", F.lit(DEFAULT_LISTING_CATEGORY)),
            "bottle_size_raw": F.coalesce(
                empty_as_null("size_text"), extract_size_text("title")
            ),
            "availability": availability(F.col("price_raw")),
        }
    )
    return listings.withColumnsRenamed(column_renames).select(
        "entry_id", "search_id", *LISTING_SNAPSHOT_SCHEMA
    )


def unmatched_searches(pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the searches with no confident match on any page."""
    return (
        pages.select(*SEARCH_KEY_SCHEMA)
        .distinct()
        .join(snapshots, list(SEARCH_KEY_SCHEMA), "left_anti")
    )


def save_community_snapshots(
    store: Store, catalogue: DataFrame, pages: DataFrame
) -> DataFrame:
    """Save community snapshots as the latest history batch, report skipped entry counts, and return the snapshots."""
    snapshots = materialise_extracted(build_community_snapshots(catalogue, pages))
    batch = snapshots.orderBy("entry_id", "scrape_date").select(
        *COMMUNITY_SNAPSHOT_SCHEMA
    )
    _, totals = run_concurrently(
        store.spark,
        lambda: History(store, "community").save_batch(batch),
        lambda: store.save(
            "quality/community_collection",
            compute_community_totals(catalogue, pages, snapshots),
        ),
    )
    for row in sorted(totals.collect()):
        log.info("%s: collected %d entries, skipped %d", *row)
    return snapshots


def save_listing_snapshots(
    store: Store, catalogue: DataFrame, pages: DataFrame, terms: DataFrame
) -> DataFrame:
    """Save listing snapshots as the latest history batch, report unmatched searches, and return the snapshots."""
    snapshots = materialise_extracted(build_listing_snapshots(catalogue, pages, terms))
    batch = snapshots.orderBy(*SEARCH_KEY_SCHEMA).select(*LISTING_SNAPSHOT_SCHEMA)
    _, n_unmatched = run_concurrently(
        store.spark,
        lambda: History(store, "listings").save_batch(batch),
        lambda: store.save(
            "quality/unmatched_searches", unmatched_searches(pages, snapshots)
        ).count(),
    )
    log.info(
        "%d searches had no confident match; quality/unmatched_searches lists them",
        n_unmatched,
    )
    return snapshots
