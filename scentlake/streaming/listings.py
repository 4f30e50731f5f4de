"""Streams that maintain the cleaned and merged listing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.cleaning import snapshots
from scentlake.functions.dates import utc_date
from scentlake.operators.concurrency import run_concurrently
from scentlake.operators.keyed import join_null_safe, mark_latest
from scentlake.operators.skew import salted_join
from scentlake.schemas import COMMUNITY_KEY, LISTING_KEY, MERGED_KEY
from scentlake.sources.scratch import materialised
from scentlake.sources.store import Store
from scentlake.streaming.base import TableStream

# Snapshots saved more than this many days after their event date are excluded from the join.
MAX_DELAY_DAYS = 3


def _keep_latest_batches(rows: DataFrame) -> DataFrame:
    latest = (
        mark_latest(rows, LISTING_KEY, F.col("saved_at"))
        .filter("is_latest")
        .drop("is_latest")
    )
    return _deduplicate_across_batches(latest)


def _deduplicate_across_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in batch_id, keeping the earliest."""
    return rows.groupBy(*rows.drop("batch_id").columns).agg(
        F.min("batch_id").alias("batch_id")
    )


def _drop_superseded_unmatched_rows(rows: DataFrame) -> DataFrame:
    """Drop the unmatched rows of listings that have since been matched, and deduplicate the rest."""
    is_matched = F.col("community_row_id").isNotNull()
    matched = rows.filter(is_matched)
    join_keys = ["listing_row_id"]
    unmatched = join_null_safe(
        rows.filter(~is_matched), matched.select(*join_keys), join_keys, "left_anti"
    )
    return _deduplicate_across_batches(matched.unionByName(unmatched))


class ListingUpserts(TableStream):
    """Maintain the cleaned rows of each key's latest batch, regardless of how batches are ordered or split.

    Empty rows are stored as tombstones and filtered out on read, because an empty re-run must still
    supersede an older price that arrives after it.
    """

    name = "clean_listings"

    def __init__(self, store: Store, data_dir: str):
        super().__init__(store, data_dir)
        self.listings = self.journal("listings", _keep_latest_batches)

    def prepare(self, raw_listings: DataFrame) -> DataFrame:
        return snapshots.parse_listings(raw_listings, self.rates())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.listings.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.listings.read().filter(snapshots.is_usable_listing())


class SnapshotMerge(TableStream):
    """Left-join listings to their community snapshots, regardless of which side arrives first.

    A listing is emitted immediately, even if unmatched. The unmatched row is replaced when a match arrives.
    """

    name = "merged_snapshots"
    inputs = ("raw_listings", "raw_community")

    _VALUES = {
        "listing": ["country", "price_eur", "price_per_ml"],
        "community": ["rating", "votes"],
    }

    def __init__(self, store: Store, data_dir: str):
        super().__init__(store, data_dir)
        self.arrivals, self.merged = self.journal(
            "arrivals", _deduplicate_across_batches
        ), self.journal("merged", _drop_superseded_unmatched_rows)

    def prepare(self, raw_listings: DataFrame, raw_community: DataFrame) -> DataFrame:
        is_too_late = F.datediff(utc_date("saved_at"), "scrape_date") > MAX_DELAY_DAYS
        listings, community = (
            parsed.filter(is_usable | is_too_late).select(
                F.lit(side).alias("side"),
                "row_id",
                "saved_at",
                *COMMUNITY_KEY,
                *self._VALUES[side],
            )
            for side, parsed, is_usable in (
                (
                    "listing",
                    snapshots.parse_listings(raw_listings, self.rates()),
                    snapshots.is_usable_listing(),
                ),
                (
                    "community",
                    snapshots.parse_community(raw_community),
                    snapshots.is_usable_community_snapshot(),
                ),
            )
        )
        return listings.unionByName(community, allowMissingColumns=True).withColumn(
            "too_late", is_too_late
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time = batch_df.filter("NOT too_late").drop("too_late")
        buffered = materialised(
            self.arrivals.earlier(on_time, COMMUNITY_KEY, batch_id).drop("batch_id")
        )

        def select_side(rows: DataFrame, side: str) -> DataFrame:
            row_id = F.col("row_id").alias(f"{side}_row_id")
            return rows.filter(F.col("side") == side).select(
                row_id, *COMMUNITY_KEY, *self._VALUES[side]
            )

        def join_sides(
            listings: DataFrame, community: DataFrame, how: str
        ) -> DataFrame:
            sides = select_side(listings, "listing"), select_side(
                community, "community"
            )
            return salted_join(*sides, COMMUNITY_KEY, how, salt_by=["community_row_id"])

        joined = join_sides(on_time, buffered.unionByName(on_time), "left").unionByName(
            join_sides(buffered, on_time, "inner")
        )
        late_rows = (
            batch_df.filter("too_late")
            .drop("too_late")
            .withColumn("batch_id", F.lit(batch_id))
        )
        run_concurrently(
            self.spark,
            lambda: self.merged.append(joined, batch_id),
            lambda: self.arrivals.append(on_time, batch_id),
            lambda: self.table("too_late", "batch_id").overwrite_partitions(late_rows),
        )

    def read(self) -> DataFrame:
        value_columns = [*self._VALUES["listing"], *self._VALUES["community"]]
        return self.merged.read().select(*MERGED_KEY, *COMMUNITY_KEY, *value_columns)
