"""Checkpoints of cleaned and merged data for downstream stages.

Pipeline runs partition them by day and reprocess only the days whose rows or exchange rates have changed. One-off
cleaning jobs can skip the partitioning and its shuffle.
"""

import logging
from bisect import bisect_right
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.cleaning import snapshots
from scentlake.session import SMALL_PARTITION_SETTINGS, default_settings
from scentlake.sources.derived_days import IncrementalRefresh
from scentlake.sources.store import Store, Table, count_rows

log = logging.getLogger(__name__)

CLEAN_LISTINGS_TABLE = "checkpoints/clean_listings"
CLEAN_COMMUNITY_TABLE = "checkpoints/clean_community"
MERGED_TABLE = "checkpoints/merge_snapshots"

_DATE_COLUMN = "scrape_date"

CleaningFunction = Callable[[DataFrame], DataFrame]


def _build_rate_checksum_lookup(rates: DataFrame) -> Callable[[str], str]:
    """Return a function that maps a date string to a checksum of the exchange rates effective on that date."""
    checksum = F.xxhash64(
        F.sort_array(F.collect_set(F.struct("currency", "rate_to_eur")))
    )
    by_day = rates.dropna(subset="rate_date").groupBy(F.col("rate_date").cast("string"))
    daily_checksums = sorted(by_day.agg(checksum).collect())
    days, checksums = zip(("", None), *daily_checksums)
    return lambda day: str(checksums[bisect_right(days, day) - 1])


def _log_dropped(table: Table, raw: DataFrame, cleaned: DataFrame) -> None:
    n_raw, n_cleaned = count_rows({"read": raw, "kept": cleaned}).values()
    log.info(
        "%s: dropped %d of %d rows as empty", table.folder.uri, n_raw - n_cleaned, n_raw
    )


def _overwrite_checkpoint(
    table: Table, raw: DataFrame, clean: CleaningFunction
) -> Table:
    table.overwrite(clean(raw))
    _log_dropped(table, raw, table.read())
    return table


def _refresh_daily_partitions(incremental: IncrementalRefresh, df: DataFrame) -> None:
    """Refresh daily partitions without a shuffle, as the rows are read directly from a table partitioned by day."""
    with default_settings(df.sparkSession, SMALL_PARTITION_SETTINGS):
        incremental.refresh(df, rebalance=False)


def _update_checkpoint(
    table: Table,
    history: Table,
    clean: CleaningFunction,
    get_dependency_version: Callable[[str], str],
) -> Table:
    incremental = IncrementalRefresh(
        table,
        {
            day: version + get_dependency_version(day)
            for day, version in history.versions().items()
        },
        "cleaned",
    )
    raw = history.read_partitions(incremental.stale)
    _refresh_daily_partitions(incremental, clean(raw))
    _log_dropped(table, raw, table.read_partitions(incremental.stale))
    return table


def save_clean_listings(
    store: Store, raw: Table | DataFrame, rates: DataFrame, by_day: bool = True
) -> Table:
    """Incrementally refresh the cleaned listings checkpoint from a history table, or overwrite it from a DataFrame."""
    table = store.table(CLEAN_LISTINGS_TABLE, _DATE_COLUMN if by_day else None)
    clean = partial(snapshots.cleaned_listings, rates=rates)
    if isinstance(raw, Table):
        return _update_checkpoint(table, raw, clean, _build_rate_checksum_lookup(rates))
    return _overwrite_checkpoint(table, raw, clean)


def save_clean_community(
    store: Store, raw: Table | DataFrame, by_day: bool = True
) -> Table:
    """Incrementally refresh the cleaned community checkpoint from a history table, or overwrite it from a DataFrame."""
    table = store.table(CLEAN_COMMUNITY_TABLE, _DATE_COLUMN if by_day else None)
    clean = snapshots.cleaned_community
    return (
        _update_checkpoint(table, raw, clean, lambda day: "")
        if isinstance(raw, Table)
        else _overwrite_checkpoint(table, raw, clean)
    )


def save_merged(
    store: Store, community: Table, listings: Table | None, extras: dict[str, Column]
) -> Table:
    """Merge the partitions cleaned since the last merge. If `listings` is None, store only the community rows.

    `extras` are additional columns to store, computed once per community snapshot rather than per merged row.
    """
    table = store.table(MERGED_TABLE, _DATE_COLUMN)
    community_versions = community.versions()
    listing_versions = {} if listings is None else listings.versions()
    versions = {
        day: f"{community_versions.get(day)} {listing_versions.get(day)}"
        for day in community_versions | listing_versions
    }
    schema_signature = ", ".join(
        ["community" if listings is None else "listings and community", *extras]
    )
    incremental = IncrementalRefresh(table, versions, schema_signature)
    community_df = community.read_partitions(incremental.stale).withColumns(extras)
    if listings is None:
        _refresh_daily_partitions(
            incremental, community_df.withColumnRenamed("row_id", "community_row_id")
        )
    else:
        listings_df = listings.read_partitions(incremental.stale)
        layout = snapshots.choose_merge_layout(listings_df, community_df)
        incremental.refresh(
            snapshots.merged_snapshots(listings_df, community_df, list(extras), layout),
            rebalance=layout is None,
        )
    return table


def discard_cleaned(store: Store) -> None:
    """Truncate the cleaned checkpoints so that the next run fully rebuilds them and all downstream tables."""
    for table in (
        store.table(name, _DATE_COLUMN)
        for name in (CLEAN_LISTINGS_TABLE, CLEAN_COMMUNITY_TABLE)
    ):
        if table.exists():
            table.truncate()
