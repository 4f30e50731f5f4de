"""The daily run: history, cleaning, merging, features, warehouse, analyses and report."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from scentlake.analytics import publishing
from scentlake.cleaning import checkpoints
from scentlake.features import derived, engineering
from scentlake.ingest.history import History
from scentlake.ingest.rates import current_rates
from scentlake.operators.concurrency import run_concurrently
from scentlake.reporting.report import report_from_store
from scentlake.session import SMALL_PARTITION_SETTINGS, default_settings
from scentlake.sources.inputs import has_input, read_for_parsing, read_input
from scentlake.sources.store import Store, Table
from scentlake.warehouse.feature_store import FeatureStore
from scentlake.warehouse.star import Warehouse

log = logging.getLogger(__name__)

SOURCES = ("listings", "community")
CURRENT_RUN_PATH = "runs/current.json"


class MissingHistoryError(RuntimeError):
    """Raised when there are no community snapshots, which are required to identify products."""


def refresh_histories(store: Store, data_dir: str, sources: Sequence[str]) -> None:
    """Upsert the batches in the input directory into the history tables of the given sources."""
    if unknown := set(sources) - set(SOURCES):
        raise ValueError(
            f"Unknown sources {sorted(unknown)}; there are {' and '.join(SOURCES)}"
        )

    def upsert(source: str) -> None:
        if has_input(store.spark, data_dir, f"raw_{source}"):
            History(store, source).upsert(
                read_input(store.spark, data_dir, f"raw_{source}")
            )
        else:
            log.warning("No new %s batches in %s", source, data_dir)

    run_concurrently(store.spark, *(partial(upsert, source) for source in sources))


class DailyRun:
    """A pipeline run against a store. Completed checkpoints are recorded so an interrupted run can be resumed.

    A run is incremental: it cleans, merges and loads only the history dates that have new rows or
    rates. If `raw_inputs` is set, it cleans those sources' input tables directly instead, and treats
    any other source as having no history.
    """

    def __init__(
        self,
        store: Store,
        data_dir: str,
        run_id: str,
        run_date: date,
        raw_inputs: Sequence[str] | None,
    ):
        self.store = store
        self.spark = store.spark
        self.data_dir = data_dir
        self.run_id = run_id
        self.run_date = run_date
        self.raw_inputs = raw_inputs
        # Action taken for each checkpoint in this attempt: 'reused' or 'computed'.
        self.actions: dict[str, str] = {}

    @classmethod
    def started(
        cls,
        store: Store,
        data_dir: str,
        run_date: date,
        raw_inputs: Sequence[str] | None = None,
    ) -> Self:
        """Create a run and record it as the store's current run so it can be resumed."""
        run_id = f"{run_date}-{uuid.uuid4().hex}"
        metadata = {
            "run_id": run_id,
            "run_date": str(run_date),
            "raw_inputs": raw_inputs,
        }
        (store.root / CURRENT_RUN_PATH).write_text(json.dumps(metadata))
        return cls(store, data_dir, run_id, run_date, raw_inputs)

    @classmethod
    def resumed(cls, store: Store, data_dir: str) -> Self:
        """Load the most recently started run from the store."""
        metadata = json.loads((store.root / CURRENT_RUN_PATH).read_text())
        return cls(
            store,
            data_dir,
            **{**metadata, "run_date": date.fromisoformat(metadata["run_date"])},
        )

    def clean(self) -> tuple[Table, Table | None]:
        """Return the cleaned community and listings tables. The latter is None if there is no listing history."""
        if not self._has_history("community"):
            raise MissingHistoryError(
                f"{self.store.root.uri} has no community history; collect or import one first"
            )

        def save_community() -> Table:
            return checkpoints.save_clean_community(
                self.store, self._history("community")
            )

        def save_listings() -> Table:
            rates = current_rates(self.store, self.data_dir)
            return checkpoints.save_clean_listings(
                self.store, self._history("listings"), rates
            )

        checkpoint_community = partial(
            self._checkpoint, checkpoints.CLEAN_COMMUNITY_TABLE, save_community
        )
        checkpoint_listings = partial(
            self._checkpoint, checkpoints.CLEAN_LISTINGS_TABLE, save_listings
        )
        if not self._has_history("listings"):
            return checkpoint_community(), None
        return tuple(
            run_concurrently(self.spark, checkpoint_community, checkpoint_listings)
        )

    def merge(self, community: Table, listings: Table | None) -> DataFrame:
        """Return the merged snapshots, falling back to the community rows if there are no listings."""
        save = partial(
            checkpoints.save_merged,
            self.store,
            community,
            listings,
            derived.precomputed_features(),
        )
        dependencies = [
            checkpoints.CLEAN_COMMUNITY_TABLE,
            checkpoints.CLEAN_LISTINGS_TABLE,
        ]
        return self._checkpoint(
            checkpoints.MERGED_TABLE, save, after=dependencies
        ).read()

    def engineer(self, merged: DataFrame) -> DataFrame:
        """Return the wide feature table, saving its encoders alongside it."""
        save = partial(
            engineering.save_features,
            self.store,
            merged,
            self._input("brand_origins"),
            self.run_date.year,
        )
        return self._checkpoint(
            engineering.FEATURES_TABLE, save, after=[checkpoints.MERGED_TABLE]
        ).read()

    def store_features(self, features: DataFrame) -> None:
        """Upsert each product's latest features into the feature store. The products must be loaded first."""
        FeatureStore(self.store).upsert(
            features, engineering.Encoders.load(self.store).indicators, self.run_date
        )

    def report(self) -> None:
        """Build the daily report. The data is already persisted, so failures are logged rather than raised."""
        try:
            report_from_store(self.store, self._input("brand_origins"), self.run_date)
        except Exception:
            log.exception("The report for %s could not be built", self.run_date)

    def finish(self) -> list[publishing.Outcome]:
        """Run all stages downstream of the history tables. Independent stages run concurrently."""
        with default_settings(self.spark, SMALL_PARTITION_SETTINGS):
            community, listings = self.clean()
            features, _ = run_concurrently(
                self.spark,
                lambda: self.engineer(self.merge(community, listings)),
                lambda: Warehouse(self.store).follow(community, listings),
            )
            publish = partial(publishing.publish, self.store, features)
            outcomes, *_ = run_concurrently(
                self.spark, publish, partial(self.store_features, features), self.report
            )
        return outcomes

    def _input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def _has_history(self, source: str) -> bool:
        return (
            History(self.store, source).table.exists()
            if self.raw_inputs is None
            else source in self.raw_inputs
        )

    def _history(self, source: str) -> Table | DataFrame:
        if self.raw_inputs is None:
            return History(self.store, source).table
        return read_for_parsing(self.spark, self.data_dir, f"raw_{source}")

    def _checkpoint(
        self, name: str, save: Callable[[], object], after: Sequence[str] = ()
    ) -> Table:
        """Compute a checkpoint, or reuse it if this run completed it, it is intact, and no input was recomputed."""
        table = self.store.table(name, "scrape_date")
        success_marker = self.store.root / f"runs/{self.run_id}/{name}"
        if (
            success_marker.exists()
            and table.exists()
            and all(self.actions.get(upstream) != "computed" for upstream in after)
        ):
            self.actions[name] = "reused"
        else:
            save()
            success_marker.write_text("")
            self.actions[name] = "computed"
        return table
