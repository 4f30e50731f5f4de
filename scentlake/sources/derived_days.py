"""Incrementally refresh a derived, date-partitioned table by rebuilding only its stale partitions."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from scentlake.sources.store import Table, partition_name

_LINEAGE_FILE = "_derived_from.json"


class IncrementalRefresh:
    """A single refresh of a date-partitioned table. `stale` lists the partitions that `refresh` needs rows for.

    `input_versions` maps each partition name to a version string that changes whenever any of its inputs change. A
    lineage file in the table folder records the input and output versions. It is written last, so partitions modified
    by a failed run or another job are also considered stale.

    `layout` identifies the format of a table managed entirely by this refresh: if the table is missing or has another
    layout, it is fully overwritten. Without `layout`, the table must exist and its other partitions are left unchanged.
    """

    def __init__(
        self, table: Table, input_versions: dict[str, str], layout: str | None = None
    ):
        self.table = table
        self._note = table.folder / _LINEAGE_FILE
        lineage = (
            json.loads(self._note.read_text())
            if table.exists() and self._note.exists()
            else {}
        )
        self._starts_over = lineage.get("layout") != layout
        self._noted = {
            "layout": layout,
            "days": {},
            "member_files": [],
            **({} if self._starts_over else lineage),
        }
        recorded = self._noted["days"]
        # Include partitions whose inputs no longer exist, so that they get cleared.
        self._inputs = dict.fromkeys(recorded) | input_versions
        output_versions = table.versions() if recorded else {}
        self.stale = sorted(
            day
            for day, version in self._inputs.items()
            if recorded.get(day) != [version, output_versions.get(day)]
        )

    def depend_on(self, upstream: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Mark partitions stale where `df` references keys added to append-only `upstream` since the last refresh."""
        upstream_df = upstream.read()
        seen_files = set(self._noted["member_files"])
        files = {uri.rpartition("/")[2] for uri in upstream_df.inputFiles()}
        self._noted["member_files"] = sorted(files)
        if files - seen_files and len(self.stale) < len(self._inputs):
            added_df = upstream_df.filter(
                upstream_df.metadataColumn("_metadata")["file_name"].isin(
                    *files - seen_files
                )
            )
            affected_partitions = self.table.partitions_of(
                df.join(added_df, list(keys), "left_semi")
            )
            self.stale = sorted(
                {*self.stale, *map(partition_name, affected_partitions)}
            )

    def refresh(self, df: DataFrame, rebalance: bool = True) -> None:
        """Replace the stale partitions with `df` and update the lineage file. See `Table` for `rebalance`."""
        if self._starts_over:
            self.table.overwrite(df, rebalance)
        elif self.stale:
            self.table.replace_partitions(df, self.stale, rebalance)
        output_versions = self.table.versions()
        versions_by_day = {
            day: [version, output_versions.get(day)]
            for day, version in self._inputs.items()
        }
        self._note.write_text(json.dumps(self._noted | {"days": versions_by_day}))
