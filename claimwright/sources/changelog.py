"""A keyed merge-on-read table that supports upserts without rewriting existing data.

Each upsert writes its changed rows to a versioned folder. Readers merge the latest snapshot with
later changes, and periodic compaction saves the result as a new snapshot. A folder is visible only
once committed and is immutable after that, so an interrupted job can safely be rerun.
Cleanup of superseded folders is left to the storage retention policy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.errors import MissingInputError
from claimwright.operators.execution import can_broadcast
from claimwright.sources import filesystem
from claimwright.sources.workspace import Workspace

SNAPSHOT = "snapshot"
CHANGES = "changes"


@dataclass(frozen=True, eq=False)
class ChangeLogTable:
    """Merge-on-read table. `combine` merges rows across versions into one current row per `key`."""

    workspace: Workspace
    name: str
    key: Column
    combine: Callable[[DataFrame], DataFrame]
    max_folders: int = 16

    def _versions(self, kind: str) -> list[int]:
        folder = self.workspace.path(self.name, kind)
        return sorted(
            map(int, filesystem.list_committed_subdirs(self.workspace.spark, folder))
        )

    def _live_folders(self) -> list[str]:
        latest_snapshot = self._versions(SNAPSHOT)[-1:]
        deltas = (
            version
            for version in self._versions(CHANGES)
            if [version] > latest_snapshot
        )
        return [
            *(f"{SNAPSHOT}/{v}" for v in latest_snapshot),
            *(f"{CHANGES}/{v}" for v in deltas),
        ]

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max([-1, *self._versions(CHANGES), *self._versions(SNAPSHOT)])

    def read(self) -> DataFrame:
        """Return the current rows. Later upserts don't affect the returned DataFrame."""
        paths = [
            self.workspace.path(self.name, folder) for folder in self._live_folders()
        ]
        if not paths:
            raise MissingInputError(
                f"{self.name} has not been written to {self.workspace.root}"
            )
        load = self.workspace.spark.read.format(self.workspace.file_format).load
        base = load(paths[0])
        if len(paths) == 1:
            return base
        changes = load(paths[1:])
        changed_keys = changes.select(self.key.alias("_touched"))
        if not can_broadcast(changed_keys):
            return self.combine(base.unionByName(changes))
        # The changed keys are small enough to broadcast, so only the affected rows are shuffled.
        key_matches = self.key.eqNullSafe(F.col("_touched"))
        merged = self.combine(
            base.join(changed_keys, key_matches, "left_semi").unionByName(changes)
        )
        return base.join(changed_keys, key_matches, "left_anti").unionByName(merged)

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert `changes` (one row per key), unless the table is already at `version` or later."""
        if version > self.version():
            self.workspace.save_folder(f"{self.name}/{CHANGES}/{version}", changes)
        if len(self._live_folders()) > self.max_folders:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a snapshot so that reads avoid a shuffle."""
        if len(self._live_folders()) > 1:
            self.workspace.save_folder(
                f"{self.name}/{SNAPSHOT}/{self.version()}", self.read()
            )
