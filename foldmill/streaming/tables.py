"""Tables written once per batch by a streaming query or recurring job. Writes are idempotent on batch replay."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldmill.functions.sqltext import quoted
from foldmill.operators.records import get_latest_per_key
from foldmill.sources.store import Store

BATCHES_PER_SNAPSHOT = 16
FOLDERS_PER_MERGE = 32


@dataclass(frozen=True)
class AppendTable:
    """Append-only table with tiered compaction.

    Every FOLDERS_PER_MERGE directories in one tier are compacted into one directory in the next tier, so read
    and write amplification grow only logarithmically with the number of batches.
    """

    store: Store
    name: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        prior_versions = [
            version for version in self.store.versions(self.name) if version < batch_id
        ]
        if versions_to_merge := [
            version
            for version in _unmerged_versions(prior_versions)
            if version >= _first_batch_id(batch_id)
        ]:
            rows = self.store.read_table(self.name, versions_to_merge).unionByName(rows)
        self.store.write_table(self.name, rows, version=batch_id)
        # Retain recently superseded directories for in-flight readers.
        retention_cutoff = batch_id - FOLDERS_PER_MERGE
        retained_versions = _unmerged_versions(
            [version for version in prior_versions if version <= retention_cutoff]
        )
        self.store.drop_own_versions(
            self.name, below=retention_cutoff, sparing=retained_versions
        )

    def read(self) -> DataFrame:
        return self.store.read_table(
            self.name, _unmerged_versions(self.store.versions(self.name))
        )


def _first_batch_id(version: int) -> int:
    """Return the first batch ID in an appended version, which covers every batch from that ID through `version`."""
    n_batches = 1
    while (version + 1) % (n_batches * FOLDERS_PER_MERGE) == 0:
        n_batches *= FOLDERS_PER_MERGE
    return version + 1 - n_batches


def _unmerged_versions(versions: Sequence[int]) -> list[int]:
    """Return the versions not yet compacted into a later one. `versions` must be in ascending order."""
    unmerged = []
    for version in reversed(versions):
        if not unmerged or version < _first_batch_id(unmerged[-1]):
            unmerged.append(version)
    return unmerged[::-1]


@dataclass(frozen=True)
class UpsertTable:
    """Merge-on-read table that holds the latest row per key.

    Most batches write a delta containing only the changed rows. A full snapshot is written periodically,
    so a read never merges more than BATCHES_PER_SNAPSHOT batches.
    """

    store: Store
    name: str
    keys: Sequence[str]

    def upsert(
        self, changes_df: DataFrame, batch_id: int, removed: Column | None = None
    ) -> DataFrame:
        """Upsert one batch, deleting the keys where `removed` is true, and return the batch's rows as stored."""
        removed = F.lit(False) if removed is None else removed
        rows = changes_df.withColumns({"_batch": F.lit(batch_id), "_removed": removed})
        existing_versions = self.store.versions(self.name)
        if batch_id in existing_versions:
            # The streaming query commits its state only if the replayed batch is recomputed.
            changes_df.write.format("noop").mode("append").save()
        elif existing_versions and batch_id % BATCHES_PER_SNAPSHOT == 0:
            changelog_df = self.store.read_table(
                self.name, self._current_versions()
            ).unionByName(rows)
            rows = get_latest_per_key(changelog_df, self.keys, ["_batch"]).where(
                f"NOT _removed OR _batch = {batch_id}"
            )
        written_df = self.store.write_table(self.name, rows, version=batch_id)
        # Retain the previous snapshot for in-flight readers.
        self.store.drop_own_versions(
            self.name, below=_snapshot_batch_id(batch_id) - BATCHES_PER_SNAPSHOT
        )
        return written_df.where(f"_batch = {batch_id}").select(*changes_df.columns)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching`, which must contain only key columns."""
        return (
            self._current_rows(matching)
            .where("NOT _removed")
            .drop("_batch", "_removed")
        )

    def next_batch_id(self) -> int:
        """Return the next batch ID for a non-streaming writer, or 0 if nothing has been written."""
        return max(self.store.versions(self.name), default=-1) + 1

    def _current_rows(self, matching: DataFrame | None = None) -> DataFrame:
        """Apply later deltas to the latest snapshot. Only the deltas are deduplicated; the snapshot is anti-joined."""

        def read_versions(versions: Sequence[int]) -> DataFrame:
            rows = self.store.read_table(self.name, versions)
            return (
                rows
                if matching is None
                else rows.join(matching.distinct(), matching.columns, "left_semi")
            )

        versions = self._current_versions()
        if len(versions) < 2:
            return read_versions(versions)
        snapshot_df = read_versions(versions[:1])
        delta_df = get_latest_per_key(
            read_versions(versions[1:]), self.keys, ["_batch"]
        )
        join_condition = [
            F.col(f"older.{key}").eqNullSafe(F.col(f"newer.{key}"))
            for key in map(quoted, self.keys)
        ]
        return (
            snapshot_df.alias("older")
            .join(delta_df.alias("newer"), join_condition, "left_anti")
            .unionByName(delta_df)
        )

    def _current_versions(self) -> list[int]:
        versions = self.store.versions(self.name)
        return [
            version
            for version in versions
            if version >= _snapshot_batch_id(versions[-1])
        ]


def _snapshot_batch_id(batch_id: int) -> int:
    return batch_id - batch_id % BATCHES_PER_SNAPSHOT
