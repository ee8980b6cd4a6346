"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payscope.operators.ranking import top_n_per_group
from payscope.sources import storage
from payscope.sources.buckets import BucketedTable

_SNAPSHOTS, _CHANGES = "snapshots", "changes"


class Combiner(NamedTuple):
    """A reduce-by-key rule in two equivalent forms: for a DataFrame and for two row structs."""

    table: Callable[[DataFrame], DataFrame]
    pair: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a full snapshot plus numbered change sets, each in its own folder.

    An upsert writes only the incoming rows, regardless of table size. Reads merge them into the
    snapshot, which is bucketed by key and so is scanned once and never shuffled. New rows replace
    existing rows with the same key, unless `combine` is given to reduce old and new rows to one.
    Compaction runs once `compact_after` change sets total `compact_share` of the snapshot's size.

    Commits are atomic: a folder is visible only when complete and is immutable afterwards, so a
    failure at any point leaves the table consistent. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    combine: Combiner | None = None
    compact_after: int = 16
    compact_share: float = 0.1

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table with at least one commit exists at `path`."""
        return bool(storage.committed_folders(spark, f"{path}/{_SNAPSHOTS}"))

    def has_declared_columns(self) -> bool:
        """Return whether the existing table's column names match the declared schema."""
        snapshot_df = self._snapshot(self._commits(_SNAPSHOTS)[-1]).rows
        return snapshot_df.drop("slot").columns == self.schema.fieldNames()

    def last_commit(self) -> int:
        """Return the latest completed commit number, or -1 if there is none."""
        return max([-1, *self._commits(_SNAPSHOTS), *self._commits(_CHANGES)])

    def read(self) -> DataFrame:
        """Return the latest snapshot with subsequent changes merged in."""
        snapshot_commits, change_commits = self._live_commits()
        if not snapshot_commits:
            return self.spark.createDataFrame([], self.schema)
        snapshot = self._snapshot(*snapshot_commits)
        df = (
            self._lay_over(snapshot, self._changes(change_commits))
            if change_commits
            else snapshot.rows
        )
        return df.select(*self.schema.fieldNames())

    def upsert(self, df: DataFrame, commit: int) -> None:
        """Upsert rows under a commit number. Numbers up to the last commit are skipped as replays.

        Without `combine`, only the first commit (the initial load) may contain duplicate keys.
        """
        last_commit = self.last_commit()
        if commit <= last_commit:
            return
        df = self.combine.table(df) if self.combine else df
        self._write(df, _SNAPSHOTS if last_commit < 0 else _CHANGES, commit)
        snapshot_commits, change_commits = self._live_commits()
        if len(change_commits) < self.compact_after:
            return
        if self._bytes(_CHANGES, change_commits) >= self.compact_share * self._bytes(
            _SNAPSHOTS, snapshot_commits
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the change sets into a new snapshot, so that reads are a plain scan again."""
        if self._live_commits()[1]:
            self._write(self.read(), _SNAPSHOTS, self.last_commit())

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention job to expire."""
        live_commits = dict(
            zip((_SNAPSHOTS, _CHANGES), self._live_commits(), strict=True)
        )
        return [
            self._folder(kind, commit)
            for kind in live_commits
            for commit in self._commits(kind)
            if commit not in live_commits[kind]
        ]

    def _lay_over(self, snapshot: BucketedTable, changes_df: DataFrame) -> DataFrame:
        if self.combine:
            return snapshot.merged(self.combine.table(changes_df), self.combine.pair)
        latest_df = top_n_per_group(changes_df, self.keys, [F.desc("commit")], 1)
        return snapshot.without(changes_df).unionByName(
            latest_df, allowMissingColumns=True
        )

    def _live_commits(self) -> tuple[list[int], list[int]]:
        snapshot_commits = self._commits(_SNAPSHOTS)[-1:]
        return snapshot_commits, [
            commit for commit in self._commits(_CHANGES) if commit > snapshot_commits[0]
        ]

    def _commits(self, kind: str) -> list[int]:
        names = storage.committed_folders(self.spark, f"{self.path}/{kind}")
        return sorted(int(name.removeprefix("commit=")) for name in names)

    def _folder(self, kind: str, commit: int) -> str:
        return f"{self.path}/{kind}/commit={commit}"

    def _bytes(self, kind: str, commits: list[int]) -> int:
        return sum(
            storage.folder_size_bytes(self.spark, self._folder(kind, commit))
            for commit in commits
        )

    def _snapshot(self, commit: int) -> BucketedTable:
        return BucketedTable.read(self.spark, self._folder(_SNAPSHOTS, commit))

    def _changes(self, commits: list[int]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema]).add("commit", "long")
        )
        reader = reader.option("basePath", f"{self.path}/{_CHANGES}")
        return reader.parquet(*(self._folder(_CHANGES, commit) for commit in commits))

    def _write(self, df: DataFrame, kind: str, commit: int) -> None:
        df = df.select(*self.schema.fieldNames())
        folder = self._folder(kind, commit)
        if kind == _CHANGES:
            storage.commit_table(df, folder)
        else:
            BucketedTable.write(df, folder, self.keys)
            storage.mark_complete(self.spark, folder)
