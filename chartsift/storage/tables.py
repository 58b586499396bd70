"""Parquet tables with idempotent writes: each batch ID is committed exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.operators.frames import create_local_table
from chartsift.operators.revisions import get_latest_records
from chartsift.storage import files
from chartsift.storage.journal import CommitLog

DELETED_COL = "is_deleted"
_BATCH_NUMBER_COL = "batch_no"


class Part(NamedTuple):
    entry: int
    folder: str
    size: int


class AppendTable:
    """A table written by appending batches. ``columns`` is a DDL schema string.

    Each batch is written to its own data folder. Its commit log entry records that folder and its parent commit.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: str) -> None:
        self._spark = spark
        self._journal = CommitLog(spark, folder)
        self._empty = create_local_table(spark, [], columns).limit(0)

    @property
    def batch_count(self) -> int:
        return self._journal.length

    def parts(self, as_of: str | None = None) -> list[Part]:
        """Return the parts in the current snapshot, or in the snapshot after batch ``as_of``, oldest first."""
        parts = []
        commit_number = (
            self.batch_count - 1 if as_of is None else self._journal.number_of(as_of)
        )
        while commit_number >= 0:
            state = self._journal.state_at(commit_number)
            parts.append(Part(commit_number, state["folder"], state["bytes"]))
            commit_number = state["builds_on"]
        return parts[::-1]

    def has(self, batch_id: str) -> bool:
        return self._journal.has(batch_id)

    def append(
        self, batch_id: str, df: DataFrame, *, replacing: Sequence[Part] = ()
    ) -> None:
        """Append ``df``, optionally replacing the most recent parts. No-op if the batch is already committed."""
        if self.has(batch_id):
            return
        folder = self._journal.new_folder()
        df.to(self._empty.schema).write.parquet(self._journal.path(folder))
        size_bytes = files.total_bytes(self._spark, self._journal.path(folder))
        parent_commit = (
            self._journal.state_at(replacing[0].entry)["builds_on"]
            if replacing
            else self.batch_count - 1
        )
        self._journal.commit(
            batch_id,
            {"folder": folder, "bytes": size_bytes, "builds_on": parent_commit},
        )

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the given parts, or the current snapshot by default. Later batches do not affect the result."""
        paths = [
            self._journal.path(part.folder)
            for part in (self.parts() if parts is None else parts)
        ]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def read_last_batch(self) -> DataFrame:
        return self.read(self.parts()[-1:])


class MergeTable:
    """A merge-on-read table with one row per ``key`` that supports batch upserts and deletes.

    A merge writes only a delta, and reads select the latest row per key. When the number of deltas would
    exceed ``max_folders``, the most recent ones are compacted into one. An older folder is rewritten only once
    the newer folders together reach its size, so each row is rewritten a logarithmic number of times.

    The latest row is the one with the highest ``version`` value or, if no version column is given, the one
    merged last. Deletes are retained as tombstones, so an older version cannot restore a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: str,
        key: Sequence[str],
        *,
        version: str = _BATCH_NUMBER_COL,
        max_folders: int = 16,
    ) -> None:
        self._changes = AppendTable(
            spark,
            folder,
            f"{columns}, {DELETED_COL} boolean, {_BATCH_NUMBER_COL} bigint",
        )
        self._key = tuple(key)
        self._version = version
        self._max_folders = max_folders

    def has(self, batch_id: str) -> bool:
        return self._changes.has(batch_id)

    def merge(self, batch_id: str, changes: DataFrame) -> None:
        """Upsert ``changes``, which must have one row per key. No-op if the batch is already committed.

        A row whose optional ``is_deleted`` column is true deletes its key.
        """
        if DELETED_COL not in changes.columns:
            changes = changes.withColumn(DELETED_COL, F.lit(False))
        changes = changes.withColumn(
            _BATCH_NUMBER_COL, F.lit(self._changes.batch_count)
        )
        parts = self._changes.parts()
        parts_to_compact = []
        if len(parts) >= self._max_folders:
            eligible_indices = (
                i
                for i, part in enumerate(parts)
                if part.size <= sum(p.size for p in parts[i + 1 :])
            )
            parts_to_compact = parts[
                min(next(eligible_indices, len(parts)), self._max_folders - 1) :
            ]
            stored = self._changes.read(parts_to_compact)
            changes = get_latest_records(
                stored.unionByName(changes.select(stored.columns)),
                self._key,
                self._version,
            )
        self._changes.append(batch_id, changes, replacing=parts_to_compact)

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the latest non-deleted rows, optionally as of a given batch. Later merges do not affect the result."""
        parts = self._changes.parts(as_of)
        df = self._changes.read(parts)
        if len(parts) > 1:
            df = get_latest_records(df, self._key, self._version)
        return df.filter(~F.col(DELETED_COL)).drop(DELETED_COL, _BATCH_NUMBER_COL)

    def read_versions(self) -> DataFrame:
        """Read all stored row versions, including superseded rows and tombstones. Does not require a shuffle."""
        return self._changes.read().drop(_BATCH_NUMBER_COL)
