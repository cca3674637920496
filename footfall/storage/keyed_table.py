"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from footfall.storage.batch_table import create_empty_df
from footfall.storage.folder import Folder, OwnedFolder

TOMBSTONE_COLUMN = "is_deleted"

_COMPACTION_SIZE_RATIO = 4


class _Commit(NamedTuple):
    """Metadata for one write, encoded in its folder name. Names sort by version.

    A commit covers versions ``since`` through ``version``. A snapshot starts at version 0.
    """

    version: int
    since: int
    position: int | None

    @property
    def name(self) -> str:
        kind = "changes" if self.since == self.version else f"since{self.since}"
        suffix = "" if self.position is None else f"_{self.position}"
        return (
            f"commit={self.version:012d}_{kind if self.since else 'snapshot'}{suffix}"
        )

    @classmethod
    def parse(cls, name: str) -> _Commit:
        version, kind, *position = name.removeprefix("commit=").split("_")
        since = {"snapshot": 0, "changes": version}.get(
            kind, kind.removeprefix("since")
        )
        return cls(int(version), int(since), int(position[0]) if position else None)


class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert writes only a delta, and a read returns the latest row for each key. Once there are
    more than ``compact_after`` live commits, the most recent are compacted into one. Much larger
    older commits are not rewritten, so the cost scales with the changes, not the table size.
    Filters on key columns get partition pruning from ``partition_by`` and data skipping from
    ``sort_by``.

    A write may carry a ``position``: an increasing number, such as a micro-batch ID or a load day.
    The write is skipped if the table has already reached that position, so retries are idempotent.

    Supports a single writer process and concurrent readers. The writer deletes only the superseded
    folders that it wrote, and defers this by one compaction so that in-flight reads can finish.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        compact_after: int = 16,
    ) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.key = key
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.compact_after = compact_after
        self._change_schema = StructType.fromDDL(
            f"{schema}, {TOMBSTONE_COLUMN} boolean"
        )
        self._written: dict[int, OwnedFolder] = {}
        self._lock = threading.RLock()

    def read(self) -> DataFrame:
        """Return the current rows. Avoids sorting a snapshot much larger than its deltas."""
        commits = self._live_commits()
        snapshot, deltas = commits[:1], commits[1:]
        if not deltas:
            df = self._rows(snapshot).filter(~col(TOMBSTONE_COLUMN))
        elif self._size_bytes(snapshot) < _COMPACTION_SIZE_RATIO * self._size_bytes(
            deltas
        ):
            df = self._newest(self._rows(commits))
        else:
            base = self._rows(snapshot).filter(~col(TOMBSTONE_COLUMN))
            changes = self._rows(deltas)
            join_condition = [base[name].eqNullSafe(changes[name]) for name in self.key]
            df = base.join(changes, join_condition, "anti").unionByName(
                self._newest(changes)
            )
        return df.select(*self.schema.names)

    def version(self) -> str:
        """Return a version token that changes on every write, without running a Spark job."""
        commits = self._live_commits()
        return self._path(commits[-1]) if commits else self.folder.path

    def changes_after(self, version: str | None) -> DataFrame | None:
        """Return the latest change per key after ``version``, or None if it was compacted away."""
        commits = self._live_commits()
        paths = [self._path(commit) for commit in commits]
        if version not in paths:
            return None
        return self._newest_changes(self._rows(commits[paths.index(version) + 1 :]))

    def position(self) -> int | None:
        """Return the last committed position, if any."""
        return self._position(self._live_commits())

    def upsert(self, df: DataFrame, position: int | None = None) -> None:
        """Insert or update the rows of ``df``, which must have unique keys.

        Rows where the optional ``is_deleted`` column is true are tombstones and delete their key.
        """
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        with self._lock:
            commits = self._live_commits()
            last_position = self._position(commits)
            if (
                position is not None
                and last_position is not None
                and position <= last_position
            ):
                return
            self._commit(partial(self._publish, df), commits, position=position)

    def adopt(self, source: Folder) -> None:
        """Upsert by moving in files just written by this run. They must include ``is_deleted``."""
        with self._lock:
            self._commit(source.move_to, self._live_commits())

    def delete(self, df: DataFrame) -> None:
        """Delete the keys present in ``df``."""
        self.upsert(df.withColumn(TOMBSTONE_COLUMN, lit(True)))

    def retain(self, condition: Column) -> None:
        """Delete every row that does not match ``condition``."""
        with self._lock:
            if self._live_commits():
                self.replace(self.read().filter(condition))

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``."""
        write = partial(self._publish, df.withColumn(TOMBSTONE_COLUMN, lit(False)))
        with self._lock:
            self._commit(write, self._live_commits(), since=0)

    def clear(self) -> None:
        """Atomically truncate the table without running a Spark job."""
        with self._lock:
            self._commit(Folder.create, self._live_commits(), since=0)

    def _live_commits(self) -> list[_Commit]:
        """Return the latest snapshot and the later deltas that have not been superseded."""
        live: list[_Commit] = []
        for commit in map(_Commit.parse, reversed(self.folder.names("commit="))):
            if not live or commit.version < live[-1].since:
                live.append(commit)
        return live[::-1]

    def _rows(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType(list(self._change_schema)).add("commit", "string")
        if not commits:
            return create_empty_df(self.folder, schema)
        reader = self.folder.spark.read.schema(schema)
        return reader.option("basePath", self.folder.path).parquet(
            *map(self._path, commits)
        )

    def _path(self, commit: _Commit) -> str:
        return f"{self.folder.path}/{commit.name}"

    def _newest_changes(self, changes: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("commit"))
        )
        return changes.withColumn("age", row_num).filter(col("age") == 1).drop("age")

    def _newest(self, changes: DataFrame) -> DataFrame:
        return self._newest_changes(changes).filter(~col(TOMBSTONE_COLUMN))

    def _size_bytes(self, commits: list[_Commit]) -> int:
        return sum((self.folder / commit.name).size_bytes() for commit in commits)

    @staticmethod
    def _position(commits: list[_Commit]) -> int | None:
        return commits[-1].position if commits else None

    def _publish(self, df: DataFrame, target: Folder) -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        target.publish(df.to(self._change_schema), self.partition_by)

    def _commit(
        self,
        write: Callable[[Folder], object],
        live: list[_Commit],
        since: int | None = None,
        position: int | None = None,
    ) -> None:
        version = live[-1].version + 1 if live else 0
        since = version if since is None else since
        position = self._position(live) if position is None else position
        target = self.folder / _Commit(version, since, position).name
        write(target)
        self._written[version] = OwnedFolder(target.spark, target.path)
        if since < version:
            retained_versions = {version, *(commit.version for commit in live)}
            for superseded in sorted(self._written.keys() - retained_versions):
                self._written.pop(superseded).remove()
        elif len(live) >= self.compact_after:
            self._compact()

    def _compact(self) -> None:
        live = self._live_commits()
        sizes = [self._size_bytes([commit]) for commit in live]
        start = 0
        while start < len(live) - 2 and sizes[start] >= _COMPACTION_SIZE_RATIO * sum(
            sizes[start + 1 :]
        ):
            start += 1
        if start == 0:
            self.replace(self.read())
        else:
            changes = self._newest_changes(self._rows(live[start:]))
            self._commit(partial(self._publish, changes), live, since=live[start].since)
