"""Versioned Parquet tables that support overwrite, append and merge.

Plain Parquet has neither MERGE nor atomic overwrite. Both are implemented only here, so this is the
only module that would need to change to migrate the tables to a lakehouse format.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import Columns, to_ddl
from tallyhouse.operators.frames import cast_to, no_rows, empty_relation_sql
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.operators.upsert import diff_rows
from tallyhouse.storage.encoding import get_write_options
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.pruning import build_range_filter
from tallyhouse.storage.scratch import get_job_folder

PRUNE_FROM_BYTES_CONF = "spark.tallyhouse.pruneFromBytes"
"""Session setting: the minimum table size, in bytes, at which lookups build data-skipping filters."""

_DEFAULT_PRUNE_FROM_BYTES = 32 * 2**20
# Every version stays on disk, so use a codec with a high compression ratio.
_CODEC = "zstd"
_FULL = "full"
_DELTA = "delta"
_DROPPED = "dropped"
_COMMIT_NAME_PATTERN = re.compile(rf"v(\d+)-({_FULL}|{_DELTA}|{_DROPPED})")
_VERSION, _DELETED = "_version", "_deleted"


class _Commit(NamedTuple):
    version: int
    kind: str

    @property
    def name(self) -> str:
        return f"v{self.version:010d}-{self.kind}"


class StoredTable:
    """A merge-on-read table stored as immutable, versioned subfolders, each committed atomically.

    A commit holds either a full snapshot or a delta: appended rows or, if the table has a `key`, upserts
    and deletes. Readers combine the latest snapshot with subsequent deltas, so a failed write leaves the
    table unchanged and a merge writes only what changed. After every `compact_after` deltas, compaction may
    write a new snapshot. Deltas and compacted snapshots are sorted to enable data skipping on the key, or
    on the first column if there is no key. Snapshots are partitioned by `partition_by`.

    A write may specify its version, and is a no-op if that version exists. A stream that writes under
    its batch ID and reads `before` it can therefore replay a batch idempotently. Assumes a single writer.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        key: Sequence[str] = (),
        *,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
        compact_after: int | None = 32,
    ):
        self.folder = folder
        self.columns = dict(columns)
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.rows_per_file = rows_per_file
        self.compact_after = compact_after

    def exists(self) -> bool:
        return bool(self._live())

    def next_version(self) -> int:
        """Return the default version for the next write, starting at 0."""
        return max((commit.version for commit in self._writes()), default=-1) + 1

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the current table, or its state before a given version. Later writes don't affect the result.

        `narrow` filters the scans before the deltas are resolved, so that only matching rows
        are shuffled. It must reference key columns only.
        """
        commits = self._live(before)
        deltas = [commit for commit in commits if commit.kind == _DELTA]
        if not self.key or not deltas:
            return narrow(self._scan(commits, self.columns))
        changes_df = narrow(self._scan(deltas, self._delta_columns))
        upserts_df = (
            self._newest(changes_df, deltas)
            .where(~F.col(_DELETED))
            .drop(_VERSION, _DELETED)
        )
        if commits[0].kind != _FULL:
            return upserts_df
        base_df = narrow(self._scan(commits[:1], self.columns))
        return join_null_safe(
            base_df, changes_df.select(*self.key), self.key, "anti"
        ).unionByName(upserts_df)

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching `keys_df`, whose columns must be a subset of the key columns."""
        if not set(keys_df.columns) <= set(self.key):
            raise ValueError(
                f"{keys_df.columns} are not all part of the key {self.key}"
            )
        range_filter = self.near(keys_df, keys_df.columns[0])
        return self.read(
            before,
            lambda rows: join_null_safe(
                rows.where(range_filter), keys_df.distinct(), keys_df.columns, "semi"
            ),
        )

    def near(
        self,
        values_df: DataFrame,
        name: str,
        margin: int = 0,
        spanned_by: tuple[str, str] | None = None,
    ) -> Column:
        """Return the `build_range_filter` predicate, or a true literal for small tables where a full scan is cheaper."""
        return (
            build_range_filter(values_df, name, margin, spanned_by)
            if self.is_large()
            else F.lit(True)
        )

    def is_large(self) -> bool:
        """Return whether the table is large enough to benefit from data skipping."""
        threshold = int(
            self.folder.spark.conf.get(
                PRUNE_FROM_BYTES_CONF, str(_DEFAULT_PRUNE_FROM_BYTES)
            )
        )
        cumulative_sizes = accumulate(
            (self.folder / commit.name).size_bytes() for commit in self._live()
        )
        return any(size >= threshold for size in cumulative_sizes)

    def unresolved(self, before: int | None = None) -> DataFrame:
        """Read without resolving deltas to avoid a shuffle. The result may include superseded and deleted rows."""
        return self._scan(self._live(before), self.columns)

    def changes(self, since: int) -> DataFrame:
        """Return the appended rows, or the latest upserted or deleted row per key, from version `since` onward."""
        deltas = [
            commit
            for commit in self._writes()
            if commit.kind == _DELTA and commit.version >= since
        ]
        return self._newest(self._scan(deltas, self._delta_columns), deltas).drop(
            _VERSION, _DELETED
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> None:
        """Overwrite the table with `rows`, which may be derived from its current contents."""
        if (version := self._unwritten(version)) is None:
            return
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        rebalanced_df = rows.hint("rebalance", *partition_by) if partition_by else rows
        self._publish(
            _Commit(version, _FULL),
            cast_to(rebalanced_df, self.columns),
            partition_by or self.partition_by,
        )

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        if self.key:
            raise ValueError("a table with a key takes merges, not appends")
        self._add_delta(rows, version)

    def merge(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Upsert or delete by key; `rows` must not contain duplicate keys."""
        if not self.key:
            raise ValueError("merging needs a key")
        self._add_delta(
            rows.withColumn(
                _DELETED, F.lit(False) if delete_when is None else delete_when
            ),
            version,
        )

    def reconcile(
        self, existing_df: DataFrame, desired_df: DataFrame, version: int | None = None
    ) -> None:
        """Update `existing_df`, a subset of this table, to match `desired_df`, writing only the rows that differ."""
        self.merge(
            diff_rows(existing_df, desired_df, self.key, flag=_DELETED),
            version,
            F.col(_DELETED),
        )

    def truncate(self) -> None:
        self.replace(no_rows(self.folder.spark, self.columns))

    def drop(self) -> None:
        (self.folder / _Commit(self.next_version(), _DROPPED).name).create()

    def has_version(self, version: int) -> bool:
        return any(commit.version == version for commit in self._writes())

    def sql(self) -> str:
        """Return the SQL for a view of the table's current rows. Assumes the key is never null."""
        active_commits = self._live()
        column_list = ", ".join(self.columns)
        key = ", ".join(self.key)
        base_folder = self.folder / active_commits[0].name
        # An empty partitioned snapshot has no files to infer the schema from.
        if active_commits[0].kind == _FULL and base_folder.names():
            base_sql = f"SELECT {column_list} FROM parquet.`{base_folder}`"
        else:
            base_sql = empty_relation_sql(self.columns)
        if not (
            deltas := [
                commit.name for commit in active_commits if commit.kind == _DELTA
            ]
        ):
            return base_sql
        delta_source = f"parquet.`{self.folder}/{{{','.join(deltas)}}}`"
        ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {_VERSION} DESC) AS _rank FROM {delta_source}"
        return (
            f"SELECT {column_list} FROM ({base_sql}) LEFT ANTI JOIN (SELECT {key} FROM {delta_source}) USING ({key}) "
            f"UNION ALL SELECT {column_list} FROM ({ranked_sql}) WHERE _rank = 1 AND NOT {_DELETED}"
        )

    def live_folders(self) -> list[str]:
        """Return the commit folders that make up the current table state."""
        return self._paths(self._live())

    def superseded_folders(self) -> list[str]:
        """Return the commit folders no longer needed by new readers or by a replay of the last write."""
        latest_version = self.next_version() - 1
        required_commits = {*self._live(), *self._live(before=latest_version)}
        return self._paths(
            [
                commit
                for commit in self._writes()
                if commit.version < latest_version and commit not in required_commits
            ]
        )

    @property
    def _delta_columns(self) -> Columns:
        return (
            {**self.columns, _VERSION: "bigint", _DELETED: "boolean"}
            if self.key
            else self.columns
        )

    def _writes(self) -> list[_Commit]:
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.folder.names()))
        return sorted(_Commit(int(match[1]), match[2]) for match in matches)

    def _live(self, before: int | None = None) -> list[_Commit]:
        active_commits: list[_Commit] = []
        for commit in self._writes():
            if before is not None and commit.version >= before:
                break
            if commit.kind != _DELTA:
                active_commits.clear()
            if commit.kind != _DROPPED:
                active_commits.append(commit)
        return active_commits

    def _paths(self, commits: Sequence[_Commit]) -> list[str]:
        return [f"{self.folder}/{commit.name}" for commit in commits]

    def _scan(self, commits: Sequence[_Commit], columns: Columns) -> DataFrame:
        if not commits:
            return no_rows(self.folder.spark, columns)
        if self.partition_by and commits[0].kind == _FULL and len(commits) > 1:
            return self._scan(commits[:1], columns).union(
                self._scan(commits[1:], columns)
            )
        return (
            self.folder.spark.read.schema(to_ddl(columns))
            .parquet(*self._paths(commits))
            .selectExpr(*columns)
        )

    def _newest(self, changes_df: DataFrame, deltas: Sequence[_Commit]) -> DataFrame:
        return (
            latest_by_key(changes_df, self.key, [_VERSION])
            if self.key and len(deltas) > 1
            else changes_df
        )

    def _unwritten(self, version: int | None) -> int | None:
        """Return the version to write, or None if the table has already reached the requested version."""
        next_version = self.next_version()
        if version is None:
            return next_version
        return version if version >= next_version else None

    def _add_delta(self, rows: DataFrame, version: int | None) -> None:
        if (version := self._unwritten(version)) is None:
            return
        sort_columns = self.key or list(self.columns)[:1]
        delta_df = cast_to(
            rows.withColumn(_VERSION, F.lit(version)), self._delta_columns
        )
        self._publish(
            _Commit(version, _DELTA),
            (
                delta_df.sortWithinPartitions(sort_columns)
                if self.compact_after
                else delta_df
            ),
        )
        if self._is_worth_compacting():
            self._publish(
                _Commit(version, _FULL),
                self.read().orderBy(*self.partition_by, *sort_columns),
                self.partition_by,
            )

    def _is_worth_compacting(self) -> bool:
        """Return whether compaction is due. Deltas must reach 25% of the base size to limit write amplification."""
        base, *deltas = self._live()
        if not self.compact_after or not deltas or len(deltas) % self.compact_after:
            return False
        base_size, *delta_sizes = (
            (self.folder / commit.name).size_bytes() for commit in (base, *deltas)
        )
        return 4 * sum(delta_sizes) >= base_size

    def _publish(
        self, commit: _Commit, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        with self.folder.publish(commit.name) as temp_folder:
            writer = rows.write.mode("append").option(
                "maxRecordsPerFile", self.rows_per_file
            )
            writer.options(**get_write_options(rows)).partitionBy(
                *partition_by
            ).parquet(str(temp_folder), compression=_CODEC)


def store(
    rows: DataFrame,
    name: str,
    location: str | Folder | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at `location` with `rows`, or create it in a new folder, and read it back."""
    table = StoredTable(
        get_job_folder(rows.sparkSession, name, location), dict(rows.dtypes)
    )
    table.replace(rows, partition_by)
    return table.read()
