"""Keyed Parquet tables that stay consistent across reruns and replayed micro-batches.

Each write goes to its own numbered folder and is committed only once Spark writes the success marker. Nothing is
rewritten or deleted, so write cost depends on the rows written rather than the table size, and an interrupted job
leaves the table unchanged. Upserts are merged on read. Only one job may write to a table at a time.

A table with a ``sorted_by`` column uses the layout in ``docketry.sinks.ranges`` and supports key range scans.
"""

import re
import uuid
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame

from docketry.operators.relational import KeyStats, get_latest_records
from docketry.schemas import Table
from docketry.sinks import ranges
from docketry.sinks.ranges import KeySpans
from docketry.storage import SUCCESS_MARKER_OPTIONS, SharedPath

# A stream may run indefinitely, so its recent commits are compacted at this threshold, as are the compacted commits.
MOST_STREAM_WRITES = 100

_COMMIT_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<mode>append|upsert|replace)-(folds\.(?P<first>\d+)-)?(?P<label>(?P<stream>\w+)-\d+-)?\w+"
    r"(?P<ranged>\.ranges)?"
)
_SOURCE_FILE_EXPR = "_metadata.file_path AS written_in"


class MicroBatch(NamedTuple):
    """A micro-batch ID. Batch numbers reset with a new checkpoint, so ``stream`` must identify the checkpoint."""

    stream: str
    number: int


@dataclass
class ListingCache:
    """A per-run cache of a table's folder listing, refreshed only when the folders change."""

    writes: list[re.Match] = field(default_factory=list)
    ranged: tuple[list[str], DataFrame] | None = None


class StoredTable:
    """A table stored under ``path``. If ``batch`` is given, writes are skipped once that batch has committed."""

    def __init__(
        self,
        path: SharedPath,
        table: Table,
        batch: MicroBatch | None = None,
        known: ListingCache | None = None,
    ):
        self.path = path
        self.table = table
        self._batch = batch
        self._known = known or ListingCache()

    def exists(self) -> bool:
        return bool(self._writes())

    def has_other_writers(self) -> bool:
        """Return whether the table may contain rows that were not written by this batch's stream."""
        return any(commit["stream"] != self._batch.stream for commit in self._writes())

    def folders(self) -> list[str]:
        """Return the paths of the active commits. All other folders are superseded or uncommitted."""
        return self._paths(self._writes())

    def read(self, key_ranges: KeySpans = None) -> DataFrame:
        """Return a snapshot of the table, or at least its rows within ``key_ranges``. Later writes do not affect it."""
        commits = self._writes()
        return self.standing(
            self._resolved(commits, self._scan(commits, key_ranges, _SOURCE_FILE_EXPR))
        )

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Semi-join the snapshot with ``rows`` on the ``sorted_by`` column, which must be determined by the key."""
        commits = self._writes()
        join_key = self.table.sorted_by
        candidates_df = self._resolved(
            commits, self._scan_for(commits, rows, _SOURCE_FILE_EXPR)
        )
        return self.standing(candidates_df).join(
            rows.select(join_key).distinct(), join_key, "left_semi"
        )

    def read_versions(self, key_ranges: KeySpans = None) -> DataFrame:
        """Like ``read``, but include row versions superseded by upserts. Requires no shuffle."""
        return self._scan(self._writes(), key_ranges)

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return int(_next_commit_number(self._history())) - 1

    def folders_after(self, commit_number: int) -> list[str]:
        """Return the names of the folders with data written after ``commit_number``. Compactions add no new data."""
        return [commit.string for commit in self._writes_after(commit_number)]

    def versions_after(self, commit_number: int) -> DataFrame:
        """Read the rows in the folders returned by ``folders_after``."""
        return self._scan(self._writes_after(commit_number))

    def standing(self, rows: DataFrame) -> DataFrame:
        """Filter out tombstones, the rows that only mark a key as deleted."""
        return (
            rows.dropna(subset=self.table.withdrawn_without)
            if self.table.withdrawn_without
            else rows
        )

    def append(self, rows: DataFrame, ranged_like: DataFrame | None = None) -> None:
        """Append rows whose keys are known to be new.

        For a bulk write, pass a DataFrame that is cheap to sample as ``ranged_like``; its keys set the partition ranges.
        """
        self._write(rows, "append", ranged_like)

    def insert(
        self,
        rows: DataFrame,
        may_recur: bool = False,
        ranged_like: DataFrame | None = None,
    ) -> None:
        """Insert the rows whose keys are not already in the table.

        A stream's rows are deduplicated against its own earlier commits only if ``may_recur`` is set.
        """
        excluded_stream = self._batch.stream if self._batch and not may_recur else ""
        if commits := [
            commit for commit in self._writes() if commit["stream"] != excluded_stream
        ]:
            existing_df = (
                self._scan_for(commits, rows) if self._batch else self._scan(commits)
            )
            rows = rows.join(existing_df, list(self.table.key), "left_anti")
        self.append(rows, ranged_like)

    def upsert(self, rows: DataFrame, ranged_like: DataFrame | None = None) -> None:
        """Upsert rows, which must be unique by key. Each replaces the existing row unless that row is newer."""
        self._write(rows, "upsert", ranged_like)

    def replace(self, rows: DataFrame, ranged_like: DataFrame | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, "replace", ranged_like)

    def compact(self) -> None:
        """Compact all commits into one plain Parquet folder, which is cheaper to scan and readable by any tool."""
        if len(self._writes()) > 1:
            self._save(self.read(), "replace-folds.0-", self.read_versions())

    def fold(self) -> None:
        """Compact the recent commits into one when the ``MOST_STREAM_WRITES`` threshold is reached."""
        active = self._writes()
        n_recent = len(
            list(
                takewhile(
                    lambda commit: not (commit["first"] or commit["ranged"]),
                    reversed(active),
                )
            )
        )
        if max(n_recent, len(active) - n_recent - 1) >= MOST_STREAM_WRITES:
            commits = (
                active[-n_recent:]
                if len(active) - n_recent < MOST_STREAM_WRITES
                else active
            )
            mode = (
                "upsert"
                if any(commit["mode"] == "upsert" for commit in commits)
                else "append"
            )
            versions_df = self._scan(commits, None, _SOURCE_FILE_EXPR)
            self._save(
                self._resolved(commits, versions_df),
                f"{mode}-folds.{commits[0]['number']}-",
                versions_df,
            )

    def _write(self, rows: DataFrame, mode: str, ranged_like: DataFrame | None) -> None:
        batch_label = ""
        if self._batch:
            batch_label = f"{self._batch.stream}-{self._batch.number}-"
            if any(commit["label"] == batch_label for commit in self._history()):
                return
            self.fold()
        self._save(rows, f"{mode}-{batch_label}", ranged_like)

    def _save(
        self, rows: DataFrame, description: str, ranged_like: DataFrame | None
    ) -> None:
        history = self._history()
        rows = rows.select(*self.table.columns)
        sort_key = self.table.sorted_by
        boundaries = (
            ranges.compute_range_boundaries(ranged_like, sort_key)
            if sort_key and ranged_like is not None
            else []
        )
        folder = f"{_next_commit_number(history)}-{description}{uuid.uuid4().hex[:8]}{'.ranges' if boundaries else ''}"
        self._next_mark(history).make_folder()
        writer = (
            ranges.range_partitioned_writer(rows, sort_key, boundaries)
            if sort_key
            else rows.write
        )
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(f"{self.path}/{folder}")
        self._known.writes = _get_active_commits(
            [*history, _COMMIT_FOLDER_PATTERN.fullmatch(folder)]
        )

    def _resolved(self, commits: list[re.Match], versions_df: DataFrame) -> DataFrame:
        if any(commit["mode"] == "upsert" for commit in commits[1:]):
            versions_df = get_latest_records(
                versions_df, self.table.key, (*self.table.newest_by, "written_in")
            )
        return versions_df.select(*self.table.columns)

    def _history(self) -> list[re.Match]:
        """Return the commit history, oldest first. It contains at least the active commits."""
        history = self._known.writes
        if not history or self._next_mark(history).exists():
            self._known.writes = history = self._listing()
        return history

    def _next_mark(self, history: list[re.Match]) -> SharedPath:
        """Return the marker the next write creates before it starts, so one existence check detects a stale history."""
        return self.path / f"_begun/{_next_commit_number(history)}"

    def _listing(self) -> list[re.Match]:
        """List all completed commits, oldest first."""
        return [
            commit
            for folder in self.path.folders_holding("_SUCCESS")
            if (commit := _COMMIT_FOLDER_PATTERN.fullmatch(folder))
        ]

    def _writes(self) -> list[re.Match]:
        return _get_active_commits(self._history())

    def _writes_after(self, commit_number: int) -> list[re.Match]:
        later_commits = [
            commit for commit in self._writes() if int(commit["number"]) > commit_number
        ]
        if commit_number < 0 or not any(commit["first"] for commit in later_commits):
            return later_commits
        return [
            commit
            for commit in self._listing()
            if int(commit["number"]) > commit_number and not commit["first"]
        ]

    def _paths(self, commits: list[re.Match]) -> list[str]:
        return [f"{self.path}/{commit.string}" for commit in commits]

    def _scan_for(
        self, commits: list[re.Match], rows: DataFrame, *extra_exprs: str
    ) -> DataFrame:
        if not commits:
            return self._scan(commits, None, *extra_exprs)
        key_stats = KeyStats.of(rows, self.table.sorted_by or self.table.key[0])
        return key_stats.within(
            self._scan(
                commits,
                ranges.at(key_stats) if self.table.sorted_by else None,
                *extra_exprs,
            )
        )

    def _scan(
        self, commits: list[re.Match], key_ranges: KeySpans = None, *extra_exprs: str
    ) -> DataFrame:
        columns = (*self.table.columns, *extra_exprs)
        unpartitioned_paths = self._paths(
            [commit for commit in commits if not commit["ranged"]]
        )
        df = (
            self.path.spark.read.schema(self.table.ddl)
            .parquet(*unpartitioned_paths)
            .selectExpr(*columns)
        )
        if partitioned_paths := self._paths(
            [commit for commit in commits if commit["ranged"]]
        ):
            df = df.union(
                self._ranges(partitioned_paths)
                .where(ranges.build_partition_filter(key_ranges))
                .selectExpr(*columns)
            )
        return (
            df
            if key_ranges is None
            else df.where(ranges.build_row_filter(self.table.sorted_by, key_ranges))
        )

    def _ranges(self, folders: list[str]) -> DataFrame:
        """Read range-partitioned commits, reusing the DataFrame to avoid listing their many files again."""
        cached = self._known.ranged
        if not cached or cached[0] != folders:
            reader = self.path.spark.read.schema(
                f"{self.table.ddl}, {ranges.RANGE_COLUMNS}"
            )
            self._known.ranged = cached = folders, reader.option(
                "ignoreInvalidPartitionPaths", True
            ).parquet(*folders)
        return cached[1]


def write_number(folder: str) -> int:
    return int(_COMMIT_FOLDER_PATTERN.fullmatch(folder)["number"])


def _next_commit_number(history: list[re.Match]) -> str:
    return f"{int(history[-1]['number']) + 1 if history else 0:010d}"


def _get_active_commits(history: list[re.Match]) -> list[re.Match]:
    """Return the commits that no later overwrite or compaction has superseded."""
    active = []
    for commit in history:
        if commit["mode"] == "replace" or commit["first"]:
            active = [
                earlier
                for earlier in active
                if int(earlier["number"]) < int(commit["first"] or 0)
            ]
        active.append(commit)
    return active
