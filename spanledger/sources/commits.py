"""A commit log that makes Parquet writes visible atomically and at most once.

Plain Parquet has no transactions, so each write goes to a new directory under ``data/`` and becomes
visible only when a numbered marker file under ``commits/`` references it. Readers never see failed
or partial writes, and nothing is overwritten. Only one writer can create the marker for a given
commit number. Each commit has a label that serves as an idempotency key for retried batches.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, field
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from spanledger.sources.filesystem import Location

logger = logging.getLogger(__name__)

# The last marker of each page checkpoints all its commits, so a new reader opens few files.
_MARKERS_PER_PAGE = 100

# Data directories written by this process. Only these are ever deleted.
_written_in_this_run: set[str] = set()


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table while this one was writing."""


class CommitKind(StrEnum):
    """How a commit's rows apply to its table."""

    APPEND = "append"  # adds rows
    SNAPSHOT = "snapshot"  # replaces the entire table contents
    REWRITE = "rewrite"  # replaces a subset of rows with their rewritten versions
    SETTLE = "settle"  # permanently resolves pending rows


@dataclass(frozen=True)
class PendingWrite:
    """An uncommitted write and the metrics observed on its rows."""

    folder: str
    rows: int
    seen: dict[str, Any]


@dataclass(frozen=True, order=True)
class Commit:
    """A committed write, with small table-specific metadata in ``details``."""

    number: int
    kind: CommitKind
    rows: int
    folder: str
    label: str
    details: dict[str, Any] = field(compare=False)


def commits_from_last(kind: CommitKind, commits: Sequence[Commit]) -> list[Commit]:
    """Return the latest commit of ``kind`` and all later ones, or all commits if none matches."""
    indices = (i for i in reversed(range(len(commits))) if commits[i].kind == kind)
    return list(commits[next(indices, 0) :])


def commits_after_last(kind: CommitKind, commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits after the latest one of ``kind``, or all commits if none matches."""
    return [
        commit for commit in commits_from_last(kind, commits) if commit.kind != kind
    ]


def row_count(commits: Iterable[Commit]) -> int:
    """Return the total row count from commit metadata, without scanning the data."""
    return sum(commit.rows for commit in commits)


class CommitLog:
    """The commit log for one table root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.data = Location(spark, f"{root}/data")
        self._markers = Location(spark, f"{root}/commits")
        self._known: list[Commit] = []
        self._labels: set[str] = set()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first, reading only markers that are not yet cached."""
        cached = self._known
        while (marker := self._marker(len(cached))).exists():
            page_end = self._marker(
                len(cached) + -(len(cached) + 1) % _MARKERS_PER_PAGE
            )
            entries = json.loads(
                (page_end if page_end.exists() else marker).read_text()
            )
            page = [
                Commit(number, CommitKind(kind), *rest)
                for number, kind, *rest in entries
            ]
            cached = cached[: page[0].number] + page
            self._labels.update(commit.label for commit in page)
        self._known = cached
        return list(cached)

    def has(self, label: str) -> bool:
        """Return whether this run or an earlier one committed a batch with this label."""
        self.commits()
        return label in self._labels

    def write(
        self,
        rows: DataFrame | None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        **metrics: Column,
    ) -> PendingWrite:
        """Write ``rows``, if given, to a new directory and observe ``metrics`` in the same pass."""
        folder = uuid.uuid4().hex
        if rows is None:
            return PendingWrite(folder, 0, {})
        _written_in_this_run.add(folder)
        observation, metrics = Observation(), metrics | {"rows": count("*")}
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        if sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *sort_by)
        writer = rows.write.option("compression", "zstd")
        writer.parquet(self.path(folder), partitionBy=list(partition_by) or None)
        return PendingWrite(folder, observation.get["rows"], observation.get)

    def commit(
        self,
        pending: PendingWrite,
        kind: CommitKind,
        label: str,
        after: Sequence[Commit],
        **details: Any,
    ) -> None:
        """Commit a pending write, making it visible to readers.

        Args:
            after: The commit history that the written rows were derived from.

        Raises:
            ConcurrentWriteError: If another writer has committed since ``after`` was read.
        """
        commits = [
            *after,
            Commit(len(after), kind, pending.rows, pending.folder, label, details),
        ]
        entries = (
            commits[-1:]
            if len(commits) % _MARKERS_PER_PAGE
            else commits[-_MARKERS_PER_PAGE:]
        )
        if not self._marker(len(after)).create_once(
            json.dumps(list(map(astuple, entries)))
        ):
            raise ConcurrentWriteError(
                f"{self._markers.uri} changed while {label!r} was written"
            )
        logger.info(
            "%s: %s %r with %d rows", self._markers.uri, kind, label, pending.rows
        )

    def path(self, folder: str) -> str:
        """Return the URI of a commit's data directory or one of its subdirectories."""
        return f"{self.data.uri}/{folder}"

    def read(self, commits: Sequence[Commit], schema: StructType) -> DataFrame:
        """Read the rows of the given commits."""
        paths = [self.path(commit.folder) for commit in commits if commit.rows]
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if paths else df.limit(0)

    def read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given partition directories, without the partition columns."""
        paths = list(map(self.path, folders))
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return df if paths else df.limit(0)

    def release(self, folders: Iterable[str]) -> list[str]:
        """Delete the unused ``folders`` that this run wrote and return the paths of the rest."""
        retained_paths = []
        for folder in folders:
            if folder.partition("/")[0] in _written_in_this_run:
                (self.data / folder).remove()
            else:
                retained_paths.append(self.path(folder))
        return retained_paths

    def _marker(self, commit_number: int) -> Location:
        return self._markers / f"{commit_number:09d}"
