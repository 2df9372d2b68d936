"""Tables with idempotent batch writes. Writing the same batch label again is a no-op."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spanledger.sources.commits import Commit, CommitLog, CommitKind


class Table:
    """Base class for stored tables, with a declared schema and a commit log."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.log = CommitLog(spark, root)

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return self.log.has(label)

    def read(self) -> DataFrame:
        """Read the current table contents."""
        return self.log.read(self._live(self.log.commits()), self.schema)

    def superseded_paths(self) -> list[str]:
        """List folders from old table versions and failed writes. Call only with no active writer."""
        return list(map(self.log.path, self._unused_folders()))

    def free_space(self) -> list[str]:
        """Delete the :meth:`superseded_paths` written by this run and return the rest.

        DataFrames read from earlier table versions can no longer be computed afterwards.
        """
        return self.log.release(self._unused_folders())

    def _live(self, commits: Sequence[Commit]) -> list[Commit]:
        """Return the commits that make up the table as of the last given commit."""
        return list(commits)

    def _unused_folders(self) -> list[str]:
        live_folders = {commit.folder for commit in self._live(self.log.commits())}
        return sorted(set(self.log.data.names()) - live_folders)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema, matching columns by name rather than position."""
        return rows.select(*self.schema.names).to(self.schema)


class AppendTable(Table):
    """An append-only table."""

    def append(self, rows: DataFrame, label: str, **details: Any) -> bool:
        """Append a batch and return whether it was new."""
        commits = self.log.commits()
        if is_new := not self.has(label):
            draft = self.log.write(self._conform(rows))
            self.log.commit(draft, CommitKind.APPEND, label, commits, **details)
        return is_new


class SnapshotTable(Table):
    """A table that is always fully overwritten. Readers see the old snapshot until the commit."""

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        commits = self.log.commits()
        draft = self.log.write(self._conform(rows), partition_by)
        self.log.commit(
            draft, CommitKind.SNAPSHOT, f"{CommitKind.SNAPSHOT}-{len(commits)}", commits
        )

    def _live(self, commits: Sequence[Commit]) -> list[Commit]:
        return list(commits[-1:])
