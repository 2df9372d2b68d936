"""The staging table, which holds typed events between the load and merge steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spanledger.schemas import STAGED_EVENT
from spanledger.sources.commits import (
    Commit,
    ConcurrentWriteError,
    CommitKind,
    commits_after_last,
    commits_from_last,
    row_count,
)
from spanledger.sources.tables import AppendTable

# Rows loaded from files have no ``seq``, so they are ordered by load, file and position in the file.
STAGING = (
    f"{STAGED_EVENT}, load_no bigint, manifest_key string, url string, object_no bigint"
)
ARRIVAL_ORDER = ("load_no", "url", "object_no", "seq")
_OPTIONAL_COLUMNS = (*ARRIVAL_ORDER, "loaded_at", "manifest_key", "processed")


class StagingTable(AppendTable):
    """Loaded rows, which are pending (*open*) until a merge finalizes (*settles*) or deletes them.

    Merges rewrite only pending rows, so their cost is independent of how much data is retained.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str = STAGING
    ) -> None:
        super().__init__(spark, root, schema)

    def append(self, rows: DataFrame, label: str, is_validated: bool = False) -> bool:
        """Append a batch and return whether it was new.

        A file load takes precedence over all earlier rows, and later rows take precedence over it.
        Consecutive batches of typed rows share a ``load_no``, so ``seq`` determines their order.

        Args:
            is_validated: The caller guarantees that every row has a key and a timestamp, so merges
                can skip validation.
        """
        commits = self.log.commits()
        file_loads = (
            commit.number
            for commit in reversed(commits)
            if commit.details.get("from_files")
        )
        from_files = "url" in rows.columns
        load_no = len(commits) if from_files else next(file_loads, -1) + 1
        numbered = rows.withColumn("load_no", lit(load_no))
        return super().append(
            numbered, label, from_files=from_files, is_validated=is_validated
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Conform to the table schema, filling missing lineage and merge status columns with null."""
        missing_cols = {
            name: lit(None) for name in _OPTIONAL_COLUMNS if name not in rows.columns
        }
        return super()._conform(rows.withColumns(missing_cols))

    @staticmethod
    def _open(commits: Sequence[Commit]) -> list[Commit]:
        recent = commits_from_last(
            CommitKind.REWRITE, commits_after_last(CommitKind.SETTLE, commits)
        )
        return [commit for commit in recent if commit.kind != CommitKind.SNAPSHOT]

    def open_commits(self) -> list[Commit]:
        """Return the commits containing pending rows."""
        return self._open(self.log.commits())

    @staticmethod
    def _settled(commits: Sequence[Commit]) -> list[Commit]:
        recent = commits_from_last(CommitKind.SNAPSHOT, commits)
        return [
            commit
            for commit in recent
            if commit.kind in (CommitKind.SNAPSHOT, CommitKind.SETTLE)
        ]

    def _live(self, commits: Sequence[Commit]) -> list[Commit]:
        return self._settled(commits) + self._open(commits)

    def rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits."""
        return self.log.read(commits, self.schema)

    def rewrite(self, pending: Sequence[Commit], rows: DataFrame) -> None:
        """Replace the rows of the ``pending`` commits with ``rows``, which remain pending."""
        self._supersede(pending, CommitKind.REWRITE, self._conform(rows))

    def settle(self, pending: Sequence[Commit], rows: DataFrame) -> None:
        """Replace the rows of the ``pending`` commits with ``rows`` and finalize them."""
        self._supersede(pending, CommitKind.SETTLE, self._conform(rows))

    def clear(self, pending: Sequence[Commit]) -> None:
        """Delete the rows of the ``pending`` commits."""
        self._supersede(pending, CommitKind.SETTLE, None)
        self.log.release(commit.folder for commit in pending)

    def purge(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Retain only the rows ``filter_fn`` returns, preserving their pending or finalized status."""
        for selector, kind in (
            (self._settled, CommitKind.SNAPSHOT),
            (self._open, CommitKind.REWRITE),
        ):
            commits = self.log.commits()
            if count_before := row_count(selector(commits)):
                draft = self.log.write(
                    self._conform(filter_fn(self.rows_of(selector(commits))))
                )
                if draft.rows < count_before:
                    self.log.commit(draft, kind, f"purge-{len(commits)}", commits)
                else:
                    self.log.release([draft.folder])

    def _supersede(
        self, pending: Sequence[Commit], kind: CommitKind, rows: DataFrame | None
    ) -> None:
        """Replace the ``pending`` commits. To avoid data loss, fail if rows were appended since."""
        commits = self.log.commits()
        if self._open(commits) != list(pending):
            raise ConcurrentWriteError(f"{self.root} has taken further rows meanwhile")
        if pending:
            self.log.commit(
                self.log.write(rows), kind, f"{kind}-{pending[-1].number}", commits
            )
