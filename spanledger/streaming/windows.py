"""Group a stream into complete tumbling windows, regardless of micro-batch boundaries.

Deduplication and null filling depend on which rows are merged together. A window's rows are
therefore buffered in a table until it closes, and then emitted as a single batch.
"""

from __future__ import annotations

import threading
import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spanledger.functions.times import EPOCH, MICROSECOND, epoch_micros, window_start
from spanledger.sources.batches import Batch
from spanledger.sources.commits import (
    Commit,
    CommitLog,
    CommitKind,
    commits_from_last,
    row_count,
)
from spanledger.streaming.runner import running

_WINDOW = "window_micros"
_POLL_SECONDS = 1


@dataclass(frozen=True)
class WindowRun(Batch):
    """A batch of rows from one window. ``run_no`` is 0 unless they arrived after it closed."""

    run_no: int


class TumblingWindowBuffer:
    """Buffers rows in a commit log and passes closed windows to ``process``, oldest first.

    A window closes when a row arrives for a later window, when the stream is idle for ``patience``,
    or when the input is flushed. After a failure, the same runs are replayed to ``process``.

    Attributes:
        patience: Idle timeout. Defaults to the window duration.
    """

    def __init__(
        self,
        log: CommitLog,
        schema: str,
        time_col: str,
        interval: timedelta,
        process: Callable[[Sequence[WindowRun]], None],
    ) -> None:
        self.patience = interval
        self._log = log
        self._schema = StructType.fromDDL(schema)
        self._process = process
        self._window = epoch_micros(window_start(time_col, interval))
        self._lock = threading.RLock()

    def follow(
        self,
        stream: DataFrame,
        checkpoint: str,
        every: timedelta | None,
        flush: bool,
        prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        upstream: StreamingQuery | None = None,
    ) -> None:
        """Prepare and buffer micro-batches until caught up or, if ``every`` is set, until stopped.

        Args:
            flush: Treat the input as complete and close its last window too.
            upstream: The query that feeds the stream. If it fails, its exception is raised here.
        """
        writer = stream.writeStream.foreachBatch(
            lambda batch, batch_id: self._add(prepare(batch), batch_id)
        )
        with running(writer, checkpoint, every) as query:
            while not query.awaitTermination(_POLL_SECONDS):
                if upstream and upstream.exception():
                    raise upstream.exception()
                if query.lastProgress and not query.status["isDataAvailable"]:
                    self._flush(after=self.patience)
        self._flush(after=timedelta() if flush else self.patience)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        with self._lock:
            self._run_closed()
            commits = self._log.commits()
            label = f"batch-{batch_id}"
            if self._log.has(label):
                return
            batch = batch.select(*self._schema.names, self._window.alias(_WINDOW))
            draft = self._log.write(
                batch, [_WINDOW], windows=collect_set(_WINDOW), timed=count(_WINDOW)
            )
            if draft.seen["timed"] < draft.rows:
                raise ValueError(
                    f"{draft.rows - draft.seen['timed']} rows have no time"
                )
            pending = [(window, len(commits)) for window in draft.seen["windows"]]
            self._log.commit(
                draft, CommitKind.APPEND, label, commits, held=pending, at=time.time()
            )
            self._run_closed()

    def _flush(self, after: timedelta) -> None:
        """Close all pending windows if no rows have arrived for ``after``.

        The flush is committed before processing, so later rows cannot be added to these runs.
        """
        with self._lock:
            self._run_closed()
            commits = self._log.commits()
            arrival_times = [
                part.details["at"]
                for parts in _pending_windows(commits).values()
                for part in parts
            ]
            if (
                arrival_times
                and time.time() - max(arrival_times) >= after.total_seconds()
            ):
                label = f"flush-{len(commits)}"
                self._log.commit(
                    self._log.write(None), CommitKind.APPEND, label, commits, held=[]
                )
                self._run_closed()

    def _run_closed(self) -> None:
        commits = self._log.commits()
        if not (pending := _pending_windows(commits)):
            return
        closed_before = commits_from_last(CommitKind.SETTLE, commits)[0].details.get(
            "closed_before", min(pending)
        )
        watermark = max(
            max(pending) + commits[-1].label.startswith("flush"), closed_before
        )
        runs = [
            WindowRun(
                EPOCH + window * MICROSECOND,
                self._log.read_folders(_window_folders(window, parts), self._schema),
                row_count(parts),
                len(commits) if window < closed_before else 0,
            )
            for window, parts in sorted(pending.items())
            if window < watermark
        ]
        if runs:
            self._process(runs)
            remaining = [
                (w, part.number)
                for w, parts in pending.items()
                if w >= watermark
                for part in parts
            ]
            label = f"closed-{len(commits)}"
            empty_draft = self._log.write(None)
            self._log.commit(
                empty_draft,
                CommitKind.SETTLE,
                label,
                commits,
                held=remaining,
                closed_before=watermark,
            )
            retained_numbers = {number for _, number in remaining}
            processed_commits = {
                part
                for parts in pending.values()
                for part in parts
                if part.number not in retained_numbers
            }
            self._log.release(part.folder for part in processed_commits)


def _pending_windows(commits: Sequence[Commit]) -> dict[int, list[Commit]]:
    """Map each unprocessed window to the commits that contain its rows."""
    pending = defaultdict(list)
    for commit in commits_from_last(CommitKind.SETTLE, commits):
        for window, number in commit.details["held"]:
            pending[window].append(commits[number])
    return pending


def _window_folders(window: int, commits: Sequence[Commit]) -> list[str]:
    return [f"{commit.folder}/{_WINDOW}={window}" for commit in commits]
