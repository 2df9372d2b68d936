"""Scheduled ingestion: notifications to manifests, manifests to staging, staging to history.

The queue is any stream of ``message_id``, ``sent_at`` and ``body``. Messages are buffered until
their tumbling window has closed and been processed, and are replayed after a failure. Every step
is keyed by its run name, so a retry skips completed steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import timedelta
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_replace

from spanledger.operators.notifications import (
    parse_notifications,
    parse_manifest_entries,
)
from spanledger.plans.loading import fetch_manifests, stage_events
from spanledger.plans.merging import merge_staging
from spanledger.schemas import QUEUE_MESSAGE
from spanledger.sources.commits import CommitLog
from spanledger.sources.landing import LandingArea
from spanledger.sources.manifests import ManifestFolder
from spanledger.sources.warehouse import Warehouse
from spanledger.streaming.runner import LOAD_INTERVAL
from spanledger.streaming.windows import TumblingWindowBuffer, WindowRun

# Maximum number of runs whose files are fetched together when processing a backlog.
_MAX_RUNS_PER_BATCH = 12


def _format_run_name(run: WindowRun) -> str:
    """Return a name such as ``2024-05-06T093000_000000``. Late messages get a separate run."""
    return f"{run.start.isoformat().replace(':', '')}_{run.run_no:06d}"


def _store_manifests(
    runs: Sequence[WindowRun], manifests: ManifestFolder, decode_keys: bool
) -> None:
    # Use the run name as the message ID so that all runs can be parsed in a single pass.
    tagged_dfs = (
        run.rows.withColumn("message_id", lit(_format_run_name(run))) for run in runs
    )
    url = coalesce("decoded_url", "url") if decode_keys else col("url")
    files = parse_notifications(reduce(DataFrame.union, tagged_dfs))
    manifests.store(files.select(col("message_id").alias("name"), url.alias("url")))


def drain_queue(
    messages: DataFrame,
    manifests: ManifestFolder,
    checkpoint: str,
    interval: timedelta = LOAD_INTERVAL,
    every: timedelta | None = None,
    decode_keys: bool = False,
    flush: bool = False,
) -> None:
    """Store one manifest for each closed window whose messages reference at least one file.

    Args:
        decode_keys: URL-decode object keys, for stores that encode them in notifications.
        flush: Treat the queue as complete and close its last window too.
    """

    def store_runs(runs: Sequence[WindowRun]) -> None:
        for run_batch in batched(runs, _MAX_RUNS_PER_BATCH):
            _store_manifests(run_batch, manifests, decode_keys)

    manifests.root.make_folder()
    buffer_log = CommitLog(manifests.spark, f"{checkpoint}/held")
    buffer = TumblingWindowBuffer(
        buffer_log, QUEUE_MESSAGE, "sent_at", interval, store_runs
    )
    buffer.follow(messages, checkpoint, every, flush)


def read_drained_files(manifests: ManifestFolder) -> DataFrame:
    """Read the entries stored by :func:`drain_queue`, with their window start and manifest URI."""
    start = regexp_replace("manifest_key", r"T(\d\d)(\d\d)([\d.]+)_.*", " $1:$2:$3")
    return parse_manifest_entries(manifests.read_stored()).select(
        start.cast("timestamp_ntz").alias("batch_start"),
        "url",
        "mandatory",
        concat(lit(f"{manifests.root.uri}/"), "manifest_key").alias("manifest_uri"),
    )


def load_and_merge(
    messages: DataFrame,
    landing: LandingArea,
    warehouse: Warehouse,
    interval: timedelta = LOAD_INTERVAL,
    every: timedelta | None = None,
    keep_staged: bool = False,
    decode_keys: bool = False,
    flush: bool = False,
) -> bool:
    """For each closed window of messages, oldest first, store a manifest, load it and merge.

    Processing a backlog or restarting mid-window produces the same history as on-time runs. A run
    with a missing file loads nothing and is recorded in ``warehouse.load_failures``; later runs
    continue.

    Args:
        every: Run continuously and poll the queue at this interval. By default, catch up and stop.
        keep_staged: Flag merged rows and keep them, instead of truncating staging.
        decode_keys: URL-decode object keys, for stores that encode them in notifications.
        flush: Treat the queue as complete and close its last window too.

    Returns:
        False if the load was skipped because another run holds the lease, otherwise True.
    """
    manifests = ManifestFolder(warehouse.spark, warehouse.path("manifests"))
    staging = warehouse.staging
    history = warehouse.history

    def process_run_batch(runs: Sequence[WindowRun]) -> None:
        _store_manifests(runs, manifests, decode_keys)
        names = [name for name in map(_format_run_name, runs) if manifests.has(name)]
        fetch_context = nullcontext()
        if unstaged_names := [name for name in names if not staging.has(name)]:
            labels = {manifests.key(name): name for name in names}
            fetch_context = fetch_manifests(
                manifests.read_stored(*names), landing, warehouse, labels
            )
        with fetch_context as events:
            for run in runs:
                if (name := _format_run_name(run)) in unstaged_names:
                    run_events = events.filter(
                        col("manifest_key") == manifests.key(name)
                    )
                    stage_events(run_events, warehouse, name, run.start)
                merge_staging(staging, history, warehouse.quarantine, keep_staged)

    def process_runs(runs: Sequence[WindowRun]) -> None:
        with history.backlog():
            for run_batch in batched(runs, _MAX_RUNS_PER_BATCH):
                process_run_batch(run_batch)

    with warehouse.lease() as lease_acquired:
        if lease_acquired:
            checkpoint = warehouse.checkpoint("queue")
            buffer_log = CommitLog(warehouse.spark, f"{checkpoint}/held")
            buffer = TumblingWindowBuffer(
                buffer_log, QUEUE_MESSAGE, "sent_at", interval, process_runs
            )
            buffer.follow(messages, checkpoint, every, flush)
        return lease_acquired
