"""Incrementally update the history table from a stream.

The history table is the only state. There is no watermark, so late events are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spanledger.operators.history import filter_invalid_events
from spanledger.operators.ingest import conform_events
from spanledger.plans.merging import merge_loads
from spanledger.schemas import EVENT
from spanledger.sources.batches import split_batches
from spanledger.sources.commits import CommitLog
from spanledger.sources.warehouse import Warehouse
from spanledger.streaming.landing import build_record_writer, stream_landed_records
from spanledger.streaming.runner import LOAD_INTERVAL, run, running
from spanledger.streaming.windows import TumblingWindowBuffer, WindowRun

_ARRIVED_EVENT = f"seq bigint, arrived_at timestamp_ntz, {EVENT}"


def events_to_history(
    events: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> bool:
    """Merge a stream of typed events with ``seq`` and ``loaded_at``, committing once per load.

    Returns:
        False, without doing any work, if another run is active.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejects = filter_invalid_events(batch_df, warehouse.history.spec)
        warehouse.quarantine.keep_rows(rejects, "events", "seq")
        with split_batches(batch_df, col("loaded_at")) as loads:
            merge_loads(loads, warehouse.history, f"events-{batch_id}")

    with warehouse.lease() as has_lease:
        if has_lease:
            run(
                events.writeStream.foreachBatch(merge_batch),
                warehouse.checkpoint("events"),
                every,
            )
        return has_lease


def records_to_history(
    records: DataFrame,
    landing_root: str,
    warehouse: Warehouse,
    interval: timedelta = LOAD_INTERVAL,
    every: timedelta | None = None,
    flush: bool = False,
) -> bool:
    """Run the full pipeline: land raw records as files, load the new files and merge their events.

    Landing and merging are separate queries, so a long merge does not block landing. Records are
    grouped into tumbling windows of length ``interval`` on ``arrived_at``, and each window is merged
    as one batch once it closes. ``flush`` signals the end of input, which also closes the last window.

    Returns:
        False, without doing any work, if another run is active.
    """

    def parse_and_validate(landed: DataFrame) -> DataFrame:
        conformed_df = conform_events(landed, "payload")
        valid_df, _ = warehouse.quarantine.sift(
            conformed_df, "shard", "sequence_no", "payload"
        )
        return valid_df.withColumnRenamed("sequence_no", "seq")

    def merge_windows(window_runs: Sequence[WindowRun]) -> None:
        with warehouse.history.backlog():
            for window in window_runs:
                merge_loads([window], warehouse.history, f"records-{window.run_no}")

    with warehouse.lease() as has_lease:
        if not has_lease:
            return False
        landing_writer = build_record_writer(records, landing_root)
        with running(
            landing_writer, warehouse.checkpoint("landing"), every
        ) as landing_query:
            if every is None:
                landing_query.awaitTermination()
            landed_records = stream_landed_records(warehouse.spark, landing_root)
            checkpoint = warehouse.checkpoint("records")
            buffer_log = CommitLog(warehouse.spark, f"{checkpoint}/held")
            buffer = TumblingWindowBuffer(
                buffer_log, _ARRIVED_EVENT, "arrived_at", interval, merge_windows
            )
            buffer.follow(
                landed_records,
                checkpoint,
                every,
                flush,
                parse_and_validate,
                landing_query,
            )
        return True
