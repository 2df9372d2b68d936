"""Streaming queries that depend on event order.

A late event can fall between any two stored events, so the state is a table of all events, each
linked to its successor. Each bike's latest event is stored separately, and the others are
partitioned by their successor's timestamp. A batch reads the latest events in its buckets, and
older ones only for bikes with late events. Using Spark's state store instead would put all events
for a hot key into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, least, lit, struct, when

from spanledger.functions.text import normalize_status
from spanledger.functions.times import instant
from spanledger.operators.history import with_next_event, filter_valid_events
from spanledger.operators.merge import CUTOFF, compute_cutoffs
from spanledger.operators.skew import join_lookup
from spanledger.operators.timeline import NEXT
from spanledger.schemas import BIKES
from spanledger.session import materialize, materialize_counted, materialize_observed
from spanledger.sources.partitioned import OPEN, PartitionedTable
from spanledger.spec import HistorySpec
from spanledger.streaming.runner import run


def _upsert_linked_events(
    table: PartitionedTable,
    batch: DataFrame,
    spec: HistorySpec,
    lead_cols: Sequence[str],
    label: str,
) -> None:
    """Upsert the batch's deduplicated events and any stored events whose successor changes."""
    state = _, layout = table.state()
    bucket = layout.bucket_of(spec.key)
    event_key = [*spec.key, spec.time]
    batch, metrics = materialize_observed(batch, buckets=collect_set(bucket))
    cutoffs, key_count = materialize_counted(compute_cutoffs(batch, spec))

    def read_with_cutoffs(partitions: list) -> DataFrame:
        return join_lookup(
            table.rows_of(partitions), cutoffs, spec.key, max_lookup_rows=key_count
        )

    latest = read_with_cutoffs(
        layout.select((OPEN, bucket_id) for bucket_id in metrics["buckets"])
    )
    late_partitions = latest.filter(col(spec.time) >= col(CUTOFF)).select(
        layout.period_of(CUTOFF), bucket
    )
    older = read_with_cutoffs(layout.since(late_partitions.distinct().collect()))
    affected = latest.unionByName(
        older.filter(col(NEXT)[spec.time] >= col(CUTOFF))
    ).select(
        *batch.columns,
        col(NEXT).alias("old_next"),
        table.partition_of(layout).alias("stored_in"),
    )
    combined, row_count = materialize_counted(
        affected.unionByName(batch, allowMissingColumns=True)
    )
    has_changed = col("stored_in").isNull() | ~col(NEXT).eqNullSafe(col("old_next"))
    changed = materialize(
        with_next_event(combined, spec, lead_cols, row_count)
        .filter(has_changed)
        .select(*table.schema.names)
    )

    def join_changed(df: DataFrame, how: str) -> DataFrame:
        return join_lookup(df, changed.select(*event_key), event_key, how, row_count)

    outdated = join_changed(combined.filter(col("stored_in").isNotNull()), "left_semi")
    replaced_partitions = layout.select(
        outdated.select("stored_in.*").distinct().collect()
    )
    unchanged = join_changed(table.rows_of(replaced_partitions), "left_anti")
    table.rewrite(state, replaced_partitions, unchanged.unionByName(changed), label)


def maintain_linked_events(
    events: DataFrame,
    spec: HistorySpec,
    lead_cols: Sequence[str],
    root: str,
    every: timedelta | None,
) -> DataFrame:
    """Maintain a table at ``root`` of deduplicated events with their successors' ``lead_cols``."""
    events = filter_valid_events(events, spec).select(
        *spec.key, spec.time, *spec.precedence, *lead_cols
    )
    schema = events.withColumn(NEXT, struct(spec.time, *lead_cols)).schema
    next_time = col(NEXT)[spec.time]
    table = PartitionedTable(
        events.sparkSession, root, schema, spec.key, next_time, [spec.time]
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.has(label := f"batch-{batch_id}"):
            _upsert_linked_events(table, batch, spec, lead_cols, label)

    run(events.writeStream.foreachBatch(upsert_batch), f"{root}/checkpoint", every)
    return table.read()


def matched_rides(
    events: DataFrame,
    root: str,
    longest_ride: timedelta = timedelta(hours=24),
    every: timedelta | None = None,
) -> DataFrame:
    """Return every start, matched if the bike's next event is a stop within ``longest_ride``."""
    linked = maintain_linked_events(
        events, BIKES, ["activity_type", "station_id"], root, every
    )
    next_event = col(NEXT)
    is_matched = (normalize_status(next_event["activity_type"]) == "stop") & (
        next_event["activity_timestamp"] - col("activity_timestamp")
        <= lit(longest_ride)
    )
    return linked.filter(normalize_status("activity_type") == "start").select(
        "bikeid",
        col("activity_timestamp").alias("start_timestamp"),
        col("station_id").alias("start_station_id"),
        is_matched.alias("is_matched"),
        when(is_matched, next_event["activity_timestamp"]).alias("stop_timestamp"),
        when(is_matched, next_event["station_id"]).alias("stop_station_id"),
    )


def find_inactivity_periods(
    events: DataFrame,
    root: str,
    now: datetime,
    longer_than: timedelta = timedelta(hours=48),
    every: timedelta | None = None,
) -> DataFrame:
    """Return the gaps in each bike's events, up to ``now``, that exceed ``longer_than``.

    ``heard_again`` is null if the bike is still inactive.
    """
    linked = maintain_linked_events(events, BIKES, [], root, every)
    next_time = col(NEXT)["activity_timestamp"]
    duration = least(next_time, instant(now)) - col("activity_timestamp")
    return linked.filter(duration > lit(longer_than)).select(
        "bikeid",
        col("activity_timestamp").alias("silent_from"),
        when(next_time < instant(now), next_time).alias("heard_again"),
    )
