"""Build SCD Type 2 history from a batch of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from spanledger.functions.text import all_not_null
from spanledger.functions.times import open_end
from spanledger.operators.skew import keep_first_per_group
from spanledger.operators.timeline import NEXT, Timeline
from spanledger.schemas import REJECT_REASON
from spanledger.spec import END, START, HistorySpec


def filter_valid_events(events: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return events with non-null key and time columns. Only these can become versions."""
    return events.filter(all_not_null(*spec.key, spec.time))


def filter_invalid_events(events: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return events with a null key or time column, rejected as ``no_key`` or ``no_time``."""
    reason = when(all_not_null(*spec.key), "no_time").otherwise("no_key")
    return events.filter(~all_not_null(*spec.key, spec.time)).withColumn(
        REJECT_REASON, reason
    )


def deduplicate_events(events: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keep the highest-precedence event per key and time, with the group size in ``copies``."""
    dedup_key = [*spec.key, spec.time]
    precedence_cols = spec.precedence or spec.attributes
    other_cols = [
        name for name in events.columns if name not in (*dedup_key, *precedence_cols)
    ]
    return (
        filter_valid_events(events, spec)
        .groupBy(*dedup_key)
        .agg(
            F.max(struct(*precedence_cols, *other_cols)).alias("winner"),
            count("*").alias("copies"),
        )
        .select(*dedup_key, "winner.*", "copies")
        .select(*events.columns, "copies")
    )


def get_earliest_events(events: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the earliest event for each key, breaking ties by precedence."""
    return keep_first_per_group(
        filter_valid_events(events, spec), spec.key, [spec.time, *spec.winner_first]
    )


def with_next_event(
    events: DataFrame,
    spec: HistorySpec,
    lead_cols: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Deduplicate events and add a ``NEXT`` struct with the next event's time and ``lead_cols``.

    Args:
        max_rows: Upper bound on the number of events, if known. Avoids counting them.
    """
    events = filter_valid_events(events, spec)
    timeline = Timeline.measure(events, spec.key, spec.time, max_rows)
    return timeline.link(events, lead_cols, spec.winner_first)


def backfill_from_next_event(
    events: DataFrame, spec: HistorySpec, max_rows: int | None = None
) -> DataFrame:
    """Add ``NEXT`` and backfill null ``spec.filled`` attributes from the next event.

    Only the next event's original value is used: later events say too little about the current one.
    """
    fill_exprs = {name: coalesce(name, col(NEXT)[name]) for name in spec.filled}
    return with_next_event(events, spec, spec.filled, max_rows).withColumns(fill_exprs)


def next_time_or_open_end(time_col: str) -> Column:
    """Return the timestamp in ``NEXT``, or the open-end sentinel if there is no next row."""
    return coalesce(col(NEXT)[time_col], open_end())


def build_history(
    events: DataFrame, spec: HistorySpec, max_rows: int | None = None
) -> DataFrame:
    """Build one version per deduplicated event, even if unchanged, ending at the next event."""
    return backfill_from_next_event(events, spec, max_rows).select(
        *spec.key,
        col(spec.time).alias(START),
        next_time_or_open_end(spec.time).alias(END),
        *(col(name).alias(spec.stored_name(name)) for name in spec.attributes),
    )


def build_change_history(events: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build one version per run of unchanged attributes, with its event count in ``sightings``."""
    events = filter_valid_events(events, spec)
    timeline = Timeline.measure(events, spec.key, spec.time)
    states = events.withColumn("state", struct(*spec.attributes))
    with_next_state = timeline.link(states, ["state"], spec.winner_first)
    is_run_end = ~col(NEXT)["state"].eqNullSafe(col("state"))
    with_run_end = timeline.accumulate(
        with_next_state,
        {END: (F.min, when(is_run_end, next_time_or_open_end(spec.time)))},
        backward=True,
    )
    return (
        with_run_end.groupBy(*spec.key, END, *spec.attributes)
        .agg(F.min(spec.time).alias(START), count("*").alias("sightings"))
        .withColumnsRenamed(dict(spec.renamed))
        .select(*spec.history_columns, "sightings")
    )
