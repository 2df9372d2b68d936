"""Merge batches of events into an existing history.

The rules are:

* Each deduplicated event becomes a version, replacing all stored rows with its key and start.
* New versions end at the key's next start, stored or new, or stay open if there is none.
* So do stored rows of positive duration that end after the key's earliest event, its *cutoff*.
* All other rows are left unchanged, even if they are invalid.

Events may therefore arrive arbitrarily late, and merging a batch is idempotent.

Each batch is first built into its own history and unioned with the stored rows, with ``BATCH``
identifying the source. Most of its versions are already correct. :func:`plan_patches` then uses
only keys and bounds to find the starts where the two conflict, and :func:`apply_patches` resolves
them. There is roughly one patch per key and per late event, so patches can usually be broadcast.
Patching several batches at once gives the same result as patching them sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from spanledger.functions.text import all_not_null
from spanledger.functions.times import add_micros, open_end
from spanledger.operators.history import (
    build_history,
    next_time_or_open_end,
    filter_valid_events,
)
from spanledger.operators.skew import (
    KeyBloomFilter,
    LookupJoin,
    fits_broadcast,
    join_lookup,
    join_summary,
)
from spanledger.operators.timeline import NEXT, TIME_AFTER, TIME_BEFORE, Timeline
from spanledger.session import materialize, materialize_counted, materialize_observed
from spanledger.spec import END, START, HistorySpec

BATCH = "batch_no"
CUTOFF = "cutoff"
NEW_END = "new_end"
LATEST_BATCH = "newest_batch_no"
OVERLAPPED_AT = "overlapped_at"


def compute_cutoffs(events: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each key's earliest event time as ``CUTOFF``."""
    return (
        filter_valid_events(events, spec)
        .groupBy(*spec.key)
        .agg(F.min(spec.time).alias(CUTOFF))
    )


def _ends_after_cutoff(end_col: str = END) -> Column:
    return (col(end_col) > col(START)) & (col(end_col) > col(CUTOFF))


def is_open() -> Column:
    """Return whether a version is open-ended (current). The result is never null."""
    return col(END).eqNullSafe(open_end())


def reach() -> Column:
    """Return the exclusive upper bound on event times that can affect a version."""
    return greatest(END, add_micros(START, lit(1)))


def find_overlaps(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Find starts where a row ends after the key's next start, returned as ``OVERLAPPED_AT``.

    Recording this on the rows lets a merge skip rows that end before its cutoff.
    """
    bounds = history.filter(all_not_null(*spec.version_key)).select(
        *spec.version_key, END
    )
    timeline = Timeline.measure(bounds, spec.key, START)
    if timeline.crowded:
        bounds = bounds.groupBy(*spec.version_key).agg(F.max(END).alias(END))
    next_start = col(TIME_AFTER)
    is_overlapped = (col(START) < next_start) & (next_start < col(END))
    overlapped = timeline.neighbours(bounds, END).filter(is_overlapped)
    return overlapped.select(*spec.version_key, next_start.alias(OVERLAPPED_AT))


def _find_rows_from_cutoff(
    stored: DataFrame, cutoffs: DataFrame, key: Sequence[str], max_keys: int
) -> DataFrame:
    """For each key in ``cutoffs``, return all rows from the first that spans or follows the cutoff."""
    join_stored = LookupJoin(stored, key)
    lower_bounds = (
        join_stored(cutoffs, max_lookup_rows=max_keys)
        .filter((col(END) > col(CUTOFF)) | (col(START) >= col(CUTOFF)))
        .groupBy(*key, CUTOFF)
        .agg(F.min(START).alias("horizon"))
    )
    joined = join_stored(lower_bounds, max_lookup_rows=max_keys)
    return joined.filter(col(START) >= col("horizon")).drop("horizon")


def _select_affected_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows that ``incoming`` can affect, with their ``CUTOFF``.

    The batch's keys are broadcast so that all other rows are filtered out in the scan stage. If
    there are too many keys to broadcast, keys with in-order events use only their open rows, and
    the full search is limited to keys with late events or an inconsistent history.
    """
    stored = stored.filter(all_not_null(*key, START))
    cutoffs, key_count = materialize_counted(
        incoming.groupBy(*key).agg(F.min(START).alias(CUTOFF))
    )
    if fits_broadcast(cutoffs.withColumn("horizon", col(CUTOFF)), key_count):
        return _find_rows_from_cutoff(stored, cutoffs, key, key_count)

    closed_until = when(~is_open(), reach())
    key_bounds = stored.groupBy(*key).agg(
        F.max(closed_until).alias("closed_until"),
        F.min(when(is_open(), col(START))).alias("open_since"),
    )
    needs_search = (col("closed_until") > least(CUTOFF, "open_since")).eqNullSafe(True)
    keys, metrics = materialize_observed(
        cutoffs.join(key_bounds, list(key)), searched=count_if(needs_search)
    )
    in_order_keys = keys.filter(~needs_search).select(*key, CUTOFF)
    search_keys = keys.filter(needs_search).select(*key, CUTOFF)
    open_rows = join_lookup(stored.filter(is_open()), in_order_keys, key)
    return open_rows.unionByName(
        _find_rows_from_cutoff(stored, search_keys, key, metrics["searched"])
    )


def _union_stored_and_incoming(affected: DataFrame, incoming: DataFrame) -> DataFrame:
    incoming = incoming.withColumns(
        {CUTOFF: col(START), OVERLAPPED_AT: lit(None).cast("timestamp_ntz")}
    )
    return affected.unionByName(incoming, allowMissingColumns=True)


def _aggregate_by_start(rows: DataFrame, spec: HistorySpec, *aggs: Column) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in (CUTOFF, OVERLAPPED_AT))
    return rows.groupBy(*spec.version_key).agg(*min_aggs, *aggs)


def _recompute_ends(rows: DataFrame, spec: HistorySpec, *aggs: Column) -> DataFrame:
    """Group stored and incoming rows by key and start, computing ``aggs`` and ``NEW_END``."""
    starts, start_count = materialize_counted(_aggregate_by_start(rows, spec, *aggs))
    linked = Timeline.measure(starts, spec.key, START, start_count).link(starts)
    return linked.withColumn(
        NEW_END, least(next_time_or_open_end(START), OVERLAPPED_AT)
    )


def _recompute_mismatched_ends(
    rows: DataFrame, spec: HistorySpec, *aggs: Column
) -> DataFrame:
    """Like :func:`_recompute_ends`, but may omit starts whose only row has the correct end.

    This applies to nearly all starts, so only their bounds are shuffled, and only once.
    """
    bounds, row_count = materialize_counted(
        rows.select(*spec.version_key, END, BATCH, CUTOFF, OVERLAPPED_AT)
    )
    timeline = Timeline.measure(bounds, spec.key, START, row_count)
    if timeline.crowded:
        return _recompute_ends(bounds, spec, *aggs)
    is_first, is_last = (
        ~col(START).eqNullSafe(col(name)) for name in (TIME_BEFORE, TIME_AFTER)
    )
    next_start = when(is_last, coalesce(TIME_AFTER, open_end()))
    needs_new_end = _ends_after_cutoff() & (
        col(END) != least(next_start, OVERLAPPED_AT)
    )
    conflicts = timeline.neighbours(bounds).filter(~is_first | ~is_last | needs_new_end)
    starts = _aggregate_by_start(
        conflicts, spec, *aggs, F.max(next_start).alias(NEW_END)
    )
    return starts.withColumn(NEW_END, least(NEW_END, OVERLAPPED_AT))


def plan_patches(
    affected: DataFrame, incoming: DataFrame, spec: HistorySpec, *aggs: Column
) -> DataFrame:
    """Return one patch per start where ``incoming`` replaces a row or an end needs updating.

    Args:
        affected: The stored rows that may change, with ``BATCH`` and their key's ``CUTOFF``. For
            each, either the row at its next start must be included or ``OVERLAPPED_AT`` must be set.
        incoming: The separately built histories of one or more batches, each with a higher ``BATCH``.
        aggs: Additional aggregates over the bounds and ``BATCH`` of each start's rows.

    Returns:
        A DataFrame that includes the key and start, ``LATEST_BATCH`` (the latest batch with a row
        at that start), ``NEW_END`` and ``CUTOFF``.
    """
    updatable_end = when(_ends_after_cutoff(), col(END))
    starts = _recompute_mismatched_ends(
        _union_stored_and_incoming(affected, incoming),
        spec,
        *aggs,
        F.min(BATCH).alias("oldest"),
        F.max(BATCH).alias(LATEST_BATCH),
        F.min(updatable_end).alias("least_end"),
        F.max(updatable_end).alias("greatest_end"),
    )
    has_replacement = col("oldest") < col(LATEST_BATCH)
    needs_new_end = (col("least_end") != col(NEW_END)) | (
        col("greatest_end") != col(NEW_END)
    )
    return starts.filter(has_replacement | needs_new_end)


def apply_patches(
    rows: DataFrame, patches: DataFrame, spec: HistorySpec, max_patches: int
) -> DataFrame:
    """Apply patches to the stored and incoming rows to produce a single history.

    No rows are shuffled if the patches can be broadcast. Otherwise a Bloom filter of their version
    keys is broadcast, and only the rows that pass it are shuffled.
    """
    key = spec.version_key
    patches = patches.select(*key, LATEST_BATCH, NEW_END, CUTOFF)
    if fits_broadcast(patches, max_patches):
        joined = join_lookup(rows, patches, key, "left", max_patches)
    else:
        candidates, unmatched = KeyBloomFilter(patches.select(*key), max_patches).split(
            rows, key
        )
        joined = join_lookup(candidates, patches, key, "left").unionByName(
            unmatched, allowMissingColumns=True
        )
    return (
        joined.filter(col(LATEST_BATCH).isNull() | (col(BATCH) >= col(LATEST_BATCH)))
        .withColumn(END, when(_ends_after_cutoff(), col(NEW_END)).otherwise(col(END)))
        .select(*rows.columns)
    )


def merge_history(
    history: DataFrame, events: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Merge ``events`` as a single batch and return the full updated history."""
    stored = history.select(*spec.history_columns, lit(0).alias(BATCH))
    incoming = materialize(build_history(events, spec)).withColumn(BATCH, lit(1))
    affected = _select_affected_rows(stored, incoming, spec.key)
    patches, patch_count = materialize_counted(plan_patches(affected, incoming, spec))
    return apply_patches(stored.unionByName(incoming), patches, spec, patch_count).drop(
        BATCH
    )


def build_change_feed(
    history: DataFrame, events: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the change a merge would make at each start: ``insert``, ``replace`` or ``move_end``.

    ``old_end`` is the latest end stored at that start, and ``new_end`` is the end after the merge.
    """
    pending = filter_valid_events(events, spec).select(
        *spec.key, col(spec.time).alias(START), lit(True).alias("is_pending")
    )
    affected = _select_affected_rows(
        history.withColumn("is_pending", lit(False)), pending, spec.key
    )
    starts = _recompute_ends(
        _union_stored_and_incoming(affected, pending),
        spec,
        bool_and("is_pending").alias("inserts"),
        bool_or("is_pending").alias("replaces"),
        F.max(END).alias("old_end"),
    )
    change_type = (
        when(col("inserts"), "insert")
        .when(col("replaces"), "replace")
        .when(
            _ends_after_cutoff("old_end") & (col("old_end") != col(NEW_END)), "move_end"
        )
    )
    feed = starts.select(
        *spec.version_key, change_type.alias("change_type"), "old_end", NEW_END
    )
    return feed.filter(all_not_null("change_type"))


def find_late_events(
    events: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the events at or before their key's latest stored start."""
    latest_starts = history.groupBy(*spec.key).agg(F.max(START).alias("latest_start"))
    return (
        join_summary(filter_valid_events(events, spec), latest_starts, spec.key)
        .filter(col(spec.time) <= col("latest_start"))
        .select(*events.columns)
    )
