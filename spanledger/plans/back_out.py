"""Back out a bad load from the history after later loads have been merged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from spanledger.functions.text import all_not_null
from spanledger.functions.times import add_micros, to_naive_utc, instant
from spanledger.operators.history import (
    build_history,
    next_time_or_open_end,
    filter_valid_events,
)
from spanledger.operators.intervals import join_covering
from spanledger.operators.merge import CUTOFF, OVERLAPPED_AT
from spanledger.operators.skew import KeyBloomFilter, join_lookup, join_summary
from spanledger.operators.timeline import NEXT, Timeline
from spanledger.session import materialize, materialize_counted
from spanledger.sources.history_table import HistoryTable
from spanledger.sources.tables import AppendTable
from spanledger.spec import END, START, HistorySpec


def back_out(
    staged: DataFrame,
    history: HistoryTable,
    loaded_at: datetime,
    audit_table: AppendTable,
    precedence: Sequence[str] | None = None,
) -> None:
    """Revert one load, as if only the other loads retained in ``staged`` had been merged.

    Each of the load's versions still in the history is replaced by that of the latest earlier load
    with the same key and start. If there is none, it is deleted and the previous version is
    extended. Removed versions are first written to ``audit_table``, which also prevents previously
    reverted loads from being restored. Backing out an unknown or already reverted load is a no-op.

    Args:
        precedence: Columns that define arrival order. Defaults to those in the table's spec.
    """
    spec = history.spec if precedence is None else history.spec.decided_by(*precedence)
    label = to_naive_utc(loaded_at).isoformat()
    if history.has(f"without-{label}"):
        return
    reverted_loads = [
        datetime.fromisoformat(c.label)
        for c in audit_table.log.commits()
        if c.label != label
    ]
    active_staged = staged.filter(
        ~col("loaded_at").isin(list(map(instant, reverted_loads)))
    )
    to_revert, revert_count = materialize_counted(
        _find_starts_to_revert(active_staged, spec, loaded_at)
    )
    version_keys = to_revert.select(*spec.version_key)
    bloom_filter = KeyBloomFilter(version_keys, revert_count)

    candidates, _ = bloom_filter.split(history.read(), spec.version_key)
    removed_versions = join_lookup(candidates, version_keys, spec.version_key)
    audit_table.append(
        removed_versions.withColumn("loaded_at", instant(loaded_at)), label
    )
    cutoffs = to_revert.groupBy(*spec.key).agg(
        add_micros(F.min(START), lit(-1)).alias(CUTOFF)
    )
    history.revise(
        cutoffs,
        lambda df: _revert_versions(df, to_revert, bloom_filter, spec),
        f"without-{label}",
    )


def classify_back_out_effects(
    history: DataFrame, removed_versions: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Add the back-out's ``effect`` on each version: ``restored``, ``extended`` or ``kept``."""
    removed_starts = removed_versions.select(
        *spec.key, col(START).alias("withdrawn_start")
    )
    start_ranges = removed_versions.groupBy(*spec.key).agg(
        F.min(START).alias("first"), F.max(START).alias("last")
    )
    candidates = (
        join_summary(history.select(*spec.version_key, END), start_ranges, spec.key)
        .filter((col(START) <= col("last")) & (col(END) > col("first")))
        .drop("first", "last")
    )
    affected = (
        join_covering(removed_starts, candidates, spec.key, "withdrawn_start")
        .groupBy(*spec.version_key)
        .agg(bool_or(col("withdrawn_start") == col(START)).alias("is_restored"))
    )
    effect = when(col("is_restored"), "restored").when(~col("is_restored"), "extended")
    flagged = join_summary(history, affected, spec.version_key, "left")
    return flagged.select(*history.columns, effect.otherwise("kept").alias("effect"))


def _find_starts_to_revert(
    staged: DataFrame, spec: HistorySpec, loaded_at: datetime
) -> DataFrame:
    """Return the version keys last written by the load, each with its ``former`` version, if any.

    Keys and times are enough to identify the previous load for each start. Only those loads'
    versions are rebuilt, and only from that start on, since no version depends on earlier events.
    """
    is_target_load = col("loaded_at") == instant(loaded_at)
    per_load_spec = replace(spec, key=("loaded_at", *spec.key))
    events = filter_valid_events(staged, per_load_spec)
    target_keys = events.filter(is_target_load).select(*spec.key, spec.time)
    candidates, _ = KeyBloomFilter(target_keys, target_keys.count()).split(
        events, target_keys.columns
    )
    former_load = F.max(when(~is_target_load, col("loaded_at")))
    starts = materialize(
        candidates.groupBy(*spec.key, col(spec.time).alias(START))
        .agg(F.max("loaded_at").alias("loaded_at"), former_load.alias("former_load"))
        .filter(is_target_load)
    )
    cutoffs = (
        starts.filter(all_not_null("former_load"))
        .groupBy(col("former_load").alias("loaded_at"), *spec.key)
        .agg(F.min(START).alias(CUTOFF))
    )
    former_events, event_count = materialize_counted(
        join_summary(events, cutoffs, per_load_spec.key).filter(
            col(spec.time) >= col(CUTOFF)
        )
    )
    former_versions = build_history(former_events, per_load_spec, event_count).select(
        *spec.version_key,
        col("loaded_at").alias("former_load"),
        struct("loaded_at", *spec.stored_attributes).alias("former"),
    )
    return starts.join(
        former_versions, [*spec.version_key, "former_load"], "left"
    ).drop("former_load")


def _revert_versions(
    versions: DataFrame,
    to_revert: DataFrame,
    bloom_filter: KeyBloomFilter,
    spec: HistorySpec,
) -> tuple[DataFrame, DataFrame]:
    """Restore former versions. Where there is none, delete the row and extend the previous one.

    Returns:
        The updated rows that may start or end at a reverted start, and all other rows unchanged.
    """
    candidates, unaffected = bloom_filter.split(
        versions, spec.version_key, [*spec.key, END]
    )
    has_former = all_not_null("former")
    restored_attributes = {
        name: when(has_former, col("former")[name]).otherwise(col(name))
        for name in spec.stored_attributes
    }
    remaining = materialize(
        join_lookup(candidates, to_revert, spec.version_key, "left")
        .filter(col("loaded_at").isNull() | has_former)
        .withColumns(restored_attributes)
        .select(*versions.columns)
    )
    deleted_starts = to_revert.filter(~has_former).select(
        *spec.key, col(START).alias(END), "loaded_at"
    )
    flagged = materialize(
        join_lookup(remaining, deleted_starts, [*spec.key, END], "left")
    )
    should_extend = all_not_null("loaded_at")
    starts = flagged.select(*spec.version_key, "loaded_at").unionByName(
        unaffected.select(*spec.version_key), allowMissingColumns=True
    )
    with_next = Timeline.measure(versions, spec.key, START).link(
        starts, (), [should_extend.desc()]
    )
    new_ends = with_next.filter(should_extend).select(*spec.version_key, NEXT)
    updated = join_summary(flagged, new_ends, spec.version_key, "left").withColumns(
        {
            END: when(should_extend, next_time_or_open_end(START)).otherwise(col(END)),
            OVERLAPPED_AT: when(~should_extend, col(OVERLAPPED_AT)),
        }
    )
    return updated.select(*versions.columns), unaffected
