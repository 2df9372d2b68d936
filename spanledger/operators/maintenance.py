"""Audit and repair history inconsistencies caused by late events, retries and legacy loaders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from spanledger.functions.text import all_of, all_not_null
from spanledger.functions.times import open_end
from spanledger.operators.history import next_time_or_open_end
from spanledger.operators.intervals import merge_periods, filter_valid_periods
from spanledger.operators.skew import join_summary, keep_first_per_group
from spanledger.operators.timeline import Timeline
from spanledger.schemas import REJECT_REASON
from spanledger.session import materialize
from spanledger.spec import END, START, HistorySpec

_VIOLATION_COLUMNS = (
    "null_bounds",
    "empty_rows",
    "repeated_starts",
    "overlap_rows",
    "gaps",
)


def audit_history(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count integrity violations in each key's version chain and flag valid keys as ``is_sound``.

    Rows with a null bound or a non-positive duration are counted separately and excluded from the
    other checks. All rows with a null key form one group, which always fails the audit.
    """
    has_duration = col(START) < col(END)
    row_counts = history.groupBy(*key).agg(
        count("*").alias("history_rows"),
        count_if(has_duration.isNull()).alias("null_bounds"),
        count_if(~has_duration).alias("empty_rows"),
        count_if(has_duration & (col(END) == open_end())).alias("open_rows"),
    )
    counts = row_counts.unionByName(
        _count_chain_violations(history.filter(has_duration), key),
        allowMissingColumns=True,
    )
    totals = [
        coalesce(F.sum(c), lit(0)).alias(c) for c in counts.columns if c not in key
    ]
    has_no_violations = all_of(col(name) == 0 for name in _VIOLATION_COLUMNS)
    is_sound = all_not_null(*key) & (col("open_rows") == 1) & has_no_violations
    return counts.groupBy(*key).agg(*totals).withColumn("is_sound", is_sound)


def _count_chain_violations(periods: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count duplicate starts, overlaps and gaps per key in one sweep over the interval bounds.

    A row has no overlap if and only if its own start is the last start before its end. Among rows
    with the same end, only those with the latest start can qualify.
    """
    at_start = col("at") == col(START)
    bounds = (
        periods.groupBy(*key, START, END)
        .agg(count("*").alias("rows"))
        .withColumn("at", explode(array(START, END)))
        .groupBy(*key, "at")
        .agg(
            F.sum(when(at_start, col("rows"))).alias("starting"),
            F.max(when(at_start, col(END))).alias("reach"),
            F.max(when(~at_start, col(START))).alias("youngest_start"),
            max_by("rows", when(~at_start, col(START))).alias("youngest_rows"),
        )
    )
    is_start = all_not_null("starting")
    cumulative = Timeline.measure(
        periods.withColumn("at", col(START)), key, "at"
    ).accumulate(
        bounds,
        {
            "reach": (F.max, col("reach")),
            "last_start": (F.max, when(is_start, col("at"))),
        },
        include_current=False,
    )
    non_overlapping = when(
        col("youngest_start") == col("last_start"), col("youngest_rows")
    )
    return cumulative.groupBy(*key).agg(
        (F.sum("starting") - count("starting")).alias("repeated_starts"),
        (F.sum("starting") - F.sum(non_overlapping)).alias("overlap_rows"),
        count_if(is_start & (col("at") > col("reach"))).alias("gaps"),
    )


def _descending_order(columns: Sequence[str]) -> list[Column]:
    return [desc_nulls_last(name) for name in (END, *columns)]


def link_versions(
    history: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key and start, then link each row to the next start.

    The row with the latest end is kept, with ties broken by ``columns`` in descending order.
    """
    versions = history.filter(all_not_null(*key, START)).select(
        *key, START, END, *columns
    )
    return Timeline.measure(versions, key, START).link(
        versions, carry, _descending_order(columns)
    )


def repair_history(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rebuild a contiguous history per key: one row per start, each ending at the next start."""
    linked = link_versions(history, spec.key, spec.stored_attributes)
    return linked.withColumn(END, next_time_or_open_end(START)).select(
        *spec.history_columns
    )


def find_rows_dropped_by_repair(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the distinct rows that :func:`repair_history` drops, with a reason and ``copies``."""
    has_version_key = all_not_null(*spec.version_key)
    duplicates = (
        history.groupBy(*spec.version_key)
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
    )
    candidates = materialize(
        join_summary(history, duplicates, spec.version_key, "left")
        .filter(~has_version_key | all_not_null("rows"))
        .groupBy(*spec.history_columns)
        .agg(count("*").alias("copies"))
    )
    deduplicated = keep_first_per_group(
        candidates.filter(has_version_key),
        spec.version_key,
        _descending_order(spec.stored_attributes),
    )
    reason = (
        when(has_version_key, "repeated_start")
        .when(all_not_null(*spec.key), "no_start")
        .otherwise("no_key")
    )
    return (
        candidates.unionByName(deduplicated.withColumn("copies", lit(-1)))
        .groupBy(*spec.history_columns)
        .agg(reason.alias(REJECT_REASON), F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )


def compact_history(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge overlapping or adjacent versions that have identical attributes."""
    merged = merge_periods(
        filter_valid_periods(history, spec.key), [*spec.key, *spec.stored_attributes]
    )
    return merged.select(*spec.history_columns, "merged_rows")


def fix_swapped_columns(
    df: DataFrame, group_col: str, col_a: str, col_b: str
) -> DataFrame:
    """Swap two columns' values where the reversed pair is more common within ``group_col``.

    This is a majority vote, so no valid value ranges are needed. Adds a ``was_swapped`` column.
    """
    is_ascending = col(col_a) < col(col_b)
    sorted_pair = {"low": least(col_a, col_b), "high": greatest(col_a, col_b)}
    with_pairs = df.withColumns({**sorted_pair, "ascending": is_ascending})
    minority_orderings = (
        with_pairs.filter(all_not_null(group_col, "ascending"))
        .groupBy(group_col, *sorted_pair)
        .agg(
            count_if("ascending").alias("up"), count_if(~col("ascending")).alias("down")
        )
        .filter((least("up", "down") > 0) & (col("up") != col("down")))
        .select(
            group_col,
            *sorted_pair,
            (col("up") < col("down")).alias("wrong_if_ascending"),
        )
    )
    was_swapped = coalesce(col("ascending") == col("wrong_if_ascending"), lit(False))

    def swap_if_needed(target_col: str, other_col: str) -> Column:
        value = when(was_swapped, col(other_col)).otherwise(col(target_col))
        return value.cast(df.schema[target_col].dataType)

    return (
        join_summary(with_pairs, minority_orderings, [group_col, *sorted_pair], "left")
        .withColumns(
            {col_a: swap_if_needed(col_a, col_b), col_b: swap_if_needed(col_b, col_a)}
        )
        .select(*df.columns, was_swapped.alias("was_swapped"))
    )
