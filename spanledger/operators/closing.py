"""Individual steps of a classic SCD Type 2 load: close, delete and insert.

These suit a downstream database maintained with ``UPDATE``, ``DELETE`` and ``INSERT``. When the
history is valid and all events are newer than it, they give the same result as
:func:`spanledger.operators.merge.merge_history`, which also handles late and duplicate events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from spanledger.operators.intervals import covers
from spanledger.operators.merge import CUTOFF, compute_cutoffs
from spanledger.operators.skew import join_summary
from spanledger.spec import END, HistorySpec


def get_closing_rows(
    history: DataFrame, events: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return versions active at their key's first event, closed at that time, with ``old_end``."""
    return (
        join_summary(history, compute_cutoffs(events, spec), spec.key)
        .filter(covers(col(CUTOFF)))
        .withColumns({"old_end": col(END), END: col(CUTOFF)})
        .select(*spec.history_columns, "old_end")
    )


def close_versions(
    history: DataFrame, events: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the full history, closing the versions active at each key's first event time."""
    new_end = when(covers(col(CUTOFF)), col(CUTOFF)).otherwise(col(END))
    return (
        join_summary(history, compute_cutoffs(events, spec), spec.key, "left")
        .withColumn(END, new_end)
        .select(*spec.history_columns)
    )


def drop_superseded(
    history: DataFrame, closing_rows: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Drop history rows that match a closing row on key and start time."""
    version_keys = closing_rows.select(*spec.version_key).distinct()
    remaining_versions = join_summary(
        history, version_keys, spec.version_key, "left_anti"
    )
    return remaining_versions.select(*spec.history_columns)


def union_versions(left: DataFrame, right: DataFrame, spec: HistorySpec) -> DataFrame:
    """Union two sets of versions by column name, so columns of the same type cannot be swapped."""
    return left.select(*spec.history_columns).unionByName(
        right.select(*spec.history_columns)
    )
