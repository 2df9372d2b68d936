"""Reconcile staged events with the history and maintain their ``processed`` flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from spanledger.functions.text import all_not_null
from spanledger.operators.skew import join_lookup, join_summary
from spanledger.session import materialize
from spanledger.spec import START, HistorySpec

PROCESSED = "processed"


def is_unprocessed() -> Column:
    """Return whether the ``processed`` flag is null or false."""
    return col(PROCESSED).isNull() | (col(PROCESSED) == lit(False))


def unprocessed(staged: DataFrame) -> DataFrame:
    """Return the staged rows that are waiting to be merged."""
    return staged.filter(is_unprocessed())


def _stored_starts(history: DataFrame, spec: HistorySpec) -> DataFrame:
    return history.select(*spec.key, col(START).alias(spec.time)).distinct()


def filter_loaded_events(
    staged: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the staged rows whose key and time match the start of a stored version."""
    loaded = join_lookup(
        staged, _stored_starts(history, spec), [*spec.key, spec.time], "left_semi"
    )
    return loaded.select(*staged.columns)


def mark_processed(
    staged: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Mark rows that match a version's start (``in_history``) as processed; others keep their flag."""
    starts = _stored_starts(history, spec).withColumn("in_history", lit(True))
    return (
        join_lookup(staged, starts, [*spec.key, spec.time], "left")
        .withColumn(PROCESSED, coalesce("in_history", PROCESSED))
        .select(*staged.columns, all_not_null("in_history").alias("in_history"))
    )


def filter_pending_or_lost(
    staged: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return staged rows that are pending (unprocessed) or lost (processed but not in the history)."""
    is_processed = col(PROCESSED).eqNullSafe(True)
    join_keys = [*spec.key, spec.time]
    lost = join_lookup(
        staged.filter(is_processed),
        _stored_starts(history, spec),
        join_keys,
        "left_anti",
    )
    return staged.filter(~is_processed).unionByName(lost)


def _check_content_matches(
    events: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Set ``agrees`` on distinct events (key, time, ``content``) that match a version at that start.

    To avoid pairwise comparison, each version is masked with the null patterns of the events at its
    start, which reduces the match to an equi-join.
    """
    join_keys = [*spec.key, spec.time]
    null_flags = {
        f"lacks_{name}": col("content")[name].isNull() for name in spec.filled
    }
    null_patterns = (
        events.withColumns(null_flags).select(*join_keys, *null_flags).distinct()
    )

    def apply_null_mask(name: str) -> Column:
        value = col(spec.stored_name(name))
        if name in spec.filled:
            value = when(~col(f"lacks_{name}"), value)
        return value.alias(name)

    masked_versions = (
        join_summary(
            history.withColumnRenamed(START, spec.time), null_patterns, join_keys
        )
        .select(
            *join_keys, struct(*map(apply_null_mask, spec.attributes)).alias("content")
        )
        .distinct()
        .withColumn("agrees", lit(True))
    )
    return events.join(masked_versions, [*join_keys, "content"], "left").fillna(
        {"agrees": False}
    )


def reconcile(staged: DataFrame, history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Reconcile each staged row with the history and add the result as ``finding``.

    A row with a null key or time is ``unusable``. If no version starts at its key and time, it is
    ``lost`` when marked processed and ``pending`` otherwise. If any do, it is ``stored`` when one of
    them has matching attributes and ``differs`` otherwise. A null in a filled attribute matches any
    value.
    """
    match_cols = [*spec.key, spec.time, "content"]
    events = staged.withColumn("content", struct(*spec.attributes))
    loaded = materialize(
        filter_loaded_events(events.select(*match_cols), history, spec).distinct()
    )
    finding = (
        when(~all_not_null(*spec.key, spec.time), "unusable")
        .when(col("agrees"), "stored")
        .when(~col("agrees"), "differs")
        .when(col(PROCESSED), "lost")
        .otherwise("pending")
    )
    checked = join_lookup(
        events, _check_content_matches(loaded, history, spec), match_cols, "left"
    )
    return checked.select(*staged.columns, finding.alias("finding"))
