"""Reports on data loads. Windows run over per-load aggregates, so hot keys cannot skew them."""

from __future__ import annotations

from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from spanledger.functions.text import all_not_null
from spanledger.functions.times import instant
from spanledger.operators.skew import join_summary
from spanledger.schemas import STATION_FIELDS
from spanledger.spec import START

# Sketch counters per reportable key. Keeps the count error below 11% of the requested share.
_COUNTERS_PER_KEY = 16


def bike_summary(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize staging and history rows per bike. Rows with a null ``bikeid`` form one group."""
    events = staged.select("bikeid", "activity_timestamp", "processed")
    combined = events.withColumn("is_staged", lit(True)).unionByName(
        history.select("bikeid", START, lit(False).alias("is_staged")),
        allowMissingColumns=True,
    )
    return combined.groupBy("bikeid").agg(
        count_if("is_staged").alias("staged_rows"),
        count_if("processed").alias("processed_rows"),
        count_if(~col("is_staged")).alias("history_rows"),
        F.min("activity_timestamp").alias("first_event"),
        F.max("activity_timestamp").alias("last_event"),
        F.max(START).alias("latest_start"),
    )


def quality_report(staged: DataFrame) -> DataFrame:
    """Count invalid, duplicate, late and incomplete rows, and new bikes, for each load.

    A row is *redelivered* if an earlier load had the same bike and event time, and *late* if an
    earlier load had a later event time for that bike.
    """
    event_time = col("activity_timestamp")
    is_valid = all_not_null("bikeid", "activity_timestamp")
    prior_loads_window = (
        Window.partitionBy("bikeid")
        .orderBy("loaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bike_loads = (
        staged.filter(is_valid)
        .groupBy("bikeid", "loaded_at")
        .agg(F.max(event_time).alias("newest"))
        .withColumn("newest_before", F.max("newest").over(prior_loads_window))
    )
    first_loaded_at = F.min("loaded_at").over(Window.partitionBy("bikeid", event_time))
    event_counts = (
        join_summary(staged, bike_loads, ["bikeid", "loaded_at"], "left")
        .groupBy("bikeid", event_time, "loaded_at", "newest", "newest_before")
        .agg(
            count("*").alias("rows"),
            count_if(~all_not_null(*STATION_FIELDS)).alias("incomplete"),
        )
        .withColumn("is_redelivered", first_loaded_at < col("loaded_at"))
    )

    def sum_if(condition: Column, count_column: str = "rows") -> Column:
        return F.sum(when(condition, col(count_column)).otherwise(0))

    is_latest = event_time == col("newest")
    return event_counts.groupBy("loaded_at").agg(
        F.sum("rows").alias("staged_rows"),
        sum_if(~is_valid).alias("rejected_rows"),
        count_if(is_latest).alias("bikes"),
        count_if(is_latest & ~all_not_null("newest_before")).alias("new_bikes"),
        (sum_if(is_valid) - count_if(is_valid)).alias("repeated_rows"),
        sum_if(is_valid & col("is_redelivered")).alias("redelivered_rows"),
        sum_if(event_time < col("newest_before")).alias("late_rows"),
        sum_if(is_valid, "incomplete").alias("incomplete_rows"),
    )


def as_of_state_revisions(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return each bike's state at ``as_of``, with one revision for every load that changed it."""
    state = struct(
        col("activity_timestamp").alias(START),
        col("activity_type").alias("status"),
        "station_id",
    )
    candidate = struct("activity_timestamp", "loaded_at", "seq", state.alias("answer"))
    load_window = Window.partitionBy("bikeid").orderBy("loaded_at")
    return (
        staged.filter(
            all_not_null("bikeid") & (col("activity_timestamp") <= instant(as_of))
        )
        .groupBy("bikeid", "loaded_at")
        .agg(F.max(candidate).alias("claim"))
        .withColumn("answer", F.max("claim").over(load_window)["answer"])
        .withColumn(
            "is_revised", ~lag("answer").over(load_window).eqNullSafe(col("answer"))
        )
        .filter("is_revised")
        .withColumn("revision", row_number().over(load_window).cast("bigint"))
        .select("bikeid", "loaded_at", "revision", "answer.*")
    )


def find_hot_keys(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return bikes with at least ``min_share`` of a load's rows, and possibly some just below it.

    Uses a fixed-size frequent-items sketch instead of exact per-bike counts to avoid shuffling rows.
    """
    threshold = 0.75 * min_share
    max_keys = ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k", col("bikeid"), lit(max_keys), lit(max_keys * _COUNTERS_PER_KEY)
    )
    return (
        staged.filter(all_not_null("bikeid"))
        .groupBy("loaded_at")
        .agg(count("*").alias("load_rows"), sketch.alias("top"))
        .select(
            "loaded_at", "load_rows", inline("top").alias("bikeid", "estimated_rows")
        )
        .filter(col("estimated_rows") >= threshold * col("load_rows"))
        .select("loaded_at", "bikeid", "load_rows", "estimated_rows")
    )
