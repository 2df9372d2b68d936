"""Fleet utilization reports. Statuses are trimmed and lowercased before comparison."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    hour,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from spanledger.functions.text import normalize_status, all_not_null
from spanledger.functions.times import (
    add_micros,
    instant,
    micros_between,
    open_end,
    seconds_between,
)
from spanledger.operators.intervals import (
    Ticks,
    count_entities_per_tick,
    filter_valid_periods,
    remove_overlaps,
)
from spanledger.operators.maintenance import link_versions
from spanledger.operators.timeline import NEXT, Timeline
from spanledger.session import materialize
from spanledger.spec import END, START

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def status_timeline(history: DataFrame, ticks: Ticks) -> DataFrame:
    """Count the distinct bikes in each status at every tick."""
    periods = history.withColumn("status", normalize_status("status"))
    counts = count_entities_per_tick(periods, ["bikeid"], ["status"], ticks)
    return counts.select("at_timestamp", "status", col("entities").alias("bikes"))


def daily_status_time(
    history: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Sum the seconds each bike spent in each status per day, counting overlaps once."""
    range_start = instant(start_time)
    range_end = instant(end_time)
    clipped = (
        filter_valid_periods(history, ["bikeid"])
        .filter((col(START) < range_end) & (col(END) > range_start))
        .select(
            "bikeid",
            normalize_status("status").alias("status"),
            greatest(START, range_start).alias(START),
            least(END, range_end).alias(END),
        )
    )
    disjoint = remove_overlaps(
        clipped, Timeline.measure(clipped, ["bikeid", "status"], START)
    )
    first_day = col(START).cast("date")
    last_day = add_micros(END, lit(-1)).cast("date")
    day = date_add(first_day, col("day_no"))
    micros_in_day = micros_between(
        greatest(START, day.cast("timestamp_ntz")),
        least(END, date_add(day, 1).cast("timestamp_ntz")),
    )
    return (
        disjoint.withColumn(
            "day_no", explode(sequence(lit(0), datediff(last_day, first_day)))
        )
        .groupBy("bikeid", day.alias("status_date"), "status")
        .agg((F.sum(micros_in_day) / 1e6).alias("status_seconds"))
    )


def idle_bikes(
    history: DataFrame, now: datetime, idle_threshold: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return bikes with no ride started within ``idle_threshold``, and their last known station."""
    station_visit = when(all_not_null("station_id"), struct(START, "station_id"))
    return (
        history.filter(all_not_null("bikeid") & (col(START) < instant(now)))
        .groupBy("bikeid")
        .agg(
            F.max(when(normalize_status("status") == "start", col(START))).alias(
                "last_ride"
            ),
            F.max(START).alias("last_seen"),
            F.max(station_visit)["station_id"].alias("last_station_id"),
        )
        .filter(
            col("last_ride").isNull()
            | (col("last_ride") < instant(now - idle_threshold))
        )
    )


def steps(history: DataFrame) -> DataFrame:
    """Pair each bike's consecutive versions by start time, ignoring the stored end times.

    Returns:
        ``bikeid``, then ``timestamp``, ``status`` and ``station_id`` prefixed ``from_`` and ``to_``.
    """
    state_columns = ["status", "station_id"]
    return (
        link_versions(history, ["bikeid"], state_columns, carry=state_columns)
        .filter(all_not_null(NEXT))
        .select(
            "bikeid",
            col(START).alias("from_timestamp"),
            normalize_status("status").alias("from_status"),
            col("station_id").alias("from_station_id"),
            col(NEXT)[START].alias("to_timestamp"),
            normalize_status(col(NEXT)["status"]).alias("to_status"),
            col(NEXT)["station_id"].alias("to_station_id"),
        )
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Compute the count, share and mean elapsed time of each status transition."""
    transitions = materialize(
        steps(history)
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            avg(seconds_between("from_timestamp", "to_timestamp")).alias(
                "mean_seconds"
            ),
        )
    )
    outgoing_totals = transitions.groupBy("from_status").agg(
        F.sum("transitions").alias("leaving")
    )
    share = (col("transitions") / col("leaving")).alias("share")
    return transitions.join(outgoing_totals, "from_status").select(
        "from_status", "to_status", "transitions", share, "mean_seconds"
    )


def duration_quantiles(history: DataFrame) -> DataFrame:
    """Compute approximate duration percentiles of closed versions by status and start hour."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        seconds_between(START, END), [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_valid_periods(history, ["bikeid"])
        .filter(col(END) < open_end())
        .groupBy(
            normalize_status("status").alias("status"), hour(START).alias("start_hour")
        )
        .agg(
            count("*").alias("versions"),
            *(
                estimates[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )
