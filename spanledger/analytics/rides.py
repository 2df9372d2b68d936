"""Ride reports derived from the history and trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    min_by,
    row_number,
    struct,
)

from spanledger.analytics.fleet import steps
from spanledger.functions.text import all_not_null
from spanledger.functions.times import seconds_between
from spanledger.operators.timeline import Timeline
from spanledger.session import materialize, materialize_counted

ROUTE_COLUMNS = ("start_station_id", "stop_station_id")
RIDE_TIME_COLUMNS = ("start_timestamp", "stop_timestamp")


def deduplicate_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``trip_id`` and ``columns``. Rows sharing an id are assumed to be duplicates."""
    return trips.select("trip_id", *columns).distinct()


def filter_positive_duration_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose stop time is after their start time."""
    return trips.filter(col("start_timestamp") < col("stop_timestamp"))


def route_counts(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per origin-destination pair, including round trips."""
    distinct_trips = deduplicate_trips(
        trips.filter(all_not_null(*ROUTE_COLUMNS)), *ROUTE_COLUMNS
    )
    return distinct_trips.groupBy(*ROUTE_COLUMNS).agg(count("*").alias("trips"))


def rides_from_history(history: DataFrame) -> DataFrame:
    """Return one ride for every ``start`` version that is directly followed by a ``stop``."""
    return (
        steps(history)
        .filter((col("from_status") == "start") & (col("to_status") == "stop"))
        .select(
            "bikeid",
            col("from_timestamp").alias("start_timestamp"),
            col("to_timestamp").alias("stop_timestamp"),
            col("from_station_id").alias("start_station_id"),
            col("to_station_id").alias("stop_station_id"),
            seconds_between("from_timestamp", "to_timestamp").alias("ride_seconds"),
        )
    )


def daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return peak trip concurrency and when it was first reached, for each date with a trip start.

    Uses a fleet-wide running sum of +1 per start and -1 per stop. A zero delta is added at midnight,
    because rides carried over from the previous day can put the peak there.
    """
    boundary_events = expr(
        "stack(3, start_timestamp, 1, stop_timestamp, -1,"
        " cast(cast(start_timestamp AS date) AS timestamp_ntz), 0) AS (at, step)"
    )
    deltas, timestamp_count = materialize_counted(
        deduplicate_trips(filter_positive_duration_trips(trips), *RIDE_TIME_COLUMNS)
        .select(boundary_events)
        .groupBy("at")
        .agg(F.sum("step").alias("step"), count_if(col("step") == 1).alias("starts"))
    )
    concurrency = Timeline.measure(deltas, [], "at", timestamp_count).accumulate(
        deltas, {"rides": (F.sum, col("step"))}
    )
    return (
        concurrency.groupBy(col("at").cast("date").alias("ride_date"))
        .agg(
            F.max("rides").alias("peak_rides"),
            min_by("at", struct(-col("rides"), "at")).alias("peak_at"),
            F.sum("starts").alias("rides_started"),
        )
        .filter(col("rides_started") > 0)
    )


def top_routes(trips: DataFrame, routes_per_station: int = 5) -> DataFrame:
    """Return each station's most common destinations and their share of its departures."""
    routes = materialize(route_counts(trips))
    rank_window = Window.partitionBy("start_station_id").orderBy(
        desc("trips"), "stop_station_id"
    )
    ranked = routes.withColumn("route_rank", row_number().over(rank_window))
    top_ranked = ranked.filter(col("route_rank") <= routes_per_station)
    departures = routes.groupBy("start_station_id").agg(
        F.sum("trips").alias("departures")
    )
    share = (col("trips") / col("departures")).alias("share")
    return top_ranked.join(departures, "start_station_id").select(
        "start_station_id", "route_rank", "stop_station_id", "trips", share
    )
