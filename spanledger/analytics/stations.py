"""Station history, occupancy and usage reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
)

from spanledger.analytics.fleet import steps
from spanledger.functions.text import normalize_status, all_not_null
from spanledger.functions.times import open_end, seconds_between
from spanledger.operators.history import build_change_history
from spanledger.operators.intervals import (
    Ticks,
    count_entities_per_tick,
    find_gaps,
    filter_valid_periods,
)
from spanledger.operators.ranking import exact_quantiles
from spanledger.schemas import STATION_FIELDS
from spanledger.spec import END, START, HistorySpec

STATION_HISTORY_SPEC = HistorySpec(
    key=("station_id",),
    time="activity_timestamp",
    attributes=("station_latitude", "station_longitude", "station_name"),
    precedence=("seq",),
)

# Each HyperLogLog sketch has 2**13 registers, for a standard error of about 1%.
_SKETCH_BITS = 13


def station_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names and locations from events with all station fields."""
    return build_change_history(
        events.filter(all_not_null(*STATION_FIELDS)), STATION_HISTORY_SPEC
    )


def _parked_intervals(history: DataFrame) -> DataFrame:
    periods = filter_valid_periods(history, ["bikeid", "station_id"])
    stops = periods.filter(normalize_status("status") == "stop")
    return stops.select("bikeid", "station_id", START, END)


def occupancy(history: DataFrame, ticks: Ticks) -> DataFrame:
    """Count the distinct bikes parked at each station at every tick, omitting zero counts."""
    counts = count_entities_per_tick(
        _parked_intervals(history), ["bikeid"], ["station_id"], ticks
    )
    return counts.withColumnRenamed("entities", "bikes")


def empty_periods(history: DataFrame) -> DataFrame:
    """Return the gaps between a station's last bike departing and the next one arriving."""
    return find_gaps(_parked_intervals(history), ["station_id"]).select(
        "station_id",
        col(START).alias("empty_from"),
        col(END).alias("empty_until"),
        seconds_between(START, END).alias("empty_seconds"),
    )


def dwell_times(history: DataFrame) -> DataFrame:
    """Summarize the durations of completed stays at each station, with exact quantiles."""
    completed_stays = (
        _parked_intervals(history).filter(col(END) < open_end()).distinct()
    )
    durations = completed_stays.select(
        "station_id", seconds_between(START, END).alias("seconds")
    )
    quantiles = {
        "median_seconds": Fraction(1, 2),
        "p90_seconds": Fraction(9, 10),
        "max_seconds": Fraction(1),
    }
    summary = exact_quantiles(durations, ["station_id"], "seconds", quantiles)
    return summary.withColumnsRenamed({"rows": "stays", "mean": "mean_seconds"})


def rebalancing_moves(history: DataFrame) -> DataFrame:
    """Count how often a bike stopped at one station and next started from another."""
    is_move = (
        (col("from_status") == "stop")
        & (col("to_status") == "start")
        & (col("from_station_id") != col("to_station_id"))
    )
    return (
        steps(history)
        .filter(is_move)
        .groupBy("from_station_id", "to_station_id")
        .agg(
            count("*").alias("moves"),
            count_distinct("bikeid").alias("bikes"),
            F.max("to_timestamp").alias("last_moved"),
        )
    )


def weekly_distinct_bikes(events: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct bike counts for each station.

    The cumulative count merges the weekly HyperLogLog sketches, so the events are scanned once.
    """
    day = col("activity_timestamp").cast("date")
    weekly = (
        events.filter(all_not_null("bikeid", "activity_timestamp", "station_id"))
        .groupBy("station_id", trunc(day, "week").alias("week_start"))
        .agg(
            count("*").alias("event_rows"),
            hll_sketch_agg("bikeid", _SKETCH_BITS).alias("seen"),
        )
    )
    cumulative_window = Window.partitionBy("station_id").orderBy("week_start")
    return weekly.select(
        "station_id",
        "week_start",
        "event_rows",
        hll_sketch_estimate("seen").alias("bikes"),
        hll_sketch_estimate(hll_union_agg("seen").over(cumulative_window)).alias(
            "bikes_to_date"
        ),
    )
