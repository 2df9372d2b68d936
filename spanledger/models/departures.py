"""Forecast hourly bike departures per station for the coming week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    hour,
    least,
    lit,
    median,
    sequence,
    when,
)

from spanledger.analytics.rides import deduplicate_trips
from spanledger.functions.text import all_not_null
from spanledger.functions.times import instant, window_start
from spanledger.models.features import HOURS, is_weekend, smoothed_rate
from spanledger.operators.intervals import Ticks
from spanledger.operators.skew import join_lookup
from spanledger.session import materialize

_HOUR = timedelta(hours=1)
_WEEK = timedelta(weeks=1)

# A station's profile outweighs the fleet-wide prior once it has more departures than this.
_PRIOR_DEPARTURES = 60


def _hour_slot(timestamp: Column | str) -> Column:
    """Map a timestamp to its hour slot: 0 to 23 on weekdays and 24 to 47 on weekends."""
    return hour(timestamp) + len(HOURS) * is_weekend(timestamp).cast("int")


def _departure_profiles(
    hourly: DataFrame, lookback: Ticks, slot_cols: list[str], max_surge: float
) -> DataFrame:
    """Sum each station's lookback departures, in total and per slot, down-weighting surges."""
    slot_median = median("departures").over(Window.partitionBy("slot"))
    weights = (
        hourly.filter(col("hour_start") >= instant(lookback.first))
        .groupBy("hour_start", _hour_slot("hour_start").alias("slot"))
        .agg(F.sum("departures").alias("departures"))
        .withColumn(
            "weight", least(max_surge * slot_median / col("departures"), lit(1.0))
        )
        .drop("departures")
    )
    n_hours = (lookback.until - lookback.first) // lookback.step
    return (
        join_lookup(hourly, weights, ["hour_start"], "left", n_hours)
        .groupBy("station_id")
        .agg(
            expr("sum(departures * weight) AS recent"),
            *(
                expr(f"sum(if(slot = {slot}, departures * weight, 0)) AS {name}")
                for slot, name in enumerate(slot_cols)
            ),
        )
        .fillna({"recent": 0})
    )


def forecast_departures(
    trips: DataFrame,
    split_time: datetime,
    lookback_weeks: int = 3,
    max_surge: float = 3,
) -> DataFrame:
    """Forecast the 168 hours from ``split_time`` for every station with earlier departures.

    ``split_time`` must be on the hour. Each station's volume over the last ``lookback_weeks`` weeks
    is distributed across weekday and weekend hours using its own profile, smoothed toward the
    fleet-wide profile. Historical hours are down-weighted so that fleet-wide departures are capped
    at ``max_surge`` times the median for that hour slot.
    """
    time_col = "start_timestamp"
    station_col = "start_station_id"
    hourly = materialize(
        deduplicate_trips(
            trips.filter(all_not_null(time_col, station_col)), time_col, station_col
        )
        .groupBy(
            col(station_col).alias("station_id"),
            window_start(time_col, _HOUR).alias("hour_start"),
        )
        .agg(F.count("*").alias("departures"))
    )
    is_past = col("hour_start") < instant(split_time)
    slot_cols = [f"slot_{i}" for i in range(2 * len(HOURS))]
    training_hours = Ticks(split_time - lookback_weeks * _WEEK, split_time, _HOUR)
    profiles = materialize(
        _departure_profiles(
            hourly.filter(is_past), training_hours, slot_cols, max_surge
        )
    )
    fleet_counts = [count or 0 for count in profiles.groupBy().sum(*slot_cols).first()]
    fleet_shares = lit([count / max(sum(fleet_counts), 1) for count in fleet_counts])

    hour_start = Ticks(split_time, split_time + _WEEK, _HOUR).time_of(col("hour_no"))
    slot = _hour_slot(hour_start)
    recent_total = col("recent")
    share = smoothed_rate(
        col("pattern")[slot], recent_total, fleet_shares[slot], _PRIOR_DEPARTURES
    )
    days_observed = lookback_weeks * when(is_weekend(hour_start), 2).otherwise(5)
    forecasts = (
        profiles.select("station_id", "recent", array(*slot_cols).alias("pattern"))
        .withColumn("hour_no", explode(sequence(lit(0), lit(_WEEK // _HOUR - 1))))
        .select(
            "station_id",
            hour_start.alias("hour_start"),
            (recent_total * share / days_observed).alias("forecast_departures"),
        )
    )
    actuals = hourly.filter(~is_past).withColumnRenamed(
        "departures", "actual_departures"
    )
    return (
        forecasts.join(actuals, ["station_id", "hour_start"], "left")
        .fillna({"actual_departures": 0})
        .select("station_id", "hour_start", "actual_departures", "forecast_departures")
    )
