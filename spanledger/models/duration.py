"""Predict ride durations to estimate when a bike in use will arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
    when,
)

from spanledger.analytics.rides import (
    RIDE_TIME_COLUMNS,
    ROUTE_COLUMNS,
    deduplicate_trips,
    filter_positive_duration_trips,
)
from spanledger.functions.geo import great_circle_distance_km
from spanledger.functions.times import instant, seconds_between
from spanledger.models.features import fit_glm
from spanledger.session import materialize_observed

_COORDINATE_COLUMNS = [
    f"{endpoint}_station_{axis}"
    for endpoint in ("start", "stop")
    for axis in ("latitude", "longitude")
]

_MAX_RIDE_KM = 100
_DEFAULT_DURATION_SECONDS = 600.0


def _features() -> list[Column]:
    start_lat, start_lon, stop_lat, stop_lon = map(col, _COORDINATE_COLUMNS)
    distance_km = great_circle_distance_km((start_lat, start_lon), (stop_lat, stop_lon))
    is_round_trip = coalesce(
        distance_km == 0, col(ROUTE_COLUMNS[0]) == col(ROUTE_COLUMNS[1]), lit(False)
    )
    log_distance = log(when(~is_round_trip & (distance_km < _MAX_RIDE_KM), distance_km))
    imputed_log_distance = coalesce(log_distance, lit(0.0))
    return [
        imputed_log_distance,
        imputed_log_distance**2,
        is_round_trip,
        log_distance.isNull(),
    ]


def predict_durations(
    trips: DataFrame, split_time: datetime, max_deviations: float = 3
) -> DataFrame:
    """Train on trips that start before ``split_time`` and predict durations for the rest.

    The model is a linear regression on log duration. Its features are the distance between the
    stations, a round-trip flag, the hour of day and a weekend flag.

    Args:
        max_deviations: Outlier threshold, in standard deviations from the mean log duration. Rides
            beyond it are assumed to be false starts or forgotten bikes and excluded from training.
    """
    log_seconds = log("actual_seconds")
    is_train = col("start_timestamp") < instant(split_time)
    rides, train_stats = materialize_observed(
        deduplicate_trips(
            filter_positive_duration_trips(trips),
            *ROUTE_COLUMNS,
            *_COORDINATE_COLUMNS,
            *RIDE_TIME_COLUMNS,
        ).withColumn("actual_seconds", seconds_between(*RIDE_TIME_COLUMNS)),
        mean=avg(when(is_train, log_seconds)),
        deviation=stddev_pop(when(is_train, log_seconds)),
    )
    predicted_seconds = lit(_DEFAULT_DURATION_SECONDS)
    if train_stats["mean"] is not None:
        margin = max_deviations * train_stats["deviation"]
        lower = lit(train_stats["mean"] - margin)
        upper = lit(train_stats["mean"] + margin)
        train_df = rides.filter(is_train & log_seconds.between(lower, upper))
        log_prediction = fit_glm(
            train_df, log_seconds, _features(), "start_timestamp", "gaussian"
        )
        predicted_seconds = exp(least(greatest(log_prediction, lower), upper))
    test_df = rides.filter(~is_train)
    return test_df.select(
        "trip_id", "actual_seconds", predicted_seconds.alias("predicted_seconds")
    )
