"""Predict the destination station of a trip at its start."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dayofyear,
    lit,
    min_by,
    struct,
)

from spanledger.analytics.rides import ROUTE_COLUMNS, deduplicate_trips
from spanledger.functions.text import all_not_null
from spanledger.functions.times import instant
from spanledger.operators.skew import join_summary
from spanledger.session import materialize

# Start hours of the morning, midday, evening and night day parts. Night wraps past midnight.
_DAY_PART_START_HOURS = (5, 11, 16, 20)
_DAY_PART_INDICES = range(len(_DAY_PART_START_HOURS))

# Candidate values for the extra weight given to trips in the same day part.
_BOOST_CANDIDATES = (3, 20)

# A boost must beat the unboosted baseline by this many standard deviations on the validation days.
_SIGNIFICANCE_THRESHOLD = 2


def _day_part(time_col: str) -> Column:
    return sum(
        (F.hour(time_col) >= hour).cast("int") for hour in _DAY_PART_START_HOURS
    ) % len(_DAY_PART_START_HOURS)


def _count_by_day_part(condition: Column) -> Column:
    """Build an aggregate that counts matching trips into an array indexed by day part."""
    return array(
        *(count_if(condition & (col("part") == part)) for part in _DAY_PART_INDICES)
    )


def _most_likely_by_day_part(
    value_fn: Callable[[int], Column], counts_col: str, boost: int
) -> list[Column]:
    """Build one aggregate per day part that evaluates ``value_fn`` on a station's top route."""
    total = sum(col(counts_col)[part] for part in _DAY_PART_INDICES)
    scores = (total + boost * col(counts_col)[part] for part in _DAY_PART_INDICES)
    return [
        min_by(value_fn(p), struct(-score, "stop_station_id"))
        for p, score in enumerate(scores)
    ]


def _tune_boost(routes: DataFrame) -> int:
    """Return the best boost on the validation days, or 0 if its gain is not significant."""

    def validation_count(part: int) -> Column:
        return col("trips")[part] - col("fitted")[part]

    boosts = (0, *_BOOST_CANDIDATES)
    hit_exprs = {
        f"hits_{boost}": sum(
            _most_likely_by_day_part(validation_count, "fitted", boost)
        )
        for boost in boosts
    }
    station_hits = routes.groupBy("start_station_id").agg(
        *(expr.alias(name) for name, expr in hit_exprs.items())
    )
    baseline_hits, *boosted_hits = (
        total or 0 for total in station_hits.groupBy().sum(*hit_exprs).first()
    )
    best_hits, boost = max(zip(boosted_hits, _BOOST_CANDIDATES))
    return (
        boost
        if best_hits - baseline_hits > _SIGNIFICANCE_THRESHOLD * sqrt(baseline_hits)
        else 0
    )


def predict_destinations(trips: DataFrame, split_time: datetime) -> DataFrame:
    """Train on trips that start before ``split_time`` and predict destinations for the rest.

    Commuting patterns vary by time of day, so the model picks each station's most likely
    destination per day part. Every third training day is held out to validate that this improves
    accuracy; if not, the station's most frequent destination overall is used. Unseen stations fall
    back to the most frequent destination across the fleet.
    """
    time_col = "start_timestamp"
    rides = deduplicate_trips(
        trips.filter(all_not_null(time_col, "start_station_id")),
        *ROUTE_COLUMNS,
        time_col,
    )
    rides = rides.withColumn("part", _day_part(time_col))
    is_train = col(time_col) < instant(split_time)
    routes = materialize(
        rides.filter(is_train & all_not_null("stop_station_id"))
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            count("*").alias("arrivals"),
            _count_by_day_part(lit(True)).alias("trips"),
            _count_by_day_part(dayofyear(time_col) % 3 != 0).alias("fitted"),
        )
    )
    destination_exprs = _most_likely_by_day_part(
        lambda _: col("stop_station_id"), "trips", _tune_boost(routes)
    )
    top_destinations = routes.groupBy("start_station_id").agg(
        struct(*destination_exprs).alias("favourites")
    )
    arrivals = routes.groupBy("stop_station_id").agg(
        F.sum("arrivals").alias("arrivals")
    )
    busiest_station = min_by(
        "stop_station_id", struct(-col("arrivals"), "stop_station_id")
    )
    fallback_destination = lit(arrivals.agg(busiest_station).first()[0]).cast("bigint")
    prediction = coalesce(F.expr("array(favourites.*)[part]"), fallback_destination)
    return join_summary(
        rides.filter(~is_train), top_destinations, ["start_station_id"], "left"
    ).select(
        "trip_id",
        col("stop_station_id").alias("actual_station_id"),
        prediction.alias("predicted_station_id"),
    )
