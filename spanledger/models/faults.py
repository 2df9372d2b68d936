"""Detect bikes whose events suggest a fault or an ID shared by several bikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from spanledger.functions.geo import great_circle_distance_km
from spanledger.functions.text import normalize_status, all_not_null
from spanledger.functions.times import seconds_between
from spanledger.operators.history import with_next_event
from spanledger.operators.ranking import rank_descending
from spanledger.operators.timeline import NEXT
from spanledger.schemas import BIKES
from spanledger.session import materialize
from spanledger.spec import START

_ABORTED_RIDE_SECONDS = 90
_LONG_INACTIVITY_SECONDS = 48 * 3600
_MAX_SPEED_KMH = 60

# Bikes above this quantile of an indicator's rate are excluded from its baseline.
_BASELINE_QUANTILE = 0.95
_FAULT_SCORE_THRESHOLD = 5.0


def _fault_indicators() -> dict[str, tuple[Column, Column]]:
    """Map each fault indicator to its (eligible, triggered) conditions on consecutive events."""
    next_event = col(NEXT)
    status = normalize_status("activity_type")
    next_status = normalize_status(next_event["activity_type"])
    elapsed_seconds = seconds_between(BIKES.time, next_event[BIKES.time])
    coordinate_cols = ("station_latitude", "station_longitude")
    distance_km = great_circle_distance_km(
        tuple(map(col, coordinate_cols)),
        tuple(next_event[name] for name in coordinate_cols),
    )
    has_moved = col("station_id") != next_event["station_id"]
    return {
        "aborted_rides": (
            (status == "start") & (next_status == "stop"),
            elapsed_seconds < _ABORTED_RIDE_SECONDS,
        ),
        "lost_stops": (status == "start", next_status == "start"),
        "jumps": ((status == "stop") & has_moved.isNotNull(), has_moved),
        "impossible_moves": (
            distance_km.isNotNull(),
            distance_km * 3600 > _MAX_SPEED_KMH * elapsed_seconds,
        ),
        "long_silences": (
            all_not_null(NEXT),
            elapsed_seconds > _LONG_INACTIVITY_SECONDS,
        ),
    }


def _indicator_z_scores(bike_stats: DataFrame, names: list[str]) -> dict[str, Column]:
    """Return the z-score of each indicator count against the fleet baseline, floored at zero.

    The variance has two components: sampling variance, which matters for bikes with few events,
    and the variance between healthy bikes, which matters for heavily used ones.
    """
    counts = {name: col(name) for name in names}
    trials = {name: col(f"{name}_chances").cast("double") for name in names}
    rates = {name: try_divide(counts[name], trials[name]) for name in names}
    rate_cutoffs = bike_stats.agg(
        *(percentile_approx(rates[n], _BASELINE_QUANTILE).alias(n) for n in names)
    ).first()

    def build_baseline_stats(name: str) -> Column:
        def mask_outliers(value: Column) -> Column:
            return when(rates[name] <= rate_cutoffs[name], value)

        rate = coalesce(
            (F.sum(mask_outliers(counts[name])) + 1)
            / (F.sum(mask_outliers(trials[name])) + 2),
            lit(0.5),
        )
        sampling_var = (
            rate * (1 - rate) * avg(mask_outliers(try_divide(lit(1), trials[name])))
        )
        between_bike_var = greatest(
            var_pop(mask_outliers(rates[name])) - sampling_var, lit(0.0)
        )
        return struct(rate, between_bike_var).alias(name)

    z_scores = {}
    for name, (rate, between_bike_var) in (
        bike_stats.agg(*map(build_baseline_stats, names)).first().asDict().items()
    ):
        variance = (
            1 + trials[name] * rate * (1 - rate) + trials[name] ** 2 * between_bike_var
        )
        z_scores[name] = greatest(
            (counts[name] - trials[name] * rate) / sqrt(variance), lit(0.0)
        )
    return z_scores


def rank_faulty_bikes(history: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Rank all bikes by how far their stored and staged events deviate from the fleet baseline.

    Returns:
        One row per bike with ``fault_rank`` (1-based), ``score`` (in standard deviations),
        ``is_suspect``, ``main_symptom``, the number of ``events`` and a count per fault indicator.
    """
    stored_events = history.withColumnsRenamed(
        {START: BIKES.time, "status": "activity_type"}
    )
    events = staged_events.unionByName(stored_events, allowMissingColumns=True)
    lead_cols = ("activity_type", "station_id", "station_latitude", "station_longitude")
    indicators = _fault_indicators()
    bike_stats = materialize(
        with_next_event(events, BIKES.decided_by("seq", *lead_cols), lead_cols)
        .groupBy("bikeid")
        .agg(
            count("*").alias("events"),
            *(
                count_if(eligible & triggered).alias(name)
                for name, (eligible, triggered) in indicators.items()
            ),
            *(
                count_if(eligible).alias(f"{name}_chances")
                for name, (eligible, _) in indicators.items()
            ),
        )
    )
    z_scores = _indicator_z_scores(bike_stats, list(indicators))
    score = sqrt(sum(z**2 for z in z_scores.values()))
    top_indicator = greatest(
        *(struct(z.alias("excess"), lit(n).alias("name")) for n, z in z_scores.items())
    )
    scored = bike_stats.select(
        "bikeid",
        score.alias("score"),
        (score >= _FAULT_SCORE_THRESHOLD).alias("is_suspect"),
        when(score > 0, top_indicator["name"]).alias("main_symptom"),
        "events",
        *indicators,
    )
    ranked = rank_descending(scored, "score", "bikeid", "fault_rank")
    return ranked.select("fault_rank", *scored.columns)
