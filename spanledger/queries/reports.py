"""Reporting queries for the fleet, stations and rides."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spanledger.analytics import fleet, network, rides, stations
from spanledger.operators.intervals import Ticks
from spanledger.queries.common import REPORT_MONTH
from spanledger.sources.datasets import read_table

Period = tuple[datetime, datetime]


def fleet_status_timeline(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count the bikes in each status at five-minute intervals."""
    ticks = Ticks(*period, timedelta(minutes=5))
    return fleet.status_timeline(read_table(spark, data_dir, "bike_history"), ticks)


def bike_daily_status_time(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Compute the time spent in each status per bike and day."""
    return fleet.daily_status_time(read_table(spark, data_dir, "bike_history"), *period)


def idle_bikes(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 1, 29)
) -> DataFrame:
    """Return bikes with no rides in the past week, with their last known station."""
    return fleet.idle_bikes(read_table(spark, data_dir, "bike_history"), now)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean elapsed time of each status transition."""
    return fleet.status_transitions(read_table(spark, data_dir, "bike_history"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of version durations by status and hour of day."""
    return fleet.duration_quantiles(read_table(spark, data_dir, "bike_history"))


def station_occupancy_hourly(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Count the bikes parked at each station at the start of every hour."""
    ticks = Ticks(*period, timedelta(hours=1))
    return stations.occupancy(read_table(spark, data_dir, "bike_history"), ticks)


def station_empty_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a station had no available bikes."""
    return stations.empty_periods(read_table(spark, data_dir, "bike_history"))


def station_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics for the bikes parked at each station."""
    return stations.dwell_times(read_table(spark, data_dir, "bike_history"))


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike relocations without a ride for each pair of stations."""
    return stations.rebalancing_moves(read_table(spark, data_dir, "bike_history"))


def approx_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct bike counts per station."""
    return stations.weekly_distinct_bikes(read_table(spark, data_dir, "staged_events"))


def rides_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct rides, with their stations and durations, from consecutive versions."""
    return rides.rides_from_history(read_table(spark, data_dir, "bike_history"))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent rides and when it occurred."""
    return rides.daily_peak_concurrency(read_table(spark, data_dir, "bike_trips"))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common destinations from each station."""
    return rides.top_routes(read_table(spark, data_dir, "bike_trips"))


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service areas, the connected components of the trip graph."""
    return network.service_areas(read_table(spark, data_dir, "bike_trips"))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by the long-run distribution of bikes implied by ride flows."""
    return network.flow_rank(read_table(spark, data_dir, "bike_trips"))


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time to each station from one of the busiest stations."""
    return network.hub_travel_times(read_table(spark, data_dir, "bike_trips"))
