"""Queries that train and apply a model. ``split`` is the train/test cutoff timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spanledger.models.departures import forecast_departures
from spanledger.models.destination import predict_destinations
from spanledger.models.duration import predict_durations
from spanledger.models.faults import rank_faulty_bikes
from spanledger.models.long_stay import predict_long_stays
from spanledger.models.profiles import cluster_stations
from spanledger.sources.datasets import read_table

TRIP_SPLIT = datetime(2024, 4, 22)
STAY_SPLIT = datetime(2024, 2, 26)


def predict_ride_duration(
    spark: SparkSession, data_dir: str, split: datetime = TRIP_SPLIT
) -> DataFrame:
    """Return the actual and predicted duration of each trip in the test set."""
    return predict_durations(read_table(spark, data_dir, "bike_trips"), split)


def predict_ride_destination(
    spark: SparkSession, data_dir: str, split: datetime = TRIP_SPLIT
) -> DataFrame:
    """Return the actual and predicted destination station of each trip in the test set."""
    return predict_destinations(read_table(spark, data_dir, "bike_trips"), split)


def forecast_station_departures(
    spark: SparkSession, data_dir: str, split: datetime = TRIP_SPLIT
) -> DataFrame:
    """Return actual and forecast hourly departures per station for the week after ``split``."""
    return forecast_departures(read_table(spark, data_dir, "bike_trips"), split)


def predict_long_stay(
    spark: SparkSession, data_dir: str, split: datetime = STAY_SPLIT
) -> DataFrame:
    """Return each test-set stay's predicted probability of exceeding six hours and its label."""
    return predict_long_stays(read_table(spark, data_dir, "staged_events"), split)


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into three groups (e.g. work, leisure, home) by hourly arrival profile."""
    return cluster_stations(read_table(spark, data_dir, "bike_trips"))


def detect_faulty_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bikes by how strongly their events suggest a fault or a shared ID."""
    return rank_faulty_bikes(
        read_table(spark, data_dir, "bike_history"),
        read_table(spark, data_dir, "staged_events"),
    )
