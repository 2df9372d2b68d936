"""Queries that read a table as a stream, process all available data and return the output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spanledger.queries.common import format_bounds, create_warehouse_with_history
from spanledger.session import new_scratch_folder
from spanledger.sources.datasets import stream_table
from spanledger.sources.warehouse import Warehouse
from spanledger.streaming import history, landing, monitors, sequences


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "staged_events")


def _read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "stream_records")


def stream_land_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all payloads to gzipped landing files under the data or error prefix."""
    warehouse = Warehouse.in_scratch(spark)
    root = warehouse.path("landing")
    landing.land_payloads(
        _read_record_stream(spark, data_dir), root, warehouse.checkpoint("landing")
    )
    return landing.read_payloads(spark, root)


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table by merging staged events one load at a time."""
    warehouse = Warehouse.in_scratch(spark)
    history.events_to_history(_read_event_stream(spark, data_dir), warehouse)
    return format_bounds(warehouse.history.read())


def stream_records_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, load and merge raw records into a copy of ``bike_history`` and return the result."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    records = _read_record_stream(spark, data_dir)
    root = warehouse.path("landing")
    history.records_to_history(records, root, warehouse, flush=True)
    return format_bounds(warehouse.history.read())


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the events in the record stream."""
    return monitors.distinct_events(
        _read_record_stream(spark, data_dir), new_scratch_folder(spark, "events")
    )


def stream_shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record and byte counts per shard and minute, with the most frequent key."""
    return monitors.shard_throughput(
        _read_record_stream(spark, data_dir), new_scratch_folder(spark, "shards")
    )


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's latest status and last known station."""
    return monitors.latest_states(
        _read_event_stream(spark, data_dir), new_scratch_folder(spark, "states")
    )


def stream_station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly departures, arrivals and net flow per station."""
    return monitors.station_activity(
        _read_event_stream(spark, data_dir), new_scratch_folder(spark, "activity")
    )


def stream_station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bikes parked at each station after every load."""
    return monitors.station_occupancy(
        _read_event_stream(spark, data_dir), new_scratch_folder(spark, "occupancy")
    )


def stream_ride_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each start event to its stop event and flag unmatched starts."""
    return sequences.matched_rides(
        _read_event_stream(spark, data_dir), new_scratch_folder(spark, "rides")
    )


def stream_silent_bikes(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Find periods longer than two days in which a bike sent no events."""
    return sequences.find_inactivity_periods(
        _read_event_stream(spark, data_dir), new_scratch_folder(spark, "silences"), now
    )
