"""Point-in-time and time-range queries on ``bike_history``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least

from spanledger.functions.text import all_not_null
from spanledger.operators import lookup
from spanledger.operators.intervals import Ticks, join_overlapping
from spanledger.queries.common import REPORT_MONTH, format_bounds
from spanledger.schemas import BIKES
from spanledger.sources.datasets import read_table
from spanledger.spec import END, START

_STATE_COLUMNS = ("status", "station_id")


def _read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_history").select(
        "bikeid", START, END, *_STATE_COLUMNS
    )


def state_as_of(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2024, 1, 15)
) -> DataFrame:
    """Return each bike's status and station as of the given timestamp."""
    return format_bounds(
        lookup.state_as_of(read_table(spark, data_dir, "bike_history"), BIKES.key, at)
    )


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current (open-ended) version of each bike."""
    return lookup.current_state(read_table(spark, data_dir, "bike_history"), BIKES.key)


def covering_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged event to every history version effective at its event time."""
    events_df = read_table(spark, data_dir, "staged_events").select(
        "seq", "bikeid", BIKES.time
    )
    return format_bounds(
        lookup.covering_versions(
            events_df, _read_states(spark, data_dir), BIKES.key, BIKES.time, "seq"
        )
    )


def lookup_status_at_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row for each point-in-time bike status lookup."""
    lookups_df = read_table(spark, data_dir, "status_lookups").drop("until_timestamp")
    results_df = lookup.lookup_versions(
        lookups_df,
        _read_states(spark, data_dir),
        BIKES.key,
        "lookup_timestamp",
        _STATE_COLUMNS,
    )
    found = all_not_null(lookup.VERSION).alias("found")
    return results_df.select(*lookups_df.columns, found, f"{lookup.VERSION}.*").drop(
        END
    )


def versions_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bike's versions that overlap each lookup period, clipped to that period."""
    lookups_df = read_table(spark, data_dir, "status_lookups")
    period_cols = ("lookup_timestamp", "until_timestamp")
    return join_overlapping(
        lookups_df, _read_states(spark, data_dir), BIKES.key, period_cols
    ).select(
        "lookup_id",
        "bikeid",
        greatest("lookup_timestamp", START).alias("from_timestamp"),
        least("until_timestamp", END).alias("to_timestamp"),
        *_STATE_COLUMNS,
    )


def daily_snapshots(
    spark: SparkSession, data_dir: str, period: tuple[datetime, datetime] = REPORT_MONTH
) -> DataFrame:
    """Derive each bike's state at every midnight, avoiding the need for a snapshot table."""
    snapshots_df = lookup.snapshots(
        _read_states(spark, data_dir),
        BIKES.key,
        Ticks(*period, timedelta(days=1)),
        _STATE_COLUMNS,
    )
    return snapshots_df.select(
        col("at_timestamp").cast("date").alias("snapshot_date"),
        "bikeid",
        START,
        *_STATE_COLUMNS,
    )


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2024, 1, 8, 8, 30),
    new: datetime = datetime(2024, 1, 22, 8, 30),
) -> DataFrame:
    """Return bikes that were added, removed, or changed status or station between two snapshots."""
    return lookup.snapshot_diff(
        _read_states(spark, data_dir), BIKES.key, old, new, _STATE_COLUMNS
    )
