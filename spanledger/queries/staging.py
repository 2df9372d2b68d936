"""Staging table queries: event ordering, processed flags and per-load statistics."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanledger.analytics import loads
from spanledger.operators import history, staging
from spanledger.operators.timeline import NEXT
from spanledger.plans.maintenance import cluster_by_bike
from spanledger.schemas import BIKES, EVENT_COLUMNS
from spanledger.session import new_scratch_folder
from spanledger.sources.batches import split_batches
from spanledger.sources.clustered import read_bucket_files
from spanledger.sources.datasets import read_table
from spanledger.sources.staging_table import StagingTable
from spanledger.sources.warehouse import Warehouse

_ID_COLUMNS = ("seq", "bikeid", "activity_timestamp")


def _read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_events")


def stage_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load in order to an empty staging table and return its contents."""
    events = _read_staged_events(spark, data_dir)
    table = Warehouse.in_scratch(spark).staging
    with split_batches(events, col("loaded_at")) as batches:
        for batch in batches:
            table.append(batch.rows, batch.start.isoformat())
    return table.read().select(*events.columns)


def stage_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate staging before appending each load and return its contents, the last load."""
    events = _read_staged_events(spark, data_dir)
    table = Warehouse.in_scratch(spark).staging
    with split_batches(events, col("loaded_at")) as batches:
        for batch in batches:
            table.clear(table.open_commits())
            table.append(batch.rows, batch.start.isoformat())
    return table.read().select(*events.columns)


def filter_unprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that are not yet marked as processed."""
    return staging.unprocessed(_read_staged_events(spark, data_dir))


def first_event_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's earliest unprocessed event, breaking ties by latest arrival."""
    pending = staging.unprocessed(_read_staged_events(spark, data_dir))
    return history.get_earliest_events(pending.select("seq", *EVENT_COLUMNS), BIKES)


def dedupe_key_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by bike and timestamp, keeping the latest arrival and counting the copies."""
    return history.deduplicate_events(
        _read_staged_events(spark, data_dir).select(*EVENT_COLUMNS, "seq"), BIKES
    )


def next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each event with the next event for the same bike."""
    events_with_next = history.with_next_event(
        _read_staged_events(spark, data_dir),
        BIKES,
        ["seq", "activity_type", "station_id"],
    )
    return events_with_next.select(
        "bikeid",
        "activity_timestamp",
        "seq",
        col(NEXT)["seq"].alias("next_seq"),
        col(NEXT)["activity_timestamp"].alias("next_timestamp"),
        col(NEXT)["activity_type"].alias("next_type"),
        col(NEXT)["station_id"].alias("next_station_id"),
    )


def fill_from_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null station fields from the bike's next event in the same load."""
    per_load_spec = replace(BIKES, key=("loaded_at", "bikeid"))
    backfilled = history.backfill_from_next_event(
        _read_staged_events(spark, data_dir), per_load_spec
    )
    return backfilled.select("loaded_at", *EVENT_COLUMNS)


def loaded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that match a history version on bike and effective timestamp."""
    bike_history = read_table(spark, data_dir, "bike_history")
    return staging.filter_loaded_events(
        _read_staged_events(spark, data_dir), bike_history, BIKES
    )


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged rows already in history, write the staging table and read back the flags."""
    flagged_events = staging.mark_processed(
        _read_staged_events(spark, data_dir),
        read_table(spark, data_dir, "bike_history"),
        BIKES,
    )
    table = StagingTable(
        spark, new_scratch_folder(spark, "staging"), flagged_events.schema
    )
    table.append(flagged_events, "marked")
    return table.read().select(*_ID_COLUMNS, "in_history", "processed")


def reconcile_staging_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each staged row as ``stored``, ``differs``, ``pending``, ``lost`` or ``unusable``."""
    bike_history = read_table(spark, data_dir, "bike_history")
    return staging.reconcile(
        _read_staged_events(spark, data_dir), bike_history, BIKES
    ).select(*_ID_COLUMNS, "finding")


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging and history bucketed by bike, and summarise each bike's rows in both.

    The tables stay in the catalog as ``bikes_<id>_staging`` and ``bikes_<id>_history`` for joins.
    """
    root = new_scratch_folder(spark, "clustered")
    table_names = cluster_by_bike(
        _read_staged_events(spark, data_dir),
        read_table(spark, data_dir, "bike_history"),
        root,
        f"bikes_{uuid.uuid4().hex}",
    )
    table_dfs = (
        read_bucket_files(spark, name, f"{root}/{name.rpartition('_')[2]}")
        for name in table_names
    )
    return loads.bike_summary(*table_dfs).select(
        "bikeid",
        "staged_rows",
        "history_rows",
        "first_event",
        "last_event",
        "latest_start",
    )


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, late and incomplete rows, and new bikes, per load."""
    return loads.quality_report(_read_staged_events(spark, data_dir))


def state_as_known_per_load(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2024, 2, 1, 12)
) -> DataFrame:
    """Track how each load's late events and corrections revised each bike's state as of ``at``."""
    return loads.as_of_state_revisions(_read_staged_events(spark, data_dir), at)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which bike IDs account for at least 1% of a load's rows."""
    return loads.find_hot_keys(_read_staged_events(spark, data_dir))
