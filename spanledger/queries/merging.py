"""Queries that merge unprocessed staged events into ``bike_history``, in full or step by step."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spanledger.operators import closing, merge
from spanledger.operators.history import build_history
from spanledger.operators.lookup import key_overview
from spanledger.operators.skew import join_lookup
from spanledger.operators.staging import unprocessed
from spanledger.plans.back_out import back_out, classify_back_out_effects
from spanledger.plans.maintenance import reclaim_space
from spanledger.plans.merging import (
    merge_and_query,
    merge_late,
    merge_loads,
    merge_staging,
)
from spanledger.plans.serving import CurrentState
from spanledger.queries.common import format_bounds, create_warehouse_with_history
from spanledger.schemas import BIKES
from spanledger.session import new_scratch_folder
from spanledger.sources.batches import split_batches
from spanledger.sources.datasets import read_table
from spanledger.sources.warehouse import Warehouse
from spanledger.spec import START


def _read_history_and_pending(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    staged_df = read_table(spark, data_dir, "staged_events")
    return read_table(spark, data_dir, "bike_history"), unprocessed(staged_df)


def closing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history versions closed by each bike's earliest unprocessed event."""
    return format_bounds(
        closing.get_closing_rows(*_read_history_and_pending(spark, data_dir), BIKES),
        "old_end",
    )


def close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history with versions closed at each bike's earliest unprocessed event."""
    return format_bounds(
        closing.close_versions(*_read_history_and_pending(spark, data_dir), BIKES)
    )


def drop_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history without the versions that unprocessed events will close."""
    history_df, pending_df = _read_history_and_pending(spark, data_dir)
    closed_df = closing.get_closing_rows(history_df, pending_df, BIKES)
    return format_bounds(closing.drop_superseded(history_df, closed_df, BIKES))


def union_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and closed versions to insert after superseded rows are dropped."""
    history_df, pending_df = _read_history_and_pending(spark, data_dir)
    closed_df = closing.get_closing_rows(history_df, pending_df, BIKES)
    return format_bounds(
        closing.union_versions(build_history(pending_df, BIKES), closed_df, BIKES)
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge's inserts, replacements and end timestamp updates as a dry run."""
    changes_df = merge.build_change_feed(
        *_read_history_and_pending(spark, data_dir), BIKES
    )
    return format_bounds(changes_df, "old_end", "new_end")


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged history without writing it."""
    return format_bounds(
        merge.merge_history(*_read_history_and_pending(spark, data_dir), BIKES)
    )


def merge_staging_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending rows and mark them processed in copies of both tables; return the history."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    warehouse.staging.append(
        read_table(spark, data_dir, "staged_events"), "staged_events"
    )
    merge_staging(warehouse.staging, warehouse.history, warehouse.quarantine)
    return format_bounds(warehouse.history.read())


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late events and corrections into a history copy; return the affected bikes' rows."""
    history_table = create_warehouse_with_history(spark, data_dir).history
    late_keys_df = merge_late(
        read_table(spark, data_dir, "staged_events"), history_table, "late"
    )
    return format_bounds(
        join_lookup(
            history_table.read(),
            late_keys_df,
            BIKES.key,
            "left_semi",
            late_keys_df.count(),
        )
    )


def merge_replayed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending loads in order, then simulate a restart and replay them newest first."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    pending_df = unprocessed(read_table(spark, data_dir, "staged_events"))
    with split_batches(pending_df, col("loaded_at")) as loads:
        merge_loads(loads, warehouse.history)
        reopened_history = Warehouse(spark, warehouse.root).history
        merge_loads(reversed(loads), reopened_history)
    return format_bounds(reopened_history.read())


def maintain_clustered_history(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2024, 1, 15)
) -> DataFrame:
    """Merge loads in order, querying the history table for a per-bike summary after each merge."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    return merge_and_query(
        read_table(spark, data_dir, "staged_events"),
        warehouse.history,
        lambda history_df: key_overview(history_df, BIKES.key, "status", at),
        warehouse.path("answers"),
    )


def back_out_load(
    spark: SparkSession, data_dir: str, load: datetime = datetime(2024, 5, 6, 9, 15)
) -> DataFrame:
    """Merge all loads, roll one back, and return the history with the effect on each version."""
    warehouse = Warehouse.in_scratch(spark)
    staged_df = read_table(spark, data_dir, "staged_events")
    with split_batches(staged_df, col("loaded_at")) as loads:
        merge_loads(loads, warehouse.history)
    back_out(staged_df, warehouse.history, load, warehouse.withdrawn)
    return format_bounds(
        classify_back_out_effects(
            warehouse.history.read(), warehouse.withdrawn.read(), BIKES
        )
    )


def reclaim_table_space(
    spark: SparkSession, data_dir: str, horizon: datetime = datetime(2024, 1, 15)
) -> DataFrame:
    """Reclaim space in copies of staging and history; return their union with the cold table."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    warehouse.staging.append(
        read_table(spark, data_dir, "staged_events"), "staged_events"
    )
    reclaim_space(warehouse, horizon)
    staged_df = warehouse.staging.read().withColumnsRenamed(
        {BIKES.time: START, **BIKES.renamed}
    )
    combined_df = staged_df.withColumn("stored_in", lit("staging"))
    for name, table in (("history", warehouse.history), ("cold", warehouse.cold)):
        combined_df = combined_df.unionByName(
            table.read().withColumn("stored_in", lit(name)), True
        )
    return format_bounds(combined_df.select("stored_in", "seq", *BIKES.history_columns))


def upsert_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a serving table with one row per bike from history, then upsert each pending load."""
    history_df, pending_df = _read_history_and_pending(spark, data_dir)
    table = CurrentState(spark, new_scratch_folder(spark, "current"))
    table.start_from(history_df)
    table.apply_loads(pending_df)
    return table.read()
