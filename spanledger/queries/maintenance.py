"""Queries that audit, repair and compact ``bike_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanledger.operators import maintenance
from spanledger.plans.maintenance import write_repaired_history
from spanledger.queries.common import format_bounds
from spanledger.schemas import BIKES
from spanledger.sources.datasets import read_table
from spanledger.sources.warehouse import Warehouse


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaps, overlaps, duplicate start timestamps and open versions for each bike."""
    return maintenance.audit_history(
        read_table(spark, data_dir, "bike_history"), BIKES.key
    )


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with contiguous, non-overlapping versions per bike and read it back."""
    warehouse = Warehouse.in_scratch(spark)
    write_repaired_history(
        read_table(spark, data_dir, "bike_history"),
        warehouse.history,
        warehouse.quarantine,
    )
    return format_bounds(warehouse.history.read())


def repair_swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix swapped latitude and longitude values, using the station's other rows as a reference."""
    history_df = read_table(spark, data_dir, "bike_history")
    return format_bounds(
        maintenance.fix_swapped_columns(
            history_df, "station_id", "station_latitude", "station_longitude"
        )
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent history versions that have identical attributes."""
    return format_bounds(
        maintenance.compact_history(read_table(spark, data_dir, "bike_history"), BIKES)
    )
