"""Shared helpers for the built-in queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spanledger.functions.times import format_timestamp
from spanledger.sources.datasets import read_table
from spanledger.sources.warehouse import Warehouse
from spanledger.spec import END, START

# Default reporting period.
REPORT_MONTH = (datetime(2024, 1, 1), datetime(2024, 2, 1))


def format_bounds(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Format version bounds and ``extra_cols`` as strings; the open-end sentinel overflows pandas."""
    timestamp_cols = [
        name for name in (START, END, *extra_cols) if name in versions.columns
    ]
    return versions.withColumns(
        {name: format_timestamp(name) for name in timestamp_cols}
    )


def create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with a copy of ``bike_history``."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.history.replace(read_table(spark, data_dir, "bike_history"))
    return warehouse
