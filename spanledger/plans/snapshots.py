"""Build an SCD Type 2 history from full table snapshots, storing only the changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from spanledger.functions.text import all_not_null
from spanledger.functions.times import to_naive_utc, open_end
from spanledger.operators.merge import is_open
from spanledger.sources.partitioned import OPEN, PartitionedTable
from spanledger.spec import END, START

TAKEN_AT = "taken_at"


class SnapshotHistory(PartitionedTable):
    """The SCD Type 2 history of a table that is only available as snapshots.

    A version starts when a key is new, reappears or has changed since the previous snapshot, using
    null-safe comparison. Its ``end_reason`` is ``changed``, ``removed`` or ``open``.

    Args:
        schema_ddl: The snapshot schema as a DDL string, including the key columns.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema_ddl: str, key: Sequence[str]
    ) -> None:
        snapshot_schema = StructType.fromDDL(schema_ddl)
        self._attributes = [name for name in snapshot_schema.names if name not in key]
        validity_fields = StructType.fromDDL(
            f"{START} timestamp_ntz, {END} timestamp_ntz"
        )
        schema = StructType(
            [*(snapshot_schema[name] for name in key), *validity_fields]
        )
        for name in self._attributes:
            schema.add(snapshot_schema[name])
        closed_at = when(~is_open(), col(END))
        super().__init__(
            spark, root, schema.add("end_reason", "string"), key, closed_at, [END]
        )

    def add(self, snapshots: DataFrame, snapshot_times: Sequence[datetime]) -> None:
        """Merge the snapshots at ``snapshot_times`` that are newer than the last one merged.

        The times are passed explicitly because an empty snapshot has no rows to infer its time
        from. Only open versions are read. Duplicate keys within a snapshot resolve to the row with
        the greatest attribute values.

        Args:
            snapshots: The rows of all snapshots, each with its ``TAKEN_AT``.
        """
        state = commits, layout = self.state()
        watermark = commits[-1].details["last"] if commits else ""
        snapshot_times = sorted(
            ts
            for ts in {to_naive_utc(dt).isoformat() for dt in snapshot_times}
            if ts > watermark
        )
        if not snapshot_times:
            return
        # Snapshots are numbered from 1. The open versions act as snapshot 0.
        times_array = lit(snapshot_times).cast("array<timestamp_ntz>")
        values = struct(*self._attributes)
        snapshot_no = col("number")
        open_partitions = [
            partition for partition in layout.pieces if partition.period == OPEN
        ]
        snapshot_rows = (
            snapshots.withColumn(
                "number", array_position(times_array, col(TAKEN_AT)).cast("int")
            )
            .filter(all_not_null(*self.key) & (snapshot_no > 0))
            .groupBy(*self.key, "number", col(TAKEN_AT).alias(START))
            .agg(F.max(values).alias("values"))
            .union(
                self.rows_of(open_partitions).select(*self.key, lit(0), START, values)
            )
        )
        # A key has at most one row per snapshot, so there are no hot keys in this window.
        window = Window.partitionBy(*self.key).orderBy(snapshot_no)
        prev_row, next_row = (
            offset_fn(struct(snapshot_no, "values")).over(window)
            for offset_fn in (lag, lead)
        )
        is_unchanged = (prev_row["number"] == snapshot_no - 1) & (
            prev_row["values"] == col("values")
        )
        end_reason = (
            when(snapshot_no == len(snapshot_times), "open")
            .when(~next_row["number"].eqNullSafe(snapshot_no + 1), "removed")
            .when(next_row["values"] != col("values"), "changed")
        )
        versions = (
            snapshot_rows.withColumns(
                {
                    START: when(~is_unchanged.eqNullSafe(True), col(START)),
                    "end_reason": end_reason,
                }
            )
            .withColumn(START, F.max(START).over(window))
            .filter(all_not_null("end_reason"))
            .select(
                "*",
                "values.*",
                coalesce(get(times_array, snapshot_no), open_end()).alias(END),
            )
        )
        self.rewrite(
            state,
            open_partitions,
            self._conform(versions),
            f"until-{snapshot_times[-1]}",
            last=snapshot_times[-1],
        )
