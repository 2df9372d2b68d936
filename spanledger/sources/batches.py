"""Split a backlog into time-based batches so it can be replayed in order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spanledger.functions.times import EPOCH, MICROSECOND, epoch_micros
from spanledger.session import new_scratch_folder
from spanledger.sources.filesystem import Location


@dataclass(frozen=True)
class Batch:
    """Rows with the same batch timestamp."""

    start: datetime
    rows: DataFrame
    row_count: int


@contextmanager
def split_batches(rows: DataFrame, batch_time: Column) -> Iterator[list[Batch]]:
    """Yield the batches of ``rows``, oldest first. They are readable until the context exits.

    The rows are written once, partitioned by batch, so each batch scans only its own partition.
    The number of batches depends on the backlog's time range rather than its row count.
    """
    spark = rows.sparkSession
    folder = Location(spark, new_scratch_folder(spark, "batches"))
    try:
        keyed = rows.withColumn("batch_micros", epoch_micros(batch_time))
        keyed.write.partitionBy("batch_micros").parquet(folder.uri)
        partitioned = spark.read.schema(keyed.schema).parquet(folder.uri)
        row_counts = dict(partitioned.groupBy("batch_micros").count().collect())
        if None in row_counts:
            raise ValueError(f"{row_counts[None]} rows have no batch time")
        yield [
            Batch(
                start=EPOCH + micros * MICROSECOND,
                rows=partitioned.filter(col("batch_micros") == micros).drop(
                    "batch_micros"
                ),
                row_count=row_counts[micros],
            )
            for micros in sorted(row_counts)
        ]
    finally:
        folder.remove()
