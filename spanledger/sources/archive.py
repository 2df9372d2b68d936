"""The event archive: Snappy-compressed JSON Lines, partitioned by date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from spanledger.operators.records import JSON_OPTIONS
from spanledger.schemas import EVENT, EVENT_COLUMNS
from spanledger.sources import file_tasks
from spanledger.sources.file_store import FileStore
from spanledger.sources.filesystem import Location

SUFFIX = ".json.snappy"

# Compressed files are not splittable, so limit each to what a single task can handle.
_MAX_EVENTS_PER_FILE = 2_000_000


def write_archive(events: DataFrame, root: str) -> None:
    """Append events that are not yet archived to their date partitions.

    Duplicates are preserved: an event that appears twice in the input is archived twice. Existing
    data is never overwritten, so trips can be archived in batches with overlapping dates, and a
    rerun completes an interrupted write.
    """
    spark = events.sparkSession
    dated_events = events.select(
        col("activity_timestamp").cast("date").alias("event_date"), *EVENT_COLUMNS
    )
    if Location(spark, root).exists():
        # Collect the dates for partition pruning. The list is small, with one entry per day.
        dates = [
            date for (date,) in dated_events.select("event_date").distinct().collect()
        ]
        dated_events = dated_events.exceptAll(
            read_archive(spark, root).filter(col("event_date").isin(dates))
        )
    (
        dated_events.hint("rebalance", "event_date")
        .write.partitionBy("event_date")
        .mode("append")
        .options(
            compression="snappy", maxRecordsPerFile=_MAX_EVENTS_PER_FILE, **JSON_OPTIONS
        )
        .json(root)
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read events written by :func:`write_archive`. Filters on ``event_date`` prune partitions."""
    reader = spark.read.schema(f"{EVENT}, event_date date").options(
        mode="FAILFAST", **JSON_OPTIONS
    )
    return reader.json(root, pathGlobFilter=f"*{SUFFIX}").select(
        "event_date", *EVENT_COLUMNS
    )


def read_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw lines of an archive, which may come from an external writer.

    Skips files directly under ``root``, files with another suffix and uncommitted write attempts.
    All other files are read regardless of name, and a corrupt file fails the job.

    Returns:
        ``object_key`` (the path relative to the parent of ``root``), ``line_no`` and ``line_text``.
    """
    store = FileStore(spark, root)
    path = col("path")
    object_key = concat(lit(f"{store.root.uri.rpartition('/')[2]}/"), path)
    archive_files = store.listing().filter(path.contains("/") & path.endswith(SUFFIX))
    reader = partial(file_tasks.snappy_lines, store.folder())
    lines = store.files(archive_files.withColumn("object_key", object_key)).read(
        reader, "line_no long, text string"
    )
    return lines.withColumnRenamed("text", "line_text")
