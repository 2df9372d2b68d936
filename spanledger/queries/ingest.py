"""Ingestion queries on trips, raw JSON and notifications, upstream of staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline

from spanledger.analytics.drift import profile_json_fields
from spanledger.operators import ingest, notifications, records
from spanledger.plans.archive import prepare_archive
from spanledger.schemas import EVENT_COLUMNS, REJECT_REASON
from spanledger.sources.archive import read_archive
from spanledger.sources.datasets import read_table, stream_table
from spanledger.sources.manifests import ManifestFolder
from spanledger.sources.warehouse import Warehouse
from spanledger.streaming.scheduled import drain_queue, read_drained_files


def trips_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a start and a stop event for every trip row, including invalid rows."""
    return records.trips_to_events(read_table(spark, data_dir, "bike_trips"))


def prepare_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trip events to a date-partitioned, compressed JSON archive and read it back."""
    warehouse = Warehouse.in_scratch(spark)
    archive_path = warehouse.path("archive")
    prepare_archive(
        read_table(spark, data_dir, "bike_trips"), archive_path, warehouse.quarantine
    )
    return read_archive(spark, archive_path)


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive line's routing key (``bikeid``), or its reject reason if quarantined."""
    quarantine = Warehouse.in_scratch(spark).quarantine
    checked_df = ingest.validate_keys(
        read_table(spark, data_dir, "archive_lines"), "line_text"
    )
    valid_df, _ = quarantine.sift(
        checked_df, "object_key", "line_no", "line_text", pass_text=True
    )
    rejected_df = quarantine.read().withColumnsRenamed(
        {"source": "object_key", "position": "line_no"}
    )
    results_df = valid_df.unionByName(rejected_df, allowMissingColumns=True)
    return results_df.select("object_key", "line_no", "bikeid", REJECT_REASON)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stream record as a typed event, or its reject reason if quarantined."""
    quarantine = Warehouse.in_scratch(spark).quarantine
    distinct_df = (
        read_table(spark, data_dir, "stream_records")
        .select("shard", "sequence_no", "payload")
        .distinct()
    )
    events_df, _ = quarantine.sift(
        ingest.conform_events(distinct_df, "payload"), "shard", "sequence_no", "payload"
    )
    rejected_df = quarantine.read().withColumnRenamed("position", "sequence_no")
    results_df = events_df.unionByName(rejected_df, allowMissingColumns=True)
    return results_df.select("sequence_no", *EVENT_COLUMNS, REJECT_REASON)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and the parsed UTC event timestamp of each archive line that has one."""
    lines_df = read_table(spark, data_dir, "archive_lines")
    return ingest.parse_event_times(lines_df, "line_text").drop("line_text")


def keyed_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize staged events to stream records keyed by bike and add the parsed payload fields."""
    keyed_df = records.events_to_records(read_table(spark, data_dir, "staged_events"))
    return keyed_df.select(
        "seq", "record_key", "payload", inline(array(records.parse_payload("payload")))
    )


def scale_out_keys(spark: SparkSession, data_dir: str, scale: int = 2) -> DataFrame:
    """Replicate staged events for a fleet ``scale + 1`` times as large, to size loads and merges."""
    scaled_df = records.scale_out(
        read_table(spark, data_dir, "staged_events"), "bikeid", scale
    )
    return scaled_df.select("seq", "copy_no", *EVENT_COLUMNS)


def notification_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and decoded URL of each file referenced by a notification."""
    messages_df = read_table(spark, data_dir, "queue_messages")
    return notifications.parse_notifications(messages_df).drop("sent_at")


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue, write one manifest per five-minute window and return their entries."""
    warehouse = Warehouse.in_scratch(spark)
    manifests = ManifestFolder(spark, warehouse.path("manifests"))
    messages_df = stream_table(spark, data_dir, "queue_messages")
    drain_queue(messages_df, manifests, warehouse.checkpoint("queue"), flush=True)
    return read_drained_files(manifests)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types that producers send, including fields not loaded."""
    return profile_json_fields(
        read_table(spark, data_dir, "stream_records"), EVENT_COLUMNS
    )


def reconcile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed files with notifications to flag missed, duplicate or failing loads."""
    return notifications.reconcile_files(
        read_table(spark, data_dir, "landed_files"),
        read_table(spark, data_dir, "queue_messages"),
    )
