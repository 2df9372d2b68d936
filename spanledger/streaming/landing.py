"""Write the record stream to landing files and ingest new files incrementally."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, struct, to_json, translate, when
from pyspark.sql.streaming import DataStreamWriter

from spanledger.functions.json_text import parse_object
from spanledger.functions.times import instant
from spanledger.operators.records import JSON_OPTIONS
from spanledger.plans.loading import extract_valid_events
from spanledger.schemas import EVENT, STREAM_RECORD
from spanledger.session import materialize_counted
from spanledger.sources.landing import LandingArea
from spanledger.sources.quarantine import Quarantine
from spanledger.sources.tables import AppendTable
from spanledger.streaming.runner import run

# Gzip is not splittable, so keep each file small enough for a single task.
_MAX_RECORDS_PER_FILE = 100_000

_INGESTED_FILE = "path string, size bigint, run_start timestamp_ntz"


def _build_landing_writer(
    records: DataFrame, line: Column, root: str
) -> DataStreamWriter:
    """Build a writer that outputs one line per record to gzipped text files.

    Records whose payload is a single JSON object go under ``prefix=data``, and all others under
    ``prefix=error``. Spark's file sink logs completed files, and readers of ``root`` see only
    those, so each record lands exactly once.
    """
    is_object = parse_object(col("payload"), "bikeid string").isNotNull()
    lines = records.select(
        when(is_object, "data").otherwise("error").alias("prefix"), line
    )
    return (
        lines.writeStream.format("text")
        .partitionBy("prefix")
        .options(path=root, compression="gzip", maxRecordsPerFile=_MAX_RECORDS_PER_FILE)
    )


def land_payloads(
    records: DataFrame, root: str, checkpoint: str, every: timedelta | None = None
) -> None:
    """Write raw payloads to landing files, replacing literal line breaks with spaces."""
    line = translate("payload", "\r\n", "  ").alias("line")
    run(_build_landing_writer(records, line, root), checkpoint, every)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of :func:`land_payloads` as ``prefix`` and ``payload`` columns."""
    prefix = regexp_extract("_metadata.file_path", r"/prefix=(\w+)/[^/]*\z", 1)
    return spark.read.text(root).select(
        prefix.alias("prefix"), col("value").alias("payload")
    )


def build_record_writer(records: DataFrame, root: str) -> DataStreamWriter:
    """Build a writer that lands full records, for consumers that need arrival time and order."""
    line = to_json(struct(*records.columns), JSON_OPTIONS).alias("line")
    return _build_landing_writer(records, line, root)


def stream_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Stream the records written under the data prefix by :func:`build_record_writer`."""
    reader = spark.readStream.schema(f"{STREAM_RECORD}, prefix string").options(
        **JSON_OPTIONS
    )
    return (
        reader.json(root, mode="FAILFAST")
        .filter(col("prefix") == "data")
        .drop("prefix")
    )


class NewFileWatcher:
    """Polls a landing area for new files instead of using a queue, and stores events under ``root``."""

    def __init__(self, landing: LandingArea, root: str, quarantine: Quarantine) -> None:
        schema = f"run_start timestamp_ntz, url string, object_no bigint, {EVENT}"
        self.events = AppendTable(landing.spark, root, schema)
        self._files = AppendTable(landing.spark, f"{root}/files", _INGESTED_FILE)
        self._landing = landing
        self._quarantine = quarantine

    def take_up(self, run_start: datetime) -> None:
        """Append the valid events from all unprocessed files, then return.

        The file list is committed first, so the next run can complete a failed one. Unlike Spark's
        file source log, the list is never held on a single node and skips no file names.

        Args:
            run_start: The start of the window that this run closes, stored with each row.
        """
        new_files = self._landing.listing().join(
            self._files.read(), "path", "left_anti"
        )
        new_files, count = materialize_counted(
            new_files.withColumn("run_start", instant(run_start))
        )
        if count:
            self._files.append(
                new_files.hint("rebalance"), f"run-{len(self._files.log.commits())}"
            )
        for commit in self._files.log.commits()[len(self.events.log.commits()) :]:
            objects = self._landing.read(
                self._files.log.read([commit], self._files.schema)
            )
            self.events.append(
                extract_valid_events(objects, self._quarantine), commit.label
            )
