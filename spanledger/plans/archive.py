"""Jobs that write, publish and backfill from the event archive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from spanledger.functions.times import instant
from spanledger.operators.history import (
    build_history,
    filter_invalid_events,
    filter_valid_events,
)
from spanledger.operators.ingest import (
    filter_accepted_rows,
    validate_keys,
    conform_events,
)
from spanledger.operators.records import lines_to_records, trips_to_events
from spanledger.schemas import BIKES, REJECT_REASON, STREAM_RECORD
from spanledger.session import materialize, materialize_observed
from spanledger.sources.archive import read_archive_lines, write_archive
from spanledger.sources.filesystem import Location
from spanledger.sources.history_table import HistoryTable
from spanledger.sources.quarantine import Quarantine

_LINEAGE_COLUMNS = ("object_key", "line_no", "copy_no")
_PUBLISHED_RECORD = f"{STREAM_RECORD}, object_key string, line_no bigint, copy_no int"


def prepare_archive(
    trips: DataFrame, archive_root: str, quarantine: Quarantine
) -> None:
    """Archive the start and stop events of ``trips``, quarantining any with no bike id or time."""
    events = trips_to_events(trips)
    quarantine.keep_rows(filter_invalid_events(events, BIKES), "trips", "trip_id")
    write_archive(filter_valid_events(events, BIKES), archive_root)


@dataclass(frozen=True)
class PublishResult:
    """Counts of published records and skipped archive lines."""

    records: int
    skipped_lines: int


def publish_archive(
    spark: SparkSession,
    archive_root: str,
    target: str,
    scale: int = 1,
    num_shards: int = 10,
) -> PublishResult:
    """Append the archive to ``target``, a Parquet directory that can be read as the record stream.

    Sequence numbers follow archive order, so corrections still take precedence downstream, and each
    record references its source line. Lines without a parseable bike id are skipped and counted.
    Records already in the target are not republished, and new ones get higher sequence numbers.

    Args:
        scale: Number of extra copies of the fleet to generate for load testing.
    """
    lines, metrics = materialize_observed(
        validate_keys(read_archive_lines(spark, archive_root), "line_text"),
        usable=count("bikeid"),
        skipped=count(REJECT_REASON),
    )
    records = lines_to_records(filter_accepted_rows(lines), scale)
    first_sequence_no = 0
    if Location(spark, target).exists():
        published = spark.read.schema(_PUBLISHED_RECORD).parquet(target)
        first_sequence_no = published.agg(
            coalesce(F.max("sequence_no") + 1, lit(0))
        ).first()[0]
        records = records.join(published, [*_LINEAGE_COLUMNS, "payload"], "left_anti")
    envelope = {
        "sequence_no": first_sequence_no + monotonically_increasing_id(),
        "shard": format_string(
            "shard-%d", pmod(xxhash64("record_key"), lit(num_shards))
        ),
        "arrived_at": instant(datetime.now(UTC)),
    }
    observation = Observation()
    sequenced = records.orderBy(*_LINEAGE_COLUMNS).withColumns(envelope)
    sequenced.observe(observation, count("*").alias("records")).write.mode(
        "append"
    ).parquet(target)
    return PublishResult(
        records=observation.get["records"], skipped_lines=metrics["skipped"]
    )


def backfill_history(
    archive_root: str, history: HistoryTable, quarantine: Quarantine
) -> None:
    """Rebuild the history from the full archive in a single batch, overwriting the table."""
    parsed = conform_events(
        read_archive_lines(history.spark, archive_root), "line_text"
    )
    events, event_count = quarantine.sift(parsed, "object_key", "line_no", "line_text")
    versions = build_history(
        events, BIKES.decided_by("object_key", "line_no"), event_count
    )
    history.replace(materialize(versions))
