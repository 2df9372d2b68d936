"""Jobs that load files from the landing area into typed tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    map_from_arrays,
    when,
    xxhash64,
)

from spanledger.functions.text import all_not_null
from spanledger.functions.times import instant
from spanledger.operators.ingest import (
    filter_accepted_rows,
    conform_files,
    filter_rejected,
)
from spanledger.operators.notifications import parse_manifest_entries
from spanledger.operators.skew import join_lookup, keep_first_per_group
from spanledger.schemas import EVENT, EVENT_COLUMNS, REJECT_REASON
from spanledger.session import materialize, materialize_observed, scratch_table
from spanledger.sources.landing import LandingArea
from spanledger.sources.quarantine import Quarantine
from spanledger.sources.tables import SnapshotTable
from spanledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_LINEAGE_COLUMNS = ("url", "object_no", "object_text")


def extract_valid_events(objects: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Parse raw objects and return the valid events, quarantining invalid objects and bad files."""
    events, _ = quarantine.sift(conform_files(objects), *_LINEAGE_COLUMNS)
    return events


def scan_manifests(manifests: DataFrame, landing: LandingArea) -> DataFrame:
    """Parse every object in each manifest's files into a typed event or a rejected row.

    Missing mandatory files, corrupt files and unreadable manifests also yield a rejected row each.
    """
    files = landing.find(parse_manifest_entries(manifests))
    files_to_scan = files.narrowed(
        lambda df: df.filter(all_not_null("size") | col("mandatory"))
    )
    objects = landing.objects(files_to_scan).withColumn(
        "problem", _failure_cause(col("problem"))
    )
    return conform_files(objects).drop("mandatory")


def load_manifests(
    manifests: DataFrame,
    landing: LandingArea,
    warehouse: Warehouse,
    label: str,
    loaded_at: datetime | None = None,
) -> None:
    """Append the valid events from exactly the files listed in the manifests to staging.

    A manifest fails as a whole if it is unreadable, lists a corrupt file or is missing a mandatory
    one. Failures are recorded in ``warehouse.load_failures`` and do not block other manifests.

    Args:
        manifests: A DataFrame with ``manifest_key`` and ``body`` columns.
        label: Idempotency key. The load is skipped if staging already has this label.
    """
    if not warehouse.staging.has(label):
        with fetch_manifests(manifests, landing, warehouse, label) as events:
            stage_events(events, warehouse, label, loaded_at or datetime.now(UTC))


def reload_manifests(
    manifests: DataFrame,
    landing: LandingArea,
    warehouse: Warehouse,
    manifest_key: str | None = None,
) -> None:
    """Load the given manifest, or retry all whose last attempt failed. None is loaded twice."""
    attempts = get_last_attempts(warehouse)
    if manifest_key is None:
        pending = manifests.join(
            attempts.filter(~col("is_loaded")), "manifest_key", "left_semi"
        )
    else:
        requested = manifests.filter(col("manifest_key") == manifest_key)
        if requested.isEmpty():
            raise ValueError(f"there is no manifest {manifest_key!r}")
        pending = requested.join(
            attempts.filter("is_loaded"), "manifest_key", "left_anti"
        )
    if not (pending := materialize(pending)).isEmpty():
        load_manifests(
            pending,
            landing,
            warehouse,
            f"reload-{len(warehouse.staging.log.commits())}",
        )


@contextmanager
def fetch_manifests(
    manifests: DataFrame,
    landing: LandingArea,
    warehouse: Warehouse,
    labels: str | Mapping[str, str],
) -> Iterator[DataFrame]:
    """Yield valid events from loadable manifests, recording failures and quarantining rejects.

    File metadata is looked up first. The files of complete manifests are then fetched, split and
    parsed in one stage. Only the typed result is stored, and it is readable until the context exits.

    Args:
        labels: The staging label for all events, or a mapping from ``manifest_key`` to label.
    """
    files = landing.find(parse_manifest_entries(manifests))
    failures = files.rows.filter(col("size").isNull() & col("mandatory")).select(
        "manifest_key", "url", _failure_cause(lit("missing_file")).alias("cause")
    )
    files_to_load = files
    if files.missing:
        files_to_load = files.narrowed(
            lambda df: _exclude_failed_manifests(
                df.filter(all_not_null("size")), failures
            )
        )
    is_bad_file = col("object_no").isNull()
    parsed = conform_files(landing.objects(files_to_load)).withColumn(
        "object_text", when(all_not_null(REJECT_REASON), col("object_text"))
    )
    metric_exprs = {"bad_files": count_if(is_bad_file), "rejects": count(REJECT_REASON)}
    with scratch_table(parsed, **metric_exprs) as (records, metrics):
        if metrics["bad_files"]:
            bad_files = records.filter(is_bad_file).select(
                "manifest_key", "url", REJECT_REASON
            )
            records, failures = _exclude_failed_manifests(
                records, bad_files
            ), failures.union(bad_files)
        _record_attempts(manifests, files.rows, failures, warehouse, labels)
        if metrics["rejects"]:
            warehouse.quarantine.sift(filter_rejected(records), *_LINEAGE_COLUMNS)
        yield filter_accepted_rows(records)


def stage_events(
    events: DataFrame, warehouse: Warehouse, label: str, loaded_at: datetime
) -> None:
    """Append fetched events to staging, once per label."""
    timestamped = events.withColumn("loaded_at", instant(loaded_at))
    warehouse.staging.append(timestamped, label, is_validated=True)


def get_last_attempts(warehouse: Warehouse) -> DataFrame:
    """Return each attempted manifest's successful attempt, or its latest if none succeeded.

    An attempt counts only once its load is committed to staging.
    """
    attempts_table = warehouse.load_attempts
    labels = {
        label
        for commit in attempts_table.log.commits()
        for label in commit.details["labels"]
    }
    uncommitted_labels = [label for label in labels if not warehouse.staging.has(label)]
    committed = attempts_table.read().filter(
        ~col("load_label").isin(uncommitted_labels)
    )
    latest_per_load = keep_first_per_group(
        committed, ["manifest_key", "load_label"], [desc("attempt_no")]
    )
    return keep_first_per_group(
        latest_per_load, ["manifest_key"], [desc("is_loaded"), desc("attempt_no")]
    )


def build_manifest_report(warehouse: Warehouse) -> DataFrame:
    """Report each manifest's load statistics and outcome: empty, loaded, reloaded or failed."""
    staging_stats = (
        warehouse.staging.read()
        .groupBy("manifest_key")
        .agg(
            count("*").alias("staged_rows"),
            count_distinct("bikeid").alias("bikes"),
            F.max("activity_timestamp").alias("last_event"),
        )
    )
    outcome = (
        when(col("listed_files") == 0, "empty")
        .when(~col("is_loaded"), "failed")
        .when(col("load_label").startswith("reload-"), "reloaded")
        .otherwise("loaded")
    )
    attempts = get_last_attempts(warehouse).select(
        "manifest_key", outcome.alias("outcome"), "missing_files"
    )
    return attempts.join(staging_stats, "manifest_key", "left").fillna(
        0, ["staged_rows", "bikes"]
    )


def compact_landing(
    landing: LandingArea, root: str, quarantine: Quarantine
) -> SnapshotTable:
    """Compact all landed files into one Parquet table of deduplicated events, partitioned by date.

    ``copies`` counts the source objects for each event. Rerunning overwrites the table.
    """
    table = SnapshotTable(
        landing.spark, root, f"{EVENT}, copies bigint, event_date date"
    )
    table.replace(
        extract_valid_events(landing.read(), quarantine)
        .groupBy(*EVENT_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("event_date", col("activity_timestamp").cast("date"))
        .hint("rebalance", "event_date"),
        partition_by=["event_date"],
    )
    return table


def _failure_cause(file_error: Column) -> Column:
    return when(all_not_null("url"), file_error).otherwise("unreadable_manifest")


def _exclude_failed_manifests(df: DataFrame, failures: DataFrame) -> DataFrame:
    failed_keys = failures.select("manifest_key").distinct()
    return join_lookup(df, failed_keys, ["manifest_key"], "left_anti")


def _record_attempts(
    manifests: DataFrame,
    entries: DataFrame,
    failures: DataFrame,
    warehouse: Warehouse,
    labels: str | Mapping[str, str],
) -> None:
    """Record each manifest's attempt and failure causes. A retry with the same result is a no-op."""
    if isinstance(labels, str):
        load_label, labels = lit(labels), [labels]
    else:
        load_label = map_from_arrays(lit([*labels]), lit([*labels.values()]))
        load_label = load_label[col("manifest_key")]
        labels = [*labels.values()]
    manifests_and_entries = manifests.select("manifest_key").unionByName(entries, True)
    attempts = (
        manifests_and_entries.unionByName(failures.drop("url"), True)
        .groupBy("manifest_key")
        .agg(
            count("url").alias("listed_files"),
            (count("url") - count("size")).alias("missing_files"),
            (count("cause") == 0).alias("is_loaded"),
        )
        .withColumn("load_label", load_label)
    )
    attempts, metrics = materialize_observed(
        attempts,
        failed=count_if(~col("is_loaded")),
        checksum=bit_xor(xxhash64(*attempts.columns)),
    )
    commit_label = f"checksum_{metrics['checksum']}"
    attempts_table = warehouse.load_attempts
    if metrics["failed"]:
        logger.warning(
            "%d manifests of %s load nothing", metrics["failed"], ", ".join(labels)
        )
        warehouse.load_failures.append(failures.hint("rebalance"), commit_label)
    numbered = attempts.withColumn("attempt_no", lit(len(attempts_table.log.commits())))
    attempts_table.append(numbered, commit_label, labels=labels)
