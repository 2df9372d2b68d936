"""Spark session setup and the shared scratch storage that jobs use to truncate lineage."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from functools import cache
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from spanledger.sources.filesystem import Location

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SETTINGS_LOCK = threading.Lock()
# Keyed by (session, config key), then by the ID of each active override.
_values_to_restore: dict[tuple[SparkSession, str], dict[int, str | None]] = {}


def build_session(master: str | None = None, **overrides: object) -> SparkSession:
    """Build a session for long-running jobs. ``master`` defaults to the ``spark-submit`` setting.

    Streaming state is stored in RocksDB and unreferenced checkpoints are cleaned up. Call site
    capture for column expressions is disabled because it would slow down each micro-batch.
    """
    builder = (
        SparkSession.builder.appName("spanledger")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_STATE_STORE)
        .config(
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false"
        )
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=overrides)
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session configuration until the context exits.

    Contexts from different threads may overlap. The most recent active override takes precedence,
    and the last context to exit restores the original value.
    """
    with ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        saved_values = _values_to_restore.setdefault((spark, name), {})
        override_id = max(saved_values, default=0) + 1
        saved_values[override_id] = previous_value
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            previous_value = saved_values.pop(override_id)
            if not saved_values:
                del _values_to_restore[spark, name]
            if newer_ids := [
                other_id for other_id in saved_values if other_id > override_id
            ]:
                saved_values[min(newer_ids)] = previous_value
            elif previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="spanledger-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_working_tables_folder(shared: str) -> str:
    """Return this process's directory for intermediate tables, which is removed on exit."""
    folder = Location(SparkSession.active(), f"{shared}/tables-{uuid.uuid4().hex}")
    atexit.register(_remove_if_reachable, folder)
    return folder.uri


def _remove_if_reachable(folder: Location) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. In iterative self-joins, the number of digits
    in that estimate multiplies on every iteration until query planning stalls.

    Shuffle cleanup is enabled for the write because its shuffle files are never reused. The table
    itself is removed when the process exits.
    """
    folder = f"{_get_working_tables_folder(get_shared_folder(rows.sparkSession))}/{uuid.uuid4().hex}"
    with settings(rows.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_observed(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(m.alias(name) for name, m in metrics.items()))
    )
    return materialized, observation.get


@contextmanager
def scratch_table(
    rows: DataFrame, **metrics: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Like :func:`materialize_observed`, but write Parquet that is deleted when the context exits.

    Use this for filtered reads: predicate pushdown skips pages, while a checkpoint is fully scanned.
    """
    spark = rows.sparkSession
    observation = Observation()
    folder = Location(spark, new_scratch_folder(spark, "table"))
    try:
        rows.observe(
            observation, *(m.alias(name) for name, m in metrics.items())
        ).write.parquet(folder.uri)
        yield spark.read.schema(rows.schema).parquet(folder.uri), observation.get
    finally:
        folder.remove()


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    materialized, metrics = materialize_observed(rows, count=count("*"))
    return materialized, metrics["count"]
