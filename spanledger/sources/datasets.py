"""Read named Parquet tables from a data directory, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanledger import schemas

SCHEMAS = {
    "bike_trips": schemas.TRIP,
    "archive_lines": "object_key string, line_no bigint, line_text string",
    "stream_records": schemas.STREAM_RECORD,
    "landed_files": "url string, landed_at timestamp_ntz, body string",
    "queue_messages": schemas.QUEUE_MESSAGE,
    "load_manifests": "manifest_key string, body string",
    "staged_events": schemas.STAGED_EVENT,
    "bike_history": schemas.HISTORY,
    "status_lookups": (
        "lookup_id bigint, bikeid bigint, lookup_timestamp timestamp_ntz, "
        "until_timestamp timestamp_ntz"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, props string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_quantity double, "
        "l_extendedprice double, l_shipdate timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream."""
    # The file stream source requires a directory or glob. The braces turn a single file into a glob.
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
