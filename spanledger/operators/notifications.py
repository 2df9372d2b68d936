"""Parse the queue notifications and load manifests that reference landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    greatest,
    inline_outer,
    lit,
    posexplode,
    transform,
    when,
)

from spanledger.functions.json_text import parse_object
from spanledger.functions.text import all_not_null, url_decode
from spanledger.operators.ingest import with_column_computed_once
from spanledger.schemas import MANIFEST_ENTRY, NOTIFICATION_RECORD


def _parse_json_array(field: str, schema: str) -> Column:
    """Parse an array field from the JSON in ``body``.

    Elements are cast individually, so a malformed element does not affect the others.
    """
    elements = parse_object(col("body"), f"{field} array<variant>")[field]
    return transform(elements, lambda element: element.try_cast(f"struct<{schema}>"))


def parse_notifications(messages: DataFrame) -> DataFrame:
    """Return one row per notification record that has both a bucket and an object key.

    Returns:
        ``message_id``, ``sent_at``, ``record_no``, the raw ``url`` and the ``decoded_url``.
    """
    elements = posexplode(_parse_json_array("Records", NOTIFICATION_RECORD)).alias(
        "place", "record"
    )
    records = messages.select("message_id", "sent_at", elements)
    bucket_url = concat(lit("s3://"), "record.s3.bucket.name", lit("/"))
    object_key = col("record.s3.object.key")
    return records.select(
        "message_id",
        "sent_at",
        (col("place") + 1).cast("bigint").alias("record_no"),
        concat(bucket_url, object_key).alias("url"),
        concat(bucket_url, url_decode(object_key)).alias("decoded_url"),
    ).filter(all_not_null("url"))


def parse_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Return the distinct files in each manifest as ``manifest_key``, ``url`` and ``mandatory``.

    A file is mandatory if any of its entries is. An unparseable manifest yields a single mandatory
    entry with a null URL, which no load can satisfy.
    """
    parsed = with_column_computed_once(
        manifests, "entries", _parse_json_array("entries", MANIFEST_ENTRY)
    )
    is_unreadable = col("entries").isNull().alias("is_unreadable")
    return (
        parsed.select("manifest_key", is_unreadable, inline_outer("entries"))
        .filter(all_not_null("url") | col("is_unreadable"))
        .groupBy("manifest_key", "url")
        .agg(F.max(greatest("mandatory", "is_unreadable")).alias("mandatory"))
    )


def reconcile_files(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile landed files with their notifications, returning one row per URL found in either.

    The ``finding`` is ``missing`` for a file that would fail its load, ``unannounced`` for one that
    would never be loaded, ``repeated`` for one that may be loaded twice, and ``ok`` otherwise.
    """
    notification_stats = (
        parse_notifications(messages)
        .groupBy("url")
        .agg(
            count_distinct("message_id").alias("messages"),
            F.min("sent_at").alias("first_sent_at"),
        )
    )
    finding = (
        when(col("landed_at").isNull(), "missing")
        .when(col("messages") == 0, "unannounced")
        .when(col("messages") == 1, "ok")
        .otherwise("repeated")
    )
    return (
        files.select("url", "landed_at")
        .join(notification_stats, "url", "full")
        .fillna({"messages": 0})
        .withColumn("finding", finding)
    )
