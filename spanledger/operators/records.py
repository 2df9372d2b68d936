"""Convert trips to events, and events to stream records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    lit,
    regexp_replace,
    sequence,
    struct,
    to_json,
    try_add,
)

from spanledger.functions.json_text import set_integer_member
from spanledger.functions.text import all_not_null
from spanledger.schemas import EVENT, EVENT_COLUMNS, STATION_FIELDS

# Spark's JSON writer would otherwise truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Bike ids have at most five digits, so this offset prevents key collisions between copies.
KEY_STRIDE = 100_000


def trips_to_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into ``start`` and ``stop`` events with their own timestamp and station."""
    event_structs = [
        struct(
            col(f"{activity_type}_timestamp").alias("activity_timestamp"),
            lit(activity_type).alias("activity_type"),
            *(col(f"{activity_type}_{name}").alias(name) for name in STATION_FIELDS),
        )
        for activity_type in ("start", "stop")
    ]
    return trips.select("trip_id", "bikeid", inline(array(*event_structs)))


def scale_out(
    df: DataFrame, key: str, scale: int, stride: int = KEY_STRIDE
) -> DataFrame:
    """Return the input plus ``scale`` copies, numbered by ``copy_no``, each with an offset key.

    A key that would overflow 64 bits becomes null.
    """
    if scale < 0:
        raise ValueError(f"scale must not be negative, got {scale}")
    offset = col("copy_no").cast("bigint") * stride
    copies = df.withColumn("copy_no", explode(sequence(lit(0), lit(scale))))
    return copies.withColumn(key, try_add(key, offset))


def serialize_event() -> Column:
    """Serialize the event columns to one JSON line, keeping microseconds and decimal precision."""
    coordinates = ("station_latitude", "station_longitude")
    # Spark would write a zero decimal as 0E-8, so cast coordinates to strings and strip the quotes.
    fields = [
        col(c).try_cast("string").alias(c) if c in coordinates else c
        for c in EVENT_COLUMNS
    ]
    quoted_json = to_json(struct(*fields), JSON_OPTIONS)
    return regexp_replace(
        quoted_json, rf'("(?:{"|".join(coordinates)})":)"([^"]*)"', "$1$2"
    )


def parse_payload(payload_col: str) -> Column:
    """Parse a payload written by :func:`serialize_event` into an event struct."""
    return from_json(payload_col, EVENT, JSON_OPTIONS)


def events_to_records(events: DataFrame) -> DataFrame:
    """Add a stream ``record_key`` and ``payload`` to events, dropping any with a null ``bikeid``."""
    return events.filter(all_not_null("bikeid")).withColumns(
        {"record_key": col("bikeid").cast("string"), "payload": serialize_event()}
    )


def lines_to_records(lines: DataFrame, scale: int) -> DataFrame:
    """Convert archive lines with a known ``bikeid`` to stream records.

    The fleet is scaled by a factor of ``scale + 1``. Only the bike id is rewritten, so unknown JSON
    fields pass through unchanged.
    """
    return scale_out(lines, "bikeid", scale).select(
        "object_key",
        "line_no",
        "copy_no",
        col("bikeid").cast("string").alias("record_key"),
        set_integer_member(col("line_text"), "bikeid", col("bikeid")).alias("payload"),
    )
