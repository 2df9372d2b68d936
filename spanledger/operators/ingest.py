"""Parse raw JSON into typed events. Invalid rows get a reject reason instead of being dropped."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    schema_of_variant,
    struct,
    when,
)

from spanledger.functions.json_text import parse_object
from spanledger.functions.text import all_not_null
from spanledger.functions.times import parse_time
from spanledger.schemas import REJECT_REASON

# Parses a JSON field's text into a typed value, or null if the text is invalid.
FieldParser = Callable[[Column], Column]

_IDENTIFIER_PATTERN = r"\A-?\d{1,18}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,3})?\z"


def _parse_identifier(text: Column) -> Column:
    return when(text.rlike(_IDENTIFIER_PATTERN), text.try_cast("bigint"))


def _make_decimal_parser(precision: int, scale: int) -> FieldParser:
    return lambda text: when(
        text.rlike(_DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})")
    )


def _make_text_parser(max_length: int) -> FieldParser:
    return lambda text: when(length(text) <= max_length, text)


# The parser for each event column, in validation order.
_EVENT_FIELD_PARSERS: dict[str, FieldParser] = {
    "bikeid": _parse_identifier,
    "activity_timestamp": parse_time,
    "activity_type": _make_text_parser(6),
    "station_id": _parse_identifier,
    "station_latitude": _make_decimal_parser(10, 8),
    "station_longitude": _make_decimal_parser(11, 8),
    "station_name": _make_text_parser(64),
}
_REQUIRED_FIELDS = ("bikeid", "activity_timestamp")


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Predicate pushdown would inline a plain column's expression into every downstream filter that
    uses it. Spark cannot push a filter through a generator such as ``explode``.
    """
    return df.withColumn(name, explode(array(expr)))


def filter_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows without a reject reason."""
    return validated_df.filter(col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a reject reason."""
    return validated_df.filter(all_not_null(REJECT_REASON))


@cache
def _build_conform_columns(text: str) -> tuple[Column, Column, Column]:
    """Build the raw field, typed field and reject reason expressions. Cached across batches."""
    raw_schema = ", ".join(f"{name} string" for name in _EVENT_FIELD_PARSERS)
    raw, typed = col("_raw"), col("_typed")
    typed_fields = struct(
        *(
            parser(raw[name]).alias(name)
            for name, parser in _EVENT_FIELD_PARSERS.items()
        )
    )
    reason = when(raw.isNull(), "malformed")
    for name in _EVENT_FIELD_PARSERS:
        is_expected = lit(True) if name in _REQUIRED_FIELDS else raw[name].isNotNull()
        reason = reason.when(is_expected & typed[name].isNull(), name)
    return parse_object(col(text), raw_schema, exact_numbers=True), typed_fields, reason


def conform_events(df: DataFrame, text: str) -> DataFrame:
    """Parse the JSON in column ``text`` and add the typed event columns and a reject reason.

    The reason is ``malformed`` if the text is not a single JSON object. Otherwise it names the
    first field that is invalid, or required but missing. Rejected rows have null event columns.
    """
    raw_fields, typed_fields, reason = _build_conform_columns(text)
    return (
        with_column_computed_once(
            with_column_computed_once(df, "_raw", raw_fields), "_typed", typed_fields
        )
        .withColumn(REJECT_REASON, reason)
        .withColumn("_typed", when(col(REJECT_REASON).isNull(), col("_typed")))
        .select(*df.columns, "_typed.*", REJECT_REASON)
    )


def validate_keys(df: DataFrame, text: str, key: str = "bikeid") -> DataFrame:
    """Extract the routing ``key`` from each JSON line, adding a reject reason on failure.

    The reasons are ``malformed``, ``no_key`` and ``bad_key``. Other fields are not validated.
    """
    raw = col("_raw")
    parsed = with_column_computed_once(
        df, "_raw", parse_object(col(text), f"{key} string")
    )
    reason = (
        when(raw.isNull(), "malformed")
        .when(raw[key].isNull(), "no_key")
        .when(col(key).isNull(), "bad_key")
    )
    return parsed.withColumn(key, _parse_identifier(raw[key])).select(
        *df.columns, key, reason.alias(REJECT_REASON)
    )


def parse_event_times(
    df: DataFrame, text: str, field: str = "activity_timestamp"
) -> DataFrame:
    """Keep rows whose JSON ``field`` is a string, adding ``raw_time`` and the parsed UTC time."""
    value = parse_object(col(text), f"{field} variant")[field]
    return (
        with_column_computed_once(df, "_value", value)
        .filter(schema_of_variant("_value") == "STRING")
        .withColumn("raw_time", col("_value").cast("string"))
        .select(*df.columns, "raw_time", parse_time(col("raw_time")).alias(field))
    )


def conform_files(json_objects: DataFrame) -> DataFrame:
    """Convert each JSON object read from a landing area into a typed event or a rejected row.

    Truncated objects are rejected as ``unfinished``. A file-level ``problem`` becomes a rejected
    row with no object.
    """
    reason = coalesce("problem", when(~col("is_complete"), "unfinished"), REJECT_REASON)
    validated_df = conform_events(json_objects, "object_text").withColumn(
        REJECT_REASON, reason
    )
    return validated_df.drop("is_complete", "problem")
