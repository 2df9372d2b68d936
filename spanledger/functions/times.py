"""Arithmetic, parsing and formatting for ``timestamp_ntz`` columns that hold UTC.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` pass such values through the session
time zone, which shifts those that fall into a daylight-saving gap. These functions do not.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    left,
    length,
    lit,
    overlay,
    pmod,
    regexp_replace,
    substring,
    when,
)

# Sentinel end timestamp for a version that is still current.
OPEN_END = datetime(9999, 12, 31, 23, 59, 59)
EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)

# Supported event timestamp formats.
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A\d{{4}}-\d\d-\d\d[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
_US_TIMESTAMP_PATTERN = rf"\A(\d\d)/(\d\d)/(\d{{4}}) ({_HOUR_MINUTE_PATTERN}:[0-5]\d)\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _one_microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def to_naive_utc(value: datetime) -> datetime:
    """Convert a ``datetime`` to naive UTC. Naive input is assumed to be UTC already."""
    return value.replace(tzinfo=None) - (value.utcoffset() or timedelta())


def instant(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat(sep=' ')}'")


def open_end() -> Column:
    """Return the ``OPEN_END`` sentinel as a timestamp literal."""
    return instant(OPEN_END)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return call_function("div", _to_column(end) - _to_column(start), _one_microsecond())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(instant(EPOCH), timestamp)


def add_micros(timestamp: Column | str, micros: Column) -> Column:
    """Add ``micros`` microseconds to ``timestamp``."""
    return _to_column(timestamp) + _one_microsecond() * micros


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    return add_micros(
        timestamp, -pmod(epoch_micros(timestamp), lit(duration // MICROSECOND))
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return overlay(
        lit("0000-00-00 00:00:00.000000"), _to_column(timestamp).cast("string"), 1
    )


def parse_time(text: Column) -> Column:
    """Parse an event timestamp to UTC, returning null for invalid values or unsupported formats.

    The formats are ``MM/dd/yyyy HH:mm:ss``, and ``yyyy-MM-dd HH:mm:ss`` with a space or ``T``, an
    optional fraction of up to six digits and an optional ``Z``, ``+HH:mm`` or ``-HH:mm``.
    """
    offset_sign = substring(text, -6, 1)
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    local_ts = left(text, length(text) - 6).try_cast("timestamp_ntz")
    iso_ts = when(offset_sign.isin("+", "-"), local_ts - offset).otherwise(
        text.try_cast("timestamp_ntz")
    )
    us_ts = regexp_replace(text, _US_TIMESTAMP_PATTERN, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )
    is_year_zero = text.startswith("0000") | text.contains("/0000")
    return (
        when(is_year_zero, None)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), iso_ts)
        .when(text.rlike(_US_TIMESTAMP_PATTERN), us_ts)
    )
