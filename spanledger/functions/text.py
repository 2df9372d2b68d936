"""Column helpers for status normalization, URL decoding and null checks."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, trim, try_url_decode, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return all_of(col(name).isNotNull() for name in columns)


def normalize_status(status: Column | str) -> Column:
    """Trim and lowercase a status, replacing null with ``unknown``."""
    return coalesce(lower(trim(status)), lit("unknown"))


def url_decode(text: Column) -> Column:
    """Decode form-encoded text once, returning null if any ``%`` is not followed by two hex digits."""
    return when(~text.rlike("%(?![0-9A-Fa-f]{2})"), try_url_decode(text))
