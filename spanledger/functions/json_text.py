"""Strict parsing and editing of JSON text.

Spark's built-in JSON functions are lenient in ways that lose data: they ignore trailing content
after the first object, and they round-trip numbers through binary floating point.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Maximum object nesting depth the regex can skip. A field after a deeper object is appended instead.
_PATTERN_DEPTH = 8


def _build_object_pattern(depth: int) -> str:
    inner = f"|{_build_object_pattern(depth - 1)}" if depth > 1 else ""
    return rf'\{{[^{{}}"]*+(?:(?:{_STRING_PATTERN}{inner})[^{{}}"]*+)*+\}}'


_OBJECT_PATTERN = _build_object_pattern(_PATTERN_DEPTH)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once so that ``body`` can reference it several times."""
    return transform(array(value), body)[0]


def parse_object(text: Column, fields_ddl: str, exact_numbers: bool = False) -> Column:
    """Parse exactly one JSON object into a struct, returning null for any other input.

    The text is parsed as the first element of an array, followed by a sentinel holding the text's
    hash. The sentinel is the second element only if nothing but whitespace follows the object.

    Args:
        fields_ddl: The fields to read, as DDL. ``string`` and ``variant`` accept any value.
        exact_numbers: Read numeric field values as strings, exactly as they were written.
    """
    sentinel = xxhash64(text).cast("string")
    if exact_numbers:
        # A quote between a letter and a colon can only be the end of a field name.
        text = regexp_replace(
            text, rf'"(?<=\w")[ \t\r\n]*+:[ \t\r\n]*+({_NUMBER_PATTERN})', '":"$1"'
        )
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    elements = from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal string>>", _STRICT_JSON_OPTIONS
    )
    return _let(
        elements, lambda pair: when(get(pair, 1)["_seal"] == sentinel, get(pair, 0))
    )


def set_integer_member(text: Column, name: str, value: Column) -> Column:
    """Set a top-level field of a JSON object to an integer, leaving the rest of the text unchanged.

    If the field cannot be located, it is appended; with duplicate keys, the last takes precedence.
    """
    name_pattern = "".join(rf"(?:{re.escape(c)}|\\u(?i:{ord(c):04x}))" for c in name)
    key_pattern = rf'"{name_pattern}"\s*+:\s*+'
    skip_pattern = (
        rf'(?:[^{{}}"]++|(?!{key_pattern}){_STRING_PATTERN}|{_OBJECT_PATTERN})*+'
    )
    field_pattern = rf"\G((?:\A\s*+\{{)?+{skip_pattern}{key_pattern})(?:{_STRING_PATTERN}|{_NUMBER_PATTERN})"
    digits = value.cast("string")
    replaced = regexp_replace(text, lit(field_pattern), concat(lit("$1\\"), digits))
    appended = concat(
        regexp_replace(text, r"\}\s*+\z", f',"{name}":'), digits, lit("}")
    )
    return when(text.rlike(field_pattern), replaced).otherwise(appended)


def member_types(text: Column) -> Column:
    """Return the ``member_name`` and ``json_type`` of each top-level field of an object, in order.

    Spark returns all values as text. Every JSON string is first prefixed with ``s``, so that a
    value's type can be inferred from its first character.
    """
    prefixed = regexp_replace(text, f'(?s)"({_STRING_PATTERN[1:]})', '"s$1')

    def infer_field_type(entry: Column) -> Column:
        first_char = left(entry["value"], lit(1))
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = substr(entry["key"], lit(2))
        return struct(name.alias("member_name"), json_type.alias("json_type"))

    return transform(
        map_entries(from_json(prefixed, "map<string, string>", _STRICT_JSON_OPTIONS)),
        infer_field_type,
    )
