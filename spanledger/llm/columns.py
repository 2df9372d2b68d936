"""Column expressions and helpers for adding columns without name collisions."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    from_json,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dicts as one literal, so the plan does not grow with model size."""
    return from_json(lit(json.dumps(value)), data_type)


def sigmoid(logit: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-logit))


def unit_hash(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def total(terms: Iterable[Column]) -> Column:
    """Sum one or more column expressions."""
    return reduce(add, terms)


def dot(vector: Column, weights: Column | Sequence[float], length: int) -> Column:
    """Return the dot product of two arrays of a known length."""
    return total(vector[k] * weights[k] for k in range(length))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any in ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of the struct as a column, replacing any column of the same name."""
    struct_col = unique_column_name(rows, "fields")
    df = rows.withColumn(struct_col, struct)
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def join_struct(
    rows: DataFrame, key: Column, facts: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``facts``, whose first column is a unique join key, as one new struct column.

    Materialize ``facts`` first so that Spark can split the join's skewed partitions.

    Returns:
        The joined DataFrame and the name of the struct column.
    """
    key_col = unique_column_name(rows, "key")
    struct_col = unique_column_name(rows, "facts")
    lookup_key, *value_cols = facts.columns
    lookup = facts.select(
        col(lookup_key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    # Compute the key before the join to avoid shuffling text that is only needed to derive it.
    return (
        rows.withColumn(key_col, key).join(lookup, key_col, "left").drop(key_col),
        struct_col,
    )


def join_fields(rows: DataFrame, key: Column, facts: DataFrame) -> DataFrame:
    """Like :func:`join_struct`, but flatten the struct into top-level columns."""
    joined, struct_col = join_struct(rows, key, facts)
    return with_fields(joined, col(struct_col)).drop(struct_col)


def content_key(id_col: str, text_col: str) -> Column:
    """Build a composite join key of ``id`` and text ``digest`` that handles null or duplicate ids."""
    return F.struct(col(id_col).alias("id"), xxhash64(text_col).alias("digest"))


def select_texts_with_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the rows with a non-null id, as ``doc_id`` and ``text`` columns."""
    return docs.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("bigint").alias("doc_id"), col(text_col).alias("text")
    )
