"""Schema drift detection for JSON payloads, including fields that loading by column name ignores."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    translate,
    when,
)

from spanledger.functions.json_text import member_types, parse_object
from spanledger.session import materialize_observed


def profile_json_fields(
    records: DataFrame, declared_fields: Sequence[str]
) -> DataFrame:
    """Return record counts and first and last arrival times per top-level field and JSON type.

    Records are deduplicated by ``sequence_no``. If an object repeats a field, the last occurrence is
    used. A declared field that is absent from an object gets the type ``missing``. The ``finding``
    column classifies each field name as ``declared``, ``miscased`` or ``unknown``.
    """
    payload = col("payload")
    field_name = col("member_name")
    missing_defaults = transform(
        lit(list(declared_fields)),
        lambda field: struct(
            field.alias("member_name"), lit("missing").alias("json_type")
        ),
    )
    fields = posexplode(concat(missing_defaults, member_types(payload))).alias(
        "place", "member"
    )
    field_stats, metrics = materialize_observed(
        records.filter(parse_object(payload, "_any string").isNotNull())
        .select("sequence_no", "arrived_at", fields)
        .groupBy("sequence_no", "arrived_at", "member.member_name")
        .agg(max_by("member.json_type", "place").alias("json_type"))
        .groupBy("member_name", "json_type")
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        ),
        objects=F.sum(when(field_name == declared_fields[0], col("records"))),
    )
    share = col("records") / (metrics["objects"] or 1)
    return field_stats.select(
        *(
            "member_name",
            "json_type",
            _classify_field_name(field_name, declared_fields).alias("finding"),
            "records",
        ),
        *(share.alias("share"), "first_seen", "last_seen"),
    )


def _classify_field_name(field_name: Column, declared_fields: Sequence[str]) -> Column:
    lowercase_name = translate(
        field_name, string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        when(field_name.isin(*declared_fields), "declared")
        .when(lowercase_name.isin(*map(str.lower, declared_fields)), "miscased")
        .otherwise("unknown")
    )
