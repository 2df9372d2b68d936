"""Exact ranks and quantiles of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from spanledger.operators.skew import join_lookup
from spanledger.operators.timeline import Timeline
from spanledger.session import materialize_counted


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the row count (``rows``), ``mean`` and named quantiles for each group.

    Quantile ``q`` of ``n`` rows is the value at rank ``ceil(q * n)`` (the nearest-rank method).
    """
    value_counts, distinct_count = materialize_counted(
        df.groupBy(*group_cols, value_col).agg(count("*").alias("rows"))
    )
    timeline = Timeline.measure(value_counts, group_cols, value_col, distinct_count)
    cumulative = timeline.accumulate(value_counts, {"up_to": (F.sum, col("rows"))})
    ranked = timeline.accumulate(
        cumulative, {"from_here": (F.sum, col("rows"))}, backward=True
    )
    total = col("up_to") + col("from_here") - col("rows")

    def build_quantile_agg(quantile: Fraction) -> Column:
        meets_rank = col("up_to") * quantile.denominator >= total * quantile.numerator
        return F.min(when(meets_rank, col(value_col)))

    aggs = (
        build_quantile_agg(quantile).alias(name) for name, quantile in quantiles.items()
    )
    mean = F.sum(col(value_col) * col("rows")) / F.sum("rows")
    return ranked.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"), mean.alias("mean"), *aggs
    )


def rank_descending(
    df: DataFrame, value_col: str, id_col: str, rank_col: str
) -> DataFrame:
    """Rank rows from 1 by descending ``value_col``, breaking ties by ascending numeric ``id_col``.

    A row's rank is the number of rows with a greater value plus its row number among its ties.
    """
    value_counts, distinct_count = materialize_counted(
        df.groupBy(value_col).agg(count("*").alias("_equal"))
    )
    offsets = Timeline.measure(value_counts, [], value_col, distinct_count).accumulate(
        value_counts,
        {"_ahead": (F.sum, col("_equal"))},
        include_current=False,
        backward=True,
    )
    joined = join_lookup(
        df,
        offsets.select(value_col, "_ahead"),
        [value_col],
        max_lookup_rows=distinct_count,
    )
    numbered = Timeline.measure(df, [value_col], id_col).accumulate(
        joined, {"_place": (F.sum, lit(1))}
    )
    rank = coalesce("_ahead", lit(0)) + col("_place")
    return numbered.select(*df.columns, rank.alias(rank_col))
