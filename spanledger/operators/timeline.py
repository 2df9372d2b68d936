"""Skew-resistant window operations per key: lead, lag and running aggregates.

A plain window sends all rows of a key to one task. Here the rows of a hot key are split into
consecutive time slices, and each slice is its own window partition. One extra carry row per slice
supplies the values it needs from the other slices. Other keys are not split, and without hot keys
the plan is a plain window: one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from spanledger.functions.times import epoch_micros
from spanledger.operators.skew import find_split_points, keep_first_per_group, key_hash

NEXT = "next"
TIME_BEFORE = "time_before"
TIME_AFTER = "time_after"
SLICE = "_slice"
_IS_CARRY_ROW = "_relay"

# An aggregate function (``F.min``, ``F.max`` or ``F.sum``) and its input expression.
RunningAggregate = tuple[Callable[[str], Column], Column]


def _position(df: DataFrame, time_col: str) -> Column:
    is_timestamp = isinstance(df.schema[time_col].dataType, TimestampNTZType)
    return (epoch_micros(time_col) if is_timestamp else col(time_col)).cast("double")


def _add_carry_rows(df: DataFrame, carry_df: DataFrame) -> DataFrame:
    return df.unionByName(
        carry_df.withColumn(_IS_CARRY_ROW, lit(True)), allowMissingColumns=True
    )


@dataclass(frozen=True)
class Timeline:
    """A partitioning scheme for rows ordered by ``time`` within ``key``. Times must not be null.

    A timeline measured on one table can be reused for any DataFrame derived from it. Poor split
    points hurt performance but never change the result.

    Attributes:
        heavy_keys: Hashes of the hot keys to split.
        cuts: Split points in ascending order. Each starts a new slice.
        crowded: Whether a single key and time has more rows than the target slice size.
    """

    key: tuple[str, ...]
    time: str
    heavy_keys: tuple[int, ...] = ()
    cuts: tuple[float, ...] = ()
    crowded: bool = False

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: Sequence[str],
        time_col: str,
        row_count: int | None = None,
    ) -> Timeline:
        """Find the hot keys of ``df`` and their split points. ``time_col`` may also be numeric."""
        row_count = df.count() if row_count is None else row_count
        split_points = find_split_points(df, key, _position(df, time_col), row_count)
        return cls(
            key=tuple(key),
            time=time_col,
            heavy_keys=tuple(sorted({hashed_key for hashed_key, _ in split_points})),
            cuts=tuple(sorted({position for _, position in split_points})),
            crowded=len(set(split_points)) < len(split_points),
        )

    def slice(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, an index that increases with time for hot keys and is null otherwise."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(None).cast("int"))
        bucketizer = Bucketizer(
            splits=[-inf, *self.cuts, inf], inputCol="_position", outputCol=SLICE
        )
        positioned = df.withColumn(
            "_position", when(self._is_heavy, _position(df, self.time))
        )
        return (
            bucketizer.transform(positioned)
            .withColumn(SLICE, col(SLICE).cast("int"))
            .drop("_position")
        )

    def link(
        self,
        df: DataFrame,
        lead_cols: Sequence[str] = (),
        dedup_order: Sequence[Column] | None = None,
    ) -> DataFrame:
        """Add values from the next row of the same key to each row.

        Args:
            lead_cols: Columns to take from the next row in addition to its time.
            dedup_order: If given, deduplicate by key and time, keeping the first row in this
                order. Otherwise rows must already be unique per key and time.

        Returns:
            The rows with a struct column ``NEXT``, which is null on a key's last row.
        """
        order_by = [col(self.time), *(dedup_order or ())]
        if self.crowded and dedup_order is not None:
            df = keep_first_per_group(df, [*self.key, self.time], order_by)
        df = self._with_next_heads(df, order_by)
        window = Window.partitionBy(*self._partition).orderBy(*order_by)
        if dedup_order is not None:
            is_duplicate = lag(self.time).over(window).eqNullSafe(col(self.time))
            df = (
                df.withColumn("_lost", is_duplicate).filter(~col("_lost")).drop("_lost")
            )
        next_row = lead(struct(self.time, *lead_cols)).over(window)
        return self._drop_relays(df.withColumn(NEXT, next_row))

    def neighbours(self, df: DataFrame, *tiebreakers: str) -> DataFrame:
        """Add ``TIME_BEFORE`` and ``TIME_AFTER``, the times of the key's previous and next rows.

        Rows that share a key and time are ordered by ``tiebreakers``. They are processed in one
        task, which is slow if the timeline is ``crowded``.
        """
        window = Window.partitionBy(*self._partition).orderBy(self.time, *tiebreakers)
        prev_time, next_time = (
            offset_fn(self.time).over(window) for offset_fn in (lag, lead)
        )
        df = self._with_next_heads(df, [col(self.time)])
        return self._drop_relays(
            df.withColumns({TIME_BEFORE: prev_time, TIME_AFTER: next_time})
        )

    def accumulate(
        self,
        df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        include_current: bool = True,
        backward: bool = False,
    ) -> DataFrame:
        """Add running aggregates to rows that are unique per key and time.

        Args:
            aggregates: Aggregates by output column. Each is null until its first non-null input.
            include_current: Whether the window frame includes the current row.
            backward: Aggregate in descending time order.
        """

        def build_window_exprs(
            partition_by: Sequence[str], order_col: str, frame_end: int
        ) -> dict[str, Column]:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(
                    desc_nulls_first(order_col)
                    if backward
                    else asc_nulls_first(order_col)
                )
                .rowsBetween(Window.unboundedPreceding, frame_end)
            )
            return {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }

        df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
        if self.cuts:
            df = self.slice(df)
            slice_aggs = (
                df.filter(self._is_heavy)
                .groupBy(*self._partition)
                .agg(
                    *(
                        agg_fn(name).alias(name)
                        for name, (agg_fn, _) in aggregates.items()
                    )
                )
            )
            # A carry row has a null time, so it sorts first and seeds its slice's aggregates.
            df = _add_carry_rows(
                df, slice_aggs.withColumns(build_window_exprs(self.key, SLICE, -1))
            )
        running_aggs = build_window_exprs(
            self._partition, self.time, 0 if include_current else -1
        )
        return self._drop_relays(df.withColumns(running_aggs))

    @property
    def _is_heavy(self) -> Column:
        return key_hash(self.key).isin(*self.heavy_keys)

    @property
    def _partition(self) -> list[str]:
        return [*self.key, SLICE] if self.cuts else list(self.key)

    def _with_next_heads(self, df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
        """Assign slices and copy each slice's first row into the previous one as a carry row."""
        if not self.cuts:
            return df
        df = self.slice(df)
        first_rows = keep_first_per_group(
            df.filter(self._is_heavy), self._partition, order_by
        )
        prev_slice = lag(SLICE).over(Window.partitionBy(*self.key).orderBy(SLICE))
        return _add_carry_rows(df, first_rows.withColumn(SLICE, prev_slice))

    def _drop_relays(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(col(_IS_CARRY_ROW).isNull()).drop(_IS_CARRY_ROW, SLICE)
            if self.cuts
            else df
        )
