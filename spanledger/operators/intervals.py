"""Joins and set operations on half-open intervals ``[START, END)``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    sequence,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from spanledger.functions.text import all_not_null
from spanledger.functions.times import (
    MICROSECOND,
    add_micros,
    epoch_micros,
    instant,
    micros_between,
)
from spanledger.operators.skew import (
    join_salted,
    join_summary,
    profile_keys,
    salt_counts_from_splits,
)
from spanledger.operators.timeline import Timeline
from spanledger.spec import END, START

# Each grid's cells are 2**6 times as wide as those of the next finer grid. An interval is assigned
# to the grid on which it is between 2**-4 and 2**2 cells long.
_GRID_STEP_BITS = 6
_GRID_SLACK_BITS = 4
_GRIDS = list(range(0, 64, _GRID_STEP_BITS))


def covers(time: Column) -> Column:
    """Return whether a row's interval contains ``time``. Null bounds never match."""
    return (col(START) <= time) & (time < col(END))


def filter_valid_periods(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with non-null key columns and a positive duration."""
    return rows.filter(all_not_null(*key) & (col(START) < col(END)))


def _cell(micros: Column, grid: Column) -> Column:
    return call_function("shiftright", micros, grid)


class _IntervalJoinInput:
    """One side of an interval join, profiled in a single pass as points, intervals or both.

    Args:
        time: The timestamp column, if the rows are used as points.
        bounds: The start and end columns, if the rows are used as intervals.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        time: str | None = None,
        bounds: tuple[str, str] | None = None,
    ) -> None:
        self._key, self._time = key, time
        self._rows = rows.filter(all_not_null(*key, time or bounds[0]))
        cell_keys, grid, extents = [], None, {}

        def build_cell_key(is_period: bool, grid: Column, cell: Column) -> Column:
            key_hash = xxhash64(*key, grid, cell)
            return struct(lit(is_period).alias("is_period"), key_hash.alias("hash"))

        if time:
            micros = epoch_micros(time)
            cell_keys.append(
                transform(
                    lit(_GRIDS), lambda g: build_cell_key(False, g, _cell(micros, g))
                )
            )
        if bounds:
            self._start, self._end = start, end = [col(name) for name in bounds]
            bits = floor(log2(micros_between(start, end))) + _GRID_SLACK_BITS
            assigned_grid = (floor(bits / _GRID_STEP_BITS) * _GRID_STEP_BITS).cast(
                "int"
            )
            self._rows, grid = self._rows.filter(start < end).withColumn(
                "_own", assigned_grid
            ), col("_own")
            self._cells = sequence(
                _cell(epoch_micros(start), grid), _cell(epoch_micros(end) - 1, grid)
            )
            cell_keys.append(
                transform(self._cells, lambda cell: build_cell_key(True, grid, cell))
            )
            extents = {
                "low": epoch_micros(F.min(start)),
                "high": epoch_micros(F.max(end)),
            }
        self._cuts, self._extents = profile_keys(
            self._rows, concat(*cell_keys), grid, **extents
        )

    def inside(self, intervals: _IntervalJoinInput) -> DataFrame:
        """Join each point in this input to every interval with the same key that contains it."""
        join_keys = [*self._key, "_grid", "_cell"]
        micros = col("_micros")
        time = col(self._time)
        binned_intervals = intervals._rows.withColumn(
            "_cell", explode(intervals._cells)
        )
        # There are at most 11 grids. Each point skips those whose time range does not include it.
        grids = [
            when(micros.between(extent.low, extent.high), extent.group)
            for extent in intervals._extents
        ]
        probes = (
            self._rows.drop("_own")
            .withColumn("_micros", epoch_micros(time))
            .withColumn("_grid", explode(array(*grids).cast("array<int>")))
            .filter(all_not_null("_grid"))
            .withColumn("_cell", _cell(micros, col("_grid")))
        )
        salt_counts = self._salts(False, join_keys), intervals._salts(True, join_keys)
        return (
            join_salted(
                probes,
                binned_intervals.withColumnRenamed("_own", "_grid"),
                join_keys,
                salt_counts,
            )
            .filter((intervals._start <= time) & (time < intervals._end))
            .drop("_micros", "_grid", "_cell")
        )

    def _salts(self, is_period: bool, join_keys: Sequence[str]) -> Column | None:
        splits = {
            cell.hash: n
            for cell, n in self._cuts.items()
            if cell.is_period == is_period
        }
        return salt_counts_from_splits(splits, join_keys)


def join_covering(
    points: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    time: str,
    bounds: tuple[str, str] = (START, END),
) -> DataFrame:
    """Join each row of ``points`` to every interval with the same key that contains its ``time``.

    Joining on the key alone would compare every point with every interval of that key. Instead,
    each interval is binned into the few cells it overlaps on the time grid suited to its length,
    and each point probes one cell per grid. The cost then scales with the number of actual matches.
    Cells that are still skewed, such as the one holding a hot key's open version, are salted.

    The two inputs must have no columns in common other than the key.
    """
    return _IntervalJoinInput(points, key, time).inside(
        _IntervalJoinInput(intervals, key, bounds=bounds)
    )


def join_overlapping(
    queries: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    query_bounds: tuple[str, str],
) -> DataFrame:
    """Join each interval in ``queries`` to every overlapping interval with the same key.

    Two intervals overlap if and only if the later start falls within the other interval.
    """
    query_side = _IntervalJoinInput(queries, key, query_bounds[0], query_bounds)
    interval_side = _IntervalJoinInput(intervals, key, START, (START, END))
    starting_within_query = interval_side.inside(query_side).filter(
        col(START) > col(query_bounds[0])
    )
    return query_side.inside(interval_side).unionByName(starting_within_query)


def join_histories(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join two histories, splitting ``left`` versions where the ``right`` version changes.

    ``right`` must have contiguous versions per join key, ending in an open version. Its other
    columns are null before its first version and for unmatched ``left`` rows. Both inputs are read
    several times, so pass stored or materialized DataFrames.
    """
    left_bounds = ("_from", "_until")
    queries = left.withColumnsRenamed(dict(zip((START, END), left_bounds)))
    overlaps = join_overlapping(queries, right, on, left_bounds).withColumns(
        {START: greatest(START, "_from"), END: least(END, "_until")}
    )
    first_starts = right.groupBy(*on).agg(F.min(START).alias("_first"))
    unmatched = (
        join_summary(left, first_starts, on, "left")
        .filter(col("_first").isNull() | (col(START) < col("_first")))
        .withColumn(END, least(END, "_first"))
    )
    right_only_cols = [name for name in right.columns if name not in left.columns]
    return overlaps.unionByName(unmatched, allowMissingColumns=True).select(
        *left.columns, *right_only_cols
    )


def _with_running_max_end(intervals: DataFrame, timeline: Timeline) -> DataFrame:
    """Aggregate by key and start: count of ``rows``, max end and max preceding end (``reach``)."""
    by_start = intervals.groupBy(*timeline.key, START).agg(
        F.max(END).alias(END), count("*").alias("rows")
    )
    return timeline.accumulate(
        by_start, {"reach": (F.max, col(END))}, include_current=False
    )


def find_gaps(intervals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the gaps between each key's intervals. The input intervals must be valid."""
    with_max_end = _with_running_max_end(
        intervals, Timeline.measure(intervals, key, START)
    )
    return with_max_end.filter(col("reach") < col(START)).select(
        *key, col("reach").alias(START), col(START).alias(END)
    )


def remove_overlaps(intervals: DataFrame, timeline: Timeline) -> DataFrame:
    """Trim valid intervals so they are disjoint while covering the same time for each key."""
    return (
        _with_running_max_end(intervals, timeline)
        .select(*timeline.key, greatest(START, "reach").alias(START), END)
        .filter(col(START) < col(END))
    )


def merge_periods(intervals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent valid intervals per key, counting them in ``merged_rows``."""
    timeline = Timeline.measure(intervals, key, START)
    is_run_start = col("reach").isNull() | (col("reach") < col(START))
    runs = timeline.accumulate(
        _with_running_max_end(intervals, timeline),
        {"run": (F.max, when(is_run_start, col(START)))},
    )
    return runs.groupBy(*key, col("run").alias(START)).agg(
        F.max(END).alias(END), F.sum("rows").alias("merged_rows")
    )


@dataclass(frozen=True)
class Ticks:
    """Evenly spaced timestamps in ``[first, until)``, indexed from 0."""

    first: datetime
    until: datetime
    step: timedelta

    def __post_init__(self) -> None:
        if self.step <= timedelta() or self.until < self.first:
            raise ValueError("ticks must run forward in time")

    def time_of(self, index: Column) -> Column:
        """Return the timestamp of the tick at ``index``."""
        return add_micros(instant(self.first), index * (self.step // MICROSECOND))

    def number_from(self, time: str) -> Column:
        """Return the index of the first tick at or after ``time``, or the tick count if none."""
        step_micros = self.step // MICROSECOND
        clamped_time = least(greatest(time, instant(self.first)), instant(self.until))
        elapsed_micros = micros_between(instant(self.first), clamped_time)
        return call_function(
            "div", elapsed_micros + (step_micros - 1), lit(step_micros)
        )

    def covered_by(self, intervals: DataFrame) -> DataFrame:
        """Keep intervals that contain a tick, adding ``from_tick`` and exclusive ``until_tick``."""
        return (
            intervals.filter(
                (col(START) < instant(self.until)) & (col(END) > instant(self.first))
            )
            .withColumns(
                {
                    "from_tick": self.number_from(START),
                    "until_tick": self.number_from(END),
                }
            )
            .filter(col("from_tick") < col("until_tick"))
        )


def count_entities_per_tick(
    intervals: DataFrame,
    entity_cols: Sequence[str],
    group_cols: Sequence[str],
    ticks: Ticks,
) -> DataFrame:
    """Count the distinct entities per group at each tick, omitting zero counts.

    Intervals are never exploded into ticks. Each contributes +1 at its start and -1 at its end,
    and only the running totals are exploded. Window partitions are bounded by the number of ticks,
    so hot keys do not need to be split.

    Returns:
        The group columns, ``at_timestamp`` and ``entities``.
    """
    tick_ranges = ticks.covered_by(intervals.filter(all_not_null(*entity_cols))).select(
        *entity_cols,
        *group_cols,
        col("from_tick").alias(START),
        col("until_tick").alias(END),
    )
    disjoint_ranges = remove_overlaps(
        tick_ranges, Timeline((*entity_cols, *group_cols), START)
    )
    deltas = (
        disjoint_ranges.select(
            *group_cols,
            stack(lit(2), START, lit(1), END, lit(-1)).alias("tick", "step"),
        )
        .groupBy(*group_cols, "tick")
        .agg(F.sum("step").alias("step"))
    )
    tick_window = Window.partitionBy(*group_cols).orderBy("tick")
    running_totals = deltas.withColumns(
        {
            "entities": F.sum("step").over(tick_window),
            "until": lead("tick").over(tick_window),
        }
    )
    return (
        running_totals.filter(col("entities") > 0)
        .withColumn("tick", explode(sequence("tick", col("until") - 1)))
        .select(
            *group_cols, ticks.time_of(col("tick")).alias("at_timestamp"), "entities"
        )
    )
