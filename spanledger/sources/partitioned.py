"""Tables partitioned by time period and key hash bucket, and sorted within files.

A batch reads and rewrites only the partitions it can affect, and appends files to others. Reads are
plain scans of the current files, so all filters are pushed down.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    collect_set,
    concat_ws,
    lit,
    pmod,
    struct,
)
from pyspark.sql.types import StructType

from spanledger.functions.text import all_of
from spanledger.functions.times import MICROSECOND, epoch_micros
from spanledger.operators.skew import has_enough_rows_for_tasks
from spanledger.session import materialize_observed, settings
from spanledger.sources.commits import Commit, CommitKind, row_count
from spanledger.sources.tables import Table

PERIOD, BUCKET = "period", "bucket"
# The period for current rows, regardless of timestamp. Other periods are numbered from the epoch.
OPEN = "open"

_LAYOUT_FILE = "_layout.json"

# Use small splits: tasks sort the unchanged rows they copy, which take 10x their Parquet size in memory.
_SMALL_SCAN_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}


@dataclass(frozen=True)
class Segment:
    """A set of buckets for one period within a commit's folder.

    Attributes:
        is_whole: Whether the segment covers all of the period's buckets in that folder.
        writes: Number of writes compacted into this segment.
        carries: Number of consecutive writes that copied unchanged rows without a shuffle, each
            adding files to a partition.
    """

    folder: str
    period: str
    buckets: frozenset[int]
    is_whole: bool = True
    writes: int = 1
    carries: int = 0

    def only(self, buckets: Iterable[int]) -> Segment:
        """Return a copy of this segment restricted to the given buckets."""
        selected = self.buckets.intersection(buckets)
        return replace(
            self, buckets=selected, is_whole=self.is_whole and selected == self.buckets
        )

    def folders(self) -> list[str]:
        """Return the folders containing this segment's files."""
        base = f"{self.folder}/{PERIOD}={self.period}"
        return (
            [base]
            if self.is_whole
            else [f"{base}/{BUCKET}={n}" for n in sorted(self.buckets)]
        )

    @property
    def is_dated(self) -> bool:
        """Whether the segment's period represents a time range."""
        return self.period[-1].isdigit()


@dataclass(frozen=True)
class Layout:
    """The partitioning scheme and segments of one table version."""

    bucket_count: int
    period_micros: int
    pieces: tuple[Segment, ...] = ()

    def bucket_of(self, key: Sequence[str]) -> Column:
        """Return the bucket ID for a row's key, matching Spark's native bucketing."""
        return pmod(F.hash(*key), lit(self.bucket_count))

    def period_of(self, time: Column | str) -> Column:
        """Return the period containing a timestamp, or ``OPEN`` if it is null."""
        period_no = call_function("div", epoch_micros(time), lit(self.period_micros))
        return coalesce(period_no.cast("string"), lit(OPEN))

    def select(self, partitions: Iterable[tuple[str, int]]) -> list[Segment]:
        """Return the segments for the given ``(period, bucket)`` partitions."""
        period_buckets = defaultdict(set)
        for period, bucket in partitions:
            period_buckets[period].add(bucket)
        return _non_empty_segments(
            segment.only(period_buckets[segment.period]) for segment in self.pieces
        )

    def since(self, partitions: Iterable[tuple[str, int]]) -> list[Segment]:
        """Return the segments for the given partitions and all later periods in the same buckets."""
        min_periods = defaultdict(lambda: math.inf)
        for period, bucket in partitions:
            min_periods[bucket] = min(min_periods[bucket], int(period))
        return _non_empty_segments(
            segment.only(
                bucket
                for bucket, period in min_periods.items()
                if period <= int(segment.period)
            )
            for segment in self.pieces
            if segment.is_dated
        )

    def without(self, dropped: Iterable[Segment]) -> Layout:
        """Return a copy of this layout with the given segments removed."""
        removed = defaultdict(set)
        for seg in dropped:
            removed[seg.folder, seg.period] |= seg.buckets
        remaining = (
            seg.only(seg.buckets - removed[seg.folder, seg.period])
            for seg in self.pieces
        )
        return replace(self, pieces=tuple(_non_empty_segments(remaining)))


def _non_empty_segments(segments: Iterable[Segment]) -> list[Segment]:
    return [segment for segment in segments if segment.buckets]


class PartitionedTable(Table):
    """Base storage layer for partitioned tables.

    Args:
        time: Timestamp that determines a row's period. By default all rows are ``OPEN``.
        order: Columns to sort by within files, after the key.
        period, buckets: Period length and bucket count, the latter defaulting to the cluster's
            core count. Both are fixed when the table is first written or fully overwritten.

    Attributes:
        files_per_tier: Number of same-tier segments in a partition that triggers compaction.
        kept_states: Number of subsequent writes for which superseded files remain readable.
    """

    files_per_tier = 8
    kept_states = 24

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        time: Column | None = None,
        order: Sequence[str] = (),
        period: timedelta = timedelta(days=7),
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, root, schema)
        self.key, self._order = list(key), list(order)
        self._time = lit(None).cast("timestamp_ntz") if time is None else time
        self._stored_schema = self.schema
        self._empty = Layout(
            buckets or spark.sparkContext.defaultParallelism, period // MICROSECOND
        )
        self._latest: tuple[str | None, Layout] = None, self._empty
        self._superseded: deque[list[Segment]] = deque()

    def state(self) -> tuple[list[Commit], Layout]:
        """Return the commit history and the current layout."""
        commits = self.log.commits()
        folder = next(
            (c.folder for c in reversed(commits) if c.kind != CommitKind.APPEND), None
        )
        if folder != self._latest[0]:
            *sizes, entries = json.loads(
                (self.log.data / folder / _LAYOUT_FILE).read_text()
            )
            segments = (
                Segment(path, period, frozenset(ids), *rest)
                for path, period, ids, *rest in entries
            )
            self._latest = folder, Layout(*sizes, tuple(segments))
        return commits, self._latest[1]

    def read(self) -> DataFrame:
        """Read the current table contents."""
        return self.rows_of(self.state()[1].pieces)

    def rows_of(self, segments: Iterable[Segment]) -> DataFrame:
        """Read the given segments using the storage schema."""
        return self.log.read_folders(_segment_folders(segments), self._stored_schema)

    def partition_of(self, layout: Layout) -> Column:
        """Return a row's period and bucket as a struct."""
        return struct(
            layout.period_of(self._time).alias(PERIOD),
            layout.bucket_of(self.key).alias(BUCKET),
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> bool:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        commits = self.log.commits()
        label = label or f"{CommitKind.SNAPSHOT}-{len(commits)}"
        if is_new := not self.has(label):
            self.rewrite(
                (commits, self._empty), [], self._as_stored(self._conform(rows)), label
            )
        return is_new

    def rewrite(
        self,
        state: tuple[list[Commit], Layout],
        replaced: Sequence[Segment],
        rows: DataFrame,
        label: str,
        unchanged: DataFrame | None = None,
        **details: object,
    ) -> None:
        """Commit ``rows`` in place of the ``replaced`` segments. Rows may also go to other partitions.

        Args:
            unchanged: Additional rows scanned from the replaced segments with no intervening
                shuffle. If there are enough of them, the scan tasks write them out directly.
        """
        commits, layout = state[0], state[1].without(replaced)
        to_compact = self._due_for_gathering(layout)
        layout = layout.without(to_compact)

        def add_partition_columns(df: DataFrame) -> DataFrame:
            columns = self._stored_schema.names
            partition = self.partition_of(layout)
            return df.select(*columns, partition.alias("_partition")).select(
                *columns, "_partition.*"
            )

        rows, copy_count = (
            rows.unionByName(self.rows_of(to_compact), allowMissingColumns=True),
            0,
        )
        if unchanged is not None and self._worth_carrying(state, replaced, unchanged):
            copy_count = max(segment.carries for segment in replaced) + 1
        elif unchanged is not None:
            rows = rows.unionByName(unchanged, allowMissingColumns=True)
        # Rebalance so that multiple tasks can write a partition skewed by a hot key.
        output_df = add_partition_columns(rows).hint("rebalance", PERIOD, BUCKET)
        if copy_count:
            output_df = output_df.union(add_partition_columns(unchanged))
        partitions = collect_set(concat_ws("/", PERIOD, BUCKET))
        with settings(output_df.sparkSession, _SMALL_SCAN_CONF if copy_count else {}):
            draft = self.log.write(
                output_df, (PERIOD, BUCKET), self.key + self._order, own=partitions
            )
        buckets = defaultdict(set)
        writes = defaultdict(int)
        for period, bucket in (partition.split("/") for partition in draft.seen["own"]):
            buckets[period].add(int(bucket))
        for segment in to_compact:
            writes[segment.period] += segment.writes
        new_segments = (
            Segment(
                draft.folder,
                period,
                frozenset(ids),
                writes=writes[period] + 1,
                carries=copy_count,
            )
            for period, ids in buckets.items()
        )
        layout = replace(layout, pieces=(*layout.pieces, *new_segments))
        layout_json = json.dumps(astuple(layout), default=sorted)
        (self.log.data / draft.folder / _LAYOUT_FILE).write_text(layout_json)
        self.log.commit(draft, CommitKind.REWRITE, label, commits, **details)

        self._superseded.append([*replaced, *to_compact])
        if len(self._superseded) > self.kept_states:
            self.log.release(_segment_folders(self._superseded.popleft()))

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        """Convert a full table's rows to their storage representation."""
        return rows

    def _worth_carrying(
        self,
        state: tuple[Sequence[Commit], Layout],
        segments: Sequence[Segment],
        rows: DataFrame,
    ) -> bool:
        """Return whether to copy unchanged rows without a shuffle.

        Shuffling limits the file count, so small segments are always shuffled and large ones
        periodically.
        """
        commits, layout = state
        folders = {segment.folder for segment in segments}
        max_rows = row_count(commit for commit in commits if commit.folder in folders)
        is_fragmented = any(
            segment.carries >= self.files_per_tier for segment in segments
        )
        return (
            has_enough_rows_for_tasks(rows, max_rows, layout.bucket_count)
            and not is_fragmented
        )

    def _due_for_gathering(self, layout: Layout) -> list[Segment]:
        """Return the segments due for compaction.

        Tiered compaction limits the file count while keeping write amplification low.
        """
        tiers = defaultdict(list)
        for segment in layout.pieces:
            if segment.is_dated:
                tiers[
                    segment.period, int(math.log(segment.writes, self.files_per_tier))
                ].append(segment)
        to_compact = []
        for segments in tiers.values():
            file_counts = Counter(
                bucket for segment in segments for bucket in segment.buckets
            )
            full_buckets = {
                bucket
                for bucket, count in file_counts.items()
                if count >= self.files_per_tier
            }
            to_compact += _non_empty_segments(
                segment.only(full_buckets) for segment in segments
            )
        return to_compact

    def _unused_folders(self) -> list[str]:
        live_paths = {
            *_segment_folders(self.state()[1].pieces),
            f"{self._latest[0]}/{_LAYOUT_FILE}",
        }
        ancestors = {
            path.rsplit("/", depth)[0] for path in live_paths for depth in (1, 2)
        }
        unused, queue = [], self.log.data.names()
        for folder in queue:
            if folder in ancestors:
                queue += [
                    f"{folder}/{n}"
                    for n in (self.log.data / folder).names()
                    if "=" in n
                ]
            elif folder not in live_paths:
                unused.append(folder)
        return sorted(unused)


def _segment_folders(segments: Iterable[Segment]) -> list[str]:
    return [folder for segment in segments for folder in segment.folders()]


class KeyedTable(PartitionedTable):
    """A table whose rows are unique on the key and ``order`` columns, using null-safe equality."""

    def update(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str,
    ) -> bool:
        """Overwrite the affected partitions with ``merge_fn(existing, rows)``, once per label."""
        state = _, layout = self.state()
        if is_new := not self.has(label):
            rows, metrics = materialize_observed(
                rows, own=collect_set(self.partition_of(layout))
            )
            affected = layout.select(metrics["own"])
            self.rewrite(
                state,
                affected,
                self._conform(merge_fn(self.rows_of(affected), rows)),
                label,
            )
        return is_new

    def upsert(self, rows: DataFrame, label: str) -> bool:
        """Insert or replace ``rows``, which must be unique."""

        def apply_upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            keys_match = all_of(
                existing[name].eqNullSafe(updates[name])
                for name in self.key + self._order
            )
            return existing.join(updates, keys_match, "left_anti").unionByName(updates)

        return self.update(self._conform(rows), apply_upsert, label)

    def combine(self, rows: DataFrame, agg_exprs: Sequence[Column], label: str) -> bool:
        """Merge ``rows`` into the existing rows by aggregating both with ``agg_exprs``.

        Aggregating a single row must return that row's values unchanged.
        """

        def merge_aggregates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                existing.unionByName(updates)
                .groupBy(*self.key, *self._order)
                .agg(*agg_exprs)
            )

        return self.update(rows, merge_aggregates, label)
