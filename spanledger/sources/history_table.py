"""Storage for SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from spanledger.functions.text import all_not_null
from spanledger.functions.times import EPOCH, MICROSECOND, to_naive_utc, instant
from spanledger.operators import merge
from spanledger.operators.history import build_history
from spanledger.operators.merge import BATCH, CUTOFF, OVERLAPPED_AT, is_open, reach
from spanledger.operators.skew import (
    KeyBloomFilter,
    fits_broadcast,
    join_lookup,
    join_summary,
)
from spanledger.session import materialize, materialize_observed
from spanledger.sources.commits import Commit, CommitKind
from spanledger.sources.partitioned import (
    OPEN,
    PERIOD,
    Layout,
    PartitionedTable,
    Segment,
)
from spanledger.sources.tables import AppendTable
from spanledger.spec import END, START, HistorySpec

# The extent column and its period. Each key has one extent: an upper time bound on its closed rows.
_EXTENT, _EXTENTS = "closed_until", "extents"


class _MergePlan(NamedTuple):
    """The segments affected by pending batches, and the versions and extents that replace them.

    Closed versions that need no patch may be split out into ``unchanged``.
    """

    replaced: list[Segment]
    versions: DataFrame
    unchanged: DataFrame | None
    extents: DataFrame


class HistoryTable(PartitionedTable):
    """An SCD Type 2 table, bucketed by key and sorted by key, end and start.

    Open versions are stored separately from closed ones, which are partitioned by end-time period.
    A merge reads the open rows in its keys' buckets. A small table of extents identifies keys with
    late-arriving events. Closed rows are read only for those keys, pruned by bucket and earliest
    event time, and only partitions with changed rows are rewritten.

    A merge takes two commits. The first appends the batch's versions, which are visible immediately.
    The second merges them into the partitions; a backlog does this once for all its batches.

    ``partitioning`` accepts the ``period`` and ``buckets`` options of :class:`PartitionedTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        spec: HistorySpec,
        **partitioning: object,
    ) -> None:
        closed_at = when(~is_open(), coalesce(reach(), instant(EPOCH)))
        super().__init__(
            spark, root, schema, spec.key, closed_at, (END, START), **partitioning
        )
        self.spec = spec
        internal_fields = StructType.fromDDL(
            f"{OVERLAPPED_AT} timestamp_ntz, {_EXTENT} timestamp_ntz"
        )
        self._stored_schema = StructType([*self.schema, *internal_fields])
        self._in_backlog = False

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the latest table state, pruning partitions that end before ``since`` if given."""
        commits, layout = self.state()
        plan = self._fit(commits, layout) if _unapplied_batches(commits) else None
        segments = layout.without(plan.replaced).pieces if plan else layout.pieces
        since_micros = (to_naive_utc(since or datetime.min) - EPOCH) // MICROSECOND
        df = self.rows_of(
            segment
            for segment in segments
            if segment.period == OPEN
            or segment.is_dated
            and int(segment.period) >= since_micros // layout.period_micros
        ).select(*self.schema.names)
        for versions in (plan.versions, plan.unchanged) if plan else ():
            if versions is not None:
                df = df.union(versions.select(*self.schema.names))
        return df

    def merge(
        self,
        events: DataFrame,
        label: str,
        precedence: Sequence[str] | None = None,
        max_events: int | None = None,
    ) -> bool:
        """Merge ``events`` as one batch and return whether the batch was new.

        Args:
            precedence: Columns that define arrival order. Defaults to those in the table's spec.
            max_events: An upper bound on the number of events, if known. Avoids counting them.
        """
        spec = self.spec if precedence is None else self.spec.decided_by(*precedence)
        with self.backlog():
            commits, layout = self.state()
            if is_new := not self.has(label):
                versions = self._conform(build_history(events, spec, max_events))
                buckets = collect_set(layout.bucket_of(self.key))
                pending = self.log.write(
                    versions.withColumn(BATCH, lit(len(commits))), own=buckets
                )
                mask = sum(1 << bucket for bucket in pending.seen["own"])
                self.log.commit(
                    pending, CommitKind.APPEND, label, commits, bucket_mask=f"{mask:x}"
                )
            return is_new

    @contextmanager
    def backlog(self) -> Iterator[None]:
        """Defer partition rewrites until the block exits, then apply all its merges together."""
        was_in_backlog, self._in_backlog = self._in_backlog, True
        try:
            yield
        finally:
            self._in_backlog = was_in_backlog
        if not was_in_backlog:
            self._fitted_state()

    def revise(
        self,
        cutoffs: DataFrame,
        transform: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
        label: str,
    ) -> None:
        """Rewrite the rows that extend past their key's ``CUTOFF`` using ``transform``.

        The transform may drop or update rows, but must keep all columns and add no new start times.
        It returns two DataFrames: the rows it processed and those it passed through without a shuffle.
        """
        state = _, layout = self._fitted_state()
        if self.has(label):
            return
        partition = struct(layout.period_of(CUTOFF), layout.bucket_of(self.key))
        cutoffs, metrics = materialize_observed(
            cutoffs, keys=count("*"), at=collect_set(partition)
        )
        segments = layout.since(metrics["at"]) + layout.select(
            (OPEN, n) for _, n in metrics["at"]
        )
        df = join_lookup(
            self.rows_of(segments), cutoffs, self.key, "left", metrics["keys"]
        )
        is_affected = (all_not_null(START) & (reach() > col(CUTOFF))).eqNullSafe(True)
        changed, unchanged = transform(df.filter(is_affected).drop(CUTOFF))
        unchanged = unchanged.unionByName(df.filter(~is_affected).drop(CUTOFF))
        if fits_broadcast(cutoffs, metrics["keys"]):
            self.rewrite(state, segments, changed, label, unchanged)
        else:
            self.rewrite(state, segments, changed.unionByName(unchanged), label)

    def move_out(self, horizon: datetime, cold_table: AppendTable) -> None:
        """Archive rows ending at or before ``horizon`` to ``cold_table``, then delete them here.

        If a run fails between the two commits, the retry appends only rows not yet archived.
        """
        state = commits, layout = self._fitted_state()
        is_expired = col(END) <= instant(horizon)
        # Negative-duration rows can be in any period. Parquet statistics skip non-matching files.
        closed = self.rows_of(segment for segment in layout.pieces if segment.is_dated)
        expired, metrics = materialize_observed(
            closed.filter(is_expired), at=collect_set(self.partition_of(layout))
        )
        if not (segments := layout.select(metrics["at"])):
            return
        label = f"move-{sum(commit.label.startswith('move-') for commit in commits)}"
        prior_commits = [
            commit
            for commit in cold_table.log.commits()
            if commit.details.get("move") == label
        ]
        to_archive = expired.select(*self.schema.names)
        if prior_commits:
            to_archive = materialize(
                to_archive.exceptAll(cold_table.log.read(prior_commits, self.schema))
            )
        if not prior_commits or not to_archive.isEmpty():
            cold_table.append(
                to_archive, f"{label}-part-{len(prior_commits)}", move=label
            )
        self.rewrite(
            state,
            segments,
            self.rows_of(segments).filter(~is_expired.eqNullSafe(True)),
            label,
        )

    def partition_of(self, layout: Layout) -> Column:
        """Return a stored row's period and bucket. Extent rows use a dedicated period."""
        partition = super().partition_of(layout)
        return when(
            all_not_null(_EXTENT), partition.withField(PERIOD, lit(_EXTENTS))
        ).otherwise(partition)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        extents = (
            df.filter(all_not_null(*self.spec.version_key))
            .groupBy(*self.key)
            .agg(F.max(when(is_open(), col(START)).otherwise(reach())).alias(_EXTENT))
        )
        with_overlaps = join_summary(
            df, merge.find_overlaps(df, self.spec), self.spec.version_key, "left"
        )
        return with_overlaps.unionByName(extents, allowMissingColumns=True)

    def _fitted_state(self) -> tuple[list[Commit], Layout]:
        """Merge any pending batches into the partitions and return the resulting table state."""
        state = commits, layout = self.state()
        if not _unapplied_batches(commits):
            return state
        replaced, versions, unchanged, extents = self._fit(commits, layout)
        df = versions.unionByName(extents, allowMissingColumns=True)
        self.rewrite(state, replaced, df, f"fitted-{len(commits)}", unchanged)
        return self.state()

    def _fit(self, commits: Sequence[Commit], layout: Layout) -> _MergePlan:
        batches = _unapplied_batches(commits)
        key = self.key
        bucket = layout.bucket_of(self.key)
        incoming = self.log.read(
            batches, StructType(list(self.schema)).add(BATCH, "integer")
        )
        masks = [int(batch.details["bucket_mask"], 16) for batch in batches]
        affected_buckets = [
            n
            for n in range(layout.bucket_count)
            if any(mask >> n & 1 for mask in masks)
        ]
        open_segments, extent_segments = (
            layout.select((period, n) for n in affected_buckets)
            for period in (OPEN, _EXTENTS)
        )

        is_late = col(CUTOFF) < col(_EXTENT)
        key_bounds, metrics = materialize_observed(
            incoming.unionByName(
                self.rows_of(extent_segments), allowMissingColumns=True
            )
            .groupBy(*key)
            .agg(
                F.min(START).alias(CUTOFF),
                F.max(START).alias(START),
                F.max(_EXTENT).alias(_EXTENT),
            ),
            keys=count(CUTOFF),
            late_keys=count_if(is_late),
            late=collect_set(when(is_late, struct(layout.period_of(CUTOFF), bucket))),
        )

        def read_stored(segments: list[Segment]) -> DataFrame:
            return self.rows_of(segments).withColumn(BATCH, lit(-1))

        def read_past_cutoff(
            segments: list[Segment], key_filter: Column, num_keys: int
        ) -> DataFrame:
            cutoffs = key_bounds.filter(key_filter).select(*key, CUTOFF)
            joined = join_lookup(
                read_stored(segments).filter(all_not_null(START)),
                cutoffs,
                key,
                "inner",
                num_keys,
            )
            return joined.filter(reach() > col(CUTOFF))

        affected = read_past_cutoff(
            open_segments, all_not_null(CUTOFF), metrics["keys"]
        ).unionByName(
            read_past_cutoff(
                layout.since(metrics["late"]), is_late, metrics["late_keys"]
            )
        )
        closed_at = when(col(BATCH) < 0, self._time)
        closed_bounds = F.min(closed_at).alias("first_closed"), F.max(closed_at).alias(
            "last_closed"
        )
        partition_range = struct(
            layout.period_of("first_closed"), layout.period_of("last_closed"), bucket
        )
        patches, metrics = materialize_observed(
            merge.plan_patches(affected, incoming, self.spec, *closed_bounds),
            patches=count("*"),
            closed=collect_set(when(all_not_null("first_closed"), partition_range)),
        )
        changed_segments = layout.select(
            (str(period), n)
            for first, last, n in metrics["closed"]
            for period in range(int(first), int(last) + 1)
        )
        df = read_stored(open_segments + changed_segments)
        unchanged = None
        if self._worth_carrying((commits, layout), changed_segments, df):
            patch_keys = patches.select(*self.spec.version_key)
            df, unchanged = KeyBloomFilter(patch_keys, metrics["patches"]).split(
                read_stored(changed_segments), patch_keys.columns
            )
            df = df.unionByName(read_stored(open_segments))
        df = df.unionByName(incoming, allowMissingColumns=True)
        return _MergePlan(
            open_segments + changed_segments + extent_segments,
            merge.apply_patches(df, patches, self.spec, metrics["patches"]),
            unchanged,
            key_bounds.select(*key, greatest(START, _EXTENT).alias(_EXTENT)),
        )


def _unapplied_batches(commits: Sequence[Commit]) -> list[Commit]:
    """Return the non-empty batches that have not yet been merged into the partitions."""
    trailing_appends = takewhile(
        lambda commit: commit.kind == CommitKind.APPEND, reversed(commits)
    )
    return sorted(commit for commit in trailing_appends if commit.rows)
