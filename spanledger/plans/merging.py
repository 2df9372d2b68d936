"""Jobs that merge staged events into the history table."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from spanledger.functions.text import all_not_null
from spanledger.functions.times import instant
from spanledger.operators.history import filter_invalid_events, filter_valid_events
from spanledger.operators.merge import find_late_events
from spanledger.operators.staging import PROCESSED, mark_processed, unprocessed
from spanledger.session import materialize_counted
from spanledger.sources.batches import Batch, split_batches
from spanledger.sources.commits import row_count
from spanledger.sources.history_table import HistoryTable
from spanledger.sources.quarantine import Quarantine
from spanledger.sources.staging_table import ARRIVAL_ORDER, StagingTable
from spanledger.sources.tables import AppendTable


def merge_staging(
    staging: StagingTable,
    history: HistoryTable,
    quarantine: Quarantine,
    keep_staged: bool = True,
) -> None:
    """Merge all unprocessed staged rows into the history as one batch, then mark or delete them.

    The steps are separate commits, ordered so that the job is effectively atomic. Rows stay pending
    until the last step, and the history identifies the batch by its source staging commits, so a
    rerun after a failure performs only the remaining steps.

    Args:
        keep_staged: Keep the merged rows and mark them processed. Otherwise staging is cleared.
    """
    open_commits = staging.open_commits()
    spec = history.spec
    for commit in open_commits:
        if not commit.details.get("is_validated"):
            invalid_events = filter_invalid_events(
                unprocessed(staging.rows_of([commit])), spec
            )
            quarantine.keep_rows(invalid_events, "staging", "seq")

    staged = staging.rows_of(open_commits)
    if row_count(open_commits):
        label = f"staged-{open_commits[-1].folder}"
        history.merge(
            unprocessed(staged), label, ARRIVAL_ORDER, row_count(open_commits)
        )

    if keep_staged:
        # Every valid unprocessed row now starts a version, so no join to the history is needed.
        is_processed = when(all_not_null(*spec.key, spec.time), True).otherwise(
            col(PROCESSED)
        )
        staging.settle(open_commits, staged.withColumn(PROCESSED, is_processed))
    else:
        staging.clear(open_commits)


def mark_loaded_as_processed(staging: StagingTable, history: HistoryTable) -> None:
    """Mark pending rows that already start a version as processed, so they are not merged again."""
    open_commits = staging.open_commits()
    staging.rewrite(
        open_commits,
        mark_processed(staging.rows_of(open_commits), history.read(), history.spec),
    )


def merge_loads(
    loads: Iterable[Batch], history: HistoryTable, label_prefix: str = "load"
) -> None:
    """Merge and commit each load as a separate batch.

    Loads that are already in the history are skipped, so redelivering an old load cannot overwrite
    a later correction.

    Args:
        label_prefix: Distinguishes deliveries that contain different rows of the same load.
    """
    with history.backlog():
        for load in loads:
            label = f"{label_prefix}-{load.start.isoformat()}"
            history.merge(load.rows, label, max_events=load.row_count)


def merge_and_query(
    staged: DataFrame,
    history: HistoryTable,
    query: Callable[[DataFrame], DataFrame],
    root: str,
) -> DataFrame:
    """Merge the pending loads one at a time, running ``query`` on the history table after each.

    Returns:
        The query results, stored under ``root`` and tagged with each load's ``loaded_at``.
    """
    schema = (
        f"loaded_at timestamp_ntz, {query(history.read()).schema.toNullable().toDDL()}"
    )
    results_table = AppendTable(history.spark, root, schema)
    pending = filter_valid_events(unprocessed(staged), history.spec)
    with split_batches(pending, col("loaded_at")) as loads:
        for load in loads:
            merge_loads([load], history)
            result = query(history.read()).withColumn("loaded_at", instant(load.start))
            results_table.append(result, load.start.isoformat())
    return results_table.read()


def merge_late(staged: DataFrame, history: HistoryTable, label: str) -> DataFrame:
    """Merge only the unprocessed late-arriving events and corrections into the history.

    Returns:
        The distinct keys with late events or corrections.
    """
    late_events, late_count = materialize_counted(
        find_late_events(unprocessed(staged), history.read(), history.spec)
    )
    history.merge(late_events, label, max_events=late_count)
    return late_events.select(*history.spec.key).distinct()
