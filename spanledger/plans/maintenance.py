"""Table maintenance jobs: repair, retention and bucketing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from spanledger.operators import maintenance
from spanledger.operators.staging import filter_pending_or_lost
from spanledger.session import materialize
from spanledger.sources.clustered import write_clustered
from spanledger.sources.history_table import HistoryTable
from spanledger.sources.quarantine import Quarantine
from spanledger.sources.warehouse import Warehouse
from spanledger.spec import END, START


def write_repaired_history(
    versions: DataFrame, history: HistoryTable, quarantine: Quarantine
) -> None:
    """Repair ``versions``, overwrite the history with the result and quarantine the dropped rows.

    Pass ``history.read()`` to repair a table in place.
    """
    quarantine.keep_rows(
        maintenance.find_rows_dropped_by_repair(versions, history.spec), "history"
    )
    history.replace(materialize(maintenance.repair_history(versions, history.spec)))


def reclaim_space(warehouse: Warehouse, retention_cutoff: datetime) -> list[str] | None:
    """Purge merged rows from staging, move old versions to the cold table and vacuum their files.

    A staged row is purged if it is marked processed and starts a hot or cold version. A version is
    moved if it ends at or before the cutoff, and is removed from the history only once it is in the
    cold table. Each step is an idempotent commit, so a rerun completes a failed run.

    Returns:
        Unreferenced directories from earlier runs, which are left for the owner to delete. If a
        load or merge is active, nothing is changed and ``None`` is returned.
    """
    staging = warehouse.staging
    history = warehouse.history
    cold = warehouse.cold
    with warehouse.lease() as is_exclusive:
        if not is_exclusive:
            return None
        history.move_out(retention_cutoff, cold)
        versions = history.read().unionByName(cold.read())
        staging.purge(
            lambda staged: filter_pending_or_lost(staged, versions, history.spec)
        )
        return [
            path for table in (staging, history, cold) for path in table.free_space()
        ]


def cluster_by_bike(
    staged: DataFrame,
    history: DataFrame,
    root: str,
    table_prefix: str,
    buckets: int | None = None,
) -> tuple[str, str]:
    """Write both tables under ``root`` with matching buckets, for repeated joins on ``bikeid``.

    Args:
        table_prefix: Prefix for the two catalog table names.
        buckets: Defaults to the session's number of shuffle partitions.

    Returns:
        The catalog names of the staging and history tables.
    """
    buckets = buckets or int(
        staged.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    staging_table = f"{table_prefix}_staging"
    history_table = f"{table_prefix}_history"
    write_clustered(
        staged,
        staging_table,
        f"{root}/staging",
        "bikeid",
        ["activity_timestamp"],
        buckets,
    )
    write_clustered(
        history, history_table, f"{root}/history", "bikeid", [END, START], buckets
    )
    return staging_table, history_table
