"""Tests for batch jobs on the staging and history tables, including failure recovery."""

import json
from collections import Counter

from spanledger.operators.maintenance import audit_history
from spanledger.plans.maintenance import cluster_by_bike, write_repaired_history
from spanledger.plans.merging import (
    mark_loaded_as_processed,
    merge_late,
    merge_loads,
    merge_staging,
)
from spanledger.plans.serving import CurrentState
from spanledger.schemas import HISTORY, STAGED_EVENT
from spanledger.session import settings
from spanledger.sources.batches import Batch
from spanledger.sources.warehouse import Warehouse
from tests import brute_force
from tests.odd_tables import LOAD_TIMESTAMPS, generate_edge_case_tables
from tests.scenes import at, event, run_with_injected_failures, make_staging_df, version
from tests.support import collect_multiset, create_df, get_physical_plan, rows_of

TABLES = generate_edge_case_tables(seed=2)
EXISTING_HISTORY = [
    version("08:00", "09:00", "start", 10),
    version("09:00", "open", "stop", 20),
]


def test_merge_staging_is_atomic(spark, warehouse):
    staged_rows = TABLES["staged_events"]
    history_rows = TABLES["bike_history"]
    events_df = create_df(spark, staged_rows, STAGED_EVENT)
    warehouse.staging.append(events_df, "all")
    warehouse.history.replace(create_df(spark, history_rows, HISTORY))

    def run_merge():
        reopened_warehouse = Warehouse(spark, warehouse.root)
        merge_staging(
            reopened_warehouse.staging,
            reopened_warehouse.history,
            reopened_warehouse.quarantine,
        )

    # Two injected failures for each of four commits: rejects, versions, patches and flags.
    assert run_with_injected_failures(run_merge) == 8
    assert run_with_injected_failures(run_merge) == 0
    pending_rows = [row for row in staged_rows if not row[-1]]
    assert collect_multiset(warehouse.history.read()) == Counter(
        brute_force.merge(history_rows, [row[2:9] for row in pending_rows])
    )
    expected_staging = [
        row if None in row[2:4] else (*row[:-1], True) for row in staged_rows
    ]
    assert collect_multiset(
        warehouse.staging.read().select(*events_df.columns)
    ) == Counter(expected_staging)
    expected_rejects = [row[:1] for row in pending_rows if None in row[2:4]]
    assert collect_multiset(warehouse.quarantine.read().select("position")) == Counter(
        expected_rejects
    )


def test_processed_rows_are_not_merged_again(spark, warehouse):
    warehouse.history.replace(create_df(spark, EXISTING_HISTORY, HISTORY))
    batch = [event("08:00", "start", 99), event("10:00", "start", 20)]
    warehouse.staging.append(make_staging_df(spark, batch), "all")
    for _ in range(2):
        mark_loaded_as_processed(warehouse.staging, warehouse.history)
        assert collect_multiset(
            warehouse.staging.read().select("seq", "processed")
        ) == {(0, True): 1, (1, None): 1}
    merge_staging(warehouse.staging, warehouse.history, warehouse.quarantine)
    assert collect_multiset(warehouse.history.read()) == Counter(
        brute_force.merge(EXISTING_HISTORY, batch[1:])
    )


def test_redelivered_load_does_not_revert_correction(spark, warehouse):
    loads = [
        Batch(
            loaded_at, make_staging_df(spark, [event("08:00", "stop", station_id)]), 1
        )
        for loaded_at, station_id in zip(LOAD_TIMESTAMPS, (10, 11))
    ]
    failure_count = run_with_injected_failures(
        lambda: merge_loads(loads, Warehouse(spark, warehouse.root).history)
    )
    assert failure_count == 2 * len(warehouse.history.log.commits()) == 6
    merge_loads(loads[:1], warehouse.history)
    assert rows_of(warehouse.history.read()) == [version("08:00", "open", "stop", 11)]


def test_merge_late_skips_unaffected_bikes_and_newer_events(spark, warehouse):
    history_rows = [*EXISTING_HISTORY, version("07:00", "open", "stop", 5, bike=2)]
    warehouse.history.replace(create_df(spark, history_rows, HISTORY))
    batch = [
        event("08:30", "stop", 15),
        event("10:00", "start", 20),
        event("08:30", "start", 5, bike=2),
    ]
    assert rows_of(
        merge_late(make_staging_df(spark, batch), warehouse.history, "late")
    ) == [(1,)]
    assert collect_multiset(warehouse.history.read()) == Counter(
        brute_force.merge(history_rows, batch[:1])
    )


def test_in_place_repair_accounts_for_every_row(spark, warehouse):
    history = warehouse.history
    history.replace(create_df(spark, TABLES["bike_history"], HISTORY))
    write_repaired_history(history.read(), history, warehouse.quarantine)
    repaired_rows = collect_multiset(history.read())
    write_repaired_history(history.read(), history, warehouse.quarantine)

    quarantined_rows = rows_of(
        warehouse.quarantine.read().select("content", "reject_reason")
    )
    assert collect_multiset(history.read()) == repaired_rows
    assert audit_history(history.read(), ["bikeid"]).filter("NOT is_sound").isEmpty()
    assert {reason for _, reason in quarantined_rows} == {
        "no_key",
        "no_start",
        "repeated_start",
    }
    assert repaired_rows.total() + sum(
        json.loads(content)["copies"] for content, _ in quarantined_rows
    ) == len(TABLES["bike_history"])


def test_late_event_does_not_overwrite_current_state(spark, tmp_path):
    table = CurrentState(spark, str(tmp_path))
    table.start_from(create_df(spark, EXISTING_HISTORY, HISTORY))
    for label in ("first", "repeated"):
        table.apply_events(
            make_staging_df(spark, [event("09:00", "repair", None)], first_seq=5), label
        )
    table.apply_events(
        make_staging_df(spark, [event("08:59", "start", 1)], first_seq=6), "late"
    )
    assert rows_of(table.read()) == [(1, at("09:00"), "repair", None, 5)]


def test_bucketed_tables_are_complete_sorted_and_join_without_shuffle(spark, tmp_path):
    input_dfs = (
        create_df(spark, TABLES["staged_events"], STAGED_EVENT),
        create_df(spark, TABLES["bike_history"], HISTORY),
    )
    bucketed_dfs = [
        spark.table(name)
        for name in cluster_by_bike(*input_dfs, str(tmp_path), "fleet", buckets=3)
    ]
    sort_orders = ["bikeid", "activity_timestamp"], [
        "bikeid",
        "end_timestamp",
        "eff_timestamp",
    ]
    for input_df, bucketed_df, sort_cols in zip(input_dfs, bucketed_dfs, sort_orders):
        assert collect_multiset(bucketed_df) == collect_multiset(input_df)
        for file in bucketed_df.inputFiles():
            file_df = spark.read.parquet(file).select(*sort_cols)
            assert rows_of(file_df) == rows_of(file_df.orderBy(*sort_cols))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_physical_plan(
            bucketed_dfs[0].join(bucketed_dfs[1], "bikeid")
        )
