"""Tests for space reclamation, load rollback and snapshot ingestion, including failure recovery."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

from pyspark.sql.functions import col

from spanledger.functions.times import OPEN_END
from spanledger.operators.history import build_history
from spanledger.operators.skew import MIN_SLICE_ROWS
from spanledger.plans.back_out import back_out
from spanledger.plans.maintenance import reclaim_space
from spanledger.plans.merging import merge_loads
from spanledger.plans.snapshots import SnapshotHistory
from spanledger.schemas import HISTORY, STAGED_EVENT
from spanledger.session import settings
from spanledger.sources.batches import split_batches
from spanledger.sources.warehouse import Warehouse
from tests import brute_force
from tests.odd_tables import LOAD_TIMESTAMPS
from tests.scenes import (
    simulate_previous_run,
    at,
    event,
    run_with_injected_failures,
    version,
)
from tests.support import collect_multiset, create_df, rows_of


def test_reclaim_space_keeps_required_rows_and_deletes_only_current_run_files(
    spark, warehouse
):
    cold_rows = [version("07:00", "08:00", "stop", 5)] * 2 + [
        version("23:00", "01:00", "stop", 5)
    ]
    hot_rows = [version("08:00", "open", "start", 5), version("06:00", None, "stop", 5)]
    processed_flags = {"07:00": True, "08:00": True, "06:00": None, "09:00": True}
    rows = [
        (seq, LOAD_TIMESTAMPS[0], *event(time, "stop", 5), flag)
        for seq, (time, flag) in enumerate(processed_flags.items())
    ]
    warehouse.history.replace(create_df(spark, cold_rows + hot_rows, HISTORY))
    with simulate_previous_run():
        warehouse.staging.append(create_df(spark, rows, STAGED_EVENT), "all")
    (previous_commit,) = warehouse.staging.open_commits()
    with warehouse.lease():
        assert reclaim_space(warehouse, at("08:00")) is None

    def run_reclaim():
        return reclaim_space(Warehouse(spark, warehouse.root), at("08:00"))

    assert [run_with_injected_failures(run_reclaim) for _ in range(2)] == [6, 0]
    assert run_reclaim() == [warehouse.staging.log.path(previous_commit.folder)]
    assert sorted(rows_of(warehouse.staging.read().select("seq"))) == [(2,), (3,)]
    assert (
        collect_multiset(warehouse.history.read()),
        collect_multiset(warehouse.cold.read()),
    ) == (Counter(hot_rows), Counter(cold_rows))
    assert len(list(Path(warehouse.cold.root, "data").iterdir())) == 1


def test_rollback_matches_history_built_from_remaining_loads(spark, warehouse):
    loads = [
        [event("08:00", "start", None), event("10:00", "stop", 10)],
        [
            event("08:00", "start", 2),
            event("09:00", "repair", 2),
            event("07:00", "stop", 2, bike=2),
        ],
        [event("08:00", "start", 3), event("11:00", "start", 3)],
    ]
    rows = [
        (0, loaded_at, *row, True)
        for loaded_at, load in zip(LOAD_TIMESTAMPS, loads)
        for row in load
    ]
    staging_df = create_df(spark, rows, STAGED_EVENT)
    with split_batches(staging_df, col("loaded_at")) as batches:
        merge_loads(batches, warehouse.history)

    def roll_back_load(loaded_at):
        reopened_warehouse = Warehouse(spark, warehouse.root)
        back_out(
            staging_df,
            reopened_warehouse.history,
            loaded_at,
            reopened_warehouse.withdrawn,
        )

    run_with_injected_failures(lambda: roll_back_load(LOAD_TIMESTAMPS[1]))
    expected = brute_force.merge(brute_force.merge([], loads[0]), loads[2])
    assert collect_multiset(warehouse.history.read()) == Counter(expected)
    assert sorted(rows_of(warehouse.withdrawn.read())) == [
        (*version("09:00", "10:00", "repair", 2), LOAD_TIMESTAMPS[1]),
        (*version("07:00", "open", "stop", 2, bike=2), LOAD_TIMESTAMPS[1]),
    ]
    for loaded_at in (LOAD_TIMESTAMPS[2], LOAD_TIMESTAMPS[2], datetime(2001, 1, 1)):
        roll_back_load(loaded_at)
    assert collect_multiset(warehouse.history.read()) == Counter(
        brute_force.merge([], loads[0])
    )


def test_rollback_rebuilds_and_shuffles_only_affected_and_adjacent_rows(
    spark, warehouse
):
    bike_ids, history = range(20), warehouse.history
    good_load = [
        event(f"{hour:02d}:00", "stop", hour or None, bike_id)
        for bike_id in bike_ids
        for hour in range(24)
    ]
    bad_load = [event("00:30", "repair", 9, bike_id) for bike_id in bike_ids] + [
        event("00:00", "repair", 9)
    ]
    rows = [
        (0, loaded_at, *row, True)
        for loaded_at, load in zip(LOAD_TIMESTAMPS, (good_load, bad_load))
        for row in load
    ]
    history.replace(
        create_df(
            spark,
            brute_force.merge(brute_force.merge([], good_load), bad_load),
            HISTORY,
        )
    )
    with (
        settings(spark, {MIN_SLICE_ROWS: "2"}),
        patch(
            "spanledger.plans.back_out.build_history", wraps=build_history
        ) as build_spy,
        patch.object(history, "rewrite", wraps=history.rewrite) as rewrite_spy,
    ):
        back_out(
            create_df(spark, rows, STAGED_EVENT),
            history,
            LOAD_TIMESTAMPS[1],
            warehouse.withdrawn,
        )
    assert collect_multiset(history.read()) == Counter(brute_force.merge([], good_load))
    assert build_spy.call_args.args[0].count() == 24
    assert rewrite_spy.call_args.args[2].count() < len(good_load) / 10


def test_bulk_and_incremental_snapshot_loads_produce_same_history(spark, tmp_path):
    snapshot_times = {day: datetime(2024, 1, day) for day in range(1, 7)}
    plan_by_day = {1: "trial", 2: "trial", 3: None, 4: None, 6: None}
    rows = [(snapshot_times[day], 7, plan) for day, plan in plan_by_day.items()] + [
        (snapshot_times[1], None, "nobody")
    ]
    snapshots_df = create_df(
        spark, rows, "taken_at timestamp_ntz, user bigint, plan string"
    )
    for name, cutoff_days in {"at once": [6], "in parts": [1, 3, 3, 5, 6]}.items():
        history = SnapshotHistory(
            spark, str(tmp_path / name), "user bigint, plan string", ["user"]
        )
        for cutoff_day in cutoff_days:
            history.add(snapshots_df, list(snapshot_times.values())[:cutoff_day])
        assert sorted(rows_of(history.read())) == [
            (7, snapshot_times[1], snapshot_times[3], "trial", "changed"),
            (7, snapshot_times[3], snapshot_times[5], None, "removed"),
            (7, snapshot_times[6], OPEN_END, None, "open"),
        ]
