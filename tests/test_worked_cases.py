"""Edge cases with hand-computed results: ties, null bounds, adjacent intervals and midnight."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from spanledger.queries import ingest, lookups, maintenance, reports, staging
from spanledger.sources.datasets import SCHEMAS
from tests.odd_tables import LOAD_TIMESTAMPS
from tests.scenes import at, event, station, version
from tests.support import collect_multiset, write_rows


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, *columns, **tables):
        for name, rows in tables.items():
            write_rows(tmp_path / f"{name}.parquet", SCHEMAS[name], rows)
        return collect_multiset(query(spark, str(tmp_path)).select(*columns or "*"))

    return run_query


def text(time_str):
    return at(time_str).isoformat(" ", "microseconds")


def make_staging_rows(*loads, flag=None):
    """Build sequentially numbered staging rows from one list of events per load."""
    rows = [
        (loaded_at, *row, flag)
        for loaded_at, events in zip(LOAD_TIMESTAMPS, loads)
        for row in events
    ]
    return [(seq, *row) for seq, row in enumerate(rows)]


def make_event_with_station_name(time_str, station_name, bike_id=1):
    return (*event(time_str, "stop", 5, bike_id)[:-1], station_name)


def test_compaction_merges_adjacent_and_overlapping_intervals_but_preserves_gaps(
    answer,
):
    intervals = [
        ("08:00", "09:00"),
        ("08:00", "09:00"),
        ("09:00", "11:00"),
        ("09:30", "10:00"),
    ]
    intervals += [("11:01", "open"), ("12:00", "12:00"), ("07:00", None)]
    rows = [version(*interval, "stop", None) for interval in intervals] + [
        version("10:00", "12:00", "STOP", None)
    ]
    columns = "eff_timestamp", "end_timestamp", "status", "merged_rows"
    assert answer(maintenance.compact_history, *columns, bike_history=rows) == Counter(
        [
            (text("08:00"), text("11:00"), "stop", 4),
            (text("11:01"), text("open"), "stop", 1),
            (text("10:00"), text("12:00"), "STOP", 1),
        ]
    )


def test_swapped_coordinate_repair_requires_strict_majority(answer):
    one, two = Decimal(1), Decimal(2)
    locations = [
        (1, one, two),
        (1, one, two),
        (1, two, one),
        (2, one, two),
        (2, two, one),
    ]
    rows = [
        (1, at("08:00"), None, "stop", *location, None)
        for location in [*locations, (None, two, one)]
    ]
    columns = "station_id", "station_latitude", "was_swapped"
    assert answer(
        maintenance.repair_swapped_coordinates, *columns, bike_history=rows
    ) == {
        (1, one, False): 2,
        (1, one, True): 1,
        (2, one, False): 1,
        (2, two, False): 1,
        (None, two, False): 1,
    }


def test_same_row_can_count_as_duplicate_redelivered_and_late(answer):
    first_load = [
        event("08:00", "stop", 1),
        event("09:00", "stop", 1),
        event(None, "stop", None, 2),
    ]
    second_load = [
        event(time_str, "stop", 1) for time_str in ("08:00", "08:00", "09:00")
    ]
    second_load.append(event("07:00", "stop", None, bike=2))
    assert answer(
        staging.load_quality_report,
        staged_events=make_staging_rows(first_load, second_load),
    ) == Counter(
        [
            (LOAD_TIMESTAMPS[0], 3, 1, 1, 1, 0, 0, 0, 0),
            (LOAD_TIMESTAMPS[1], 4, 0, 2, 1, 1, 3, 2, 1),
        ]
    )


def test_peak_concurrency_handles_midnight_and_back_to_back_rides(answer):
    def make_timestamp(day, hour):
        return datetime(2024, 4, day, hour)

    rides = [
        (1, 8, 1, 9),
        (1, 9, 1, 10),
        (1, 22, 2, 1),
        (1, 23, 2, 2),
        (2, 2, 2, 3),
        (2, 5, 2, 5),
    ]
    trips = [
        (
            n,
            1,
            make_timestamp(*ride[:2]),
            *station(1),
            make_timestamp(*ride[2:]),
            *station(2),
        )
        for n, ride in enumerate(rides)
    ]
    assert answer(
        reports.peak_concurrent_rides, bike_trips=[trips[0], *trips]
    ) == Counter(
        [
            (date(2024, 4, 1), 2, make_timestamp(1, 23), 4),
            (date(2024, 4, 2), 2, make_timestamp(2, 0), 1),
        ]
    )


def test_snapshot_diff_uses_inclusive_start_and_exclusive_end(answer):
    old_ts = datetime(2024, 1, 8, 8, 30)
    new_ts = datetime(2024, 1, 22, 8, 30)
    open_end = at("open")
    intervals = [
        (1, old_ts, new_ts, "stop"),
        (2, new_ts, open_end, "stop"),
        (5, old_ts, None, "stop"),
    ]
    intervals += [(3, old_ts, new_ts, None), (3, new_ts, open_end, None)]
    intervals += [
        (4, old_ts, open_end, "stop"),
        (4, new_ts, open_end, "start"),
        (4, new_ts, open_end, None),
    ]
    rows = [(*interval, *station(7)) for interval in intervals]
    assert answer(lookups.snapshot_diff, bike_history=rows) == Counter(
        [
            (1, "vanished", "stop", 7, None, None),
            (2, "appeared", None, None, "stop", 7),
            (4, "changed", "stop", 7, "start", 7),
        ]
    )


def test_state_is_revised_by_corrections_but_not_duplicates_or_older_events(answer):
    def make_stop_event(hour, station_id):
        return 1, datetime(2024, 2, 1, hour), "stop", *station(station_id)

    rows = make_staging_rows(
        [make_stop_event(12, 1), make_stop_event(13, 9)],
        [make_stop_event(12, 1), make_stop_event(11, 8)],
        [make_stop_event(12, 2), make_stop_event(12, 3)],
    )
    columns = "loaded_at", "revision", "station_id"
    assert answer(
        staging.state_as_known_per_load, *columns, staged_events=rows
    ) == Counter([(LOAD_TIMESTAMPS[0], 1, 1), (LOAD_TIMESTAMPS[2], 2, 3)])


def test_reconciliation_treats_null_station_but_not_null_status_as_wildcard(answer):
    history_rows = [
        version("08:00", None, "stop", 1),
        version("08:00", "open", "stop", 2),
    ]
    expected_findings = {
        event("08:00", "stop", 2): "stored",
        event("08:00", "stop", None): "stored",
        event("08:00", None, 1): "differs",
        event("08:00", "stop", 3): "differs",
        event("09:00", "stop", 1): "lost",
        event(None, "stop", 1): "unusable",
    }
    staged_rows = [
        *make_staging_rows(expected_findings, flag=True),
        (6, LOAD_TIMESTAMPS[0], *event("09:00", "stop", 1), False),
    ]
    tables = {"staged_events": staged_rows, "bike_history": history_rows}
    assert answer(
        staging.reconcile_staging_history, "seq", "finding", **tables
    ) == Counter(enumerate([*expected_findings.values(), "pending"]))


def test_dwell_quantiles_are_discrete_and_exclude_open_intervals(answer):
    end_times = ["08:01", "08:02", "08:02", "08:03", "08:10", "08:00", "open", None]
    rows = [version("08:00", end, " Stop ", 1) for end in end_times] + [
        version("01:00", "09:00", "start", 1)
    ]
    assert answer(reports.station_dwell_times, bike_history=rows) == {
        (1, 4, 240, 120, 600, 600): 1
    }


def test_station_is_empty_only_in_gaps_between_dwell_intervals(answer):
    intervals = [
        ("06:00", "08:00"),
        ("06:30", "07:00"),
        ("08:00", "09:00"),
        ("09:30", "10:00"),
    ]
    rows = [
        version(*interval, "stop", 1, bike_id)
        for bike_id, interval in enumerate(intervals)
    ]
    rows += [
        version("09:00", "09:30", "stop", 1, None),
        version("09:00", None, "stop", 1),
    ]
    assert answer(reports.station_empty_periods, bike_history=rows) == {
        (1, at("09:00"), at("09:30"), 1800): 1
    }


def test_fleet_timeline_counts_each_bike_once_per_status_from_midnight(answer):
    rows = [
        version("00:00", "00:10", "stop", 1),
        version("00:00", "00:06", " STOP", 2),
        version("00:04", "00:05:01", None, 1),
        version("00:05", "00:10", "stop", 1, bike=2),
        version("00:11", "00:15", "stop", 1),
        version("00:00", None, "stop", 1, bike=3),
    ]
    assert answer(reports.fleet_status_timeline, bike_history=rows) == Counter(
        [
            (at("00:00"), "stop", 1),
            (at("00:05"), "stop", 2),
            (at("00:05"), "unknown", 1),
        ]
    )


def test_schema_drift_unescapes_json_keys_and_uses_last_duplicate(answer):
    # All payloads, including the malformed ones, are synthetic test data.
    payloads = [
        r'{"bikeid": 1, "bike\u0069d": "1", "BikeId": {"a": 1, "a": 2}}',
        ' {"x": [] } ',
        "{}{}",
    ]
    records = [
        (n, "a", LOAD_TIMESTAMPS[n], "1", payload) for n, payload in enumerate(payloads)
    ]
    columns = "member_name", "json_type", "finding", "share"
    report = answer(ingest.schema_drift_report, *columns, stream_records=records * 2)
    assert {row for row in report if row[-1] < 1} == {
        ("bikeid", "string", "declared", 0.5),
        ("bikeid", "missing", "declared", 0.5),
        ("BikeId", "object", "miscased", 0.5),
        ("x", "array", "unknown", 0.5),
    }
