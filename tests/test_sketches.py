"""Tests that approximate queries stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest

from spanledger.queries import reports, reports_sql, staging, staging_sql
from spanledger.schemas import HISTORY, STAGED_EVENT
from tests.odd_tables import LOAD_TIMESTAMPS, write_edge_case_tables
from tests.scenes import station
from tests.support import connect_duckdb, rows_of, write_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the edge-case tables with enough extra bikes and versions that no sketch is exact."""
    folder = tmp_path_factory.mktemp("crowded")
    rng = random.Random(0)
    start_time = datetime(2024, 1, 1)
    write_edge_case_tables(folder)
    bike_ids = [*[100] * 30_000, *[101] * 1_010, *[102] * 490, *range(1_000, 69_500)]
    rng.shuffle(bike_ids)
    events = [
        (
            1_000 + n,
            LOAD_TIMESTAMPS[0],
            bike_id,
            start_time + timedelta(rng.randrange(21)),
            "stop",
            *station(10),
            None,
        )
        for n, bike_id in enumerate(bike_ids)
    ]
    versions = [
        (
            1,
            start_time,
            start_time + timedelta(seconds=rng.lognormvariate(7, 2)),
            "stop",
            *station(10),
        )
        for _ in bike_ids
    ]
    write_rows(folder / "staged_events.parquet" / "more.parquet", STAGED_EVENT, events)
    write_rows(folder / "bike_history.parquet" / "more.parquet", HISTORY, versions)
    return str(folder)


@pytest.fixture(params=["data_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_by_first_two_columns(rows):
    values_by_key = {row[:2]: row[2:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_distinct_bikes(spark, folder):
    exact = group_by_first_two_columns(
        connect_duckdb(folder).sql(reports_sql.DISTINCT_BIKES).fetchall()
    )
    estimated = group_by_first_two_columns(
        rows_of(reports.approx_distinct_bikes(spark, folder))
    )
    assert estimated.keys() == exact.keys()
    for group, (event_count, *bike_counts) in exact.items():
        assert estimated[group][0] == event_count
        assert estimated[group][1:] == pytest.approx(bike_counts, rel=0.05, abs=2)


def test_duration_quantiles(spark, folder):
    exact = group_by_first_two_columns(
        connect_duckdb(folder).sql(reports_sql.VERSION_LENGTHS).fetchall()
    )
    estimated = group_by_first_two_columns(
        rows_of(reports.approx_duration_quantiles(spark, folder))
    )
    assert estimated.keys() == exact.keys()
    for group, (durations,) in exact.items():
        count, *estimates = estimated[group]
        assert count == len(durations) and estimates == sorted(estimates)
        rank_tolerance = 0.005 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_hot_keys(spark, folder):
    exact = group_by_first_two_columns(
        connect_duckdb(folder).sql(staging_sql.ROWS_PER_LOAD_AND_BIKE).fetchall()
    )
    reported = group_by_first_two_columns(
        rows_of(staging.approx_hot_keys(spark, folder))
    )
    assert {
        key
        for key, (key_rows, load_rows) in exact.items()
        if key_rows >= 0.01 * load_rows
    } <= reported.keys()
    for key, (load_rows, estimate) in reported.items():
        key_rows, exact_load_rows = exact[key]
        assert load_rows == exact_load_rows
        assert abs(estimate - key_rows) <= 0.005 * load_rows <= key_rows
