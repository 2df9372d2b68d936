"""Streams give the same result however their input is cut up and however often they restart."""

import threading
import time
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from spanledger.queries import streams_sql
from spanledger.queries.common import format_bounds
from spanledger.schemas import HISTORY, STAGED_EVENT, STREAM_RECORD
from spanledger.sources.warehouse import Warehouse
from spanledger.streaming import history, landing, monitors, sequences
from tests import brute_force
from tests.odd_tables import LOAD_TIMESTAMPS, generate_edge_case_tables
from tests.scenes import as_json, event, run_with_injected_failures
from tests.support import (
    assert_same_rows,
    collect_multiset,
    connect_duckdb,
    create_df,
    rows_of,
    write_rows,
)

TABLES = generate_edge_case_tables()
EVENTS_BY_LOAD = [
    [row for row in TABLES["staged_events"] if row[1] == load]
    for load in LOAD_TIMESTAMPS
]
RECORDS = sorted(TABLES["stream_records"])
RECORD_BATCHES = [RECORDS[:30], RECORDS[30:180], RECORDS[180:]]


def history_of(events, root):
    warehouse = Warehouse(events.sparkSession, root)
    history.events_to_history(events, warehouse)
    return format_bounds(warehouse.history.read())


def silences(events, root):
    return sequences.find_inactivity_periods(events, root, datetime(2024, 3, 11))


def history_of_records(records, root):
    warehouse = Warehouse(records.sparkSession, root)
    warehouse.history.replace(
        create_df(warehouse.spark, TABLES["bike_history"], HISTORY), "import"
    )
    is_finished = len(list(Path(root).parent.glob("in/*"))) == 4
    history.records_to_history(records, f"{root}/files", warehouse, flush=is_finished)
    return format_bounds(warehouse.history.read())


def landed(records, root):
    landing.land_payloads(records, f"{root}/files", f"{root}/checkpoint")
    return landing.read_payloads(records.sparkSession, f"{root}/files")


EVENT_STREAM_REFERENCE_SQL = {
    history_of: streams_sql.STREAM_HISTORY,
    monitors.latest_states: streams_sql.STREAM_CURRENT_STATE,
    monitors.station_activity: streams_sql.STREAM_STATION_ACTIVITY,
    monitors.station_occupancy: streams_sql.STREAM_STATION_OCCUPANCY,
    sequences.matched_rides: streams_sql.STREAM_RIDE_MATCHING,
    silences: streams_sql.STREAM_SILENT_BIKES,
}
RECORD_STREAM_REFERENCE_SQL = {
    history_of_records: streams_sql.STREAM_RECORDS_TO_HISTORY,
    landed: streams_sql.STREAM_LAND_JSON,
    monitors.distinct_events: streams_sql.STREAM_DEDUPE_EVENTS,
    monitors.shard_throughput: streams_sql.STREAM_SHARD_THROUGHPUT,
}


@pytest.mark.parametrize(
    "job",
    EVENT_STREAM_REFERENCE_SQL | RECORD_STREAM_REFERENCE_SQL,
    ids=lambda job: job.__name__,
)
def test_restarts_crashes_and_empty_batches_change_nothing(
    spark, odd_dir, tmp_path, job
):
    schema, (first, second, third) = (
        (STAGED_EVENT, EVENTS_BY_LOAD)
        if job in EVENT_STREAM_REFERENCE_SQL
        else (STREAM_RECORD, RECORD_BATCHES)
    )

    def catch_up():
        return job(
            spark.readStream.schema(schema).parquet(str(tmp_path / "in")),
            str(tmp_path / "out"),
        )

    for number, rows in enumerate([first, [], second, third]):
        write_rows(tmp_path / "in" / f"{number}.parquet", schema, rows)
        if rows is second:
            run_with_injected_failures(catch_up)
        else:
            result = catch_up()
    assert_same_rows(
        result,
        connect_duckdb(odd_dir),
        (EVENT_STREAM_REFERENCE_SQL | RECORD_STREAM_REFERENCE_SQL)[job],
    )


def test_the_continuous_flow_takes_up_records_as_they_arrive(
    spark, warehouse, tmp_path
):
    batches = (
        [event("08:00", "start", None)],
        [event("09:00", "stop", 20), event("09:00", "stop", 21)],
    )
    # Two payloads that are made up to be rejected.
    payloads = [as_json(batches[0][0]), "junk", "{}"], list(map(as_json, batches[1]))
    # A record of the next window closes the one before.
    payloads += ([as_json(event("10:00", "start", 21))],)
    (tmp_path / "in").mkdir()
    records = spark.readStream.schema(STREAM_RECORD).parquet(str(tmp_path / "in"))
    flow = threading.Thread(
        target=history.records_to_history,
        args=(records, str(tmp_path / "landing"), warehouse),
        kwargs={"every": timedelta(milliseconds=200)},
    )
    flow.start()
    try:
        for number, texts in enumerate(payloads):
            rows = [
                (10 * number + n, "a", LOAD_TIMESTAMPS[number], "1", text)
                for n, text in enumerate(texts)
            ]
            write_rows(tmp_path / "in" / f"{number}.parquet", STREAM_RECORD, rows)
            deadline = time.monotonic() + 120
            # Each merge commits its versions and then its patches.
            while len(warehouse.history.log.commits()) < 2 * number:
                assert flow.is_alive() and time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        for query in spark.streams.active:
            query.stop()
        flow.join()

    expected = brute_force.merge(brute_force.merge([], batches[0]), batches[1])
    assert collect_multiset(warehouse.history.read()) == Counter(expected)
    assert rows_of(warehouse.quarantine.read()) == [("a", 2, "{}", "bikeid")]
    assert {file.parent.name for file in (tmp_path / "landing").glob("*/*.gz")} == {
        "prefix=data",
        "prefix=error",
    }
