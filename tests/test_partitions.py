"""Test partition pruning: a batch reads and rewrites only the partitions it can affect."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from spanledger.operators.skew import MIN_SLICE_ROWS
from spanledger.schemas import BIKES, HISTORY, STAGED_EVENT
from spanledger.session import settings
from spanledger.sources.history_table import HistoryTable
from spanledger.sources.partitioned import PartitionedTable
from spanledger.streaming import monitors, sequences
from tests import brute_force
from tests.scenes import LOADED_AT, at, event, make_staging_df, station
from tests.support import collect_multiset, create_df, rows_of, write_rows

HOUR = timedelta(hours=1)
MIDNIGHT_EPOCH_HOUR = (at("00:00") - datetime(1970, 1, 1)) // HOUR
EVENTS = [
    event(f"0{hour}:10", "stop", hour, bike) for bike in range(12) for hour in range(6)
]


@contextmanager
def dated_partitions_read():
    """Record the (period, bucket) of every dated partition read within the context."""
    scanned_partitions = set()
    original_rows_of = PartitionedTable.rows_of

    def rows_of_spy(table, pieces):
        pieces = list(pieces)
        scanned_partitions.update(
            (int(p.period), bucket)
            for p in pieces
            if p.is_dated
            for bucket in p.buckets
        )
        return original_rows_of(table, pieces)

    with patch.object(PartitionedTable, "rows_of", rows_of_spy):
        yield scanned_partitions


@pytest.fixture
def table(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path), HISTORY, BIKES, period=HOUR, buckets=3)
    table.replace(create_df(spark, brute_force.merge([], EVENTS), HISTORY))
    return table


def test_merge_prunes_closed_partitions_for_in_order_and_late_batches(
    spark, table, any_size
):
    in_order_events = [
        event("05:10", "stop", 9),
        event("05:50", "stop", 1, 2),
        event("01:00", "stop", 1, 50),
    ]
    with dated_partitions_read() as scanned_partitions:
        table.merge(make_staging_df(spark, in_order_events), "in order")
    assert not scanned_partitions

    late_events = [event("03:30", "repair", 1), event("08:00", "stop", 1, 3)]
    files_before = set(table.read().inputFiles())
    with dated_partitions_read() as scanned_partitions:
        table.merge(make_staging_df(spark, late_events), "late")
    assert sorted(period - MIDNIGHT_EPOCH_HOUR for period, _ in scanned_partitions) == [
        3,
        4,
        5,
    ]
    assert len({bucket for _, bucket in scanned_partitions}) == 1
    rewritten_periods = {
        re.search(r"period=(\w+)", f)[1]
        for f in files_before - set(table.read().inputFiles())
    }
    assert rewritten_periods == {"open", str(MIDNIGHT_EPOCH_HOUR + 4)}
    assert collect_multiset(table.read()) == Counter(
        brute_force.merge([], EVENTS + in_order_events + late_events)
    )


def test_rows_unaffected_by_late_events_are_shuffled_only_for_compaction(spark, table):
    table.files_per_tier, events, carry_counts = 2, list(EVENTS), []
    for minute in (20, 30, 40):
        late_events = [event(f"02:{minute}", "repair", 1)]
        with (
            settings(spark, {MIN_SLICE_ROWS: "1"}),
            patch.object(table, "rewrite", wraps=table.rewrite) as rewrite_spy,
        ):
            table.merge(make_staging_df(spark, late_events), str(minute))
        events += late_events
        assert collect_multiset(table.read()) == Counter(brute_force.merge([], events))
        if minute == 20:
            assert (
                rewrite_spy.call_args.args[2]
                .filter("year(end_timestamp) = 2024")
                .count()
                == 2
            )
        carry_counts.append(table.state()[1].pieces[-1].carries)
        sort_keys_by_file = {}
        df = table.read().select(
            "_metadata.file_path", pmod(F.hash("bikeid"), lit(3)), "*"
        )
        for file, bucket, bike, start, end, *_ in rows_of(df):
            assert f"/bucket={bucket}/" in file
            sort_keys_by_file.setdefault(file, []).append((bike, end, start))
        assert all(keys == sorted(keys) for keys in sort_keys_by_file.values())
    assert carry_counts == [1, 2, 0]


def test_small_files_are_compacted_and_superseded_files_deleted(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path), HISTORY, BIKES, buckets=1)
    table.files_per_tier, table.kept_states = 2, 0
    events = [event(f"0{hour}:00", "stop", hour) for hour in range(6)]
    for row in events:
        table.merge(make_staging_df(spark, [row]), str(row[1]))
    assert collect_multiset(table.read()) == Counter(brute_force.merge([], events))
    assert len(table.read().inputFiles()) <= 4
    assert len(list(tmp_path.glob("data/*/period=open/*/*.parquet"))) == 1


@pytest.mark.parametrize("job", [sequences.matched_rides, monitors.station_activity])
def test_small_streaming_batch_does_not_scan_historical_partitions(
    spark, tmp_path, job
):
    def process_months(*months):
        rows = [
            (month, LOADED_AT, 1, datetime(2024, month, 1), "start", *station(1), None)
            for month in months
        ]
        write_rows(tmp_path / "in" / f"{months[0]}.parquet", STAGED_EVENT, rows)
        events_df = spark.readStream.schema(STAGED_EVENT).parquet(str(tmp_path / "in"))
        return job(events_df, str(tmp_path / "out"))

    process_months(1, 2, 3, 4)
    with (
        patch.object(PartitionedTable, "read"),
        dated_partitions_read() as scanned_partitions,
    ):
        process_months(6)
    assert not scanned_partitions
    assert process_months(5).count() == 6
