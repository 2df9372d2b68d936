"""Filling the archive and drawing on it. The broken lines are made up for the tests."""

import json
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from spanledger.plans.archive import (
    PublishResult,
    backfill_history,
    prepare_archive,
    publish_archive,
)
from spanledger.schemas import TRIP
from spanledger.session import settings
from spanledger.sources.archive import read_archive, read_archive_lines
from tests import brute_force
from tests.odd_tables import generate_edge_case_tables
from tests.scenes import as_json, event
from tests.support import collect_multiset, create_df, rows_of

EVENTS = [
    event("08:00", "start", None),
    event("09:00", "stop", 20),
    event("09:00", "stop", 21),
]
INCLUDED_FILES = {
    "archive/2024-01-01/a.json.snappy": [
        as_json(EVENTS[0]),
        "",
        '{"bikeid": "5", "x": 1.50}\r',
        as_json(EVENTS[1]),
    ],
    "archive/2024-01-02/re run=1/b+é%41.json.snappy": [
        '{"bikeid": 1, "act',
        as_json(EVENTS[2]),
    ],
}
EXCLUDED_FILES = [
    "archive/loose.json.snappy",
    "archive/2024-01-01/c.json",
    "archive/2024-01-01/c.JSON.snappy",
    "archive/2024-01-01/c.json.snappy.tmp",
    "archive/_temporary/0/attempt/c.json.snappy",
    "archive_old/2024-01-01/c.json.snappy",
]


def write_snappy(path, lines):
    """Write the lines as a single Hadoop-framed Snappy block with no trailing newline."""
    data = "\n".join(lines).encode()
    compressed = pa.compress(data, "snappy", asbytes=True)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(struct.pack(">ii", len(data), len(compressed)) + compressed)


@pytest.fixture
def archive(tmp_path):
    for key, lines in (
        INCLUDED_FILES
        | dict.fromkeys(EXCLUDED_FILES, [as_json(event("07:00", "stop", 1))])
    ).items():
        write_snappy(tmp_path / "a store" / key, lines)
    return str(tmp_path / "a store" / "archive")


def test_lines_are_numbered_across_batches_and_files(spark, archive):
    single_partition_small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.files.maxPartitionNum": "1",
    }
    with settings(spark, single_partition_small_batch_conf):
        lines = collect_multiset(read_archive_lines(spark, archive))
    assert lines == Counter(
        (key, *line)
        for key, file_lines in INCLUDED_FILES.items()
        for line in enumerate(file_lines, 1)
    )


def test_publish_offsets_only_the_bike_id(spark, archive, tmp_path):
    target = str(tmp_path / "records")
    assert publish_archive(spark, archive, target, scale=2) == PublishResult(
        records=12, skipped_lines=2
    )
    records = spark.read.parquet(target).orderBy("sequence_no").collect()
    source_positions = [(row.object_key, row.line_no, row.copy_no) for row in records]
    assert (
        source_positions == sorted(set(source_positions))
        and len(source_positions) == 12
    )
    for row in records:
        source_payload = json.loads(
            INCLUDED_FILES[row.object_key][row.line_no - 1], parse_float=str
        )
        bike_id = int(source_payload["bikeid"]) + 100_000 * row.copy_no
        assert json.loads(row.payload, parse_float=str) == source_payload | {
            "bikeid": bike_id
        }
        assert row.record_key == str(bike_id)


def test_republish_sends_only_new_lines_with_higher_sequence_numbers(
    spark, archive, tmp_path
):
    target = str(tmp_path / "records")
    assert [
        publish_archive(spark, archive, target, scale=0).records for _ in range(2)
    ] == [4, 0]
    write_snappy(Path(archive, "2023-12-31", "late.json.snappy"), [as_json(EVENTS[0])])
    assert publish_archive(spark, archive, target, scale=0).records == 1
    sequence_numbers, keys = zip(
        *sorted(rows_of(spark.read.parquet(target)["sequence_no", "object_key"]))
    )
    assert len(set(sequence_numbers)) == 5 and keys[-1].endswith("late.json.snappy")


def test_reads_hidden_and_special_character_paths(spark, warehouse, tmp_path):
    names = ["2024/a", "2024/_b", "2024/.d", "_redo/c", "2024/a-08:00", "2024/[x]{y}*"]
    for bike_id, name in enumerate(names):
        write_snappy(
            tmp_path / "in" / f"{name}.json.snappy",
            [as_json(event("08:00", "stop", 1, bike_id))],
        )
    backfill_history(str(tmp_path / "in"), warehouse.history, warehouse.quarantine)
    assert warehouse.history.read().count() == len(names)
    assert publish_archive(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).records == 2 * len(names)


def test_truncated_file_fails_the_job(spark, archive):
    file = Path(archive).parent / next(iter(INCLUDED_FILES))
    file.write_bytes(file.read_bytes()[:-3])
    with pytest.raises(PySparkException, match="a.json.snappy is damaged"):
        read_archive_lines(spark, archive).collect()


def test_backfill_overwrites_previous_backfill(archive, warehouse):
    for _ in range(2):
        backfill_history(archive, warehouse.history, warehouse.quarantine)
    first_key, second_key = INCLUDED_FILES
    assert collect_multiset(warehouse.history.read()) == Counter(
        brute_force.merge([], EVENTS)
    )
    assert sorted(rows_of(warehouse.quarantine.read())) == [
        (first_key, 2, "", "malformed"),
        (first_key, 3, INCLUDED_FILES[first_key][2], "activity_timestamp"),
        (second_key, 1, INCLUDED_FILES[second_key][0], "malformed"),
    ]


def test_prepare_archive_keeps_two_events_per_trip_after_partial_and_repeated_runs(
    spark, warehouse, tmp_path
):
    trips = generate_edge_case_tables()["bike_trips"]
    root = tmp_path / "archive"
    complete_trips = [trip for trip in trips if None not in trip[:3] + trip[7:8]]
    for batch in (complete_trips[:100], trips, trips):
        prepare_archive(create_df(spark, batch, TRIP), str(root), warehouse.quarantine)
    archive_df = read_archive(spark, str(root))
    assert archive_df.count() + warehouse.quarantine.read().count() == 2 * len(trips)
    expected_partitions = {
        f"event_date={date}" for (date,) in rows_of(archive_df.select("event_date"))
    }
    assert {
        file.parent.name for file in root.glob("*/*.json.snappy")
    } == expected_partitions
