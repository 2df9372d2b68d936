"""From landed files to the history. The broken files are made up for the tests."""

import json
import time
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import pytest

from spanledger.operators.notifications import parse_manifest_entries
from spanledger.plans.loading import (
    compact_landing,
    load_manifests,
    build_manifest_report,
    reload_manifests,
    scan_manifests,
    stage_events,
)
from spanledger.plans.merging import merge_staging
from spanledger.queries.ingest import build_manifest
from spanledger.queries.ingest_sql import MANIFEST_CONTENTS
from spanledger.schemas import EVENT_COLUMNS, HISTORY, QUEUE_MESSAGE
from spanledger.session import settings
from spanledger.sources.landing import LandingArea
from spanledger.sources.manifests import ManifestFolder
from spanledger.sources.warehouse import Warehouse
from spanledger.streaming.landing import NewFileWatcher
from spanledger.streaming.scheduled import drain_queue, load_and_merge
from tests import brute_force
from tests.odd_tables import make_s3_notification
from tests.scenes import (
    LOADED_AT,
    event,
    write_landing_file,
    run_with_injected_failures,
    make_staging_df,
    version,
)
from tests.support import (
    assert_same_rows,
    collect_multiset,
    connect_duckdb,
    create_df,
    get_physical_plan,
    rows_of,
    write_rows,
)

EXISTING_HISTORY = [version("07:00", "open", "stop", 5)]
START_EVENT = event("08:00", "start", None)
STOP = event("09:00", "stop", 20)
UPDATED_STOP_EVENT = event("09:00", "stop", 21)
LATE_EVENT = event("07:30", "repair", None)


@pytest.fixture
def landing(spark, tmp_path):
    bucket = tmp_path / "landing" / "b"
    write_landing_file(
        bucket / "1.gz", START_EVENT, '{"bikeid": "x"}\r\n', STOP, '{"bikeid": 1, "a'
    )
    write_landing_file(bucket / "2 é+=.gz", UPDATED_STOP_EVENT, " ", UPDATED_STOP_EVENT)
    write_landing_file(bucket / "day" / "3.gz", LATE_EVENT)
    write_landing_file(bucket / "empty.gz")
    return LandingArea(spark, str(bucket.parent), "s3://")


@pytest.fixture
def queue(tmp_path):
    return tmp_path / "queue"


def send_messages(queue, *messages):
    """Write messages to the queue, each given as (minutes after 09:00, body)."""
    rows = [
        (body, LOADED_AT + timedelta(minutes=minutes), body)
        for minutes, body in messages
    ]
    write_rows(queue / f"{len(list(queue.glob('*')))}.parquet", QUEUE_MESSAGE, rows)


def read_queue_stream(spark, queue):
    return spark.readStream.schema(QUEUE_MESSAGE).parquet(str(queue))


def manifest(mandatory_by_key):
    entries = [
        {"url": f"s3://b/{key}", "mandatory": flag}
        for key, flag in mandatory_by_key.items()
    ]
    return json.dumps({"entries": entries})


def test_manifest_load_is_atomic(spark, landing, warehouse, tmp_path):
    (tmp_path / "landing" / "b" / "bad.gz").write_bytes(b"no gzip")
    write_landing_file(tmp_path / "outside.gz", LATE_EVENT)
    manifests = {
        "good": manifest({"1.gz": True, "empty.gz": True, "gone.gz": False}),
        "twice": manifest({"1.gz": True}),
        "lacking": manifest({"day/3.gz": True, "gone.gz": True, "day": True}),
        "corrupt": manifest({"day/3.gz": True, "bad.gz": False}),
        "escaping": manifest({"../../outside.gz": True}),
        "cut": '{"entries": [{"url"',
    }
    manifests_df = create_df(
        spark, list(manifests.items()), "manifest_key string, body string"
    )
    warehouse.staging.append(make_staging_df(spark, [LATE_EVENT]), "earlier")
    run_with_injected_failures(
        lambda: load_manifests(manifests_df, landing, warehouse, "reload")
    )

    expected_rows = [
        (key, "s3://b/1.gz", n, *row)
        for key in ("good", "twice")
        for n, row in ((1, START_EVENT), (3, STOP))
    ]
    staging_df = warehouse.staging.read().select(
        "manifest_key", "url", "object_no", *EVENT_COLUMNS
    )
    assert collect_multiset(staging_df) == Counter(
        [(None, None, None, *LATE_EVENT), *expected_rows]
    )
    assert sorted(rows_of(warehouse.load_failures.read())) == [
        ("corrupt", "s3://b/bad.gz", "corrupt_file"),
        ("cut", None, "unreadable_manifest"),
        ("escaping", "s3://b/../../outside.gz", "missing_file"),
        ("lacking", "s3://b/day", "missing_file"),
        ("lacking", "s3://b/gone.gz", "missing_file"),
    ]
    assert collect_multiset(warehouse.quarantine.read()) == {
        ("s3://b/1.gz", 2, '{"bikeid": "x"}', "bikeid"): 2,
        ("s3://b/1.gz", 4, '{"bikeid": 1, "a', "unfinished"): 2,
    }


def make_manifests_df(spark, **manifests):
    rows = [(key, manifest(files)) for key, files in manifests.items()]
    return create_df(spark, rows, "manifest_key string, body string")


def test_scan_reports_missing_file_only_if_mandatory(spark, landing):
    manifests_df = make_manifests_df(
        spark, m={"day/3.gz": True, "gone.gz": True, "optional.gz": False}
    )
    assert collect_multiset(
        scan_manifests(manifests_df, landing).select(
            "url", "object_no", "reject_reason"
        )
    ) == {
        ("s3://b/day/3.gz", 1, None): 1,
        ("s3://b/gone.gz", None, "missing_file"): 1,
    }


def test_later_load_takes_precedence_regardless_of_file_name(spark, landing, warehouse):
    def load_file(key):
        load_manifests(make_manifests_df(spark, m={key: True}), landing, warehouse, key)

    load_file("2 é+=.gz")
    load_file("1.gz")
    load_file("day/3.gz")
    corrections = [event("07:30", "repair", 1), event("07:30", "repair", 2)]
    for seq, correction in zip((9, 5), corrections):
        warehouse.staging.append(
            make_staging_df(spark, [correction], seq), f"typed {seq}"
        )
    merge_staging(warehouse.staging, warehouse.history, warehouse.quarantine)
    expected = brute_force.merge([], [START_EVENT, STOP, corrections[0]])
    assert collect_multiset(warehouse.history.read()) == Counter(expected)


def test_reload_is_idempotent_and_only_retries_failed_manifests(
    spark, landing, warehouse, tmp_path
):
    manifests_df = make_manifests_df(
        spark,
        good={"day/3.gz": True, "new.gz": False},
        lacking={"day/3.gz": True, "new.gz": True},
        hopeless={"new.gz": True, "never.gz": True},
        blank={},
    )
    load_manifests(manifests_df, landing, warehouse, "first")
    write_landing_file(tmp_path / "landing" / "b" / "new.gz", STOP)
    run_with_injected_failures(
        lambda: reload_manifests(manifests_df, landing, warehouse, "lacking")
    )
    for name in (None, "good", "lacking"):
        reload_manifests(manifests_df, landing, warehouse, name)
    assert sorted(rows_of(build_manifest_report(warehouse))) == [
        ("blank", "empty", 0, 0, 0, None),
        ("good", "loaded", 1, 1, 1, LATE_EVENT[1]),
        ("hopeless", "failed", 1, 0, 0, None),
        ("lacking", "reloaded", 0, 2, 1, STOP[1]),
    ]


def test_restart_within_window_does_not_split_manifest(
    spark, warehouse, queue, tmp_path
):
    write_landing_file(tmp_path / "b" / "z.gz", START_EVENT, UPDATED_STOP_EVENT)
    write_landing_file(tmp_path / "b" / "a.gz", STOP, LATE_EVENT)
    landing = LandingArea(spark, str(tmp_path), "s3://")
    for minute, body in (
        (0, make_s3_notification("z.gz")),
        (1, make_s3_notification("a.gz")),
        (5, "ping"),
    ):
        assert warehouse.history.read().isEmpty()
        send_messages(queue, (minute, body))
        load_and_merge(
            read_queue_stream(spark, queue), landing, Warehouse(spark, warehouse.root)
        )
    (manifest_path,) = Path(warehouse.path("manifests")).glob("[!.]*")
    assert manifest_path.name == "2024-05-06T090000_000000.json"
    assert json.loads(manifest_path.read_text()) == json.loads(
        manifest({"a.gz": True, "z.gz": True})
    )
    expected = brute_force.merge(
        [], [STOP, LATE_EVENT, START_EVENT, UPDATED_STOP_EVENT]
    )
    assert collect_multiset(warehouse.history.read()) == Counter(expected)


def test_window_closes_after_queue_is_idle_for_one_interval(spark, queue, tmp_path):
    manifests = ManifestFolder(spark, str(tmp_path / "manifests"))
    interval = timedelta(seconds=1)
    send_messages(queue, (0, make_s3_notification("a")))
    for _ in range(2):
        drain_queue(
            read_queue_stream(spark, queue),
            manifests,
            str(tmp_path / "progress"),
            interval,
        )
        time.sleep(interval.total_seconds())
    assert manifests.has("2024-05-06T090000_000000")


@pytest.mark.parametrize("keep_staged", [False, True])
def test_scheduled_load_recovers_from_crash_at_every_commit(
    spark, landing, warehouse, queue, keep_staged
):
    warehouse.history.replace(create_df(spark, EXISTING_HISTORY, HISTORY))
    send_messages(
        queue,
        (15, make_s3_notification("day/3.gz")),
        (0, make_s3_notification("2 é+=.gz", "1.gz")),
        (4.99, make_s3_notification("1.gz")),
        (5, make_s3_notification("1.gz", "gone.gz")),
        (10, "ping"),
    )

    def run_job():
        assert load_and_merge(
            read_queue_stream(spark, queue),
            landing,
            Warehouse(spark, warehouse.root),
            keep_staged=keep_staged,
            flush=True,
        )

    crash_count = run_with_injected_failures(run_job)
    commits_after_initial_load = (
        len(list(Path(warehouse.root).rglob("commits/000*"))) - 1
    )
    assert crash_count == 2 * commits_after_initial_load
    batches = [START_EVENT, STOP, UPDATED_STOP_EVENT, UPDATED_STOP_EVENT], [LATE_EVENT]
    assert collect_multiset(warehouse.history.read()) == Counter(
        brute_force.merge(brute_force.merge(EXISTING_HISTORY, batches[0]), batches[1])
    )
    expected_staged = (
        [(*row, True) for batch in batches for row in batch] if keep_staged else []
    )
    assert collect_multiset(
        warehouse.staging.read().select(*EVENT_COLUMNS, "processed")
    ) == Counter(expected_staged)
    assert rows_of(warehouse.load_failures.read()) == [
        ("2024-05-06T090500_000000.json", "s3://b/gone.gz", "missing_file")
    ]
    assert warehouse.quarantine.read().count() == 2


def test_run_is_skipped_while_lease_is_held(spark, landing, warehouse, queue):
    send_messages(queue, (0, make_s3_notification("2+%C3%A9%2B%3D.gz")))
    with warehouse.lease():
        assert not load_and_merge(read_queue_stream(spark, queue), landing, warehouse)
    assert warehouse.history.read().isEmpty()
    messages_df = read_queue_stream(spark, queue)
    assert load_and_merge(messages_df, landing, warehouse, decode_keys=True, flush=True)
    assert rows_of(warehouse.history.read()) == brute_force.merge(
        [], [UPDATED_STOP_EVENT]
    )


def test_manifests_are_written_once_and_late_messages_get_new_manifest(
    spark, queue, tmp_path
):
    manifests = ManifestFolder(spark, str(tmp_path / "manifests"))
    send_messages(
        queue,
        (0, make_s3_notification("b", "a")),
        (1, make_s3_notification("a")),
        (5, "ping"),
    )
    for checkpoint in ("lost", "kept"):
        drain_queue(
            read_queue_stream(spark, queue), manifests, str(tmp_path / checkpoint)
        )
    send_messages(queue, (2, make_s3_notification("c")))
    drain_queue(read_queue_stream(spark, queue), manifests, str(tmp_path / "kept"))
    manifest_paths = (tmp_path / "manifests").glob("[!.]*")
    assert {file.name: json.loads(file.read_text()) for file in manifest_paths} == {
        "2024-05-06T090000_000000.json": json.loads(manifest({"a": True, "b": True})),
        "2024-05-06T090000_000003.json": json.loads(manifest({"c": True})),
    }


def test_large_manifests_are_valid_json_and_round_trip(spark, tmp_path):
    special_strings = [
        '"mandatory":true}]}',
        "line\nbreak",
        "line\u2028separator",
        "back\\slash",
    ]
    files = [(f"m{n % 20}", f"{n} {special_strings[n % 7 % 4]}") for n in range(40_000)]
    manifests = ManifestFolder(spark, str(tmp_path))
    manifests.store(create_df(spark, files, "name string, url string"))
    expected = Counter((f"{name}.json", url, True) for name, url in files)
    documents = {
        file.name: json.loads(file.read_text()) for file in tmp_path.glob("m*")
    }
    assert (
        Counter(
            (key, *e.values())
            for key, body in documents.items()
            for e in body["entries"]
        )
        == expected
    )
    assert collect_multiset(parse_manifest_entries(manifests.read_stored())) == expected
    assert collect_multiset(parse_manifest_entries(manifests.read())) == expected


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_stored_manifests_match_queue_notifications(spark, request, folder):
    folder = request.getfixturevalue(folder)
    entries_df = build_manifest(spark, folder)
    assert_same_rows(
        entries_df.drop("manifest_uri"), connect_duckdb(folder), MANIFEST_CONTENTS
    )
    batch_starts, uris = zip(
        *collect_multiset(entries_df.select("batch_start", "manifest_uri"))
    )
    assert len(batch_starts) == len(set(batch_starts)) == len(set(uris))


def test_each_landed_file_is_ingested_exactly_once(landing, warehouse, tmp_path):
    def run_at(minute):
        watcher = NewFileWatcher(
            landing, warehouse.path("arrivals"), warehouse.quarantine
        )
        watcher.take_up(datetime(2024, 5, 6, 9, minute))
        return collect_multiset(
            watcher.events.read().selectExpr("minute(run_start)", "url")
        )

    run_with_injected_failures(lambda: run_at(0))
    first_run_counts = {
        (0, "s3://b/1.gz"): 2,
        (0, "s3://b/2 é+=.gz"): 2,
        (0, "s3://b/day/3.gz"): 1,
    }
    assert run_at(5) == first_run_counts
    write_landing_file(tmp_path / "landing" / "b" / "4.gz", START_EVENT)
    assert run_at(10) == first_run_counts | {(10, "s3://b/4.gz"): 1}


def test_compaction_deduplicates_events_and_is_idempotent(landing, warehouse):
    for _ in range(2):
        table = compact_landing(landing, warehouse.path("events"), warehouse.quarantine)
    event_counts = {START_EVENT: 1, STOP: 1, UPDATED_STOP_EVENT: 2, LATE_EVENT: 1}
    expected = [(*row, count, date(2024, 1, 1)) for row, count in event_counts.items()]
    assert collect_multiset(table.read()) == Counter(expected)
    assert [Path(file).parent.name for file in table.read().inputFiles()] == [
        "event_date=2024-01-01"
    ]
    assert warehouse.quarantine.read().count() == 2


def test_each_backlog_run_pushes_down_manifest_filter(spark, landing, warehouse, queue):
    send_messages(
        queue, (0, make_s3_notification("1.gz")), (5, make_s3_notification("day/3.gz"))
    )
    scans = []

    def stage_events_spy(events, *args):
        with settings(
            events.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            scans.append((get_physical_plan(events), events.inputFiles()))
        stage_events(events, *args)

    with patch("spanledger.streaming.scheduled.stage_events", stage_events_spy):
        load_and_merge(
            read_queue_stream(spark, queue),
            landing,
            warehouse,
            keep_staged=True,
            flush=True,
        )
    assert collect_multiset(warehouse.staging.read().select(*EVENT_COLUMNS)) == Counter(
        [START_EVENT, STOP, LATE_EVENT]
    )
    assert len(scans) == 2
    for plan, files in scans:
        assert "EqualTo(manifest_key," in plan
        assert not any(Path(urlsplit(file).path).exists() for file in files)
