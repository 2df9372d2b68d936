"""Tests that table commits are atomic, idempotent and limited to a single writer."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from spanledger.sources.commits import CommitLog, ConcurrentWriteError, CommitKind
from spanledger.sources.filesystem import Location
from spanledger.sources.lease import run_lease
from spanledger.sources.partitioned import KeyedTable
from spanledger.sources.staging_table import StagingTable
from spanledger.sources.tables import AppendTable
from tests.scenes import simulate_previous_run
from tests.support import collect_multiset, create_df, rows_of

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_append_is_idempotent_per_label_across_restarts(spark, tmp_path):
    label = "2024-05-06T09:00:00 a.b/é"
    assert AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
        create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), label
    )
    reopened_table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert not reopened_table.append(
        create_df(spark, [(2, "b")], KEY_VALUE_SCHEMA), label
    )
    assert rows_of(reopened_table.read()) == [(1, "a")]


def test_partial_write_is_not_visible_to_readers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(100).filter(
        (col("id") < 99) | raise_error("made up for the test").isNull()
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "batch")
    assert table.read().isEmpty()
    assert table.append(spark.range(100), "batch")
    assert table.read().count() == 100


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    def commit(label):
        log = CommitLog(spark, str(tmp_path))
        log.commit(log.write(None), CommitKind.APPEND, label, after=[])

    with ThreadPoolExecutor(8) as pool:
        futures = {label: pool.submit(commit, label) for label in "abcdefgh"}
    (successful_commit,) = CommitLog(spark, str(tmp_path)).commits()
    assert futures.pop(successful_commit.label).exception() is None
    assert {type(future.exception()) for future in futures.values()} == {
        ConcurrentWriteError
    }


def test_loading_long_commit_log_reads_few_marker_files(spark, tmp_path, monkeypatch):
    log = CommitLog(spark, str(tmp_path))
    for commit_index in range(103):
        log.commit(log.write(None), CommitKind.APPEND, str(commit_index), log.commits())
    opened_files, read_text = [], Location.read_text
    monkeypatch.setattr(
        Location, "read_text", lambda file: opened_files.append(file) or read_text(file)
    )
    assert CommitLog(spark, str(tmp_path)).commits() == log.commits()[:103]
    assert len(opened_files) <= 5


def test_files_superseded_by_upserts_can_be_vacuumed(spark, tmp_path, any_size):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = dict.fromkeys([None, *range(20)], "first")
    table.replace(create_df(spark, list(expected.items()), KEY_VALUE_SCHEMA))
    for batch_index, keys in enumerate([[None, 1], [1], [30], range(15), [None]]):
        changes = dict.fromkeys(keys, f"batch {batch_index}")
        expected |= changes
        table.upsert(
            create_df(spark, list(changes.items()), KEY_VALUE_SCHEMA), str(batch_index)
        )
        assert collect_multiset(table.read()) == dict.fromkeys(expected.items(), 1)
    assert (
        table.superseded_paths()
        and table.free_space() == table.superseded_paths() == []
    )
    assert collect_multiset(table.read()) == dict.fromkeys(expected.items(), 1)
    assert len(list(tmp_path.rglob("*.parquet"))) == len(table.read().inputFiles())


def test_clearing_staging_deletes_only_current_run_files(spark, tmp_path):
    staging = StagingTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with simulate_previous_run():
        staging.append(create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), "earlier run")
    staging.append(create_df(spark, [(2, "b")], KEY_VALUE_SCHEMA), "this run")
    previous_run_commit, _ = open_commits = staging.open_commits()
    staging.clear(open_commits)
    assert staging.read().isEmpty()
    assert staging.has("this run")
    assert os.listdir(tmp_path / "data") == [previous_run_commit.folder]


def test_rows_appended_during_merge_are_not_cleared(spark, tmp_path):
    staging = StagingTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    staging.append(create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), "first")
    open_commits = staging.open_commits()
    staging.append(create_df(spark, [(2, "b")], KEY_VALUE_SCHEMA), "second")
    with pytest.raises(ConcurrentWriteError):
        staging.clear(open_commits)
    assert staging.read().count() == 2


def test_only_one_run_holds_the_lease(spark, tmp_path):
    lease_dir = Location(spark, str(tmp_path))
    ttl = timedelta(seconds=1)
    with run_lease(lease_dir, ttl) as first_acquired:
        time.sleep(1.5)
        with run_lease(lease_dir, ttl) as second_acquired:
            assert first_acquired and not second_acquired
    with run_lease(lease_dir, ttl) as third_acquired:
        assert third_acquired


def test_lease_of_killed_run_expires(spark, tmp_path):
    stale_lease = tmp_path / "killed"
    stale_lease.touch()
    os.utime(stale_lease, (0, time.time() - 600))
    with run_lease(Location(spark, str(tmp_path))) as acquired:
        assert acquired
    assert os.listdir(tmp_path) == ["killed"]
