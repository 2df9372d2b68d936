"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from spanledger.operators.history import build_history
from spanledger.operators.ingest import filter_accepted_rows, conform_events
from spanledger.queries import lookups, staging
from spanledger.schemas import BIKES
from spanledger.session import settings
from spanledger.sources.datasets import read_table
from tests.scenes import event
from tests.support import get_physical_plan


def test_build_history_uses_one_shuffle_and_one_sort(spark, data_dir):
    plan = get_physical_plan(
        build_history(read_table(spark, data_dir, "staged_events"), BIKES)
    )
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


def test_skewed_key_is_partitioned_by_slice(spark, data_dir, as_if_huge):
    plan = get_physical_plan(
        build_history(read_table(spark, data_dir, "staged_events"), BIKES)
    )
    last_shuffle = re.search(r"Exchange hashpartitioning\((.*)", plan)[1]
    assert "_slice" in last_shuffle
    assert "Join" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        as_of_plan = get_physical_plan(lookups.state_as_of(spark, data_dir))
        unprocessed_plan = get_physical_plan(
            staging.filter_unprocessed(spark, data_dir)
        )
        next_event_plan = get_physical_plan(staging.next_event(spark, data_dir))
    assert (
        "LessThanOrEqual(eff_timestamp" in as_of_plan
        and "GreaterThan(end_timestamp" in as_of_plan
    )
    assert "PushedFilters: [Or(IsNull(processed)" in unprocessed_plan
    assert "station_name" not in next_event_plan


def test_json_is_parsed_once_and_in_the_jvm(spark, data_dir):
    events_df = filter_accepted_rows(
        conform_events(read_table(spark, data_dir, "stream_records"), "payload")
    )
    plan = get_physical_plan(events_df.filter("station_id > 0"))
    assert plan.count("from_json") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [lookups.covering_version, lookups.versions_in_period]
)
def test_interval_join_keys_include_time_bin(spark, data_dir, query):
    joins_on_bike = re.findall(
        r"Join \[bikeid[^\]]*", get_physical_plan(query(spark, data_dir))
    )
    assert joins_on_bike and all("_cell" in keys for keys in joins_on_bike)
