"""Tests that hot keys are detected and split without changing query results."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, struct, to_json

from spanledger.functions.times import EPOCH, add_micros, instant
from spanledger.operators.ranking import rank_descending
from spanledger.operators.skew import (
    MIN_SLICE_ROWS,
    fits_broadcast,
    compute_salt_counts,
    join_lookup,
    join_salted,
    row_salt,
)
from spanledger.operators.timeline import NEXT, SLICE, Timeline
from spanledger.session import settings
from tests.support import collect_multiset, create_df, rows_of

NUM_ROWS = 300_000


@pytest.fixture
def a_third_in_one_key(spark):
    """Key 0 holds a third of the rows, nearly all of them in one short burst."""
    with settings(spark, {MIN_SLICE_ROWS: "1000"}):
        yield spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "if(id % 3 = 0, 0, id div 10) AS key", "if(id < 30, id * 1e12, id) AS at"
        )


@pytest.fixture
def points(spark):
    rng = random.Random(0)
    key_time_pairs = {
        (rng.choice([1, 1, 1, None, None, 2, n]), rng.randrange(-50, 50))
        for n in range(300)
    }
    rows = [(*pair, rng.choice([None, *range(-3, 9)])) for pair in key_time_pairs]
    return create_df(spark, rows, "key bigint, at bigint, value bigint")


def get_max_group_size(df, *columns):
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0]


def test_slices_are_balanced_for_hot_key_with_skewed_timestamps(a_third_in_one_key):
    timeline = Timeline.measure(a_third_in_one_key, ["key"], "at")
    assert len(timeline.heavy_keys) == 1
    assert not timeline.crowded
    assert (
        get_max_group_size(timeline.slice(a_third_in_one_key), "key", SLICE)
        < NUM_ROWS / 16
    )


def test_detects_skew_from_duplicate_timestamps(a_third_in_one_key):
    assert Timeline.measure(
        a_third_in_one_key.withColumn("at", lit(5)), ["key"], "at"
    ).crowded


def test_salting_distributes_exact_duplicates(a_third_in_one_key):
    duplicates_df = a_third_in_one_key.select("key")
    salted_df = duplicates_df.withColumn(
        "salt", row_salt(duplicates_df, compute_salt_counts(duplicates_df, ["key"]))
    )
    assert get_max_group_size(salted_df, "key", "salt") < NUM_ROWS / 16


def test_salting_distributes_hot_key_from_single_partition(a_third_in_one_key):
    events_df = a_third_in_one_key.coalesce(1).select(
        "key", add_micros(instant(EPOCH), col("at")).alias("at")
    )
    salted_df = events_df.withColumn(
        "salt", row_salt(events_df, compute_salt_counts(events_df, ["key"]))
    )
    assert get_max_group_size(salted_df, "key", "salt") < NUM_ROWS / 16


def test_uniform_keys_are_not_sliced_or_salted(a_third_in_one_key):
    uniform_df = a_third_in_one_key.filter("key > 0")
    assert not Timeline.measure(uniform_df, ["key"], "at").cuts
    assert compute_salt_counts(uniform_df, ["key"]) is None


def test_link_matches_lead(points, as_if_huge):
    timeline = Timeline.measure(points, ["key"], "at")
    next_row = lead(struct("at", "value")).over(Window.partitionBy("key").orderBy("at"))
    linked_df = timeline.link(points, ["value"])
    expected_df = points.withColumn(NEXT, next_row)
    assert len(timeline.cuts) > 5
    assert collect_multiset(
        linked_df.withColumn(NEXT, to_json(NEXT))
    ) == collect_multiset(expected_df.withColumn(NEXT, to_json(NEXT)))


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("include_current", [False, True])
def test_accumulate_matches_running_window(
    points, as_if_huge, include_current, backward
):
    window = (
        Window.partitionBy("key")
        .orderBy(desc("at") if backward else "at")
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    aggregations = {
        agg_func.__name__: (agg_func, col("value"))
        for agg_func in (F.min, F.max, F.sum)
    }
    sliced_df = Timeline.measure(points, ["key"], "at").accumulate(
        points, aggregations, include_current, backward
    )
    assert collect_multiset(sliced_df) == collect_multiset(
        points.select(
            "*",
            *(
                agg_func(column).over(window)
                for agg_func, column in aggregations.values()
            ),
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, points, as_if_huge, how):
    lookup_df = create_df(
        spark, [(1, "a"), (1, "b"), (None, "c"), (999, "d")], "key bigint, name string"
    )
    assert collect_multiset(
        join_lookup(points, lookup_df, ["key"], how, 4)
    ) == collect_multiset(points.join(lookup_df, "key", how))


def test_salting_both_sides_matches_unsalted_join(points, as_if_huge):
    left_df = points.select("key", "at")
    right_df = points.select("key", "value")
    assert collect_multiset(
        join_salted(left_df, right_df, ["key"])
    ) == collect_multiset(left_df.join(right_df, "key"))


def simulate_shuffle_output_loss(spark):
    """Simulate executor loss by unregistering one map output per shuffle; return the number lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_statuses = tracker.shuffleStatuses().values().toList()
    num_lost = 0
    for status in map(shuffle_statuses.apply, range(shuffle_statuses.size())):
        num_available = status.numAvailableMapOutputs()
        if num_available:
            status.removeMapOutput(0, shuffle_server_id)
            num_lost += num_available - status.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return num_lost


def test_salted_and_sliced_results_survive_lost_shuffle_output(
    spark, points, as_if_huge
):
    lookup_df = create_df(spark, [(1, "a"), (2, "b")], "key bigint, name string")
    joined_df = join_lookup(points, lookup_df, ["key"], "left")
    result_df = Timeline.measure(points, ["key"], "at").link(joined_df, ["value"])
    rows_before_loss = Counter(result_df.collect())
    assert simulate_shuffle_output_loss(spark) >= 3
    assert Counter(result_df.collect()) == rows_before_loss
    assert rows_before_loss.total() == points.count()


def test_broadcast_requires_known_size_within_threshold(points):
    assert fits_broadcast(points, 1_000)
    assert not fits_broadcast(points, 1_000_000_000)
    assert not fits_broadcast(points.withColumn("text", col("key").cast("string")), 1)


def test_rank_descending_matches_sort_order(spark, as_if_huge):
    rng = random.Random(0)
    rows = [(row_id, rng.choice([0, 0, rng.randrange(40)])) for row_id in range(200)]
    ranked_df = rank_descending(
        create_df(spark, rows, "id bigint, value bigint"), "value", "id", "rank"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert rows_of(ranked_df.orderBy("rank")) == [
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    ]
