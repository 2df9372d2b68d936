"""Tests for interval joins and lookups against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from spanledger import END, START
from spanledger.functions.times import EPOCH, MICROSECOND, OPEN_END
from spanledger.operators.intervals import join_covering, join_overlapping
from tests.support import collect_multiset, create_df

PERIOD_SCHEMA = (
    f"key bigint, {START} timestamp_ntz, {END} timestamp_ntz, period_no bigint"
)
PROBE_SCHEMA = "key bigint, at timestamp_ntz, until timestamp_ntz, question_no bigint"


def generate_periods(seed):
    """Generate periods from a microsecond to centuries long, with bounds at or near grid cell edges."""
    rng = random.Random(seed)

    def sample_offset_micros():
        return rng.choice([-1, 1]) * 2 ** rng.randrange(55) + rng.choice([-1, 0, 1])

    rows = []
    for period_no in range(400):
        start = EPOCH + sample_offset_micros() * MICROSECOND
        end = rng.choice(
            [*[start + abs(sample_offset_micros()) * MICROSECOND] * 40, start, OPEN_END]
        )
        rows.append((rng.choice([1, 1, 2]), start, end, period_no))
    return rows


PERIODS = generate_periods(0)
PROBES = generate_periods(1)


@pytest.fixture
def sides(spark, any_size):
    return create_df(spark, PROBES, PROBE_SCHEMA), create_df(
        spark, PERIODS, PERIOD_SCHEMA
    )


def find_covering_periods(key, timestamp):
    return [
        period
        for period in PERIODS
        if period[0] == key and period[1] <= timestamp < period[2]
    ]


def test_join_covering_returns_each_match_once(sides):
    pairs_df = join_covering(*sides, ["key"], "at").select("question_no", "period_no")
    expected = [
        (probe_no, period[3])
        for key, timestamp, _, probe_no in PROBES
        for period in find_covering_periods(key, timestamp)
    ]
    assert collect_multiset(pairs_df) == Counter(expected)


def test_join_overlapping_returns_each_match_once(sides):
    pairs_df = join_overlapping(*sides, ["key"], ("at", "until")).select(
        "question_no", "period_no"
    )
    assert collect_multiset(pairs_df) == Counter(
        (probe[3], period[3])
        for probe in PROBES
        for period in PERIODS
        if probe[0] == period[0] and max(probe[1], period[1]) < min(probe[2], period[2])
    )
