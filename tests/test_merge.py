"""Tests for merging events into the SCD Type 2 history."""

from collections import Counter
from datetime import timedelta
from unittest.mock import patch

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spanledger import HistorySpec, session
from spanledger.operators import closing, merge
from spanledger.operators.history import build_history, filter_invalid_events
from spanledger.operators.maintenance import audit_history
from spanledger.operators.merge import build_change_feed, merge_history
from spanledger.operators.skew import MAX_BROADCAST_BYTES
from spanledger.schemas import BIKES, HISTORY
from spanledger.sources.history_table import HistoryTable
from tests import brute_force
from tests.odd_tables import EdgeCaseRowGenerator
from tests.scenes import at, event, make_staging_df, version
from tests.support import collect_multiset, create_df, rows_of

RIDE_VERSION = version("08:00", "09:00", "start", 10)
PARKED_VERSION = version("09:00", "open", "stop", 20)

# Each case is (stored history, event batch, expected history after the merge).
CASES = {
    "first load": (
        [],
        [event("09:00", "stop", 20), event("08:00", "start", 10)],
        [RIDE_VERSION, PARKED_VERSION],
    ),
    "in order": (
        [RIDE_VERSION, PARKED_VERSION],
        [event("10:00", "start", 20)],
        [
            RIDE_VERSION,
            version("09:00", "10:00", "stop", 20),
            version("10:00", "open", "start", 20),
        ],
    ),
    "new bike": (
        [RIDE_VERSION, PARKED_VERSION],
        [event("10:00", "start", 40, bike=2)],
        [RIDE_VERSION, PARKED_VERSION, version("10:00", "open", "start", 40, bike=2)],
    ),
    "late": (
        [RIDE_VERSION, PARKED_VERSION],
        [event("08:30", "stop", 15)],
        [
            version("08:00", "08:30", "start", 10),
            version("08:30", "09:00", "stop", 15),
            PARKED_VERSION,
        ],
    ),
    "before all history": (
        [RIDE_VERSION, PARKED_VERSION],
        [event("07:00", "stop", 10)],
        [version("07:00", "08:00", "stop", 10), RIDE_VERSION, PARKED_VERSION],
    ),
    "redelivered": (
        [RIDE_VERSION, PARKED_VERSION],
        [event("09:00", "stop", 20)],
        [RIDE_VERSION, PARKED_VERSION],
    ),
    "corrected": (
        [RIDE_VERSION, PARKED_VERSION, PARKED_VERSION],
        [event("09:00", "stop", 21)],
        [RIDE_VERSION, version("09:00", "open", "stop", 21)],
    ),
    "tie": (
        [],
        [event("08:00", "stop", 12), event("08:00", "start", 11)],
        [version("08:00", "open", "start", 11)],
    ),
    "fill goes one step": (
        [],
        [
            event("08:00", "start", None),
            event("09:00", "stop", None),
            event("10:00", "start", 30),
        ],
        [
            version("08:00", "09:00", "start", None),
            version("09:00", "10:00", "stop", 30),
            version("10:00", "open", "start", 30),
        ],
    ),
    "stored rows are not filled": (
        [version("08:00", "open", "stop", None)],
        [event("09:00", "start", 30)],
        [
            version("08:00", "09:00", "stop", None),
            version("09:00", "open", "start", 30),
        ],
    ),
    "no key or no time": (
        [RIDE_VERSION, PARKED_VERSION],
        [event("10:00", "start", 20, bike=None), event(None, "start", 20)],
        [RIDE_VERSION, PARKED_VERSION],
    ),
    "a stale open row ends at the next stored start": (
        [version("07:00", "open", "stop", 10), RIDE_VERSION, PARKED_VERSION],
        [event("09:00", "stop", 20)],
        [version("07:00", "08:00", "stop", 10), RIDE_VERSION, PARKED_VERSION],
    ),
    "a gap before the batch stays": (
        [RIDE_VERSION],
        [event("11:00", "start", 20)],
        [RIDE_VERSION, version("11:00", "open", "start", 20)],
    ),
}


@pytest.mark.parametrize(("stored", "batch", "expected"), CASES.values(), ids=CASES)
def test_merge_rules(spark, stored, batch, expected):
    assert Counter(brute_force.merge(stored, batch)) == Counter(expected)
    assert collect_multiset(
        merge_history(
            create_df(spark, stored, HISTORY), make_staging_df(spark, batch), BIKES
        )
    ) == Counter(expected)


def test_merge_prunes_join_input_when_updates_exceed_broadcast_limit(spark):
    bikes = range(40)
    events = [
        event(f"{hour:02d}:00", "stop", hour, bike)
        for bike in bikes
        for hour in range(24)
    ]
    stored = brute_force.merge([], events)
    late_events = [event("03:30", "repair", 1, b) for b in bikes]
    with (
        session.settings(spark, {MAX_BROADCAST_BYTES: "2000"}),
        patch.object(merge, "join_lookup", wraps=merge.join_lookup) as lookup_spy,
        patch.object(merge, "join_summary", wraps=merge.join_summary) as summary_spy,
    ):
        merged_df = merge_history(
            create_df(spark, stored, HISTORY),
            make_staging_df(spark, late_events),
            BIKES,
        )
    assert collect_multiset(merged_df) == Counter(
        brute_force.merge(stored, late_events)
    )
    join_calls = lookup_spy.call_args_list + summary_spy.call_args_list
    assert sum(call.args[0].count() for call in join_calls) < len(stored) / 5


def test_invalid_events_have_reject_reason(spark):
    events_df = make_staging_df(
        spark,
        [
            event(None, "stop", 1, bike=None),
            event(None, "stop", 1),
            event("08:00", "stop", 1),
        ],
    )
    assert rows_of(
        filter_invalid_events(events_df, BIKES).select("seq", "reject_reason")
    ) == [
        (0, "no_key"),
        (1, "no_time"),
    ]


def test_change_feed_labels_each_change_type(spark):
    batch_df = make_staging_df(
        spark, [event("08:00", "start", 11), event("10:00", "start", 20)]
    )
    assert set(
        collect_multiset(
            build_change_feed(
                create_df(spark, [RIDE_VERSION, PARKED_VERSION], HISTORY),
                batch_df,
                BIKES,
            )
        )
    ) == {
        (1, at("08:00"), "replace", at("09:00"), at("09:00")),
        (1, at("09:00"), "move_end", at("open"), at("10:00")),
        (1, at("10:00"), "insert", None, at("open")),
    }


def test_close_delete_insert_matches_merge_for_in_order_events(spark):
    history_df = create_df(spark, [RIDE_VERSION, PARKED_VERSION], HISTORY)
    batch_df = make_staging_df(
        spark,
        [
            event("10:00", "start", 20),
            event("11:00", "stop", 30),
            event("07:00", "stop", 5, bike=2),
        ],
    )
    closing_df = closing.get_closing_rows(history_df, batch_df, BIKES)
    new_versions_df = build_history(batch_df, BIKES)
    expected = collect_multiset(merge_history(history_df, batch_df, BIKES))
    assert (
        collect_multiset(closing.drop_superseded(history_df, closing_df, BIKES))
        + collect_multiset(closing.union_versions(new_versions_df, closing_df, BIKES))
        == expected
    )
    assert (
        collect_multiset(closing.close_versions(history_df, batch_df, BIKES))
        + collect_multiset(new_versions_df)
        == expected
    )


def test_table_merge_matches_reference_across_compactions(spark, tmp_path):
    generator = EdgeCaseRowGenerator(1)
    expected = [generator.version() for _ in range(400)]
    table = HistoryTable(spark, str(tmp_path), HISTORY, BIKES, buckets=2)
    table.files_per_tier, table.kept_states = 2, 1
    table.replace(create_df(spark, expected, HISTORY))
    for batch_id, size in enumerate([1, 2, 1, 0, 200, 5, 200, 5]):
        batch = [generator.event() for _ in range(size)]
        expected = brute_force.merge(expected, batch)
        table.merge(make_staging_df(spark, batch), f"batch {batch_id}")
        assert collect_multiset(table.read()) == Counter(expected)


def test_many_short_histories_match_reference_during_and_after_backlog(
    spark, tmp_path, any_size
):
    generator = EdgeCaseRowGenerator(3)
    times = [f"0{hour}:00" for hour in range(7)]

    def generate_rows(make_row):
        return [
            make_row(bike) for bike in range(600) for _ in range(generator.randrange(4))
        ]

    def make_edge_case_version(bike):
        start = generator.choice([*times, None])
        end = generator.choice([*times, "open", "open", "open", None])
        return version(start, end, "stop", 1, bike)

    expected = generate_rows(make_edge_case_version)
    table = HistoryTable(
        spark, str(tmp_path), HISTORY, BIKES, period=timedelta(hours=1), buckets=3
    )
    table.replace(create_df(spark, expected, HISTORY))
    for labels in (["first"], ["second", "third"]):
        with table.backlog():
            for label in labels:
                batch = generate_rows(
                    lambda bike: event(
                        generator.choice(times),
                        "start",
                        generator.choice([2, 3, None]),
                        bike,
                    )
                )
                expected = brute_force.merge(expected, batch)
                table.merge(make_staging_df(spark, batch), label)
            assert collect_multiset(table.read()) == Counter(expected)
    assert collect_multiset(table.read()) == Counter(expected)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(0, 20), st.integers(0, 2)), min_size=20
    )
)
def test_history_is_valid_and_independent_of_batching(spark, arrivals):
    events = [event(f"{hour:02d}:00", "stop", hour, bike) for bike, hour, _ in arrivals]
    history_df = create_df(spark, [], HISTORY)
    for batch_id in range(3):
        batch = [
            row
            for row, (_, _, row_batch_id) in zip(events, arrivals)
            if row_batch_id == batch_id
        ]
        history_df = merge_history(history_df, make_staging_df(spark, batch), BIKES)
    assert collect_multiset(history_df) == Counter(brute_force.merge([], events))
    assert audit_history(history_df, BIKES.key).filter("NOT is_sound").isEmpty()


def test_spec_rejects_fill_columns_not_in_attributes():
    with pytest.raises(ValueError, match="colour"):
        HistorySpec(key=("id",), time="at", attributes=("size",), filled=("colour",))
