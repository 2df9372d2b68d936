"""Reading, splitting and writing JSON. All texts, broken or not, are made up for the tests."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from spanledger.functions.json_text import set_integer_member
from spanledger.functions.text import url_decode
from spanledger.functions.times import parse_time
from spanledger.operators.ingest import conform_events
from spanledger.operators.notifications import (
    parse_notifications,
    parse_manifest_entries,
)
from spanledger.queries.ingest import keyed_json_records
from spanledger.schemas import EVENT_COLUMNS, QUEUE_MESSAGE
from spanledger.session import settings
from tests.scenes import LOADED_AT
from tests.support import collect_multiset, connect_duckdb, create_df, rows_of


def evaluate(spark, column_fn, inputs):
    df = create_df(spark, [(text,) for text in inputs], "text string")
    return dict(rows_of(df.select("text", column_fn(col("text")).alias("result"))))


def with_members(members):
    return f'{{"bikeid": 1, "activity_timestamp": "2024-01-01 00:00:00", {members}}}'


def conform(spark, payloads, column):
    df = create_df(spark, [(payload,) for payload in payloads], "text string")
    return dict(rows_of(conform_events(df, "text").select("text", column)))


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_time_accepts_only_iso_and_us_formats(spark, either_mode):
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.1Z": datetime(2024, 3, 10, 2, 30, 0, 100000),
        "2024-01-01T00:15:00.000001+05:30": datetime(2023, 12, 31, 18, 45, 0, 1),
        "2024-01-01 23:45:00-00:30": datetime(2024, 1, 2, 0, 15),
        "02/29/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
    }
    invalid_timestamps = [
        *(
            "",
            "2024-01-01",
            "2024-1-1 00:00:00",
            "2024-01-01 00:00",
            "1/2/2024 00:00:00",
        ),
        *("2023-02-29 00:00:00", "13/01/2024 00:00:00", "0000-01-01 00:00:00"),
        *("2024-01-01 24:00:00", "2024-01-01 00:00:60", "2024-01-01 00:00:00.1234567"),
        *(" 2024-01-01 00:00:00", "2024-01-01 00:00:00\n", "2024-01-01 00:00:00+0200"),
        *(
            "2024-01-01t00:00:00",
            "2024-01-01 00:00:00.",
            "01/01/2024 00:00:00Z",
            "２０２４-01-01 00:00:00",
        ),
    ]
    expected |= dict.fromkeys(invalid_timestamps)
    assert evaluate(spark, parse_time, expected) == expected


def test_reject_reason_is_first_invalid_column(spark, either_mode):
    valid = with_members('"note": {"bikeid": [1, "}"]}')
    malformed = [
        "",
        " ",
        "null",
        "12",
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid * 2,
        f"{valid},{valid}",
    ]
    malformed += [
        f"{valid}]",
        f"{valid} x",
        valid.replace('"', "'"),
        f'{valid},{{"_seal":"1"}}]',
    ]
    malformed += map(
        with_members, ['"a": NaN', '"a": 01', '"a": 1.', '"a": "\t"', '"a": 1,', "1: 2"]
    )
    expected = {
        **dict.fromkeys(malformed, "malformed"),
        f" \r\n{valid}\t": None,
        with_members(f'"station_name": "{"🚲" * 64}", "activity_type": "stop  "'): None,
        with_members(f'"station_id": "-{"9" * 18}", "Station_Id": "x"'): None,
        "{}": "bikeid",
        '{"BikeId": 1}': "bikeid",
        '{"bikeid": 1.0}': "bikeid",
        '{"bikeid": " 1"}': "bikeid",
        '{"bikeid": "1\\n"}': "bikeid",
        '{"bikeid": 1, "activity_timestamp": null, "station_id": "x"}': "activity_timestamp",
        with_members('"activity_type": "service"'): "activity_type",
        with_members(f'"station_id": {"1" * 19}'): "station_id",
        with_members('"station_id": ""'): "station_id",
        with_members('"station_latitude": 99.999999995'): "station_latitude",
        with_members('"station_latitude": "1 "'): "station_latitude",
        with_members('"station_longitude": 1e999'): "station_longitude",
        with_members(f'"station_name": "{"x" * 65}"'): "station_name",
    }
    assert conform(spark, expected, "reject_reason") == expected


def test_numbers_are_parsed_without_float_conversion(spark):
    latitudes = {
        "0.123456785": "0.12345679",
        "-0.123456785": "-0.12345679",
        "0.00001": "0.00001",
    }
    latitudes |= {"40.1234567849999999999999": "40.12345678", '"7"': "7", "0E-8": "0"}
    expected = {
        with_members(f'"station_latitude": {raw}'): Decimal(v)
        for raw, v in latitudes.items()
    }
    assert conform(spark, expected, "station_latitude") == expected
    expected_names = {
        with_members('"station_name": 1.50'): "1.50",
        with_members('"station_name": "a\\": 5"'): 'a": 5',
    }
    assert conform(spark, expected_names, "station_name") == expected_names


def test_set_integer_member_preserves_other_members_verbatim(spark):
    nested_json = '{"bikeid":' * 20 + "1" + "}" * 20
    expected = {
        '{"bikeid": "007", "x": 1.50}': '{"bikeid": -42, "x": 1.50}',
        ' {"a": [{"bikeid": 1}], "b": "bikeid", "bikeid" : 2, "c": {"bikeid": 3}}': (
            ' {"a": [{"bikeid": 1}], "b": "bikeid", "bikeid" : -42, "c": {"bikeid": 3}}'
        ),
        r'{"a": "\"bikeid\":1", "bikeid": 2}': r'{"a": "\"bikeid\":1", "bikeid": -42}',
        '{"bikeid": 1, "BikeId": 2, "bikeid": 3}': '{"bikeid": -42, "BikeId": 2, "bikeid": -42}',
        f'{{"a": {nested_json}, "bikeid": 1}} ': f'{{"a": {nested_json}, "bikeid": 1,"bikeid":-42}}',
    }
    assert (
        evaluate(
            spark,
            lambda json_col: set_integer_member(json_col, "bikeid", lit(-42)),
            expected,
        )
        == expected
    )


def test_url_decoding(spark):
    expected = {"a+b%2Bc": "a b+c", "%C3%A9é": "éé", "%2541": "%41", "%FFx": "�x"}
    expected |= dict.fromkeys(["100%", "%4", "%-1", "%+1", "%zz"])
    assert evaluate(spark, url_decode, expected) == expected


def test_malformed_notification_records_do_not_affect_valid_records(spark):
    record = {"s3": {"bucket": {"name": "b"}, "object": {"key": "k"}}}
    body = json.dumps({"Records": [None, 5, {"s3": []}, json.dumps(record), record]})
    bodies = [
        body,
        body + "}",
        body.replace("Records", "records"),
        json.dumps({"Records": record}),
    ]
    messages_df = create_df(
        spark,
        [(str(n), LOADED_AT, text) for n, text in enumerate(bodies)],
        QUEUE_MESSAGE,
    )
    assert rows_of(parse_notifications(messages_df)) == [
        ("0", LOADED_AT, 5, "s3://b/k", "s3://b/k")
    ]


def test_file_is_mandatory_if_any_manifest_entry_is_mandatory(spark):
    entries = [
        {"url": "a"},
        {"url": "a", "mandatory": True},
        {"url": "b", "mandatory": False},
        {"mandatory": True},
        7,
    ]
    manifests = [
        ("m", json.dumps({"entries": entries})),
        ("empty", '{"entries": []}'),
        ("cut", '{"entries": ['),
    ]
    entries_df = parse_manifest_entries(
        create_df(spark, manifests, "manifest_key string, body string")
    )
    assert set(collect_multiset(entries_df)) == {
        ("m", "a", True),
        ("m", "b", False),
        ("cut", None, True),
    }


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_events_round_trip_through_json_records(spark, request, folder):
    folder = request.getfixturevalue(folder)
    columns = ", ".join(EVENT_COLUMNS)
    source = connect_duckdb(folder).sql(
        f"SELECT seq, {columns} FROM staged_events WHERE bikeid IS NOT NULL"
    )
    events_by_seq = {seq: values for seq, *values in source.fetchall()}
    records = rows_of(keyed_json_records(spark, folder))
    assert sorted(record[0] for record in records) == sorted(events_by_seq)
    for seq, record_key, payload, *parsed_values in records:
        members = json.loads(payload, parse_float=Decimal)
        if "activity_timestamp" in members:
            members["activity_timestamp"] = datetime.fromisoformat(
                members["activity_timestamp"]
            )
        assert (
            parsed_values
            == events_by_seq[seq]
            == [members.pop(name, None) for name in EVENT_COLUMNS]
        )
        assert (record_key, members) == (str(events_by_seq[seq][0]), {})
