"""Explicit schemas for the bike-share pipeline. The library never uses schema inference."""

from spanledger.spec import HistorySpec

STATION_FIELDS = ("station_id", "station_latitude", "station_longitude", "station_name")
EVENT_COLUMNS = ("bikeid", "activity_timestamp", "activity_type", *STATION_FIELDS)

REJECT_REASON = "reject_reason"

BIKES = HistorySpec(
    key=("bikeid",),
    time="activity_timestamp",
    attributes=("activity_type", *STATION_FIELDS),
    filled=STATION_FIELDS,
    precedence=("seq",),
    renamed={"activity_type": "status"},
)


def _station_schema(prefix: str = "") -> str:
    return (
        f"{prefix}station_id bigint, {prefix}station_latitude decimal(10,8), "
        f"{prefix}station_longitude decimal(11,8), {prefix}station_name string"
    )


EVENT = f"bikeid bigint, activity_timestamp timestamp_ntz, activity_type string, {_station_schema()}"
STAGED_EVENT = f"seq bigint, loaded_at timestamp_ntz, {EVENT}, processed boolean"
HISTORY = (
    "bikeid bigint, eff_timestamp timestamp_ntz, end_timestamp timestamp_ntz, status string, "
    f"{_station_schema()}"
)
TRIP = (
    f"trip_id bigint, bikeid bigint, start_timestamp timestamp_ntz, {_station_schema('start_')}, "
    f"stop_timestamp timestamp_ntz, {_station_schema('stop_')}"
)
STREAM_RECORD = "sequence_no bigint, shard string, arrived_at timestamp_ntz, record_key string, payload string"
QUEUE_MESSAGE = "message_id string, sent_at timestamp_ntz, body string"
NOTIFICATION_RECORD = "s3 struct<bucket struct<name string>, object struct<key string>>"
MANIFEST_ENTRY = "url string, mandatory boolean"
REJECT = f"source string, position bigint, content string, {REJECT_REASON} string"
