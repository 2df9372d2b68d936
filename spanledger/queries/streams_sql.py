"""DuckDB SQL equivalents of the queries in :mod:`spanledger.queries.streams`."""

from spanledger.queries.common_sql import (
    BOUNDS_AS_TEXT,
    VALIDATION_CTES,
    EVENT_COLUMNS,
    MERGE_CTES,
)
from spanledger.queries.staging_sql import DEDUPE_KEY_TIME

_EVENTS_CTE = """
usable AS (
    SELECT *, lower(trim(activity_type, ' ')) AS kind FROM staged_events
    WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL
)"""

STREAM_LAND_JSON = r"""
SELECT if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), 'data', 'error') AS prefix,
    regexp_replace(payload, '[\r\n]', ' ', 'g') AS payload
FROM stream_records
"""

STREAM_HISTORY = f"""
WITH stored AS (FROM bike_history WHERE false),
incoming AS (SELECT *, loaded_at AS batch, seq AS arrival FROM staged_events), {MERGE_CTES}
SELECT {BOUNDS_AS_TEXT} FROM merged
"""

STREAM_RECORDS_TO_HISTORY = f"""
WITH texts AS (SELECT *, payload AS text FROM stream_records), {VALIDATION_CTES},
incoming AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS batch, sequence_no AS arrival
    FROM checked
),
stored AS (FROM bike_history), {MERGE_CTES}
SELECT {BOUNDS_AS_TEXT} FROM merged
"""

STREAM_DEDUPE_EVENTS = f"""
WITH texts AS (SELECT sequence_no, payload AS text FROM stream_records), {VALIDATION_CTES}
SELECT min(sequence_no) AS sequence_no, {EVENT_COLUMNS} FROM checked WHERE reject_reason IS NULL
GROUP BY {EVENT_COLUMNS}
"""

STREAM_SHARD_THROUGHPUT = """
WITH per_key AS (
    SELECT shard, date_trunc('minute', arrived_at) AS minute_start, record_key, count(*) AS n,
        sum(strlen(payload)) AS bytes
    FROM stream_records GROUP BY ALL
)
SELECT shard, minute_start, sum(n)::BIGINT AS records, sum(bytes)::BIGINT AS payload_bytes,
    first(record_key ORDER BY n DESC, record_key) AS top_key, max(n) AS top_key_records
FROM per_key GROUP BY ALL
"""

STREAM_CURRENT_STATE = f"""
WITH {_EVENTS_CTE}
SELECT bikeid, activity_timestamp AS since_timestamp, activity_type AS status, seq,
    last_value(station_id IGNORE NULLS) OVER w AS last_station_id, count(*) OVER w AS events_seen
FROM usable WINDOW w AS (PARTITION BY bikeid ORDER BY activity_timestamp, seq)
QUALIFY lead(seq) OVER w IS NULL
"""

STREAM_STATION_ACTIVITY = f"""
WITH {_EVENTS_CTE}
SELECT station_id, date_trunc('hour', activity_timestamp) AS hour_start,
    count(*) FILTER (kind = 'start') AS departures, count(*) FILTER (kind = 'stop') AS arrivals,
    arrivals - departures AS net_flow
FROM (SELECT DISTINCT bikeid, activity_timestamp, kind, station_id FROM usable)
WHERE kind IN ('start', 'stop') AND station_id IS NOT NULL
GROUP BY station_id, hour_start
"""

STREAM_STATION_OCCUPANCY = f"""
WITH {_EVENTS_CTE},
states AS (
    SELECT l.loaded_at, kind, station_id
    FROM (SELECT DISTINCT loaded_at FROM staged_events) l
    JOIN usable e ON e.loaded_at <= l.loaded_at
    QUALIFY row_number() OVER (PARTITION BY l.loaded_at, bikeid
        ORDER BY activity_timestamp DESC, e.loaded_at DESC, seq DESC) = 1
)
SELECT loaded_at, station_id, count(*) AS bikes FROM states
WHERE kind = 'stop' AND station_id IS NOT NULL GROUP BY ALL
"""

STREAM_RIDE_MATCHING = f"""
WITH linked AS (
    SELECT *, lead(activity_timestamp) OVER w AS next_time, lead(station_id) OVER w AS next_station,
        coalesce(lower(trim(lead(activity_type) OVER w, ' ')) = 'stop'
            AND next_time <= activity_timestamp + INTERVAL 24 HOUR, false) AS is_matched
    FROM ({DEDUPE_KEY_TIME}) WINDOW w AS (PARTITION BY bikeid ORDER BY activity_timestamp)
)
SELECT bikeid, activity_timestamp AS start_timestamp, station_id AS start_station_id, is_matched,
    CASE WHEN is_matched THEN next_time END AS stop_timestamp,
    CASE WHEN is_matched THEN next_station END AS stop_station_id
FROM linked WHERE lower(trim(activity_type, ' ')) = 'start'
"""

STREAM_SILENT_BIKES = f"""
WITH {_EVENTS_CTE}
SELECT bikeid, activity_timestamp AS silent_from,
    lead(activity_timestamp) OVER (PARTITION BY bikeid ORDER BY activity_timestamp) AS heard_again
FROM usable WHERE activity_timestamp < TIMESTAMP '2024-03-11'
QUALIFY coalesce(heard_again, TIMESTAMP '2024-03-11') > silent_from + INTERVAL 48 HOUR
"""
