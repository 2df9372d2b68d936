"""DuckDB SQL equivalents of the queries in :mod:`spanledger.queries.ingest`."""

from spanledger.queries.common_sql import (
    NOTIFIED_FILES_CTE,
    VALIDATION_CTES,
    EVENT_COLUMNS,
)

TRIPS_TO_EVENTS = """
SELECT trip_id, bikeid, start_timestamp AS activity_timestamp, 'start' AS activity_type,
    start_station_id AS station_id, start_station_latitude AS station_latitude,
    start_station_longitude AS station_longitude, start_station_name AS station_name
FROM bike_trips
UNION ALL
SELECT trip_id, bikeid, stop_timestamp, 'stop',
    stop_station_id, stop_station_latitude, stop_station_longitude, stop_station_name
FROM bike_trips
"""

PREPARE_EVENT_ARCHIVE = f"""
SELECT activity_timestamp::DATE AS event_date, {EVENT_COLUMNS} FROM ({TRIPS_TO_EVENTS})
WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL
"""

DROP_MALFORMED = r"""
WITH lines AS (
    SELECT *, json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') AS is_object,
        if(is_object, line_text, '{}') ->> 'bikeid' AS raw
    FROM archive_lines
)
SELECT object_key, line_no,
    CASE WHEN raw SIMILAR TO '-?\d{1,18}' THEN try_cast(raw AS BIGINT) END AS bikeid,
    CASE WHEN NOT is_object THEN 'malformed' WHEN raw IS NULL THEN 'no_key'
         WHEN bikeid IS NULL THEN 'bad_key' END AS reject_reason
FROM lines
"""

CONFORM_TYPES = f"""
WITH texts AS (SELECT DISTINCT sequence_no, payload AS text FROM stream_records), {VALIDATION_CTES}
SELECT sequence_no, {EVENT_COLUMNS}, reject_reason FROM checked
"""

PARSE_TIMESTAMPS = f"""
WITH texts AS (SELECT object_key, line_no, line_text AS text FROM archive_lines), {VALIDATION_CTES}
SELECT object_key, line_no, raw[2] AS raw_time, v2 AS activity_timestamp
FROM typed WHERE json_type(object, '$.activity_timestamp') = 'VARCHAR'
"""

SCALE_OUT_KEYS = f"""
SELECT seq, copy_no, {EVENT_COLUMNS}
FROM (
    SELECT * REPLACE (try_cast(bikeid::HUGEINT + 100000 * copy_no AS BIGINT) AS bikeid)
    FROM (SELECT *, unnest([0, 1, 2]) AS copy_no FROM staged_events)
)
"""

NOTIFICATION_PATHS = f"""
WITH {NOTIFIED_FILES_CTE}
SELECT message_id, record_no, url,
    CASE WHEN object_key SIMILAR TO '([^%]|%[0-9A-Fa-f][0-9A-Fa-f])*'
         THEN bucket_url || url_decode(replace(object_key, '+', ' ')) END AS decoded_url
FROM announced
"""

# The output of ``build_manifest``, excluding the manifest path.
MANIFEST_CONTENTS = f"""
WITH {NOTIFIED_FILES_CTE} SELECT DISTINCT batch AS batch_start, url, true AS mandatory FROM announced
"""

RECONCILE_LANDED_FILES = f"""
WITH {NOTIFIED_FILES_CTE}
SELECT url, landed_at, count(DISTINCT message_id) AS messages, min(sent_at) AS first_sent_at,
    CASE WHEN landed_at IS NULL THEN 'missing' WHEN messages = 0 THEN 'unannounced'
         WHEN messages = 1 THEN 'ok' ELSE 'repeated' END AS finding
FROM landed_files FULL JOIN announced USING (url)
GROUP BY url, landed_at
"""

SCHEMA_DRIFT_REPORT = rf"""
WITH objects AS (
    SELECT DISTINCT sequence_no, arrived_at, payload FROM stream_records
    WHERE json_valid(payload) AND regexp_matches(payload, '^\s*\{{')
),
declared AS (SELECT unnest(string_split('{EVENT_COLUMNS}', ', ')) AS name),
members AS (
    SELECT sequence_no, arrived_at, key AS member_name, id::BIGINT AS place,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
            WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' ELSE lower(type) END AS json_type
    FROM objects, json_each(payload)
    UNION ALL SELECT sequence_no, arrived_at, name, -1, 'missing' FROM objects, declared
)
SELECT member_name, json_type,
    CASE WHEN member_name IN (FROM declared) THEN 'declared'
        WHEN lower(member_name) IN (FROM declared) AND strlen(member_name) = length(member_name)
        THEN 'miscased' ELSE 'unknown' END AS finding,
    count(*) AS records, count(*) / (SELECT count(*) FROM objects) AS share,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (FROM members QUALIFY place = max(place) OVER (PARTITION BY sequence_no, member_name))
GROUP BY member_name, json_type
"""
