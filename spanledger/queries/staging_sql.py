"""DuckDB SQL equivalents of the queries in :mod:`spanledger.queries.staging`."""

from spanledger.queries.common_sql import EVENT_COLUMNS

_VALID_EVENTS_SUBQUERY = (
    "(FROM staged_events WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL)"
)
_MATCHING_VERSION_SUBQUERY = """
    SELECT 1 FROM bike_history h
    WHERE h.bikeid = s.bikeid AND h.eff_timestamp = s.activity_timestamp"""

STAGE_APPEND = "SELECT * FROM staged_events"

STAGE_CLEAR = "SELECT * FROM staged_events QUALIFY loaded_at = max(loaded_at) OVER ()"

FILTER_UNPROCESSED = "SELECT * FROM staged_events WHERE processed IS NOT TRUE"

FIRST_EVENT_PER_KEY = f"""
SELECT seq, {EVENT_COLUMNS} FROM {_VALID_EVENTS_SUBQUERY} WHERE processed IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY bikeid ORDER BY activity_timestamp, seq DESC) = 1
"""

DEDUPE_KEY_TIME = f"""
SELECT {EVENT_COLUMNS}, seq, count(*) OVER same AS copies FROM {_VALID_EVENTS_SUBQUERY}
WINDOW same AS (PARTITION BY bikeid, activity_timestamp)
QUALIFY seq = max(seq) OVER same
"""

NEXT_EVENT = f"""
WITH survivors AS ({DEDUPE_KEY_TIME})
SELECT a.bikeid, a.activity_timestamp, a.seq, b.seq AS next_seq,
    b.activity_timestamp AS next_timestamp, b.activity_type AS next_type,
    b.station_id AS next_station_id
FROM survivors a
ASOF LEFT JOIN survivors b ON a.bikeid = b.bikeid AND a.activity_timestamp < b.activity_timestamp
"""

FILL_FROM_NEXT = f"""
SELECT loaded_at, bikeid, activity_timestamp, activity_type,
    coalesce(station_id, lead(station_id) OVER w) AS station_id,
    coalesce(station_latitude, lead(station_latitude) OVER w) AS station_latitude,
    coalesce(station_longitude, lead(station_longitude) OVER w) AS station_longitude,
    coalesce(station_name, lead(station_name) OVER w) AS station_name
FROM (
    FROM {_VALID_EVENTS_SUBQUERY}
    QUALIFY seq = max(seq) OVER (PARTITION BY loaded_at, bikeid, activity_timestamp)
)
WINDOW w AS (PARTITION BY loaded_at, bikeid ORDER BY activity_timestamp)
"""

LOADED_EVENTS = (
    f"SELECT * FROM staged_events s WHERE EXISTS ({_MATCHING_VERSION_SUBQUERY})"
)

MARK_PROCESSED = f"""
SELECT seq, bikeid, activity_timestamp, in_history, if(in_history, true, processed) AS processed
FROM (SELECT *, EXISTS ({_MATCHING_VERSION_SUBQUERY}) AS in_history FROM staged_events s)
"""

RECONCILE_STAGING_HISTORY = f"""
SELECT seq, bikeid, activity_timestamp, CASE
    WHEN bikeid IS NULL OR activity_timestamp IS NULL THEN 'unusable'
    WHEN NOT EXISTS ({_MATCHING_VERSION_SUBQUERY}) THEN if(processed, 'lost', 'pending')
    WHEN EXISTS ({_MATCHING_VERSION_SUBQUERY}
        AND h.status IS NOT DISTINCT FROM s.activity_type
        AND (s.station_id IS NULL OR s.station_id = h.station_id)
        AND (s.station_latitude IS NULL OR s.station_latitude = h.station_latitude)
        AND (s.station_longitude IS NULL OR s.station_longitude = h.station_longitude)
        AND (s.station_name IS NULL OR s.station_name = h.station_name)) THEN 'stored'
    ELSE 'differs'
END AS finding
FROM staged_events s
"""

WRITE_CLUSTERED = """
WITH s AS (
    SELECT bikeid, count(*) AS n, min(activity_timestamp) AS first_event,
        max(activity_timestamp) AS last_event
    FROM staged_events GROUP BY bikeid
),
h AS (SELECT bikeid, count(*) AS n, max(eff_timestamp) AS latest_start FROM bike_history GROUP BY 1)
SELECT coalesce(s.bikeid, h.bikeid) AS bikeid, coalesce(s.n, 0) AS staged_rows,
    coalesce(h.n, 0) AS history_rows, first_event, last_event, latest_start
FROM s FULL JOIN h ON s.bikeid IS NOT DISTINCT FROM h.bikeid
"""

LOAD_QUALITY_REPORT = """
WITH checked AS (
    SELECT *, bikeid IS NOT NULL AND activity_timestamp IS NOT NULL AS usable,
        (SELECT max(e.activity_timestamp) FROM staged_events e
         WHERE e.bikeid = s.bikeid AND e.loaded_at < s.loaded_at) AS newest_before,
        min(loaded_at) OVER (PARTITION BY bikeid, activity_timestamp) < loaded_at AS seen_before
    FROM staged_events s
)
SELECT loaded_at, count(*) AS staged_rows, count(*) FILTER (NOT usable) AS rejected_rows,
    count(DISTINCT bikeid) FILTER (usable) AS bikes,
    count(DISTINCT bikeid) FILTER (usable AND newest_before IS NULL) AS new_bikes,
    count(*) FILTER (usable)
        - count(DISTINCT (bikeid, activity_timestamp)) FILTER (usable) AS repeated_rows,
    count(*) FILTER (usable AND seen_before) AS redelivered_rows,
    count(*) FILTER (activity_timestamp < newest_before) AS late_rows,
    count(*) FILTER (usable AND (station_id IS NULL OR station_latitude IS NULL
        OR station_longitude IS NULL OR station_name IS NULL)) AS incomplete_rows
FROM checked GROUP BY loaded_at
"""

STATE_AS_KNOWN_PER_LOAD = """
WITH answers AS (
    SELECT s.bikeid, l.loaded_at, activity_timestamp AS eff_timestamp, activity_type AS status,
        station_id
    FROM (SELECT DISTINCT loaded_at FROM staged_events) l
    JOIN staged_events s ON s.loaded_at <= l.loaded_at
    WHERE s.bikeid IS NOT NULL AND activity_timestamp <= TIMESTAMP '2024-02-01 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY s.bikeid, l.loaded_at
        ORDER BY activity_timestamp DESC, s.loaded_at DESC, seq DESC) = 1
),
revised AS (
    SELECT * FROM answers
    WINDOW w AS (PARTITION BY bikeid ORDER BY loaded_at)
    QUALIFY lag((eff_timestamp, status, station_id)) OVER w
        IS DISTINCT FROM (eff_timestamp, status, station_id)
)
SELECT bikeid, loaded_at, row_number() OVER (PARTITION BY bikeid ORDER BY loaded_at) AS revision,
    eff_timestamp, status, station_id
FROM revised
"""

# Exact counts that ``approx_hot_keys`` estimates.
ROWS_PER_LOAD_AND_BIKE = """
SELECT loaded_at, bikeid, count(*) AS true_rows,
    sum(count(*)) OVER (PARTITION BY loaded_at)::BIGINT AS load_rows
FROM staged_events WHERE bikeid IS NOT NULL GROUP BY loaded_at, bikeid
"""
