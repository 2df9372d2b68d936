"""DuckDB SQL equivalents of the queries in :mod:`spanledger.queries.lookups`."""

from spanledger.queries.common_sql import (
    BOUNDS_AS_TEXT,
    OPEN_END,
    VERSION_PRECEDENCE_ORDER,
)

# Input: ``instants`` (``t``).
# Output: ``states`` (each bike's highest-precedence version effective at each timestamp).
_STATES_CTE = f"""
states AS (
    SELECT * FROM instants JOIN bike_history ON eff_timestamp <= t AND t < end_timestamp
    WHERE bikeid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t, bikeid ORDER BY {VERSION_PRECEDENCE_ORDER}) = 1
)"""

STATE_AS_OF = f"""
SELECT {BOUNDS_AS_TEXT} FROM bike_history h
WHERE bikeid IS NOT NULL
    AND h.eff_timestamp <= TIMESTAMP '2024-01-15' AND TIMESTAMP '2024-01-15' < h.end_timestamp
"""

CURRENT_STATE = f"""
SELECT * EXCLUDE (end_timestamp) FROM bike_history
WHERE bikeid IS NOT NULL AND eff_timestamp IS NOT NULL AND end_timestamp = {OPEN_END}
"""

COVERING_VERSION = f"""
WITH pairs AS (
    SELECT seq, s.bikeid, activity_timestamp, eff_timestamp, end_timestamp, status, h.station_id
    FROM staged_events s LEFT JOIN bike_history h ON s.bikeid = h.bikeid
        AND eff_timestamp <= activity_timestamp AND activity_timestamp < end_timestamp
)
SELECT {BOUNDS_AS_TEXT} FROM pairs
"""

LOOKUP_STATUS_AT_INSTANTS = f"""
SELECT lookup_id, q.bikeid, lookup_timestamp, h.bikeid IS NOT NULL AS found, eff_timestamp, status,
    station_id
FROM status_lookups q LEFT JOIN bike_history h ON q.bikeid = h.bikeid
    AND eff_timestamp <= lookup_timestamp AND lookup_timestamp < end_timestamp
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY {VERSION_PRECEDENCE_ORDER}) = 1
"""

VERSIONS_IN_PERIOD = """
SELECT lookup_id, bikeid, greatest(lookup_timestamp, eff_timestamp) AS from_timestamp,
    least(until_timestamp, end_timestamp) AS to_timestamp, status, station_id
FROM status_lookups JOIN bike_history USING (bikeid)
WHERE lookup_timestamp < until_timestamp AND eff_timestamp < end_timestamp
    AND lookup_timestamp < end_timestamp AND eff_timestamp < until_timestamp
"""

DAILY_SNAPSHOTS = f"""
WITH instants(t) AS (FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 DAY)),
{_STATES_CTE}
SELECT t::DATE AS snapshot_date, bikeid, eff_timestamp, status, station_id FROM states
"""

SNAPSHOT_DIFF = f"""
WITH instants(side, t) AS (
    VALUES ('old', TIMESTAMP '2024-01-08 08:30:00'), ('new', TIMESTAMP '2024-01-22 08:30:00')
), {_STATES_CTE}
SELECT bikeid,
    CASE WHEN o.t IS NULL THEN 'appeared' WHEN n.t IS NULL THEN 'vanished' ELSE 'changed' END
        AS change_type,
    o.status AS old_status, o.station_id AS old_station_id,
    n.status AS new_status, n.station_id AS new_station_id
FROM (FROM states WHERE side = 'old') o FULL JOIN (FROM states WHERE side = 'new') n USING (bikeid)
WHERE o.t IS NULL OR n.t IS NULL
    OR o.status IS DISTINCT FROM n.status OR o.station_id IS DISTINCT FROM n.station_id
"""
