"""DuckDB SQL equivalents of the queries in :mod:`spanledger.queries.maintenance`."""

from spanledger.queries.common_sql import (
    BOUNDS_AS_TEXT,
    OPEN_END,
    STATION_COLUMNS,
    VERSION_PRECEDENCE_ORDER,
)

AUDIT_HISTORY = f"""
WITH placed AS (
    SELECT *, eff_timestamp < end_timestamp AS proper,
        min(eff_timestamp) OVER (w GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS next_start,
        max(end_timestamp) OVER (w GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM bike_history
    WINDOW w AS (PARTITION BY bikeid, eff_timestamp < end_timestamp ORDER BY eff_timestamp)
),
counts AS (
    SELECT bikeid, count(*) AS history_rows, count(*) FILTER (proper IS NULL) AS null_bounds,
        count(*) FILTER (NOT proper) AS empty_rows,
        count(*) FILTER (proper AND end_timestamp = {OPEN_END}) AS open_rows,
        count(*) FILTER (proper) - count(DISTINCT eff_timestamp) FILTER (proper) AS repeated_starts,
        count(*) FILTER (proper AND end_timestamp > next_start) AS overlap_rows,
        count(DISTINCT eff_timestamp) FILTER (proper AND eff_timestamp > reach) AS gaps
    FROM placed GROUP BY bikeid
)
SELECT *, bikeid IS NOT NULL AND open_rows = 1
    AND null_bounds + empty_rows + repeated_starts + overlap_rows + gaps = 0 AS is_sound
FROM counts
"""

REPAIR_HISTORY = f"""
WITH kept AS (
    SELECT * FROM bike_history WHERE bikeid IS NOT NULL AND eff_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bikeid, eff_timestamp ORDER BY {VERSION_PRECEDENCE_ORDER},
        station_latitude DESC NULLS LAST, station_longitude DESC NULLS LAST,
        station_name DESC NULLS LAST) = 1
),
chained AS (
    SELECT * REPLACE (lead(eff_timestamp, 1, {OPEN_END}) OVER (
        PARTITION BY bikeid ORDER BY eff_timestamp) AS end_timestamp)
    FROM kept
)
SELECT {BOUNDS_AS_TEXT} FROM chained
"""

REPAIR_SWAPPED_COORDINATES = f"""
WITH places AS (
    SELECT station_id AS id, station_latitude AS a, station_longitude AS b, count(*) AS n
    FROM bike_history GROUP BY ALL
),
checked AS (
    SELECT h.*, coalesce(other.n > own.n, false) AS was_swapped
    FROM bike_history h
    LEFT JOIN places own
        ON own.id = station_id AND own.a = station_latitude AND own.b = station_longitude
    LEFT JOIN places other
        ON other.id = station_id AND other.b = station_latitude AND other.a = station_longitude
),
repaired AS (
    SELECT * REPLACE (
        if(was_swapped, station_longitude, station_latitude)::DECIMAL(10, 8) AS station_latitude,
        if(was_swapped, station_latitude, station_longitude)::DECIMAL(11, 8) AS station_longitude)
    FROM checked
)
SELECT {BOUNDS_AS_TEXT} FROM repaired
"""

COMPACT_HISTORY = f"""
WITH marked AS (
    SELECT *, coalesce(eff_timestamp > max(end_timestamp) OVER (
        PARTITION BY bikeid, status, {STATION_COLUMNS} ORDER BY eff_timestamp
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM bike_history WHERE bikeid IS NOT NULL AND eff_timestamp < end_timestamp
),
numbered AS (
    SELECT *, count_if(opens) OVER (
        PARTITION BY bikeid, status, {STATION_COLUMNS} ORDER BY eff_timestamp) AS run
    FROM marked
),
runs AS (
    SELECT bikeid, min(eff_timestamp) AS eff_timestamp, max(end_timestamp) AS end_timestamp,
        status, {STATION_COLUMNS}, count(*) AS merged_rows
    FROM numbered GROUP BY bikeid, status, {STATION_COLUMNS}, run
)
SELECT {BOUNDS_AS_TEXT} FROM runs
"""
