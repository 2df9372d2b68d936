"""DuckDB SQL equivalents of the queries in :mod:`spanledger.queries.reports`."""

from spanledger.queries.common_sql import OPEN_END, VERSION_PRECEDENCE_ORDER

_PERIODS_CTE = """
periods AS (
    SELECT bikeid, eff_timestamp, end_timestamp, station_id,
        coalesce(lower(trim(status, ' ')), 'unknown') AS status
    FROM bike_history WHERE bikeid IS NOT NULL AND eff_timestamp < end_timestamp
),
parked AS (FROM periods WHERE status = 'stop' AND station_id IS NOT NULL)"""

_TRANSITIONS_CTES = f"""
counted AS (
    SELECT *, coalesce(lower(trim(status, ' ')), 'unknown') AS state FROM bike_history
    WHERE bikeid IS NOT NULL AND eff_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bikeid, eff_timestamp ORDER BY {VERSION_PRECEDENCE_ORDER}) = 1
),
steps AS (
    SELECT *, lead(state) OVER w AS next_state, lead(station_id) OVER w AS next_station,
        lead(eff_timestamp) OVER w AS next_time,
        datediff('microsecond', eff_timestamp, next_time) / 1e6 AS seconds
    FROM counted WINDOW w AS (PARTITION BY bikeid ORDER BY eff_timestamp)
    QUALIFY next_time IS NOT NULL
)"""

FLEET_STATUS_TIMELINE = f"""
WITH {_PERIODS_CTE}
SELECT t AS at_timestamp, status, count(DISTINCT bikeid) AS bikes
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 5 MINUTE) ticks(t)
JOIN periods ON eff_timestamp <= t AND t < end_timestamp
GROUP BY ALL
"""

BIKE_DAILY_STATUS_TIME = f"""
WITH {_PERIODS_CTE},
bounds AS (
    SELECT bikeid, d::DATE AS status_date, status, unnest([1, -1]) AS step,
        unnest([greatest(eff_timestamp, d), least(end_timestamp, d + INTERVAL 1 DAY)]) AS t
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 DAY) days(d)
    JOIN periods ON eff_timestamp < d + INTERVAL 1 DAY AND d < end_timestamp
),
stretches AS (
    SELECT *, sum(step) OVER w AS depth, datediff('microsecond', t, lead(t) OVER w) AS micros
    FROM bounds WINDOW w AS (PARTITION BY bikeid, status_date, status ORDER BY t)
)
SELECT bikeid, status_date, status, sum(micros) / 1e6 AS status_seconds
FROM stretches WHERE depth > 0 GROUP BY ALL
"""

IDLE_BIKES = """
SELECT bikeid, max(eff_timestamp) FILTER (lower(trim(status, ' ')) = 'start') AS last_ride,
    max(eff_timestamp) AS last_seen,
    first(station_id ORDER BY eff_timestamp DESC, station_id DESC)
        FILTER (station_id IS NOT NULL) AS last_station_id
FROM bike_history WHERE bikeid IS NOT NULL AND eff_timestamp < TIMESTAMP '2024-01-29'
GROUP BY bikeid HAVING last_ride IS NULL OR last_ride < TIMESTAMP '2024-01-22'
"""

STATUS_TRANSITIONS = f"""
WITH {_TRANSITIONS_CTES}
SELECT state AS from_status, next_state AS to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS share, avg(seconds) AS mean_seconds
FROM steps GROUP BY state, next_state
"""

# Sorted version durations whose quantiles ``approx_duration_quantiles`` estimates.
VERSION_LENGTHS = f"""
WITH {_PERIODS_CTE}
SELECT status, hour(eff_timestamp) AS start_hour,
    list_sort(list(datediff('microsecond', eff_timestamp, end_timestamp) / 1e6)) AS lengths
FROM periods WHERE end_timestamp < {OPEN_END} GROUP BY ALL
"""

STATION_OCCUPANCY_HOURLY = f"""
WITH {_PERIODS_CTE}
SELECT station_id, t AS at_timestamp, count(DISTINCT bikeid) AS bikes
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 HOUR) ticks(t)
JOIN parked ON eff_timestamp <= t AND t < end_timestamp
GROUP BY ALL
"""

STATION_EMPTY_PERIODS = f"""
WITH {_PERIODS_CTE},
bounds AS (
    SELECT station_id, unnest([eff_timestamp, end_timestamp]) AS t, unnest([1, -1]) AS step
    FROM parked
)
SELECT station_id, t AS empty_from, lead(t) OVER w AS empty_until,
    datediff('microsecond', t, empty_until) / 1e6 AS empty_seconds
FROM bounds GROUP BY station_id, t
WINDOW w AS (PARTITION BY station_id ORDER BY t)
QUALIFY sum(sum(step)) OVER w = 0 AND empty_until IS NOT NULL
"""

STATION_DWELL_TIMES = f"""
WITH {_PERIODS_CTE},
stays AS (
    SELECT station_id, datediff('microsecond', eff_timestamp, end_timestamp) / 1e6 AS seconds
    FROM (SELECT DISTINCT * FROM parked WHERE end_timestamp < {OPEN_END})
)
SELECT station_id, count(*) AS stays, avg(seconds) AS mean_seconds,
    list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(seconds))[(9 * count(*) + 9) // 10] AS p90_seconds, max(seconds) AS max_seconds
FROM stays GROUP BY station_id
"""

REBALANCING_MOVES = f"""
WITH {_TRANSITIONS_CTES}
SELECT station_id AS from_station_id, next_station AS to_station_id, count(*) AS moves,
    count(DISTINCT bikeid) AS bikes, max(next_time) AS last_moved
FROM steps WHERE state = 'stop' AND next_state = 'start' AND station_id <> next_station
GROUP BY ALL
"""

# Exact counts that ``approx_distinct_bikes`` estimates.
DISTINCT_BIKES = """
WITH visits AS (
    SELECT station_id, bikeid, date_trunc('week', activity_timestamp)::DATE AS week_start,
        min(week_start) OVER (PARTITION BY station_id, bikeid) AS first_week
    FROM staged_events
    WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL AND station_id IS NOT NULL
)
SELECT station_id, week_start, count(*) AS event_rows, count(DISTINCT bikeid) AS bikes,
    sum(count(DISTINCT bikeid) FILTER (week_start = first_week))
        OVER (PARTITION BY station_id ORDER BY week_start)::BIGINT AS bikes_to_date
FROM visits GROUP BY station_id, week_start
"""

RIDES_FROM_HISTORY = f"""
WITH {_TRANSITIONS_CTES}
SELECT bikeid, eff_timestamp AS start_timestamp, next_time AS stop_timestamp,
    station_id AS start_station_id, next_station AS stop_station_id, seconds AS ride_seconds
FROM steps WHERE state = 'start' AND next_state = 'stop'
"""

PEAK_CONCURRENT_RIDES = """
WITH trips AS (
    SELECT DISTINCT trip_id, start_timestamp, stop_timestamp FROM bike_trips
    WHERE start_timestamp < stop_timestamp
),
instants AS (
    SELECT start_timestamp AS t FROM trips UNION SELECT start_timestamp::DATE::TIMESTAMP FROM trips
),
under_way AS (
    SELECT t::DATE AS ride_date, t, count(*) AS rides
    FROM instants JOIN trips ON start_timestamp <= t AND t < stop_timestamp GROUP BY ALL
)
SELECT ride_date, rides AS peak_rides, t AS peak_at,
    (SELECT count(*) FROM trips WHERE start_timestamp::DATE = ride_date) AS rides_started
FROM under_way QUALIFY row_number() OVER (PARTITION BY ride_date ORDER BY rides DESC, t) = 1
"""

TOP_ROUTES = """
WITH routes AS (
    SELECT start_station_id, stop_station_id, count(DISTINCT trip_id) AS trips FROM bike_trips
    WHERE start_station_id IS NOT NULL AND stop_station_id IS NOT NULL GROUP BY ALL
)
SELECT start_station_id,
    row_number() OVER (w ORDER BY trips DESC, stop_station_id)::INTEGER AS route_rank,
    stop_station_id, trips, trips / sum(trips) OVER w AS share
FROM routes WINDOW w AS (PARTITION BY start_station_id) QUALIFY route_rank <= 5
"""

STATION_SERVICE_AREAS = """
WITH RECURSIVE links AS (
    SELECT start_station_id AS a, stop_station_id AS b FROM bike_trips
    UNION SELECT stop_station_id, start_station_id FROM bike_trips
),
reached(station_id, other) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION SELECT station_id, b FROM reached JOIN links ON other = a WHERE b IS NOT NULL
)
SELECT station_id, min(other) AS area_id, count(*) AS area_stations FROM reached GROUP BY ALL
"""
