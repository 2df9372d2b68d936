"""DuckDB SQL equivalents of the queries in :mod:`spanledger.queries.merging`."""

from spanledger.queries.common_sql import (
    BOUNDS_AS_TEXT,
    MERGE_CTES,
    OPEN_END,
    STATION_COLUMNS,
    TIME_FORMAT,
    VERSION_PRECEDENCE_ORDER,
)

_PENDING_CTE = """
pending AS (
    SELECT * FROM staged_events
    WHERE processed IS NOT TRUE AND bikeid IS NOT NULL AND activity_timestamp IS NOT NULL
),
firsts AS (SELECT bikeid, min(activity_timestamp) AS first_time FROM pending GROUP BY bikeid)"""

_CLOSING_ROWS_CTES = f"""{_PENDING_CTE},
cut AS (
    SELECT h.* REPLACE (first_time AS end_timestamp), h.end_timestamp AS old_end
    FROM bike_history h JOIN firsts USING (bikeid)
    WHERE eff_timestamp <= first_time AND first_time < h.end_timestamp
)"""

CLOSING_ROWS = f"""
WITH {_CLOSING_ROWS_CTES}
SELECT {BOUNDS_AS_TEXT}
FROM (SELECT * REPLACE (strftime(old_end, {TIME_FORMAT}) AS old_end) FROM cut)
"""

CLOSE_VERSIONS = f"""
WITH {_PENDING_CTE},
closed AS (
    SELECT h.* REPLACE (if(eff_timestamp <= first_time AND first_time < end_timestamp,
                           first_time, end_timestamp) AS end_timestamp)
    FROM bike_history h LEFT JOIN firsts USING (bikeid)
)
SELECT {BOUNDS_AS_TEXT} FROM closed
"""

DROP_SUPERSEDED = f"""
WITH {_CLOSING_ROWS_CTES}
SELECT {BOUNDS_AS_TEXT} FROM (FROM bike_history ANTI JOIN cut USING (bikeid, eff_timestamp))
"""

UNION_VERSIONS = f"""
WITH {_CLOSING_ROWS_CTES}, stored AS (FROM bike_history WHERE false),
incoming AS (SELECT *, 0 AS batch, seq AS arrival FROM pending), {MERGE_CTES}
SELECT {BOUNDS_AS_TEXT} FROM (FROM merged UNION ALL SELECT * EXCLUDE (old_end) FROM cut)
"""

MERGE_CHANGE_FEED = f"""
WITH {_PENDING_CTE},
starts AS (
    SELECT bikeid, eff_timestamp, bool_or(is_pending) AS is_new, bool_or(NOT is_pending) AS is_old,
        max(end_timestamp) AS old_end,
        lead(eff_timestamp, 1, {OPEN_END}) OVER (PARTITION BY bikeid ORDER BY eff_timestamp) AS new_end
    FROM (SELECT bikeid, eff_timestamp, end_timestamp, false AS is_pending FROM bike_history
          UNION ALL SELECT bikeid, activity_timestamp, NULL, true FROM pending)
    WHERE eff_timestamp IS NOT NULL
    GROUP BY bikeid, eff_timestamp
)
SELECT bikeid, strftime(eff_timestamp, {TIME_FORMAT}) AS eff_timestamp,
    CASE WHEN NOT is_new THEN 'move_end' WHEN is_old THEN 'replace' ELSE 'insert' END
        AS change_type,
    strftime(old_end, {TIME_FORMAT}) AS old_end, strftime(new_end, {TIME_FORMAT}) AS new_end
FROM starts s JOIN firsts USING (bikeid)
WHERE is_new OR (s.old_end > greatest(s.eff_timestamp, first_time) AND s.old_end <> s.new_end)
"""

MERGE_HISTORY = f"""
WITH {_PENDING_CTE}, stored AS (FROM bike_history),
incoming AS (SELECT *, 0 AS batch, seq AS arrival FROM pending), {MERGE_CTES}
SELECT {BOUNDS_AS_TEXT} FROM merged
"""

MERGE_STAGING_TRANSACTION = MERGE_HISTORY

MERGE_LATE_EVENTS = f"""
WITH {_PENDING_CTE},
incoming AS (
    SELECT *, 0 AS batch, seq AS arrival FROM pending p
    WHERE activity_timestamp <= (
        SELECT max(eff_timestamp) FROM bike_history h WHERE h.bikeid = p.bikeid)
),
stored AS (FROM bike_history WHERE bikeid IN (SELECT bikeid FROM incoming)), {MERGE_CTES}
SELECT {BOUNDS_AS_TEXT} FROM merged
"""

MERGE_REPLAYED_BATCH = f"""
WITH {_PENDING_CTE}, stored AS (FROM bike_history),
incoming AS (SELECT *, loaded_at AS batch, seq AS arrival FROM pending), {MERGE_CTES}
SELECT {BOUNDS_AS_TEXT} FROM merged
"""

MAINTAIN_CLUSTERED_HISTORY = f"""
WITH {_PENDING_CTE},
loads AS (SELECT DISTINCT loaded_at AS until FROM pending),
stored AS (
    SELECT h.* REPLACE ({{'until': until, 'id': bikeid}} AS bikeid)
    FROM bike_history h, loads WHERE h.bikeid IS NOT NULL
),
incoming AS (
    SELECT p.* REPLACE ({{'until': until, 'id': bikeid}} AS bikeid), loaded_at AS batch,
        seq AS arrival
    FROM pending p JOIN loads ON loaded_at <= until
), {MERGE_CTES},
ranked AS (
    SELECT *, end_timestamp = {OPEN_END} AS is_open,
        eff_timestamp <= '2024-01-15' AND '2024-01-15' < end_timestamp AS was_in_force,
        row_number() OVER (
            PARTITION BY bikeid ORDER BY eff_timestamp NULLS FIRST, status NULLS FIRST) AS rank
    FROM merged
)
SELECT bikeid.until AS loaded_at, bikeid.id AS bikeid, count(*) AS history_rows,
    count(*) FILTER (is_open) AS open_rows,
    arg_max_null(eff_timestamp, rank) FILTER (is_open) AS current_since,
    arg_max_null(status, rank) FILTER (is_open) AS current_status,
    arg_max_null(eff_timestamp, rank) FILTER (was_in_force) AS past_since,
    arg_max_null(status, rank) FILTER (was_in_force) AS past_status
FROM ranked GROUP BY 1, 2
"""

_BAD_LOAD_TIMESTAMP = "TIMESTAMP '2024-05-06 09:15:00'"


def _build_history_sql(load_filter: str) -> str:
    return f"""
    WITH stored AS (FROM bike_history WHERE false),
    incoming AS (SELECT *, loaded_at AS batch, seq AS arrival FROM staged_events WHERE {load_filter}),
    {MERGE_CTES} FROM merged"""


BACK_OUT_LOAD = f"""
WITH before AS (SELECT bikeid, eff_timestamp, end_timestamp AS old_end FROM ({_build_history_sql("true")})),
origins AS (
    SELECT bikeid, activity_timestamp AS eff_timestamp, max(loaded_at) AS origin
    FROM staged_events GROUP BY ALL
),
compared AS (
    SELECT after.*, CASE WHEN origin = {_BAD_LOAD_TIMESTAMP} THEN 'restored'
        WHEN end_timestamp <> old_end THEN 'extended' ELSE 'kept' END AS effect
    FROM ({_build_history_sql(f"loaded_at <> {_BAD_LOAD_TIMESTAMP}")}) after
    JOIN before USING (bikeid, eff_timestamp) JOIN origins USING (bikeid, eff_timestamp)
)
SELECT {BOUNDS_AS_TEXT} FROM compared
"""

RECLAIM_TABLE_SPACE = f"""
WITH kept AS (
    SELECT 'staging' AS stored_in, seq, bikeid, activity_timestamp AS eff_timestamp,
        NULL::TIMESTAMP AS end_timestamp, activity_type AS status, {STATION_COLUMNS}
    FROM staged_events s
    WHERE processed IS NOT TRUE OR NOT EXISTS (
        FROM bike_history h WHERE h.bikeid = s.bikeid AND h.eff_timestamp = s.activity_timestamp)
    UNION ALL
    SELECT if(end_timestamp <= '2024-01-15', 'cold', 'history'), NULL, * FROM bike_history
)
SELECT {BOUNDS_AS_TEXT} FROM kept
"""

UPSERT_CURRENT_STATE = f"""
WITH {_PENDING_CTE},
claims AS (
    (SELECT bikeid, eff_timestamp AS since_timestamp, status, station_id, NULL::BIGINT AS seq,
         NULL::TIMESTAMP AS loaded_at
     FROM bike_history WHERE bikeid IS NOT NULL AND eff_timestamp IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY bikeid ORDER BY {VERSION_PRECEDENCE_ORDER}) = 1)
    UNION ALL
    SELECT bikeid, activity_timestamp, activity_type, station_id, seq, loaded_at FROM pending
)
SELECT * EXCLUDE (loaded_at) FROM claims
QUALIFY row_number() OVER (
    PARTITION BY bikeid ORDER BY since_timestamp DESC, loaded_at DESC NULLS LAST, seq DESC) = 1
"""
