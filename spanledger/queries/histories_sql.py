"""DuckDB SQL equivalents of the queries in :mod:`spanledger.queries.histories`."""

from spanledger.queries.common_sql import BOUNDS_AS_TEXT, MERGE_CTES, OPEN_END

BUILD_HISTORY = f"""
WITH stored AS (FROM bike_history WHERE false),
incoming AS (SELECT *, 0 AS batch, seq AS arrival FROM staged_events), {MERGE_CTES}
SELECT {BOUNDS_AS_TEXT} FROM merged
"""

STATION_HISTORY = f"""
WITH survivors AS (
    SELECT *, (station_latitude, station_longitude, station_name) AS looks FROM staged_events
    WHERE activity_timestamp IS NOT NULL AND COLUMNS('^station_') IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY station_id, activity_timestamp)
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY activity_timestamp)
        - row_number() OVER (PARTITION BY station_id, looks ORDER BY activity_timestamp) AS run
    FROM survivors
),
versions AS (
    SELECT station_id, min(activity_timestamp) AS eff_timestamp,
        lead(min(activity_timestamp), 1, {OPEN_END}) OVER (
            PARTITION BY station_id ORDER BY min(activity_timestamp)) AS end_timestamp,
        station_latitude, station_longitude, station_name, count(*) AS sightings
    FROM runs GROUP BY station_id, station_latitude, station_longitude, station_name, run
)
SELECT {BOUNDS_AS_TEXT} FROM versions
"""

JOIN_HISTORIES = f"""
WITH bikes AS (
    SELECT bikeid, activity_timestamp AS since, activity_type AS status, station_id,
        lead(since, 1, {OPEN_END}) OVER (PARTITION BY bikeid ORDER BY since) AS until
    FROM (FROM staged_events WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL
          QUALIFY seq = max(seq) OVER (PARTITION BY bikeid, activity_timestamp))
),
places AS (
    SELECT station_id, eff_timestamp::TIMESTAMP AS changed,
        station_latitude, station_longitude, station_name
    FROM ({STATION_HISTORY})
),
cuts AS (
    SELECT bikeid, since AS eff_timestamp, status, station_id FROM bikes
    UNION ALL
    SELECT bikeid, changed, status, station_id FROM bikes JOIN places USING (station_id)
    WHERE since < changed AND changed < until
),
pieces AS (
    SELECT bikeid, eff_timestamp,
        lead(eff_timestamp, 1, {OPEN_END}) OVER (PARTITION BY bikeid ORDER BY eff_timestamp)
            AS end_timestamp,
        status, cuts.station_id, station_latitude, station_longitude, station_name
    FROM cuts ASOF LEFT JOIN places
        ON cuts.station_id = places.station_id AND eff_timestamp >= changed
)
SELECT {BOUNDS_AS_TEXT} FROM pieces
"""

USER_STATUS_HISTORY = f"""
WITH survivors AS (
    SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts
        ORDER BY event_id DESC, event_type DESC NULLS LAST, props DESC NULLS LAST) = 1
),
versions AS (
    SELECT user_id, ts AS eff_timestamp, lead(ts, 1, {OPEN_END}) OVER w AS end_timestamp,
        event_type AS status, coalesce(props, lead(props) OVER w) AS props
    FROM survivors WINDOW w AS (PARTITION BY user_id ORDER BY ts)
)
SELECT {BOUNDS_AS_TEXT} FROM versions
"""

CUSTOMER_ATTRIBUTE_HISTORY = f"""
WITH survivors AS (
    SELECT * FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    QUALIFY o_orderkey = max(o_orderkey) OVER (PARTITION BY o_custkey, o_orderdate)
),
shipped AS (
    SELECT v.o_orderkey, count(*) AS lines
    FROM (SELECT o_custkey, l_shipdate FROM lineitem JOIN orders ON l_orderkey = o_orderkey
          WHERE l_shipdate IS NOT NULL) l
    ASOF JOIN survivors v ON l.o_custkey = v.o_custkey AND l.l_shipdate >= v.o_orderdate
    GROUP BY ALL
),
versions AS (
    SELECT o_custkey AS custkey, o_orderdate AS eff_timestamp,
        lead(o_orderdate, 1, {OPEN_END}) OVER (
            PARTITION BY o_custkey ORDER BY o_orderdate) AS end_timestamp,
        o_orderpriority AS priority, coalesce(lines, 0) AS lines_shipped
    FROM survivors LEFT JOIN shipped USING (o_orderkey)
)
SELECT {BOUNDS_AS_TEXT} FROM versions
"""

PRODUCT_PRICE_HISTORY = f"""
WITH versions AS (
    SELECT l_partkey AS partkey, l_suppkey AS suppkey, l_shipdate AS eff_timestamp,
        lead(l_shipdate, 1, {OPEN_END}) OVER (
            PARTITION BY l_partkey, l_suppkey ORDER BY l_shipdate) AS end_timestamp,
        max(l_extendedprice / l_quantity) AS unit_price
    FROM lineitem
    WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
        AND isfinite(l_extendedprice) AND isfinite(l_quantity) AND l_quantity > 0
    GROUP BY l_partkey, l_suppkey, l_shipdate
)
SELECT {BOUNDS_AS_TEXT} FROM versions
"""
