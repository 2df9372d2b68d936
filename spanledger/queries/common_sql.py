"""Common table expressions shared by several queries. Each documents its input relations."""

OPEN_END = "TIMESTAMP '9999-12-31 23:59:59'"
TIME_FORMAT = "'%Y-%m-%d %H:%M:%S.%f'"
STATION_COLUMNS = "station_id, station_latitude, station_longitude, station_name"
EVENT_COLUMNS = f"bikeid, activity_timestamp, activity_type, {STATION_COLUMNS}"

# Select list of all columns, with the effective and end timestamps formatted as strings.
BOUNDS_AS_TEXT = f"""* REPLACE (
    strftime(eff_timestamp, {TIME_FORMAT}) AS eff_timestamp,
    strftime(end_timestamp, {TIME_FORMAT}) AS end_timestamp)"""

# Input: ``texts`` (``text`` and any other columns).
# Output: ``checked`` (typed events and reject reasons).
VALIDATION_CTES = rf"""
objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{') THEN text END AS object
    FROM texts
),
members AS (
    SELECT *, object ->> ['bikeid', 'activity_timestamp', 'activity_type', 'station_id',
                          'station_latitude', 'station_longitude', 'station_name'] AS raw
    FROM objects
),
typed AS (
    SELECT *,
        CASE WHEN raw[1] SIMILAR TO '-?\d{{1,18}}' THEN try_cast(raw[1] AS BIGINT) END AS v1,
        CASE
            WHEN regexp_matches(raw[2], '[ T]2[4-9]:') THEN NULL
            WHEN raw[2] SIMILAR TO '\d\d/\d\d/\d{{4}} \d\d:\d\d:\d\d'
                THEN try_strptime(raw[2], '%m/%d/%Y %H:%M:%S')
            WHEN raw[2] SIMILAR TO
                '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?'
                THEN make_timestamp(epoch_us(try_cast(
                    raw[2] || if(regexp_matches(raw[2], '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                    AS TIMESTAMPTZ)))
        END AS v2,
        CASE WHEN length(raw[3]) <= 6 THEN raw[3] END AS v3,
        CASE WHEN raw[4] SIMILAR TO '-?\d{{1,18}}' THEN try_cast(raw[4] AS BIGINT) END AS v4,
        CASE WHEN raw[5] SIMILAR TO '[-+.eE\d]+' THEN try_cast(raw[5] AS DECIMAL(10, 8)) END AS v5,
        CASE WHEN raw[6] SIMILAR TO '[-+.eE\d]+' THEN try_cast(raw[6] AS DECIMAL(11, 8)) END AS v6,
        CASE WHEN length(raw[7]) <= 64 THEN raw[7] END AS v7
    FROM members
),
reasoned AS (
    SELECT *, CASE
        WHEN object IS NULL THEN 'malformed'
        WHEN v1 IS NULL THEN 'bikeid'
        WHEN v2 IS NULL THEN 'activity_timestamp'
        WHEN v3 IS NULL AND raw[3] IS NOT NULL THEN 'activity_type'
        WHEN v4 IS NULL AND raw[4] IS NOT NULL THEN 'station_id'
        WHEN v5 IS NULL AND raw[5] IS NOT NULL THEN 'station_latitude'
        WHEN v6 IS NULL AND raw[6] IS NOT NULL THEN 'station_longitude'
        WHEN v7 IS NULL AND raw[7] IS NOT NULL THEN 'station_name'
    END AS reject_reason
    FROM typed
),
checked AS (
    SELECT * EXCLUDE (object, raw, v1, v2, v3, v4, v5, v6, v7),
        CASE WHEN reject_reason IS NULL THEN v1 END AS bikeid,
        CASE WHEN reject_reason IS NULL THEN v2 END AS activity_timestamp,
        CASE WHEN reject_reason IS NULL THEN v3 END AS activity_type,
        CASE WHEN reject_reason IS NULL THEN v4 END AS station_id,
        CASE WHEN reject_reason IS NULL THEN v5 END AS station_latitude,
        CASE WHEN reject_reason IS NULL THEN v6 END AS station_longitude,
        CASE WHEN reject_reason IS NULL THEN v7 END AS station_name
    FROM reasoned
)"""

# Inputs: ``stored`` (a history table) and ``incoming`` (events with ``batch`` and ``arrival``).
# Output: ``merged``.
MERGE_CTES = f"""
survivors AS (
    SELECT * FROM incoming
    WHERE bikeid IS NOT NULL AND activity_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch, bikeid, activity_timestamp ORDER BY arrival DESC) = 1
),
fresh AS (
    SELECT bikeid, activity_timestamp AS eff_timestamp, activity_type AS status,
        coalesce(station_id, lead(station_id) OVER w) AS station_id,
        coalesce(station_latitude, lead(station_latitude) OVER w) AS station_latitude,
        coalesce(station_longitude, lead(station_longitude) OVER w) AS station_longitude,
        coalesce(station_name, lead(station_name) OVER w) AS station_name
    FROM survivors
    WINDOW w AS (PARTITION BY batch, bikeid ORDER BY activity_timestamp)
    QUALIFY batch = max(batch) OVER (PARTITION BY bikeid, activity_timestamp)
),
chain AS (
    SELECT *, lead(eff_timestamp, 1, {OPEN_END}) OVER (
        PARTITION BY bikeid ORDER BY eff_timestamp) AS next_start
    FROM (SELECT bikeid, eff_timestamp FROM fresh
          UNION SELECT bikeid, eff_timestamp FROM stored WHERE eff_timestamp IS NOT NULL)
),
merged AS (
    SELECT bikeid, eff_timestamp, next_start AS end_timestamp, status, {STATION_COLUMNS}
    FROM fresh JOIN chain USING (bikeid, eff_timestamp)
    UNION ALL
    SELECT bikeid, eff_timestamp,
        if(end_timestamp > eff_timestamp AND end_timestamp > earliest, next_start, end_timestamp),
        status, {STATION_COLUMNS}
    FROM (FROM stored ANTI JOIN fresh USING (bikeid, eff_timestamp))
    LEFT JOIN chain USING (bikeid, eff_timestamp)
    LEFT JOIN (SELECT bikeid, min(eff_timestamp) AS earliest FROM fresh GROUP BY ALL) USING (bikeid)
)"""

# Input: ``queue_messages``.
# Output: ``announced`` (one row per notification record that references a file).
NOTIFIED_FILES_CTE = """
announced AS (
    SELECT message_id, sent_at, time_bucket(INTERVAL 5 MINUTE, sent_at) AS batch, record_no,
        's3://' || (record ->> '$.s3.bucket.name') || '/' AS bucket_url,
        record ->> '$.s3.object.key' AS object_key,
        bucket_url || object_key AS url
    FROM (
        SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM (SELECT *, json_extract(if(json_valid(body), body, '{}'), '$.Records[*]') AS records
              FROM queue_messages)
    )
    WHERE url IS NOT NULL
)"""

# Tie-breaking sort order for selecting one of several matching ``bike_history`` rows.
VERSION_PRECEDENCE_ORDER = """eff_timestamp DESC, end_timestamp DESC NULLS LAST,
    status DESC NULLS LAST, station_id DESC NULLS LAST"""
