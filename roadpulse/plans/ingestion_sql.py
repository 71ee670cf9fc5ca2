"""DuckDB reference queries for the expected output of the ``ingestion`` jobs."""

from roadpulse.plans.shared_sql import (
    ALL_NOMINAL,
    PUBLISHED_READINGS,
    READING_COLUMNS,
    SENSOR_TOPIC_READINGS,
    epoch_second_sql,
)

PUBLISHED_MESSAGES = f"""
SELECT event_id AS msg_key,
    '{{' || concat_ws(
        ',',
        '"event_id":"' || event_id || '"',
        '"event_time":"' || strftime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') || '"',
        '"car_id":' || car_id,
        '"speed":' || speed,
        '"rpm":' || rpm,
        '"gear":' || gear
    ) || '}}' AS msg_value
FROM {PUBLISHED_READINGS}
"""

DECODED_MESSAGES = (
    f"SELECT msg_partition, msg_offset, {READING_COLUMNS} FROM {SENSOR_TOPIC_READINGS}"
)

MESSAGE_VALIDATION_RESULTS = f"""
SELECT msg_partition, msg_offset,
    CASE
        WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'unreadable'
        WHEN event_id IS NULL OR event_time IS NULL OR car_id IS NULL THEN 'missing_identity'
        WHEN speed IS NULL OR rpm IS NULL OR gear IS NULL THEN 'missing_value'
        WHEN NOT {ALL_NOMINAL} THEN 'out_of_range'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict = 'ok' THEN CAST(event_time AS DATE) END AS event_date
FROM {SENSOR_TOPIC_READINGS}
"""

_FIELDS = READING_COLUMNS.split(", ")
_LENIENT_FIELDS = ", ".join(
    f"min(text) FILTER (lower(key) = '{name}') AS {name}_text" for name in _FIELDS
)
_CASE_VARIANTS_AGREE = " AND ".join(
    f"count(DISTINCT text) FILTER (lower(key) = '{name}') <= 1" for name in _FIELDS
)

SALVAGED_READINGS = rf"""
WITH rejected AS (
    SELECT msg_partition, msg_offset, verdict, try_cast(try(decode(msg_value)) AS JSON) AS sent,
        CASE WHEN json_array_length(sent) = 1 THEN sent -> 0 ELSE sent END AS payload
    FROM ({MESSAGE_VALIDATION_RESULTS}) JOIN sensor_messages USING (msg_partition, msg_offset) WHERE verdict <> 'ok'
), texts AS (
    SELECT msg_partition, msg_offset, verdict, {_LENIENT_FIELDS}, '^(-?\d+)(\.0+)?$' AS whole
    FROM (SELECT *, value ->> '$' AS text FROM rejected, json_each(payload))
    GROUP BY ALL HAVING {_CASE_VARIANTS_AGREE}
), readings AS (
    SELECT *, regexp_extract(event_id_text, '^(-?\d+)_(\d{{1,10}})$', ['car', 'second']) AS in_id,
        coalesce(try_cast(event_time_text AS TIMESTAMPTZ), to_timestamp(try_cast(in_id['second'] AS BIGINT)))
            AS event_time,
        coalesce(try_cast(regexp_extract(car_id_text, whole, 1) AS BIGINT), try_cast(in_id['car'] AS BIGINT))
            AS car_id,
        try_cast(regexp_extract(speed_text, whole, 1) AS INTEGER) AS speed,
        try_cast(regexp_extract(rpm_text, whole, 1) AS INTEGER) AS rpm,
        try_cast(regexp_extract(gear_text, whole, 1) AS INTEGER) AS gear,
        coalesce(event_id_text, car_id || '_' || {epoch_second_sql("event_time")}) AS event_id
    FROM texts
)
SELECT msg_partition, msg_offset, verdict, {READING_COLUMNS}
FROM readings WHERE car_id IS NOT NULL AND event_time IS NOT NULL AND {ALL_NOMINAL}
    AND (in_id['car'] <> '' AND regexp_matches(car_id_text, '\d')
        AND regexp_extract(car_id_text, whole, 1) <> in_id['car']) IS NOT TRUE
    AND (in_id['second'] <> '' AND regexp_matches(event_time_text, '\d')
        AND {epoch_second_sql("try_cast(event_time_text AS TIMESTAMPTZ)")}
            IS DISTINCT FROM try_cast(in_id['second'] AS BIGINT)) IS NOT TRUE
"""

DISTINCT_READINGS = f"SELECT DISTINCT {READING_COLUMNS} FROM sensor_readings"

REKEYED_RECORDS = f"""
SELECT target AS msg_partition,
    row_number() OVER (PARTITION BY target ORDER BY source_time, source_partition, source_offset) - 1 AS msg_offset,
    CAST(car_id AS VARCHAR) AS msg_key, octet_length(msg_value) AS n_bytes, source_partition, source_offset, source_time
FROM (
    SELECT car_id, msg_value, msg_partition AS source_partition, msg_offset AS source_offset, msg_time AS source_time,
        (coalesce(car_id, msg_partition) % 32 + 32) % 32 AS target
    FROM {SENSOR_TOPIC_READINGS}
)
"""
