"""DuckDB reference queries for the jobs in ``archive``."""

from roadpulse.plans.shared_sql import (
    LATEST_CHANGES,
    READINGS_WITH_CAR_AND_TIME,
    READING_ALERT_CONDITION,
    READING_COLUMNS,
    SENSOR_TOPIC_READINGS,
)

MERGED_EVENTS = f"""
SELECT {READING_COLUMNS}, ingest_time,
    CASE
        WHEN archived THEN 'kept'
        WHEN bool_or(archived) OVER (PARTITION BY event_id) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (
    SELECT {READING_COLUMNS}, ingest_time, true AS archived FROM sensor_readings
    UNION ALL
    SELECT {READING_COLUMNS}, msg_time, false FROM {SENSOR_TOPIC_READINGS}
)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingest_time DESC, event_time DESC NULLS LAST, car_id DESC NULLS LAST,
        speed DESC NULLS LAST, rpm DESC NULLS LAST, gear DESC NULLS LAST, archived DESC
) = 1
"""

DAILY_TOTALS = f"""
SELECT car_id, CAST(event_time AS DATE) AS event_date, count(*) AS n_readings,
    count(*) FILTER ({READING_ALERT_CONDITION}) AS n_alerts, avg(speed) AS avg_speed, max(speed) AS max_speed,
    count(DISTINCT CAST(ingest_time AS DATE)) AS n_deliveries, CAST(max(ingest_time) AS DATE) AS last_delivery
FROM {READINGS_WITH_CAR_AND_TIME} GROUP BY ALL
"""

DATED_READINGS = f"""
SELECT {READING_COLUMNS}, ingest_time, CAST(event_time AS DATE) AS event_date FROM sensor_readings
"""

MINUTE_SUMMARIES = f"""
SELECT car_id, date_trunc('minute', event_time) AS minute_start, count(*) AS n_readings,
    count(*) FILTER ({READING_ALERT_CONDITION}) AS n_alerts,
    avg(speed) AS avg_speed, max(speed) AS max_speed, avg(rpm) AS avg_rpm, max(rpm) AS max_rpm
FROM sensor_readings
WHERE CAST(event_time AS DATE) <= (SELECT CAST(max(ingest_time) AS DATE) - 3 FROM sensor_readings)
GROUP BY ALL
"""

PURGE_SUMMARY = f"""
SELECT CAST(ingest_time AS DATE) AS ingest_date, count(*) AS n_before, count(*) FILTER (removed) AS n_deleted,
    count(DISTINCT car_id) FILTER (removed) AS n_cars_deleted, n_before - n_deleted AS n_after
FROM sensor_readings LEFT JOIN {LATEST_CHANGES} USING (car_id) GROUP BY ingest_date
"""
