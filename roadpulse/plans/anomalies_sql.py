"""DuckDB reference queries for the jobs in ``anomalies``."""

from roadpulse.plans.shared_sql import (
    FLEET_ORDER,
    READINGS_WITH_CAR_AND_TIME,
    READING_ALERT_CONDITION,
    READING_COLUMNS,
    SAME_CAR,
    ENRICHED_TOPIC_READINGS,
    anomalies_sql,
    anomaly_filter_sql,
    sliding_windows_sql,
    window_averages_sql,
)

_READINGS_WITH_BATCH_DATE = (
    "(SELECT *, CAST(ingest_time AS DATE) AS batch_date FROM sensor_readings)"
)

SLIDING_AVERAGES = (
    f"SELECT * FROM {window_averages_sql(sliding_windows_sql('sensor_readings'))}"
)

ROLLING_AVERAGES = f"""
SELECT {READING_COLUMNS}, count(*) OVER w AS n_readings,
    avg(gear) OVER w AS avg_gear, avg(speed) OVER w AS avg_speed, avg(rpm) OVER w AS avg_rpm
FROM {READINGS_WITH_CAR_AND_TIME}
WINDOW w AS (PARTITION BY car_id ORDER BY epoch_us(event_time) RANGE 10000000 PRECEDING)
"""

FLEET_TREND = f"""
SELECT *, lag(avg_gear) OVER w AS lag_avg_gear, lag(avg_speed) OVER w AS lag_avg_speed,
    lag(avg_rpm) OVER w AS lag_avg_rpm
FROM (
    SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS n_readings,
        count(DISTINCT car_id) AS n_cars, avg(gear) AS avg_gear, avg(speed) AS avg_speed, avg(rpm) AS avg_rpm
    FROM {sliding_windows_sql("sensor_readings")} GROUP BY window_start
)
WINDOW w AS (ORDER BY window_start)
"""

SAME_CAR_ANOMALIES = f"SELECT * FROM {anomalies_sql('sensor_readings', SAME_CAR)}"

FLEET_ORDER_ANOMALIES = f"SELECT * FROM {anomalies_sql('sensor_readings', FLEET_ORDER)}"

TOPIC_ANOMALIES = f"SELECT * FROM {anomalies_sql(ENRICHED_TOPIC_READINGS, FLEET_ORDER)}"

INCIDENTS = f"""
WITH flagged AS (
    SELECT *, window_start > lag(window_end) OVER ({SAME_CAR}) AS starts
    FROM ({SAME_CAR_ANOMALIES}) WHERE car_id IS NOT NULL
), incidents AS (
    SELECT car_id, min(window_start) AS incident_start, max(window_end) AS incident_end, count(*) AS n_windows
    FROM (SELECT *, count(*) FILTER (starts) OVER ({SAME_CAR}) AS incident FROM flagged)
    GROUP BY car_id, incident
)
SELECT car_id, incident_start, incident_end, n_windows, count(*) AS n_readings,
    count(*) FILTER ({READING_ALERT_CONDITION}) AS n_alerts, max(speed) AS max_speed
FROM incidents JOIN sensor_readings USING (car_id)
WHERE event_time >= incident_start AND event_time < incident_end GROUP BY ALL
"""

ANOMALIES_BY_SETTING = f"""
WITH settings AS (
    SELECT 1e0 AS gear_step, speed_factor, 30e0 AS speed_floor, rpm_factor, 500e0 AS rpm_floor
    FROM (VALUES (1.05e0), (1.1e0), (1.2e0), (1.5e0)) s(speed_factor), (VALUES (1.1e0), (1.2e0), (1.5e0)) r(rpm_factor)
), compared AS (
    SELECT *, lag(avg_gear) OVER w AS gear_before, lag(avg_speed) OVER w AS speed_before,
        lag(avg_rpm) OVER w AS rpm_before
    FROM ({SLIDING_AVERAGES}) WINDOW w AS ({SAME_CAR})
)
SELECT settings.*, count(window_start) AS n_anomalies, count(DISTINCT car_id) AS n_cars
FROM settings LEFT JOIN compared ON avg_gear - gear_before > gear_step
    OR (avg_speed > speed_floor AND avg_speed > speed_before * speed_factor)
    OR (avg_rpm > rpm_floor AND avg_rpm > rpm_before * rpm_factor)
GROUP BY ALL
"""

_BATCH_AVERAGES = window_averages_sql(
    sliding_windows_sql(_READINGS_WITH_BATCH_DATE), "batch_date, car_id"
)

PER_BATCH_ANOMALIES = f"SELECT * FROM {anomaly_filter_sql(_BATCH_AVERAGES, f'PARTITION BY batch_date {FLEET_ORDER}')}"

CLOSED_WINDOWS = f"""
WITH cutoffs AS (
    SELECT batch_date, max(newest) OVER () AS last_cutoff,
        max(newest) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cutoff
    FROM (
        SELECT batch_date, date_trunc('millisecond', max(event_time)) - INTERVAL 10 SECOND AS newest
        FROM {_READINGS_WITH_BATCH_DATE} GROUP BY batch_date
    )
), counted AS (
    SELECT * FROM {sliding_windows_sql(_READINGS_WITH_BATCH_DATE)} JOIN cutoffs USING (batch_date)
    WHERE (cutoff IS NULL OR window_start + INTERVAL 10 SECOND > cutoff)
        AND window_start + INTERVAL 10 SECOND <= last_cutoff
)
SELECT * FROM {window_averages_sql("counted")}
"""

CLOSED_WINDOW_ANOMALIES = (
    f"SELECT * FROM {anomaly_filter_sql(f'({CLOSED_WINDOWS})', SAME_CAR)}"
)

CONFIRMED_ALERTS = f"""
SELECT {READING_COLUMNS}, window_start, window_end, avg_gear, avg_speed, avg_rpm
FROM sensor_readings JOIN ({SAME_CAR_ANOMALIES}) USING (car_id)
WHERE {READING_ALERT_CONDITION} AND window_start <= event_time AND event_time < window_end
"""
