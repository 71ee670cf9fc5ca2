"""DuckDB reference queries for the jobs in ``alerts``."""

from roadpulse.plans.shared_sql import (
    ENRICHED_COLUMNS,
    EXPECTED_GEAR,
    READINGS_WITH_CAR_AND_TIME,
    MESSAGE_ALERT_CONDITION,
    CAR_MODEL_MAPPING,
    READING_ALERT_CONDITION,
    READING_COLUMNS,
    ENRICHED_TOPIC_READINGS,
    enriched_sql,
)

_REASON_COUNTS = """
    count(*) FILTER (speed > 120) AS n_speeding,
    count(*) FILTER (rpm > 6000) AS n_over_rev,
    count(*) FILTER (gear <> expected_gear) AS n_wrong_gear
"""

TOPIC_ALERTS = f"SELECT {ENRICHED_COLUMNS} FROM {ENRICHED_TOPIC_READINGS} WHERE {MESSAGE_ALERT_CONDITION}"

ARCHIVE_ALERTS = f"SELECT {ENRICHED_COLUMNS} FROM {enriched_sql('sensor_readings')} WHERE {MESSAGE_ALERT_CONDITION}"

ALERT_LOG = f"""
SELECT
    row_number() OVER (
        ORDER BY car_id NULLS FIRST, event_time NULLS FIRST, event_id NULLS FIRST,
            speed NULLS FIRST, rpm NULLS FIRST, gear NULLS FIRST
    ) AS line_number,
    {READING_COLUMNS},
    coalesce(speed > 120, false) AS is_speeding,
    coalesce(rpm > 6000, false) AS is_over_rev,
    coalesce(gear <> {EXPECTED_GEAR}, false) AS is_wrong_gear
FROM sensor_readings WHERE {READING_ALERT_CONDITION}
"""

QUARTER_HOUR_COUNTS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS period_start, brand_name, color_name,
    count(*) AS n_alerts, {_REASON_COUNTS}, max(speed) AS max_speed, max(rpm) AS max_rpm
FROM ({TOPIC_ALERTS}) WHERE event_time IS NOT NULL GROUP BY ALL
"""

NOTIFICATIONS = f"""
WITH RECURSIVE instants AS MATERIALIZED (
    SELECT car_id, event_time, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY car_id ORDER BY event_time) AS n_so_far
    FROM {READINGS_WITH_CAR_AND_TIME} WHERE {READING_ALERT_CONDITION} GROUP BY car_id, event_time
), steps AS MATERIALIZED (
    SELECT a.car_id, a.event_time, b.event_time AS next_time
    FROM instants a ASOF JOIN instants b
        ON a.car_id = b.car_id AND a.event_time + INTERVAL 60 SECOND <= b.event_time
), notified AS (
    SELECT car_id, min(event_time) AS event_time FROM instants GROUP BY car_id
    UNION ALL
    SELECT car_id, next_time FROM notified JOIN steps USING (car_id, event_time)
)
SELECT car_id, event_time AS notified_at,
    CAST(n_so_far - n - lag(n_so_far, 1, 0) OVER w AS BIGINT) AS n_suppressed
FROM notified JOIN instants USING (car_id, event_time)
WINDOW w AS (PARTITION BY car_id ORDER BY event_time)
"""

ALERT_RATES = f"""
SELECT CASE grouping(brand_name, model_name) WHEN 0 THEN 'model' WHEN 1 THEN 'brand' ELSE 'fleet' END AS grain,
    brand_name, model_name, count(*) AS n_readings, count(DISTINCT car_id) AS n_cars, {_REASON_COUNTS},
    count(*) FILTER ({MESSAGE_ALERT_CONDITION}) AS n_alerts, n_alerts / n_readings AS alert_share
FROM {enriched_sql("sensor_readings")} GROUP BY ROLLUP (brand_name, model_name) HAVING count(*) > 0
"""

ALERTS_BY_SETTING = f"""
WITH settings AS (
    SELECT * FROM
        (VALUES (100), (110), (120), (130), (140)) s(speed_limit),
        (VALUES (5000), (5500), (6000), (6500), (7000)) r(rpm_limit),
        (VALUES (0), (1), (2)) g(gear_slack)
)
SELECT speed_limit, rpm_limit, gear_slack, count(ingest_time) AS n_alerts, count(DISTINCT car_id) AS n_cars
FROM settings LEFT JOIN sensor_readings
    ON speed > speed_limit OR rpm > rpm_limit OR abs(CAST(gear AS BIGINT) - {EXPECTED_GEAR}) > gear_slack
GROUP BY ALL
"""

GEAR_USAGE = f"""
SELECT model_id, speed // 30 AS expected_gear, count(*) AS n_readings,
    {", ".join(f"count(*) FILTER (gear = {gear}) AS gear_{gear}" for gear in range(1, 8))},
    count(*) FILTER (gear IS NULL OR gear NOT BETWEEN 1 AND 7) AS gear_other,
    avg(CAST(gear <> speed // 30 AS INTEGER)) AS mismatch_share
FROM sensor_readings JOIN {CAR_MODEL_MAPPING} USING (car_id)
WHERE speed BETWEEN 0 AND 199 GROUP BY ALL
"""

DRIVER_SCORES = f"""
SELECT *, CASE WHEN n_readings > 0 THEN rank() OVER (ORDER BY alert_share DESC NULLS LAST) END AS risk_rank
FROM (
    SELECT driver_id, count(DISTINCT car_id) AS n_cars, count(ingest_time) AS n_readings,
        count(*) FILTER ({READING_ALERT_CONDITION}) AS n_alerts, n_alerts / nullif(n_readings, 0) AS alert_share
    FROM (SELECT DISTINCT car_id, driver_id FROM cars WHERE driver_id IS NOT NULL)
    LEFT JOIN sensor_readings USING (car_id)
    GROUP BY driver_id
)
"""

TOP_SPEEDERS = f"""
SELECT event_date, brand_name, CAST(row_number() OVER w AS INTEGER) AS place,
    driver_id, speeding_seconds, peak_speed
FROM (
    SELECT CAST(event_time AS DATE) AS event_date, brand_name, driver_id,
        count(DISTINCT date_trunc('second', event_time)) AS speeding_seconds, max(speed) AS peak_speed
    FROM {ENRICHED_TOPIC_READINGS} WHERE driver_id IS NOT NULL AND event_time IS NOT NULL AND speed > 120 GROUP BY ALL
)
WINDOW w AS (PARTITION BY event_date, brand_name ORDER BY speeding_seconds DESC, peak_speed DESC, driver_id)
QUALIFY place <= 3
"""
