"""DuckDB reference queries for the expected output of the ``enrichment`` jobs."""

from roadpulse.plans.dimensions_sql import CAR_VERSIONS
from roadpulse.plans.shared_sql import (
    UPDATED_CARS,
    ENRICHED_COLUMNS,
    EXPECTED_GEAR,
    READINGS_WITH_CAR_AND_TIME,
    NAME_COLUMNS,
    READING_COLUMNS,
    ENRICHED_TOPIC_READINGS,
    SENSOR_TOPIC_READINGS,
    catalog,
    enriched_sql,
)

ENRICHED_MESSAGES = (
    f"SELECT {ENRICHED_COLUMNS} FROM {enriched_sql(SENSOR_TOPIC_READINGS)}"
)

ENRICHED_IN_TWO_RUNS = f"""
WITH first_day AS (SELECT CAST(min(msg_time) AS DATE) FROM sensor_messages)
SELECT 1 AS run_number, msg_partition, msg_offset, {ENRICHED_COLUMNS}
FROM {enriched_sql(SENSOR_TOPIC_READINGS)} WHERE CAST(msg_time AS DATE) = (FROM first_day)
UNION ALL
SELECT 2, msg_partition, msg_offset, {ENRICHED_COLUMNS}
FROM {enriched_sql(SENSOR_TOPIC_READINGS, UPDATED_CARS)} WHERE CAST(msg_time AS DATE) > (FROM first_day)
"""

DEFERRED_MESSAGES = f"""
SELECT msg_partition, msg_offset, model_id IS NOT NULL AS recovered, {READING_COLUMNS}, {NAME_COLUMNS},
    CASE WHEN recovered THEN {EXPECTED_GEAR} END AS expected_gear
FROM {SENSOR_TOPIC_READINGS} LEFT JOIN {catalog(UPDATED_CARS)} USING (car_id)
WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT car_id FROM {catalog()})
"""

ENRICHED_ARCHIVE = f"""
SELECT {ENRICHED_COLUMNS}, CAST(event_time AS DATE) AS event_date FROM {enriched_sql("sensor_readings")}
"""

ENRICHED_AS_OF = f"""
SELECT {ENRICHED_COLUMNS}, valid_from FROM {enriched_sql(READINGS_WITH_CAR_AND_TIME, f"({CAR_VERSIONS})")}
WHERE (valid_from IS NULL OR valid_from <= event_time) AND (valid_to IS NULL OR event_time < valid_to)
"""

LATEST_READINGS = f"""
SELECT {ENRICHED_COLUMNS} FROM {ENRICHED_TOPIC_READINGS} WHERE car_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY car_id ORDER BY event_time DESC, msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
"""

ENRICHMENT_COUNT_MISMATCHES = f"""
WITH counted AS (
    SELECT car_id, n_in, n_in * (SELECT count(*) FROM {catalog()} k WHERE k.car_id = r.car_id) AS n_out
    FROM (SELECT car_id, count(*) AS n_in FROM sensor_readings GROUP BY car_id) r
)
SELECT car_id,
    CASE
        WHEN car_id IS NULL THEN 'no_car_id'
        WHEN car_id NOT IN (SELECT car_id FROM cars) THEN 'unknown_car'
        WHEN n_out = 0 THEN 'broken_lookup'
        ELSE 'multiplied'
    END AS reason,
    n_in, n_out
FROM counted WHERE n_out <> n_in
"""

STALE_MESSAGES = f"""
WITH compared AS (
    SELECT msg_partition, msg_offset, m.car_id, speed, expected_gear, count(k.car_id) AS n_rows,
        bool_or(
            (m.brand_name, m.model_name, m.color_name)
            IS NOT DISTINCT FROM (k.brand_name, k.model_name, k.color_name)
        ) AS vehicle_fits,
        bool_or(
            (m.brand_name, m.model_name, m.color_name, m.driver_id)
            IS NOT DISTINCT FROM (k.brand_name, k.model_name, k.color_name, k.driver_id)
        ) AS driver_fits
    FROM {ENRICHED_TOPIC_READINGS} m LEFT JOIN {catalog()} k ON m.car_id = k.car_id
    WHERE m.car_id IS NOT NULL GROUP BY ALL
)
SELECT msg_partition, msg_offset, car_id,
    CASE
        WHEN n_rows = 0 THEN 'unknown_car'
        WHEN NOT vehicle_fits THEN 'stale_vehicle'
        WHEN NOT driver_fits THEN 'stale_driver'
        WHEN expected_gear <> {EXPECTED_GEAR} THEN 'wrong_expected_gear'
    END AS finding
FROM compared WHERE finding IS NOT NULL
"""

CORRECTED_MESSAGES = f"""
WITH stale AS (
    SELECT msg_partition, msg_offset, finding, {READING_COLUMNS}
    FROM {ENRICHED_TOPIC_READINGS} JOIN ({STALE_MESSAGES}) USING (msg_partition, msg_offset, car_id)
)
SELECT msg_partition, msg_offset, finding, {ENRICHED_COLUMNS} FROM {enriched_sql("stale")}
"""
