"""DuckDB reference queries for the ``learning`` jobs that have a unique expected result."""

from roadpulse.plans.shared_sql import (
    ALL_NOMINAL,
    READINGS_WITH_CAR_AND_TIME,
    CAR_MODEL_MAPPING,
    READING_COLUMNS,
    SENSOR_TOPIC_READINGS,
    sliding_windows_sql,
    window_averages_sql,
)

RPM_REGRESSIONS = f"""
SELECT car_id, gear, count(*) AS n_readings, regr_slope(rpm, speed) AS slope,
    regr_intercept(rpm, speed) AS intercept, regr_r2(rpm, speed) AS r_squared
FROM sensor_readings WHERE car_id IS NOT NULL AND {ALL_NOMINAL} AND speed >= 20 AND rpm >= 1
GROUP BY car_id, gear HAVING count(*) >= 30 AND count(DISTINCT speed) > 1 AND count(DISTINCT rpm) > 1
"""

# The squared Mahalanobis distance is the sum of squares of successive standardised regression residuals.
UNUSUAL_WINDOW_CHANGES = f"""
WITH sound AS (SELECT * FROM {READINGS_WITH_CAR_AND_TIME} WHERE {ALL_NOMINAL}),
averages AS {window_averages_sql(sliding_windows_sql("sound"))},
changes AS (
    SELECT b.car_id, b.window_start, b.avg_gear - a.avg_gear AS gear_change,
        b.avg_speed - a.avg_speed AS speed_change, b.avg_rpm - a.avg_rpm AS rpm_change
    FROM averages a JOIN averages b
        ON a.car_id = b.car_id AND a.window_start + INTERVAL 1 SECOND = b.window_start
), centred AS (
    SELECT *, gear_change - avg(gear_change) OVER () AS x, speed_change - avg(speed_change) OVER () AS y,
        rpm_change - avg(rpm_change) OVER () AS z
    FROM changes
), without_x AS (
    SELECT *, y - regr_slope(y, x) OVER () * x AS y1, z - regr_slope(z, x) OVER () * x AS z1 FROM centred
), without_y AS (
    SELECT *, z1 - regr_slope(z1, y1) OVER () * y1 AS z2 FROM without_x WHERE isfinite(y1)
)
SELECT car_id, window_start, gear_change, speed_change, rpm_change,
    x * x / avg(x * x) OVER () + y1 * y1 / avg(y1 * y1) OVER () + z2 * z2 / avg(z2 * z2) OVER () AS score
FROM without_y QUALIFY isfinite(score) AND score > 16.27
"""

LEARNED_LIMIT_ALERTS = f"""
WITH placed AS (
    SELECT model_id, speed, rpm,
        cume_dist() OVER (PARTITION BY model_id ORDER BY speed) AS speed_share,
        cume_dist() OVER (PARTITION BY model_id ORDER BY rpm) AS rpm_share
    FROM sensor_readings JOIN {CAR_MODEL_MAPPING} USING (car_id)
    WHERE speed BETWEEN 0 AND 199 AND rpm BETWEEN 0 AND 7999
), learned AS (
    SELECT model_id, min(speed) FILTER (speed_share >= 0.99e0) AS top_speed,
        min(rpm) FILTER (rpm_share >= 0.99e0) AS top_rpm
    FROM placed GROUP BY model_id HAVING count(*) >= 100
)
SELECT msg_partition, msg_offset, model_id, {READING_COLUMNS},
    coalesce(top_speed, 120) AS speed_limit, coalesce(top_rpm, 6000) AS rpm_limit
FROM {SENSOR_TOPIC_READINGS} JOIN {CAR_MODEL_MAPPING} USING (car_id) LEFT JOIN learned USING (model_id)
WHERE speed > speed_limit OR rpm > rpm_limit
"""

INFERRED_MODELS = """
WITH usable AS (
    SELECT *, count(*) OVER (PARTITION BY car_id) AS n_readings FROM sensor_readings
    WHERE car_id IS NOT NULL AND speed BETWEEN 20 AND 199 AND rpm BETWEEN 1 AND 7999 AND gear BETWEEN 1 AND 7
), settled AS (
    SELECT car_id, min(model_id) AS model_id FROM cars LEFT JOIN car_models ON car_models.model_id = cars.car_model
    GROUP BY car_id HAVING count(DISTINCT car_models.model_id) = 1 AND count(car_models.model_id) = count(*)
), ratios AS (
    SELECT model_id, gear, sum(rpm) / sum(speed) AS ratio FROM usable JOIN settled USING (car_id) GROUP BY ALL
), fits AS (
    SELECT car_id, model_id, avg(abs(rpm - speed * ratio)) AS misfit FROM usable JOIN ratios USING (gear)
    GROUP BY car_id, model_id, n_readings HAVING count(*) = n_readings
)
SELECT * FROM (SELECT DISTINCT car_id, n_readings FROM usable ANTI JOIN settled USING (car_id) WHERE n_readings >= 30)
LEFT JOIN fits USING (car_id) QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY misfit, model_id) = 1
"""
