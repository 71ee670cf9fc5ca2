"""DuckDB reference queries for the expected output of the ``driving`` jobs."""

from roadpulse.plans.dimensions_sql import CAR_VERSIONS
from roadpulse.plans.shared_sql import (
    ALL_NOMINAL,
    READINGS_WITH_CAR_AND_TIME,
    CAR_MODEL_MAPPING,
    FINAL_WATERMARK,
    TRIPS,
)

_CAR_TIME_WINDOW = "WINDOW w AS (PARTITION BY car_id ORDER BY event_time)"


def _per_timestamp_sql(condition: str) -> str:
    return f"""(
        SELECT car_id, event_time, max(speed) AS speed, max(rpm) AS rpm
        FROM {READINGS_WITH_CAR_AND_TIME} WHERE {condition} GROUP BY car_id, event_time
    )"""


FINISHED_TRIPS = f"SELECT * EXCLUDE (n_alerts) FROM {TRIPS} WHERE trip_end + INTERVAL 300 SECOND <= {FINAL_WATERMARK}"

TRIPS_WITH_DRIVERS = f"""
SELECT DISTINCT t.car_id, trip_start, trip_end, n_readings, n_alerts, max_speed, driver_id
FROM {TRIPS} t LEFT JOIN ({CAR_VERSIONS}) v ON t.car_id = v.car_id
    AND (valid_from IS NULL OR valid_from <= trip_start) AND (valid_to IS NULL OR trip_start < valid_to)
"""

SIGNAL_LOSSES = f"""
SELECT car_id, event_time AS last_seen, speed AS last_speed FROM {_per_timestamp_sql("true")} {_CAR_TIME_WINDOW}
QUALIFY speed > 0 AND event_time + INTERVAL 60 SECOND < {FINAL_WATERMARK}
    AND coalesce(lead(event_time) OVER w > event_time + INTERVAL 60 SECOND, true)
"""

SPEEDING_EPISODES = f"""
WITH flagged AS (
    SELECT *, lag(speed) OVER w <= 120 OR event_time > lag(event_time) OVER w + INTERVAL 10 SECOND AS starts
    FROM {_per_timestamp_sql("speed IS NOT NULL")} {_CAR_TIME_WINDOW}
)
SELECT car_id, min(event_time) AS episode_start, max(event_time) AS episode_end,
    count(*) AS n_moments, max(speed) AS peak_speed
FROM (SELECT *, count(*) FILTER (starts) OVER w AS episode FROM flagged {_CAR_TIME_WINDOW})
WHERE speed > 120 GROUP BY car_id, episode
"""

HARSH_SPEED_CHANGES = f"""
WITH steps AS (
    SELECT *, lag(event_time) OVER w AS previous_time, lag(speed) OVER w AS previous_speed,
        epoch_us(event_time) - epoch_us(previous_time) AS micros,
        CAST(speed - previous_speed AS BIGINT) * 1000000 AS change
    FROM {_per_timestamp_sql("speed BETWEEN 0 AND 199")} {_CAR_TIME_WINDOW}
)
SELECT car_id, event_time, speed, previous_time, previous_speed, change / micros AS kmh_per_second,
    if(change < 0, 'braking', 'acceleration') AS kind
FROM steps WHERE micros BETWEEN 500000 AND 3000000 AND abs(change) > 12 * micros
"""

GEAR_SHIFTS = f"""
WITH steps AS (
    SELECT *, lag(gear) OVER w AS from_gear, lag(speed) OVER w AS speed_before, lag(rpm) OVER w AS rpm_before,
        epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS micros
    FROM (SELECT DISTINCT car_id, event_time, gear, speed, rpm FROM {READINGS_WITH_CAR_AND_TIME} WHERE {ALL_NOMINAL})
    WINDOW w AS (PARTITION BY car_id ORDER BY event_time, gear, speed, rpm)
)
SELECT model_id, from_gear, gear AS to_gear, count(*) AS n_shifts, count(DISTINCT car_id) AS n_cars,
    avg(speed_before) AS avg_speed_before, avg(rpm_before) AS avg_rpm_before
FROM steps JOIN {CAR_MODEL_MAPPING} USING (car_id)
WHERE gear <> from_gear AND micros BETWEEN 1 AND 3000000 GROUP BY ALL
"""

DISTANCE_AND_IDLING = f"""
WITH lasting AS (
    SELECT *, epoch_us(lead(event_time) OVER w) - epoch_us(event_time) AS micros,
        CASE WHEN micros <= 10000000 THEN micros / 1e6 ELSE 0 END AS seconds
    FROM {_per_timestamp_sql("speed BETWEEN 0 AND 199")} {_CAR_TIME_WINDOW}
)
SELECT car_id, CAST(event_time AS DATE) AS event_date, sum(speed * seconds) / 3600 AS distance_km,
    sum(if(speed > 0, seconds, 0)) AS moving_seconds, sum(if(speed = 0 AND rpm > 0, seconds, 0)) AS idle_seconds
FROM lasting GROUP BY ALL
"""

RESAMPLED_SECONDS = f"""
WITH seconds AS (
    SELECT car_id, date_trunc('second', event_time) AS second_start, count(*) AS n_readings,
        avg(speed) AS speed, avg(rpm) AS rpm
    FROM {READINGS_WITH_CAR_AND_TIME} WHERE speed BETWEEN 0 AND 199 AND rpm BETWEEN 0 AND 7999 GROUP BY ALL
), gaps AS (
    SELECT *, lead(speed) OVER w AS next_speed, lead(rpm) OVER w AS next_rpm,
        CAST(epoch(lead(second_start) OVER w) - epoch(second_start) AS BIGINT) AS gap
    FROM seconds WINDOW w AS (PARTITION BY car_id ORDER BY second_start) QUALIFY gap BETWEEN 2 AND 10
)
SELECT * FROM seconds
UNION ALL
SELECT car_id, second_start + to_seconds(step), 0,
    speed + (next_speed - speed) * step / gap, rpm + (next_rpm - rpm) * step / gap
FROM (SELECT *, unnest(range(1, gap)) AS step FROM gaps)
"""

# Weights of rows more than three hours old underflow to 0 in double precision.
SMOOTHED_SPEEDS = f"""
WITH used AS (
    SELECT *, epoch_us(event_time) AS micros FROM {READINGS_WITH_CAR_AND_TIME} WHERE speed BETWEEN 0 AND 199
), instants AS (
    SELECT car_id, event_time, micros, avg(speed) AS mean_speed FROM used GROUP BY ALL
), weighted AS (
    SELECT i.car_id, i.event_time, mean_speed,
        weighted_avg(speed, pow(0.5, (i.micros - used.micros) / 1e7)) AS smoothed
    FROM instants i JOIN used
        ON i.car_id = used.car_id AND i.micros - used.micros BETWEEN 0 AND 10800000000
    GROUP BY ALL
)
SELECT car_id, event_time, mean_speed, if(smoothed < 1e-6, 0, smoothed) AS smoothed_speed FROM weighted
"""
