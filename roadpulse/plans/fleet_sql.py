"""DuckDB reference queries for the values that the ``fleet`` jobs return or estimate."""

from roadpulse.plans.shared_sql import READINGS_WITH_CAR_AND_TIME, TRIPS

DAILY_CAR_ACTIVITY = """
WITH arrivals AS (SELECT *, CAST(ingest_time AS DATE) AS ingest_date FROM sensor_readings)
SELECT car_id, ingest_date, count(ingest_time) AS n_readings,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time,
    CAST(max(max(ingest_time)) OVER (PARTITION BY car_id ORDER BY ingest_date) AS DATE) AS last_heard_date
FROM (SELECT * FROM (SELECT DISTINCT car_id FROM cars), (SELECT DISTINCT ingest_date FROM arrivals))
LEFT JOIN arrivals USING (car_id, ingest_date)
GROUP BY car_id, ingest_date
"""

HOURLY_PEAKS = f"""
WITH trips AS {TRIPS}, candidates AS (
    SELECT trip_start AS instant FROM trips
    UNION
    SELECT unnest(generate_series(date_trunc('hour', trip_start), trip_end, INTERVAL 1 HOUR)) FROM trips
)
SELECT date_trunc('hour', instant) AS hour_start, count(*) AS peak_cars, instant AS peak_at
FROM candidates JOIN trips ON instant BETWEEN trip_start AND trip_end
GROUP BY instant
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_cars DESC, instant) = 1
"""

# The exact distinct counts that the sketches approximate.
EXACT_ACTIVE_CARS = f"""
SELECT grain, CASE grain WHEN 'all' THEN NULL ELSE date_trunc(grain, event_time) END AS period_start,
    count(*) AS n_readings, count(DISTINCT car_id) AS approx_cars
FROM {READINGS_WITH_CAR_AND_TIME}, (VALUES ('hour'), ('day'), ('all')) grains(grain) GROUP BY ALL
"""
