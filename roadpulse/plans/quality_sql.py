"""DuckDB SQL equivalents of the jobs in ``quality``."""

from roadpulse.plans.shared_sql import (
    ALL_NOMINAL,
    CAR_MODEL_MAPPING,
    READING_COLUMNS,
    SENSOR_TOPIC_READINGS,
)

_BOTH_TOPICS = """(
    SELECT 'sensor_messages' AS topic, * FROM sensor_messages
    UNION ALL
    SELECT 'enriched_messages', * FROM enriched_messages
)"""

OFFSET_GAPS = f"""
SELECT topic, msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS n_missing, lag(msg_time) OVER w AS time_before, msg_time AS time_after
FROM {_BOTH_TOPICS}
WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
"""

HOURLY_LOAD = f"""
SELECT topic, date_trunc('hour', msg_time) AS hour_start, count(*) AS n_records,
    CAST(coalesce(sum(octet_length(msg_key)), 0) + coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS n_bytes,
    max(in_minute) AS peak_per_minute, max(in_partition) AS partition_peak_per_minute
FROM (
    SELECT *, count(*) OVER (PARTITION BY topic, date_trunc('minute', msg_time)) AS in_minute,
        count(*) OVER (PARTITION BY topic, date_trunc('minute', msg_time), msg_partition) AS in_partition
    FROM {_BOTH_TOPICS}
)
GROUP BY ALL
"""

FIELD_PROFILE = f"""
WITH fields AS (
    SELECT msg_time, key AS field_name,
        CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type)
        END AS json_kind
    FROM {SENSOR_TOPIC_READINGS}, json_each(payload)
)
SELECT field_name, json_kind, count(*) AS n_messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    (json_kind = 'string' AND field_name IN ('event_id', 'event_time'))
        OR (json_kind = 'number' AND field_name IN ('car_id', 'speed', 'rpm', 'gear')) AS is_declared
FROM fields GROUP BY field_name, json_kind
"""

LATENESS_LOSSES = """
WITH late AS (
    SELECT car_id,
        max(epoch_us(event_time)) OVER (
            ORDER BY epoch_us(ingest_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - epoch_us(event_time) AS micros
    FROM sensor_readings WHERE event_time IS NOT NULL
)
SELECT allowance_seconds, count(micros) AS n_late, count(DISTINCT car_id) AS n_cars,
    count(micros) / (SELECT nullif(count(*), 0) FROM late) AS late_share
FROM (VALUES (0), (1), (10), (60), (600), (3600), (86400)) a(allowance_seconds)
LEFT JOIN late ON micros > CAST(allowance_seconds AS BIGINT) * 1000000
GROUP BY allowance_seconds
"""

FAULTY_CLOCKS = """
WITH offsets AS (
    SELECT car_id, CAST(ingest_time AS DATE) AS ingest_date,
        CAST(ceil((epoch_us(event_time) - epoch_us(ingest_time)) / 1e6) AS BIGINT) AS seconds, count(*) AS n
    FROM sensor_readings WHERE car_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), days AS (
    SELECT car_id, ingest_date, seconds < -365 * 86400 AS is_reset, CAST(sum(n) AS BIGINT) AS n_readings,
        last(seconds ORDER BY n, seconds) AS offset_seconds
    FROM offsets GROUP BY car_id, ingest_date, is_reset HAVING is_reset OR n_readings >= 20
)
SELECT * EXCLUDE (is_reset),
    CASE WHEN is_reset THEN 'reset' WHEN offset_seconds > 0 THEN 'ahead' ELSE 'behind' END AS fault
FROM days d
WHERE is_reset OR offset_seconds > 2 OR offset_seconds < -2
    AND (SELECT count(*) FROM days WHERE car_id = d.car_id AND abs(offset_seconds - d.offset_seconds) <= 1) > 1
"""

FEED_QUALITY = f"""
SELECT car_id, count(*) AS n_rows, count(*) - count(DISTINCT ({READING_COLUMNS})) AS n_repeats,
    count(DISTINCT event_id) FILTER (n_variants > 1) AS n_clashing_ids,
    count(*) FILTER (
        event_id IS NULL OR event_time IS NULL OR car_id IS NULL
        OR speed IS NULL OR rpm IS NULL OR gear IS NULL
    ) AS n_incomplete,
    count(*) FILTER (NOT {ALL_NOMINAL}) AS n_out_of_range,
    count(*) FILTER (event_time > ingest_time) AS n_clock_ahead,
    count(*) FILTER (ingest_time > event_time + INTERVAL 10 SECOND) AS n_delayed
FROM (
    SELECT *, count(DISTINCT ({READING_COLUMNS})) OVER (PARTITION BY car_id, event_id) AS n_variants
    FROM sensor_readings
)
GROUP BY car_id
"""

NOISY_CARS = """
SELECT CAST(ingest_time AS DATE) AS ingest_date, car_id,
    CAST(sum(count(*)) OVER (PARTITION BY ingest_date) AS BIGINT) AS n_day_rows, count(*) AS approx_rows
FROM sensor_readings WHERE car_id IS NOT NULL GROUP BY ingest_date, car_id
QUALIFY approx_rows * 100 > n_day_rows
"""

STUCK_RUNS = """
WITH points AS (
    SELECT DISTINCT car_id, event_time, speed, rpm FROM sensor_readings
    WHERE car_id IS NOT NULL AND event_time IS NOT NULL AND speed IS NOT NULL AND rpm IS NOT NULL
), flagged AS (
    SELECT *, speed <> lag(speed) OVER w OR rpm <> lag(rpm) OVER w
        OR event_time > lag(event_time) OVER w + INTERVAL 10 SECOND AS starts
    FROM points WINDOW w AS (PARTITION BY car_id ORDER BY event_time, speed, rpm)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY car_id ORDER BY event_time, speed, rpm) AS run
    FROM flagged
)
SELECT car_id, min(event_time) AS run_start, max(event_time) AS run_end, speed, rpm, count(*) AS n_readings
FROM numbered WHERE speed > 0 GROUP BY car_id, run, speed, rpm HAVING count(*) >= 10
"""

SPEED_DRIFT = f"""
WITH speeds AS (
    SELECT model_id, CAST(event_time AS DATE) AS event_date, speed, count(*) AS n
    FROM sensor_readings JOIN {CAR_MODEL_MAPPING} USING (car_id)
    WHERE event_time IS NOT NULL AND speed BETWEEN 0 AND 199 GROUP BY ALL
), shares AS (
    SELECT model_id, event_date, level, CAST(sum(n) AS BIGINT) AS n_readings,
        sum(if(speed <= level, n, 0)) / sum(n) AS share
    FROM speeds, range(200) levels(level) GROUP BY ALL
), paired AS (
    SELECT *, lag(event_date) OVER w AS previous_date, lag(n_readings) OVER w AS n_previous,
        abs(share - lag(share) OVER w) AS difference
    FROM shares WINDOW w AS (PARTITION BY model_id, level ORDER BY event_date)
)
SELECT model_id, event_date, previous_date, n_readings, n_previous, max(difference) AS drift
FROM paired WHERE previous_date IS NOT NULL GROUP BY ALL
"""

RPM_OUTLIERS = f"""
WITH placed AS (
    SELECT *, cume_dist() OVER (PARTITION BY model_id, gear, speed // 10 ORDER BY rpm) AS share
    FROM sensor_readings JOIN {CAR_MODEL_MAPPING} USING (car_id) WHERE {ALL_NOMINAL}
)
SELECT {READING_COLUMNS}, model_id,
    min(rpm) FILTER (share >= 0.25) OVER w AS rpm_q1, min(rpm) FILTER (share >= 0.75) OVER w AS rpm_q3
FROM placed WINDOW w AS (PARTITION BY model_id, gear, speed // 10)
QUALIFY count(*) OVER w >= 20
    AND (rpm_q1 - rpm > 3 * (rpm_q3 - rpm_q1) OR rpm - rpm_q3 > 3 * (rpm_q3 - rpm_q1))
"""
