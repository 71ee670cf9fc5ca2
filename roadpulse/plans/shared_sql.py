"""DuckDB SQL fragments shared by the ``*_sql`` modules. They assume the session time zone is UTC."""

READING_COLUMNS = "event_id, event_time, car_id, speed, rpm, gear"
NAME_COLUMNS = "driver_id, brand_name, model_name, color_name"
ENRICHED_COLUMNS = f"{READING_COLUMNS}, {NAME_COLUMNS}, expected_gear"

EXPECTED_GEAR = "CAST(abs(CAST(speed AS BIGINT)) // 30 AS INTEGER)"
READING_ALERT_CONDITION = (
    f"coalesce(speed > 120 OR rpm > 6000 OR gear <> {EXPECTED_GEAR}, false)"
)
MESSAGE_ALERT_CONDITION = "(speed > 120 OR rpm > 6000 OR gear <> expected_gear)"
ALL_NOMINAL = (
    "(speed BETWEEN 0 AND 199 AND rpm BETWEEN 0 AND 7999 AND gear BETWEEN 1 AND 7)"
)

READINGS_WITH_CAR_AND_TIME = "(SELECT * FROM sensor_readings WHERE car_id IS NOT NULL AND event_time IS NOT NULL)"

CAR_MODEL_MAPPING = "(SELECT DISTINCT car_id, car_model AS model_id FROM cars WHERE car_model IS NOT NULL)"

FINAL_WATERMARK = f"(SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 10 SECOND FROM {READINGS_WITH_CAR_AND_TIME})"

LATEST_CHANGES = """(
    SELECT * FROM car_changes
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

UPDATED_CARS = f"""(
    SELECT DISTINCT * FROM cars WHERE car_id NOT IN (SELECT car_id FROM car_changes)
    UNION ALL
    SELECT car_id, driver_id, car_model, color_id FROM {LATEST_CHANGES} WHERE NOT removed
)"""


def epoch_second_sql(timestamp: str) -> str:
    """Build SQL that converts ``timestamp`` to Unix epoch seconds, rounded down."""
    return f"CAST(epoch(date_trunc('second', {timestamp})) AS BIGINT)"


def catalog(cars: str = "cars") -> str:
    """Build SQL that deduplicates ``cars`` and inner joins the model and color dimensions to add their names."""
    return f"""(
        SELECT c.* EXCLUDE (car_model), model_id, car_brand AS brand_name, m.car_model AS model_name, color_name
        FROM (SELECT DISTINCT * FROM {cars}) c
        JOIN car_models m ON c.car_model = m.model_id
        JOIN car_colors USING (color_id)
    )"""


def enriched_sql(readings: str, cars: str = "cars") -> str:
    """Build SQL that joins ``readings`` to the catalog of ``cars`` and adds ``expected_gear``."""
    return f"(SELECT *, {EXPECTED_GEAR} AS expected_gear FROM {readings} JOIN {catalog(cars)} USING (car_id))"


def _decoded_sql(
    table: str, string_fields: list[str], integer_fields: dict[str, str]
) -> str:
    field_exprs = [f"payload ->> '{name}' AS {name}" for name in string_fields] + [
        f"""CASE WHEN json_type(payload, '$.{name}') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> '{name}' AS {sql_type}) END AS {name}"""
        for name, sql_type in integer_fields.items()
    ]
    return f"""(
        SELECT *, try_cast(payload ->> 'event_time' AS TIMESTAMPTZ) AS event_time, {", ".join(field_exprs)}
        FROM (
            SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS payload
            FROM (SELECT *, try(decode(msg_value)) AS text FROM {table})
        )
    )"""


_READING_INTEGERS = {
    "car_id": "BIGINT",
    "speed": "INTEGER",
    "rpm": "INTEGER",
    "gear": "INTEGER",
}

SENSOR_TOPIC_READINGS = _decoded_sql("sensor_messages", ["event_id"], _READING_INTEGERS)

ENRICHED_TOPIC_READINGS = _decoded_sql(
    "enriched_messages",
    ["event_id", "brand_name", "model_name", "color_name"],
    {**_READING_INTEGERS, "driver_id": "BIGINT", "expected_gear": "INTEGER"},
)


def sliding_windows_sql(readings: str) -> str:
    """Build SQL that explodes each reading into its ten sliding windows, identified by ``window_start``."""
    return f"""(
        SELECT *, date_trunc('second', event_time) - to_seconds(unnest(range(10))) AS window_start
        FROM {readings} WHERE event_time IS NOT NULL
    )"""


def window_averages_sql(windowed_readings: str, group_keys: str = "car_id") -> str:
    """Build SQL that averages sensor values per key and window over the output of ``sliding_windows_sql``."""
    return f"""(
        SELECT {group_keys}, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS n_readings,
            sum(gear) / count(gear) AS avg_gear,
            sum(speed) / count(speed) AS avg_speed,
            sum(rpm) / count(rpm) AS avg_rpm
        FROM {windowed_readings} GROUP BY {group_keys}, window_start
    )"""


SAME_CAR = "PARTITION BY car_id ORDER BY window_start"
FLEET_ORDER = "ORDER BY car_id NULLS FIRST, window_start"


def anomaly_filter_sql(averages: str, window_spec: str) -> str:
    """Build SQL that keeps ``window_averages_sql`` rows that spike above the previous row in ``window_spec``."""
    return f"""(
        SELECT * EXCLUDE (n_readings),
            lag(avg_gear) OVER w AS lag_avg_gear,
            lag(avg_speed) OVER w AS lag_avg_speed,
            lag(avg_rpm) OVER w AS lag_avg_rpm
        FROM {averages}
        WINDOW w AS ({window_spec})
        QUALIFY avg_gear - lag_avg_gear > 1
            OR (avg_speed > 30 AND avg_speed > lag_avg_speed * 1.1e0)
            OR (avg_rpm > 500 AND avg_rpm > lag_avg_rpm * 1.2e0)
    )"""


def anomalies_sql(readings: str, window_spec: str) -> str:
    """Build SQL that finds anomalous sliding windows in ``readings``."""
    return anomaly_filter_sql(
        window_averages_sql(sliding_windows_sql(readings)), window_spec
    )


TRIPS = f"""(
    SELECT car_id, min(event_time) AS trip_start, max(event_time) AS trip_end, count(*) AS n_readings,
        avg(speed) AS avg_speed, max(speed) AS max_speed, max(rpm) AS max_rpm,
        count(*) FILTER ({READING_ALERT_CONDITION}) AS n_alerts
    FROM (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY car_id ORDER BY event_time) AS trip
        FROM (
            SELECT *, event_time > lag(event_time) OVER w + INTERVAL 300 SECOND AS starts
            FROM {READINGS_WITH_CAR_AND_TIME} WINDOW w AS (PARTITION BY car_id ORDER BY event_time)
        )
    )
    GROUP BY car_id, trip
)"""

PUBLISHED_READINGS = f"""(
    SELECT car_id || '_' || {epoch_second_sql("event_time")} AS event_id,
        date_trunc('millisecond', event_time) AS event_time, car_id, speed, rpm, gear
    FROM sensor_readings WHERE car_id IN (SELECT car_id FROM cars)
)"""
