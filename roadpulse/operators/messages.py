"""Serialize and deserialize keyed JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    get,
    octet_length,
    substring_index,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from roadpulse import schemas
from roadpulse.functions import payloads
from roadpulse.functions.json_limits import enforce_parser_limits
from roadpulse.functions.rules import any_null, is_nominal

VALID = "ok"


def decode(
    records: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each record's JSON ``msg_value`` into one row of ``schema`` fields, preserving the ``keep`` columns.

    Malformed payloads never fail the job. Missing fields and fields of the wrong type are null. If the payload
    is not a complete UTF-8 JSON object, all parsed fields are null.
    """
    return _decode(records, schema, keep).drop("is_object")


def _decode(records: DataFrame, schema: StructType, keep: Sequence[str]) -> DataFrame:
    timestamp_cols = [
        field.name for field in schema if field.dataType == TimestampType()
    ]
    raw_fields = [
        StructField(field.name, StringType()) if field.name in timestamp_cols else field
        for field in schema
    ]
    parsed = col("_parsed")
    fields = [
        (
            payloads.parse_instant(parsed[name])
            if name in timestamp_cols
            else parsed[name]
        ).alias(name)
        for name in schema.names
    ]
    return (
        # Project the text as a separate column so UTF-8 validation runs once instead of at every reference.
        records.select(*keep, payloads.decode_payload().alias("_text"))
        .select(*keep, enforce_parser_limits(col("_text")).alias("_text"))
        # The generator blocks predicate pushdown. Without it, each filter condition would reparse the JSON.
        .select(
            *keep,
            explode_outer(payloads.parse_json_object(col("_text"), raw_fields)).alias(
                "_parsed"
            )
        )
        .select(*keep, *fields, parsed.isNotNull().alias("is_object"))
    )


def validate(records: DataFrame) -> DataFrame:
    """Decode sensor topic records and add a ``verdict``: ``ok`` or the first validation failure."""
    validation_status = (
        when(zeroifnull(octet_length("msg_value")) == 0, "empty")
        .when(~col("is_object"), "unreadable")
        .when(any_null("event_id", "event_time", "car_id"), "missing_identity")
        .when(any_null(*schemas.SENSORS), "missing_value")
        .when(~is_nominal(*schemas.SENSORS), "out_of_range")
        .otherwise(VALID)
    )
    decoded = _decode(records, schemas.READING, keep=schemas.TOPIC_RECORD.names)
    return decoded.withColumn("verdict", validation_status).drop("is_object")


def sensor_messages(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Serialize readings of registered cars, keyed by a new event id derived from the car id and second."""
    registered = readings.join(cars.select("car_id"), "car_id", "left_semi")
    with_event_id = registered.withColumn(
        "event_id", payloads.car_second_key("event_time")
    )
    return _to_messages(
        with_event_id, col("event_id"), payloads.to_payload(schemas.READING.names)
    )


def enriched_messages(enriched: DataFrame) -> DataFrame:
    """Serialize all columns, keyed by event id, preserving any sub-millisecond precision in ``event_time``."""
    needs_micros = unix_micros("event_time") % 1000 != 0
    micros_payload = payloads.to_payload(enriched.columns, payloads.MICROSECOND_FORMAT)
    payload = when(needs_micros, micros_payload).otherwise(
        payloads.to_payload(enriched.columns)
    )
    return _to_messages(enriched, col("event_id"), payload)


def to_alert_messages(alerts: DataFrame) -> DataFrame:
    """Serialize alerts, keyed by event id, with ``car_id`` and ``signal_time`` metadata columns."""
    return _to_signal_messages(alerts, col("event_id"), "event_time")


def to_anomaly_messages(anomalies: DataFrame) -> DataFrame:
    """Serialize anomalies, keyed by car and window start, with ``car_id`` and ``signal_time`` metadata columns."""
    return _to_signal_messages(
        anomalies, payloads.car_second_key("window_start"), "window_start"
    )


def extract_car_ids(records: DataFrame) -> DataFrame:
    """Extract ``car_id`` from each car-and-second message key, parsing the payload only if there is no usable key."""
    id_from_key = substring_index(col("msg_key").cast("string"), "_", 1).try_cast(
        "long"
    )
    text = enforce_parser_limits(payloads.decode_payload())
    id_from_payload = get(
        payloads.parse_json_object(text, [schemas.READING["car_id"]]), 0
    )["car_id"]
    return records.select(coalesce(id_from_key, id_from_payload).alias("car_id"))


def as_text(records: DataFrame) -> DataFrame:
    """Return the key and value of each record cast to strings."""
    return records.select(
        col("msg_key").cast("string"), col("msg_value").cast("string")
    )


def _to_signal_messages(signals: DataFrame, key: Column, time_col: str) -> DataFrame:
    metadata_cols = col("car_id"), col(time_col).alias("signal_time")
    return _to_messages(
        signals, key, payloads.to_payload(signals.columns), *metadata_cols
    )


def _to_messages(
    df: DataFrame, key: Column, payload: Column, *metadata_cols: Column
) -> DataFrame:
    return df.select(key.alias("msg_key"), payload.alias("msg_value"), *metadata_cols)
