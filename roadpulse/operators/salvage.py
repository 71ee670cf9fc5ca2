"""Recover readings from messages rejected by the strict decoder.

Only unambiguous errors are repaired: an object wrapped in an array, a field name in the wrong case, or a quoted
number. The event id encodes the car id and epoch second, so it serves as a fallback for either and can be rebuilt
from both. Messages with conflicting values are never recovered.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    explode,
    get,
    lower,
    map_filter,
    map_values,
    regexp_extract,
    size,
    timestamp_seconds,
    try_parse_json,
    try_variant_get,
    unix_seconds,
    when,
)

from roadpulse import schemas
from roadpulse.functions.json_limits import enforce_parser_limits
from roadpulse.functions.payloads import car_second_key, parse_instant, decode_payload
from roadpulse.functions.rules import is_nominal
from roadpulse.operators.timeline import filter_with_car_and_time

_JSON_MAP_TYPE = "map<string, string>"
_INTEGER_PATTERN = r"^(-?\d+)(?:\.0+)?$"
_EVENT_ID_PATTERN = r"^(-?\d+)_(\d{1,10})$"


def recover_readings(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Recover complete, in-range readings from batch or streaming records, preserving the ``keep`` columns.

    Timestamps derived from the event id have only second precision. Sensor values are never imputed. The event id
    is a fallback only for a car id or timestamp that is missing or has no digits; any other value must match it.
    Fields whose names differ only by case must also have matching values.
    """
    payload = try_parse_json(enforce_parser_limits(decode_payload()))
    wrapped = try_variant_get(payload, "$", f"array<{_JSON_MAP_TYPE}>")
    fields = coalesce(
        try_variant_get(payload, "$", _JSON_MAP_TYPE),
        when(size(wrapped) == 1, get(wrapped, 0)),
    )
    event_id = _first_field_value("event_id")
    car_from_id, second_from_id = (
        regexp_extract(event_id, _EVENT_ID_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    car_id = _parse_integer_field("car_id")
    event_time = parse_instant(_first_field_value("event_time"))
    conflicts = [
        *(size(_field_values(name)) > 1 for name in schemas.READING.names),
        _conflicts_with_event_id("car_id", car_id, car_from_id),
        _conflicts_with_event_id(
            "event_time", unix_seconds(event_time), second_from_id
        ),
    ]
    # As in ``decode``, the generator blocks predicate pushdown so later filters do not reparse the payload.
    parsed = records.select(*keep, explode(array(fields)).alias("_fields"))
    readings = parsed.where(~reduce(operator.or_, conflicts)).select(
        *keep,
        event_id.alias("event_id"),
        coalesce(event_time, timestamp_seconds(second_from_id)).alias("event_time"),
        coalesce(car_id, car_from_id).alias("car_id"),
        *(_parse_integer_field(sensor).alias(sensor) for sensor in schemas.SENSORS),
    )
    return (
        filter_with_car_and_time(readings)
        .where(is_nominal(*schemas.SENSORS))
        .withColumn("event_id", coalesce("event_id", car_second_key("event_time")))
        .select(*keep, *schemas.READING.names)
    )


def _field_values(name: str) -> Column:
    """Return the distinct non-null values of a field, matching keys case-insensitively."""
    matching_fields = map_filter("_fields", lambda key, _: lower(key) == name)
    return array_distinct(array_compact(map_values(matching_fields)))


def _first_field_value(name: str) -> Column:
    return get(_field_values(name), 0)


def _conflicts_with_event_id(name: str, value: Column, expected: Column) -> Column:
    """Check whether a field contains a digit but differs from the value encoded in the event id."""
    return (
        _first_field_value(name).rlike(r"\d").eqNullSafe(True)
        & expected.isNotNull()
        & ~value.eqNullSafe(expected)
    )


def _parse_integer_field(name: str) -> Column:
    return regexp_extract(_first_field_value(name), _INTEGER_PATTERN, 1).try_cast(
        schemas.READING[name].dataType
    )
