"""Message keys and JSON payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    unix_seconds,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

MILLISECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# ISO 8601 timestamp with optional fractional seconds, followed by Z or a UTC offset.
_INSTANT_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)$"
)

# Spark populates this column both for malformed JSON and for field type mismatches.
_CORRUPT_RECORD_COLUMN = "_rejected"
_STRICT_JSON = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def car_second_key(timestamp_col: str) -> Column:
    """Build the message key ``<car_id>_<epoch seconds>``, or null if the car id or timestamp is null."""
    return concat(
        col("car_id").cast("string"),
        lit("_"),
        unix_seconds(timestamp_col).cast("string"),
    )


def to_payload(
    columns: Sequence[str], timestamp_format: str = MILLISECOND_FORMAT
) -> Column:
    """Serialize the columns to a compact JSON object, with UTC timestamps and null fields omitted."""
    return to_json(
        struct(*columns), {"timestampFormat": timestamp_format, "timeZone": "UTC"}
    )


def decode_payload(value_col: str = "msg_value") -> Column:
    """Decode a binary payload to a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col(value_col).cast("string"))


def parse_json_object(json_text: Column, fields: Sequence[StructField]) -> Column:
    """Parse top-level fields into a single-struct array, or an empty array if the input is not a valid JSON object.

    Missing fields and type mismatches become null. Spark flags both type mismatches and malformed JSON as corrupt, and
    returns partial results for both. To distinguish them, corrupt records are parsed again with no data fields.
    """

    def is_well_formed(parsed: Column) -> Column:
        corrupt = parsed[_CORRUPT_RECORD_COLUMN]
        return parsed.isNotNull() & (
            corrupt.isNull()
            | _parse_strict_json(corrupt, [])[_CORRUPT_RECORD_COLUMN].isNull()
        )

    return F.filter(array(_parse_strict_json(json_text, fields)), is_well_formed)


def _parse_strict_json(json_text: Column, fields: Sequence[StructField]) -> Column:
    return from_json(
        json_text,
        StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _STRICT_JSON,
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a time zone designator. Return null for any other input."""
    return when(text.rlike(_INSTANT_PATTERN), text.try_cast("timestamp"))
