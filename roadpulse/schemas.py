"""Schema definitions for tables and messages."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SENSORS = ("gear", "speed", "rpm")

CAR_MODEL = StructType(
    [
        StructField("model_id", LongType(), nullable=False),
        StructField("car_brand", StringType()),
        StructField("car_model", StringType()),
    ]
)

CAR_COLOR = StructType(
    [
        StructField("color_id", LongType(), nullable=False),
        StructField("color_name", StringType()),
    ]
)

# In the registry, car_model is a foreign key to model_id; in the model dimension it is the model name.
CAR = StructType(
    [
        StructField("car_id", LongType(), nullable=False),
        StructField("driver_id", LongType()),
        StructField("car_model", LongType()),
        StructField("color_id", LongType()),
    ]
)

CAR_CHANGE = StructType(
    [
        StructField("change_id", LongType(), nullable=False),
        StructField("changed_at", TimestampType(), nullable=False),
        *CAR,
        StructField("removed", BooleanType(), nullable=False),
    ]
)

READING = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("car_id", LongType()),
        StructField("speed", IntegerType()),
        StructField("rpm", IntegerType()),
        StructField("gear", IntegerType()),
    ]
)

# The reading fields required for window aggregations.
MEASUREMENT = READING[1:]

ARCHIVED_READING = StructType([*READING, StructField("ingest_time", TimestampType())])

ENRICHED_READING = StructType(
    [
        *READING,
        StructField("driver_id", LongType()),
        StructField("brand_name", StringType()),
        StructField("model_name", StringType()),
        StructField("color_name", StringType()),
        StructField("expected_gear", IntegerType()),
    ]
)

WINDOW = StructType(
    [
        StructField("car_id", LongType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        *(StructField(f"avg_{sensor}", DoubleType()) for sensor in SENSORS),
    ]
)

ANOMALY = StructType(
    [*WINDOW, *(StructField(f"lag_avg_{sensor}", DoubleType()) for sensor in SENSORS)]
)

RECORD_POSITION = StructType(
    [
        StructField("msg_partition", LongType()),
        StructField("msg_offset", LongType()),
    ]
)

POSITION = tuple(RECORD_POSITION.names)

# Partition and offset are null for readings that were not archived from the topic.
ARCHIVED_RECORD = StructType([*ARCHIVED_READING, *RECORD_POSITION])

TOPIC_RECORD = StructType(
    [
        *RECORD_POSITION,
        StructField("msg_time", TimestampType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
    ]
)
