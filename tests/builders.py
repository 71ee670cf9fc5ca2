"""Helpers for building test rows, DataFrames and Parquet files."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse import schemas
from roadpulse.sources.tables import TABLE_SCHEMAS, stream_parquet

START = datetime(2024, 1, 1, tzinfo=UTC)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_reading(
    car_id, second, speed=60, rpm=2000, gear=2, event_id="e", arrived=None
) -> dict:
    """Build a reading with event time ``at(second)``. The default values trigger no alerts."""
    return {
        "event_id": event_id,
        "event_time": at(second),
        "car_id": car_id,
        "speed": speed,
        "rpm": rpm,
        "gear": gear,
        "ingest_time": at((second or 0) if arrived is None else arrived),
    }


def make_car(car_id, driver_id=100, car_model=1, color_id=1) -> dict:
    return {
        "car_id": car_id,
        "driver_id": driver_id,
        "car_model": car_model,
        "color_id": color_id,
    }


def make_car_change(change_id, second, car_id, removed=False, **attributes) -> dict:
    return {
        "change_id": change_id,
        "changed_at": at(second),
        "removed": removed,
        **make_car(car_id, **attributes),
    }


def make_topic_record(
    offset: int, value: dict | bytes | None, partition: int = 0, second: float = 0
) -> dict:
    """Build a topic record. A dict value is serialized as JSON; bytes are passed through unchanged."""
    if isinstance(value, dict):
        fields = {
            name: field
            for name, field in value.items()
            if field is not None and name != "ingest_time"
        }
        value = json.dumps(
            fields, default=datetime.isoformat, ensure_ascii=False
        ).encode()
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": at(second),
        "msg_value": value,
    }


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    nullable_schema = pa.schema(
        [field.with_nullable(True) for field in to_arrow_schema(schema)]
    )
    return pa.Table.from_pylist(rows, nullable_schema)


def frame(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.ARCHIVED_READING
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    table = df.select(*columns or df.columns).toArrow()
    sorted_table = table.sort_by(
        [(name, "ascending") for name in table.column_names], null_placement="at_start"
    )
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


class Inbox:
    """A streaming source directory that tests append to one Parquet file at a time."""

    def __init__(self, folder: Path, schema: StructType = schemas.ARCHIVED_READING):
        folder.mkdir(parents=True)
        self._folder = folder
        self._schema = schema

    def add(self, *rows: dict) -> None:
        file_index = len(list(self._folder.iterdir()))
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_path = self._folder / f"_{file_index}.parquet"
        pq.write_table(to_arrow_table(list(rows), self._schema), temp_path)
        temp_path.rename(self._folder / f"{file_index}.parquet")

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, str(self._folder), self._schema)
