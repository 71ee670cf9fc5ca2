"""Batch and streaming I/O for Parquet files and folders."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpulse import schemas
from roadpulse.sources.files import Files
from roadpulse.sources.workspace import write_parquet

TABLE_SCHEMAS = {
    "car_models": schemas.CAR_MODEL,
    "car_colors": schemas.CAR_COLOR,
    "cars": schemas.CAR,
    "car_changes": schemas.CAR_CHANGE,
    "sensor_readings": schemas.ARCHIVED_READING,
    "sensor_messages": schemas.TOPIC_RECORD,
    "enriched_messages": schemas.TOPIC_RECORD,
}

# By default, Spark ignores new files with a timestamp more than a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` (a file or folder) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but stream the table's existing files and any that are added later."""
    return stream_parquet(
        spark,
        f"{data_dir}/{name}.parquet",
        TABLE_SCHEMAS[name],
        maxFileAge=_MAX_FILE_AGE,
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or all existing and future files under a folder."""
    if Files(spark, path).is_file(path):
        # The file source only accepts folders and glob patterns, so pass a single file as a glob.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, "{" + name + "}")
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with ``schema``. ``limit(0)`` lets the optimizer prune it from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an output folder recursively. Return an empty DataFrame if nothing has been written yet."""
    if not Files(spark, path).exists(path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def overwrite_date_partitions(df: DataFrame, path: str, date_column: str) -> DataFrame:
    """Overwrite only the date partitions present in ``df`` and return the full table."""
    write_parquet(df, path, date_column, partitionOverwriteMode="dynamic")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class BatchFolder:
    """An append-only folder of named batches. Batch writes are atomic and idempotent."""

    path: str

    def write(
        self, df: DataFrame, name: str, *partition_cols: str, **options: str | int
    ) -> None:
        """Append the batch unless ``name`` already exists. Other arguments are passed to ``write_parquet``."""
        fs = Files(df.sparkSession, self.path)
        staging_path = f"{self.path}/_{name}"
        final_path = f"{self.path}/{name}"
        if not fs.exists(final_path):
            write_parquet(df, staging_path, *partition_cols, **options)
            fs.rename(staging_path, final_path)

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return read_folder(spark, self.path, schema)

    def stream(
        self, spark: SparkSession, schema: StructType | str, **options: str
    ) -> DataFrame:
        """Read the folder as a stream, creating it if it does not exist yet."""
        fs = Files(spark, self.path)
        if not fs.exists(self.path):
            fs.make_folder(self.path)
        return stream_parquet(spark, self.path, schema, **options)
