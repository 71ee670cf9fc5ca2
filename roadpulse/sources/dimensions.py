"""The car, model and color dimension tables, each stored as a plain Parquet folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadpulse import schemas
from roadpulse.functions.rules import any_null
from roadpulse.operators.registry import Dimensions, apply_changes
from roadpulse.sources.files import Files
from roadpulse.sources.tables import read_tables
from roadpulse.sources.workspace import write_parquet

# The _SUCCESS marker identifies a complete write of the car dimension, but some clusters disable it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def read_input_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Read the dimensions directly from the input tables, for batch jobs that do not need a stored copy."""
    registry, models, colors = read_tables(
        spark, data_dir, "cars", "car_models", "car_colors"
    )
    return Dimensions(registry.distinct(), models, colors)


class DimensionStore:
    """Loads and reads the ``cars``, ``car_models`` and ``car_colors`` tables under ``folder``.

    A new car dimension is fully written to a standby folder before it is copied over the old one. If a
    load or merge fails, one of the two copies is still complete, and ``cars`` returns that one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = Files(spark, folder)
        self.models_path = f"{folder}/car_models"
        self.colors_path = f"{folder}/car_colors"
        self.cars_path = f"{folder}/cars"
        self._standby_path = f"{folder}/cars_standby"

    def models(self) -> DataFrame:
        return self._spark.read.schema(schemas.CAR_MODEL).parquet(self.models_path)

    def colors(self) -> DataFrame:
        return self._spark.read.schema(schemas.CAR_COLOR).parquet(self.colors_path)

    def cars(self) -> DataFrame:
        return self._read_cars(
            self._standby_path if self._copy_is_unfinished() else self.cars_path
        )

    def read(self) -> Dimensions:
        """Read all three dimensions as currently stored. Call again after a load or merge."""
        return Dimensions(self.cars(), self.models(), self.colors())

    def load_lists(self, models: DataFrame, colors: DataFrame) -> None:
        """Overwrite the model and color dimensions, one file each. A null ID in either aborts both writes."""
        validated_by_path = {
            self.models_path: _enforce_schema(models, schemas.CAR_MODEL),
            self.colors_path: _enforce_schema(colors, schemas.CAR_COLOR),
        }
        for path, df in validated_by_path.items():
            write_parquet(df.coalesce(1), path)

    def load_cars(self, registry: DataFrame, n_files: int = 1) -> None:
        """Overwrite the car dimension with the deduplicated rows of ``registry``.

        Each file is written by one task, so increase ``n_files`` for a very large registry.
        """
        cars = _enforce_schema(registry, schemas.CAR).distinct()
        if self._files.exists(self.cars_path) or self._files.exists(self._standby_path):
            self._replace_cars(cars, n_files)
        else:
            self._write_cars(cars, n_files)

    def load_all(self, data_dir: str, n_files: int = 1) -> None:
        """Overwrite all three dimensions with the input tables in ``data_dir``."""
        registry, models, colors = read_tables(
            self._spark, data_dir, "cars", "car_models", "car_colors"
        )
        self.load_lists(models, colors)
        self.load_cars(registry, n_files)

    def merge_changes(self, changes: DataFrame, n_files: int = 1) -> None:
        """Upsert or delete each car according to its latest change record."""
        self._finish_copy(n_files)
        self._replace_cars(apply_changes(self.cars(), changes), n_files)

    def _replace_cars(self, cars: DataFrame, n_files: int) -> None:
        self._finish_copy(n_files)
        write_parquet(cars, self._standby_path, **_SUCCESS_MARKER_OPTIONS)
        self._write_cars(self._read_cars(self._standby_path), n_files)

    def _read_cars(self, path: str) -> DataFrame:
        return self._spark.read.schema(schemas.CAR).parquet(path)

    def _write_cars(self, cars: DataFrame, n_files: int) -> None:
        write_parquet(
            cars.repartition(n_files), self.cars_path, **_SUCCESS_MARKER_OPTIONS
        )

    def _finish_copy(self, n_files: int) -> None:
        if self._copy_is_unfinished():
            self._write_cars(self.cars(), n_files)

    def _copy_is_unfinished(self) -> bool:
        return not self._is_whole(self.cars_path) and self._is_whole(self._standby_path)

    def _is_whole(self, path: str) -> bool:
        return self._files.exists(f"{path}/_SUCCESS")


def _enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``. Raise ``ValueError`` if a non-nullable column contains nulls."""
    typed_df = df.select([col(field.name).cast(field.dataType) for field in schema])
    required_columns = [field.name for field in schema if not field.nullable]
    if not typed_df.where(any_null(*required_columns)).isEmpty():
        raise ValueError(f"{', '.join(required_columns)} must not be null")
    return typed_df
