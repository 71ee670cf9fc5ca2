"""Jobs for the car, model and color dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadpulse.operators.registry import build_scd2_history
from roadpulse.reports.audits import find_dimension_problems
from roadpulse.reports.fleet import find_connected_cars
from roadpulse.sources.dimensions import DimensionStore, read_input_dimensions
from roadpulse.sources.tables import read_table, read_tables
from roadpulse.sources.workspace import resolve_job_folder, write_and_read_back


def dimension_tables_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the model and color lookup tables for enrichment and return their stored rows.

    Each table is written as a single Parquet file with names unchanged. Null IDs fail validation before anything is
    written.
    """
    dimensions = DimensionStore(spark, resolve_job_folder(spark, folder, "dimensions"))
    dimensions.load_lists(*read_tables(spark, data_dir, "car_models", "car_colors"))
    models = dimensions.models().select(
        lit("car_models"), "model_id", "car_brand", "car_model"
    )
    colors = dimensions.colors().select(
        lit("car_colors"), "color_id", lit(None), "color_name"
    )
    return models.union(colors).toDF(
        "dimension", "entry_id", "brand_name", "entry_name"
    )


def car_dimension_load(
    spark: SparkSession, data_dir: str, folder: str | None = None, n_files: int = 1
) -> DataFrame:
    """Deduplicate the registry and write it as the car dimension.

    Only exact duplicates are removed, so conflicting rows for the same car ID are all retained.
    """
    dimensions = DimensionStore(spark, resolve_job_folder(spark, folder, "dimensions"))
    dimensions.load_cars(read_table(spark, data_dir, "cars"), n_files)
    return dimensions.cars()


def car_dimension_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None, n_files: int = 1
) -> DataFrame:
    """Load the car dimension and merge inserts, updates and deletes from the registry change log.

    The latest change for each car replaces or deletes all of its rows. Returns the stored dimension.
    """
    dimensions = DimensionStore(spark, resolve_job_folder(spark, folder, "dimensions"))
    dimensions.load_cars(read_table(spark, data_dir, "cars"), n_files)
    dimensions.merge_changes(read_table(spark, data_dir, "car_changes"), n_files)
    return dimensions.cars()


def car_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered cars with their brand, model and color names.

    These are the rows that enrichment joins against. Cars with an unknown model or color are excluded.
    """
    return read_input_dimensions(spark, data_dir).catalog()


def car_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each car's driver, model and color.

    Returns one row per version. A null ``valid_from`` means no lower bound; a null ``valid_to`` marks a current row.
    """
    cars, changes = read_tables(spark, data_dir, "cars", "car_changes")
    return write_and_read_back(
        build_scd2_history(cars.distinct(), changes),
        f"{resolve_job_folder(spark, folder, 'dimensions')}/car_history",
    )


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the dimensions for duplicates, conflicting rows and referential integrity violations before enrichment.

    Returns one row per problem and affected car, model or color. An empty result means all checks passed.
    """
    return find_dimension_problems(
        *read_tables(spark, data_dir, "cars", "car_models", "car_colors")
    )


def driver_car_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of cars linked by shared drivers.

    Returns one row per car, with its component's lowest car ID as ``group_id`` and its car and driver counts.
    """
    return find_connected_cars(*read_tables(spark, data_dir, "cars", "car_changes"))
