"""Tests for loading and merging the dimension tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from roadpulse import schemas
from roadpulse.sources.dimensions import DimensionStore
from tests.awkward import COLORS, MODELS
from tests.builders import (
    make_car,
    make_car_change,
    frame,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.faults import INJECTED_FAILURE_MESSAGE


@pytest.fixture
def store(spark, tmp_path):
    return DimensionStore(spark, str(tmp_path))


def count_parquet_files(directory):
    return len(list(Path(directory).glob("*.parquet")))


def cars(spark, *car_ids):
    return frame(spark, [make_car(car_id) for car_id in car_ids], schemas.CAR)


def test_lookup_tables_are_overwritten_with_one_file_each(spark, store):
    colors_df = frame(spark, COLORS, schemas.CAR_COLOR)
    store.load_lists(frame(spark, MODELS, schemas.CAR_MODEL), colors_df)
    store.load_lists(frame(spark, MODELS[:2], schemas.CAR_MODEL), colors_df)
    assert collect_sorted_rows(store.models()) == [
        tuple(model.values()) for model in MODELS[:2]
    ]
    assert (
        count_parquet_files(store.models_path)
        == count_parquet_files(store.colors_path)
        == 1
    )


def test_null_id_leaves_both_lookup_tables_unchanged(spark, store):
    store.load_lists(
        frame(spark, MODELS, schemas.CAR_MODEL), frame(spark, COLORS, schemas.CAR_COLOR)
    )
    with pytest.raises(ValueError, match="color_id"):
        store.load_lists(
            frame(spark, [], schemas.CAR_MODEL),
            frame(spark, [{"color_name": "x"}], schemas.CAR_COLOR),
        )
    assert (store.models().count(), store.colors().count()) == (
        len(MODELS),
        len(COLORS),
    )


def test_load_cars_defaults_to_one_file_and_supports_in_place_rewrite(spark, store):
    store.load_cars(cars(spark, *range(30), 7))
    assert count_parquet_files(store.cars_path) == 1
    store.load_cars(store.cars(), n_files=3)
    assert count_parquet_files(store.cars_path) == 3
    assert collect_sorted_values(store.cars(), "car_id") == list(range(30))


def test_merge_changes_is_idempotent(spark, store):
    store.load_cars(cars(spark, 1, 2, 3))
    changes = [
        make_car_change(2, 0, 1, driver_id=7),
        make_car_change(1, 5, 1, driver_id=None),
        make_car_change(3, 0, 2, True),
        make_car_change(4, 0, 4),
    ]
    for _ in range(2):
        store.merge_changes(frame(spark, changes, schemas.CAR_CHANGE))
        assert collect_sorted_rows(store.cars(), "car_id", "driver_id") == [
            (1, None),
            (3, 100),
            (4, 100),
        ]


def test_failed_merge_leaves_previous_dimension_readable(spark, store):
    store.load_cars(cars(spark, 1, 2))
    changes_df = frame(
        spark, [make_car_change(1, 0, 1)], schemas.CAR_CHANGE
    ).repartition(2)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        store.merge_changes(
            changes_df.withColumn(
                "driver_id", raise_error(INJECTED_FAILURE_MESSAGE).cast("long")
            )
        )
    assert collect_sorted_values(store.cars(), "car_id") == [1, 2]


def test_load_interrupted_during_copy_is_recovered_by_next_write(spark, store):
    store.load_cars(cars(spark, 9))
    store.load_cars(cars(spark, 1, 2))
    for file_path in Path(store.cars_path).iterdir():
        file_path.unlink()
    assert collect_sorted_values(store.cars(), "car_id") == [1, 2]
    store.merge_changes(frame(spark, [make_car_change(1, 0, 3)], schemas.CAR_CHANGE))
    assert collect_sorted_values(spark.read.parquet(store.cars_path), "car_id") == [
        1,
        2,
        3,
    ]
