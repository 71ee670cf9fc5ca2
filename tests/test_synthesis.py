"""Tests for generating synthetic cars and sensor readings."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from roadpulse.functions.rules import NOMINAL_RANGES
from roadpulse.operators import synthesis
from roadpulse.operators.detection import filter_threshold_alerts
from roadpulse.operators.enrichment import enrich
from roadpulse.operators.messages import sensor_messages
from roadpulse.operators.registry import Dimensions
from roadpulse.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.builders import START, collect_sorted_rows


def get_min_max(df, column):
    return tuple(df.agg(F.min(column), F.max(column)).first())


def test_cars_have_unique_ids_of_expected_length(spark):
    cars = synthesis.generate_synthetic_cars(spark, 100_000, seed=3)
    assert cars.select("car_id").distinct().count() == 100_000
    assert get_min_max(cars, length("car_id")) == (7, 7)
    assert get_min_max(cars, length("driver_id")) == (9, 9)
    assert get_min_max(cars, "car_model") == get_min_max(cars, "color_id") == (1, 7)


def test_readings_depend_on_seed_but_not_on_partitioning(spark):
    cars = synthesis.generate_synthetic_cars(spark, 50)
    readings = collect_sorted_rows(
        synthesis.generate_synthetic_readings(cars, START, 3)
    )
    assert len(readings) == 150
    assert (
        collect_sorted_rows(
            synthesis.generate_synthetic_readings(cars.repartition(3), START, 3)
        )
        == readings
    )
    assert (
        collect_sorted_rows(
            synthesis.generate_synthetic_readings(cars, START, 3, seed=1)
        )
        != readings
    )


def test_uniform_readings_trigger_alerts_at_expected_rate(spark):
    cars = synthesis.generate_synthetic_cars(spark, 1000)
    readings = synthesis.generate_synthetic_readings(cars, START, 100)
    assert {
        sensor: get_min_max(readings, sensor) for sensor in NOMINAL_RANGES
    } == NOMINAL_RANGES
    enriched = enrich(
        readings,
        Dimensions(
            cars,
            synthesis.create_default_models(spark),
            synthesis.create_default_colors(spark),
        ),
    )
    # No alert fires if speed is between 30 and 120, the gear is the expected one (1 in 7), and rpm is at most 6000.
    no_alert_probability = 91 / 200 / 7 * 6001 / 8000
    assert filter_threshold_alerts(enriched).count() / 100_000 == pytest.approx(
        1 - no_alert_probability, abs=0.003
    )


def test_synthetic_traffic_has_one_message_per_registered_car_per_second(
    spark, data_dirs
):
    car_ids = {row["car_id"] for row in generate_edge_case_tables()["cars"]}
    epoch_seconds = [int(START.timestamp()) + offset for offset in range(3)]
    cars = read_table(spark, data_dirs["awkward"], "cars")
    messages = collect_sorted_rows(
        sensor_messages(synthesis.generate_synthetic_readings(cars, START, 3), cars)
    )
    assert [key for key, _ in messages] == sorted(
        f"{car_id}_{second}" for car_id in car_ids for second in epoch_seconds
    )
    assert all(json.loads(value)["event_id"] == key for key, value in messages)
