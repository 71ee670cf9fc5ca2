"""Tests comparing operators that partition large sorts and groups against unpartitioned reference implementations."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from roadpulse.operators import cooldown
from roadpulse.operators.components import with_component
from roadpulse.operators.frames import WindowFrame, aggregate_frames
from roadpulse.operators.ordering import (
    id_levels,
    number_rows,
    with_preceding_max,
    with_previous,
    with_preceding_sum,
)
from roadpulse.operators.quantiles import compute_exact_percentiles
from roadpulse.operators.timeline import find_runs
from roadpulse.sources.tables import create_empty_df
from tests.builders import at, frame, make_reading, collect_sorted_rows
from tests.settings import with_settings


@pytest.fixture(params=range(2))
def chance(request):
    return random.Random(request.param)


def test_aggregate_frames_respects_frame_bounds(spark, chance):
    points = [(chance.randrange(-60, 60), chance.randrange(100)) for _ in range(40)]
    window_frames = {
        "now": WindowFrame("sum(value)", 0, 0),
        "past": WindowFrame("sum(value)", -7, -2),
        "ahead": WindowFrame("sum(value)", 1, 4),
    }
    df = spark.createDataFrame([*points, (None, 1)], "time bigint, value bigint")
    result_df = aggregate_frames(df, [], col("time"), window_frames).dropna(
        how="all", subset=list(window_frames)
    )

    def sum_over_frame(step, window_frame):
        values = [
            value
            for time, value in points
            if window_frame.first <= time - step <= window_frame.last
        ]
        return sum(values) if values else None

    expected = [
        (
            step,
            *(
                sum_over_frame(step, window_frame)
                for window_frame in window_frames.values()
            ),
        )
        for step in range(-70, 70)
    ]
    assert collect_sorted_rows(result_df) == [
        row for row in expected if row[1:] != (None, None, None)
    ]


def test_previous_row_is_found_across_all_bucket_levels(spark, chance):
    ids = sorted(
        {
            chance.randrange(-(2**bits), 2**bits)
            for bits in (3, 23, 45, 63)
            for _ in range(50)
        }
    )
    df = spark.createDataFrame([(row_id,) for row_id in ids], "id bigint")
    result_df = with_previous(
        df, id_levels("id"), ["id"], {"before": "id"}, keep=col("before") % 2 == 0
    )
    assert collect_sorted_rows(result_df) == [
        (row_id, previous_id)
        for previous_id, row_id in pairwise(ids)
        if previous_id % 2 == 0
    ]


def test_running_aggregates_carry_across_blocks(spark, chance):
    values = [chance.randrange(-50, 50) for _ in range(100)]
    df = spark.createDataFrame(list(enumerate(values)), "place bigint, value bigint")
    block = floor(col("place") / 7)
    result_df = with_preceding_max(
        with_preceding_sum(df, block, "place", "value", "sum"),
        block,
        "place",
        "value",
        "max",
    )
    expected = zip(
        range(100), accumulate(values, initial=0), [None, *accumulate(values, max)]
    )
    assert collect_sorted_rows(result_df, "place", "sum", "max") == list(expected)


def test_tied_rows_get_consecutive_row_numbers(spark, chance):
    values = [chance.choice([5, 5, 5, chance.randrange(10)]) for _ in range(500)]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value int")
    assert collect_sorted_rows(number_rows(df, ["value"], "number")) == list(
        enumerate([None, *sorted(values)], start=1)
    )


def test_exact_percentiles_use_nearest_rank(spark):
    df = spark.createDataFrame(
        [(1, value) for value in (10, 20, 20, 40)] + [(2, 7)], "key int, value int"
    )
    result_df = compute_exact_percentiles(
        df, ["key"], "value", {"p25": 25, "p26": 26, "p75": 75, "p76": 76}
    )
    assert collect_sorted_rows(result_df) == [
        (1, 4, 10, 20, 20, 40),
        (2, 1, 7, 7, 7, 7),
    ]


def test_runs_span_any_number_of_time_buckets(spark, chance):
    expected_runs, readings, end_time, gear = [], [], 0, 1
    for run_length in chance.choices([1, 2, 30, 400], k=25):
        starts_after_gap = chance.random() < 0.5
        gear = gear if starts_after_gap else gear % 7 + 1
        times = list(
            accumulate(
                chance.choices([1, 10], k=run_length - 1),
                initial=end_time + 10 + starts_after_gap,
            )
        )
        end_time = times[-1]
        readings += [make_reading(1, time, gear=gear) for time in times]
        expected_runs.append((1, at(times[0]), at(end_time), gear, run_length))
    result_df = find_runs(
        frame(spark, readings).withColumn("n", lit(1)),
        10,
        {"n": F.sum},
        constant=["gear"],
    )
    assert collect_sorted_rows(result_df) == expected_runs


@pytest.mark.parametrize("wait", [2, 60])
def test_cooldown_matches_sequential_reference(spark, chance, wait):
    gaps = [0, 0.25, 1, wait - 0.25, wait, wait + 0.25, 70 * wait]
    alert_times_by_car = {
        car_id: list(accumulate(chance.choices(gaps, [9, 40, 40, 9, 9, 3, 1], k=3000)))
        for car_id in (-1, 3)
    }
    expected = []
    for car_id, alert_times in alert_times_by_car.items():
        last_notified_at, n_suppressed = None, 0
        for alert_time in alert_times:
            if last_notified_at is None or alert_time >= last_notified_at + wait:
                expected.append((car_id, at(alert_time), n_suppressed))
                last_notified_at, n_suppressed = alert_time, 0
            elif alert_time > last_notified_at:
                n_suppressed += 1

    alerts_df = frame(
        spark,
        [
            make_reading(car_id, alert_time)
            for car_id, alert_times in alert_times_by_car.items()
            for alert_time in alert_times
        ],
    )
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = cooldown.apply_cooldown(
            alerts_df, create_empty_df(spark, cooldown.COOLDOWN_STATE_SCHEMA), wait
        )
        assert collect_sorted_rows(cooldown.get_notifications(result_df)) == expected


def test_connected_components_of_long_chains_stars_and_isolated_nodes(spark):
    expected_components = [
        range(-600, 0),
        range(0, 300),
        range(300, 302),
        range(302, 303),
        range(303, 304),
    ]
    edges = [
        *pairwise(expected_components[0]),
        *((0, leaf) for leaf in expected_components[1]),
        (301, 300),
        (300, 301),
        (302, 302),
    ]
    nodes_df = spark.range(-600, 304)
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    # Small Arrow batches prevent a single task from resolving the whole graph in the first pass.
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        components_df = with_component(nodes_df, "id", edges_df, edges_per_task=40)
        component_stats_df = components_df.groupBy("component").agg(
            F.min("id"), F.max("id"), count("*")
        )
        assert collect_sorted_rows(component_stats_df.drop("component")) == [
            (node_ids[0], node_ids[-1], len(node_ids))
            for node_ids in expected_components
        ]
