"""Tests for alerts, sliding windows and anomalies against hand-computed and brute-force results."""

from collections import defaultdict
from statistics import fmean

import pytest

from roadpulse.functions.rules import AlertRule, AnomalyRule
from roadpulse.operators.averages import SlidingWindows, compute_sliding_averages
from roadpulse.operators.detection import (
    Predecessor,
    find_anomalies,
    build_incidents,
    filter_threshold_alerts,
)
from roadpulse.operators.enrichment import with_expected_gear
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    frame,
    make_reading,
    collect_sorted_rows,
    collect_sorted_values,
)

READINGS = [
    make_reading(1, 0, 60, 1000, 2, "a"),
    make_reading(1, 1, 121, 1000, 4, "b"),
    make_reading(1, 2, 120, 6000, 4, "c"),
    make_reading(1, 3, 120, 6001, 4, "d"),
    make_reading(2, 0, 90, 500, 1, "e"),
    make_reading(2, 12, 30, 500, 1, "f"),
    make_reading(2, 13, None, 500, 1, "g"),
    make_reading(None, 0, 60, 100, 2, "h"),
]
CAR_ONE_SPEED_INCREASES = [(1, at(second)) for second in (-8, -7, -6, 1, 2)]


@pytest.fixture
def readings(spark):
    return frame(spark, READINGS)


def test_expected_gear_uses_floor_division_of_absolute_speed(spark):
    gear_by_speed = {
        None: None,
        -(2**31): 71_582_788,
        -47: 1,
        0: 0,
        29: 0,
        30: 1,
        199: 6,
    }
    readings_df = frame(spark, [make_reading(1, 0, speed) for speed in gear_by_speed])
    assert (
        dict(
            collect_sorted_rows(
                with_expected_gear(readings_df), "speed", "expected_gear"
            )
        )
        == gear_by_speed
    )


def test_nulls_and_values_at_threshold_do_not_alert(readings):
    assert collect_sorted_values(
        filter_threshold_alerts(with_expected_gear(readings)), "event_id"
    ) == ["b", "d", "e"]


def test_alert_thresholds_are_configurable(readings):
    alerts_df = filter_threshold_alerts(
        with_expected_gear(readings), AlertRule(max_speed=130, max_rpm=5999)
    )
    assert collect_sorted_values(alerts_df, "event_id") == ["c", "d", "e"]


def test_same_car_mode_never_flags_first_window(readings):
    assert (
        collect_sorted_rows(
            find_anomalies(readings, Predecessor.SAME_CAR), "car_id", "window_start"
        )
        == CAR_ONE_SPEED_INCREASES
    )


def test_fleet_order_mode_compares_first_window_with_previous_car(readings):
    actual = collect_sorted_rows(
        find_anomalies(readings, Predecessor.FLEET_ORDER),
        "car_id",
        "window_start",
        "lag_avg_rpm",
    )
    assert actual[0] == (1, at(-9), 100.0)
    assert [row[:2] for row in actual[1:]] == CAR_ONE_SPEED_INCREASES


def test_anomaly_factors_are_configurable(readings):
    rule = AnomalyRule(speed_factor=10, rpm_factor=2)
    assert collect_sorted_values(
        find_anomalies(readings, rule=rule), "window_start"
    ) == [at(-7)]


def test_windows_are_compared_across_long_gaps(spark):
    seconds_per_year = 365 * 86_400
    readings_df = frame(
        spark,
        [make_reading(1, 0, speed=40), make_reading(1, seconds_per_year, speed=80)],
    )
    assert collect_sorted_rows(
        find_anomalies(readings_df), "window_start", "avg_speed", "lag_avg_speed"
    ) == [(at(seconds_per_year - 9), 80, 40)]


def test_incident_can_span_multiple_hours(spark):
    readings = [
        make_reading(1, 5 * step, rpm=1000 if step % 2 else None)
        for step in range(1800)
    ]
    match_all_rule = AnomalyRule(gear_step=-1)
    assert collect_sorted_rows(
        build_incidents(frame(spark, readings), match_all_rule)
    ) == [(1, at(-8), at(9005), 9004, 1800, 0, 60)]


@pytest.mark.parametrize(
    ("length", "slide"), [(1, 1), (10, 5), (21, 7), (90, 1), (3600, 3600)]
)
def test_custom_sliding_windows_match_brute_force(spark, length, slide):
    rows = generate_edge_case_tables()["sensor_readings"]
    speeds_by_window = defaultdict(list)
    for row in filter(lambda row: row["event_time"], rows):
        last_start = int(row["event_time"].timestamp() // slide) * slide
        for start in range(last_start, last_start - length, -slide):
            speeds_by_window[row["car_id"], start, start + length].append(row["speed"])

    def compute_count_and_mean(values):
        non_null_values = [value for value in values if value is not None]
        return len(values), fmean(non_null_values) if non_null_values else None

    averages_df = compute_sliding_averages(
        frame(spark, rows), SlidingWindows(length, slide)
    )
    actual = collect_sorted_rows(
        averages_df, "car_id", "window_start", "window_end", "n_readings", "avg_speed"
    )
    assert len(actual) == len(speeds_by_window)
    for car_id, start, end, *values in actual:
        assert tuple(values) == compute_count_and_mean(
            speeds_by_window[car_id, start.timestamp(), end.timestamp()]
        )


@pytest.mark.parametrize(("length", "slide"), [(10, 0), (10, 3), (5, 10)])
def test_window_length_must_be_multiple_of_slide(length, slide):
    with pytest.raises(ValueError, match="multiple of the slide"):
        SlidingWindows(length, slide)
