"""Tests for distinguishing faulty clocks from late-arriving readings."""

from roadpulse.reports.sensor_health import find_faulty_clocks
from tests.awkward import DAY
from tests.builders import frame, make_reading, collect_sorted_rows

FOUR_YEARS = 1461 * DAY


def make_clock_skewed_readings(car_id, day, offset_seconds, n_readings=30):
    """Build readings that arrive on ``day`` with low latency and event times shifted by ``offset_seconds``."""
    send_times = [day * DAY + 5000 + second for second in range(n_readings)]
    return [
        make_reading(car_id, second + offset_seconds, arrived=second + 0.3)
        for second in send_times
    ]


def test_reports_only_faulty_clocks(spark):
    late_arrivals = (
        make_clock_skewed_readings(1, 0, 0)
        + make_clock_skewed_readings(1, 1, -900)
        + make_clock_skewed_readings(1, 2, -40)
        + make_clock_skewed_readings(2, 0, -2 * DAY)
    )
    single_outlier = make_clock_skewed_readings(3, 0, 0) + make_clock_skewed_readings(
        3, 0, 500, n_readings=1
    )
    faulty_clocks = (
        make_clock_skewed_readings(4, 0, 8)
        + make_clock_skewed_readings(5, 0, -6)
        + make_clock_skewed_readings(5, 3, -7)
        + make_clock_skewed_readings(6, 0, 0)
        + make_clock_skewed_readings(6, 0, -FOUR_YEARS, n_readings=3)
    )
    result = find_faulty_clocks(
        frame(spark, late_arrivals + single_outlier + faulty_clocks)
    )
    assert collect_sorted_rows(
        result, "car_id", "fault", "offset_seconds", "n_readings"
    ) == [
        (4, "ahead", 8, 30),
        (5, "behind", -7, 30),
        (5, "behind", -6, 30),
        (6, "reset", -FOUR_YEARS, 3),
    ]
