"""Tests for trained models and approximate aggregates: holdout accuracy, optimality and error bounds."""

import numpy as np
import pytest

from roadpulse.models import driving_styles, window_outliers
from roadpulse.plans import fleet, learning
from roadpulse.plans.shared_sql import (
    ALL_NOMINAL,
    READINGS_WITH_CAR_AND_TIME,
    CAR_MODEL_MAPPING,
)
from roadpulse.reports.fleet import estimate_active_cars, build_hourly_car_sketches
from tests.awkward import DAY
from tests.builders import (
    at,
    make_car,
    frame,
    make_reading,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

READINGS_BY_MODEL_SQL = (
    f"SELECT * FROM sensor_readings JOIN {CAR_MODEL_MAPPING} USING (car_id)"
)

HOLDOUT_CASES_SQL = f"""
WITH used AS ({READINGS_BY_MODEL_SQL} WHERE event_time IS NOT NULL AND {ALL_NOMINAL})
SELECT model_id, speed, rpm, gear, count(*) AS n_readings
FROM used WHERE event_time >= (SELECT date_trunc('day', max(event_time)) FROM used) GROUP BY ALL
"""

FORECAST_CASES_SQL = f"""
WITH seconds AS (
    SELECT car_id, date_trunc('second', event_time) AS second_start, max(speed) AS speed
    FROM {READINGS_WITH_CAR_AND_TIME} WHERE speed BETWEEN 0 AND 199 GROUP BY ALL
), cases AS (
    SELECT a.*, bool_or(b.speed > 120) AS will_speed
    FROM seconds a JOIN seconds b
        ON a.car_id = b.car_id AND epoch(b.second_start) - epoch(a.second_start) BETWEEN 1 AND 10
    WHERE a.speed <= 120 GROUP BY ALL
)
SELECT *, second_start >= date_trunc('day', max(second_start) OVER ()) AS held_out FROM cases
"""


@pytest.fixture(params=["large_sample", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def test_gear_ratios_minimize_huber_loss(spark, data_dir):
    moving_pdf = run_sql(
        f"{READINGS_BY_MODEL_SQL} WHERE {ALL_NOMINAL} AND speed >= 20 AND rpm >= 1",
        data_dir,
    ).to_pandas()
    groups = {
        key: group
        for key, group in moving_pdf.groupby(["model_id", "gear"])
        if len(group) >= 30
    }
    ratios = collect_sorted_rows(learning.robust_gear_ratios(spark, data_dir))
    assert [row[:3] for row in ratios] == [
        (*key, len(group)) for key, group in groups.items()
    ]

    def huber_loss(group, ratio):
        error = (group.rpm - ratio * group.speed).abs()
        return np.where(error <= 100, error**2 / 2, 100 * error - 5000).sum()

    for group, (*_, ratio) in zip(groups.values(), ratios):
        assert huber_loss(group, ratio) <= min(
            huber_loss(group, ratio - 1e-5), huber_loss(group, ratio + 1e-5)
        )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    readings_pdf = run_sql(READINGS_BY_MODEL_SQL, data_dir).to_pandas()
    estimates = collect_sorted_rows(fleet.approx_sensor_quantiles(spark, data_dir))
    assert len(estimates) == readings_pdf.model_id.nunique() * 2 * 4
    for model_id, sensor, percentile, n_values, estimate in estimates:
        values = readings_pdf[sensor][readings_pdf.model_id == model_id].dropna()
        assert n_values == len(values)
        assert (values == estimate).any()
        assert (values < estimate).mean() * 100 <= percentile + 0.5
        assert (values <= estimate).mean() * 100 >= percentile - 0.5


def test_active_car_estimates_are_accurate_at_high_cardinality(spark):
    event_time_expr = "timestamp_seconds(id div 100000 * 3600) AS event_time"
    readings_df = spark.range(200_000).selectExpr(
        "id % 150000 AS car_id", event_time_expr
    )
    estimates = collect_sorted_rows(
        estimate_active_cars(build_hourly_car_sketches(readings_df)),
        "grain",
        "approx_cars",
    )
    assert [grain for grain, _ in estimates] == ["all", "day", "hour", "hour"]
    assert [n_cars for _, n_cars in estimates] == pytest.approx(
        [150_000, 150_000, 100_000, 100_000], rel=0.05
    )
    duplicated_input_sketches_df = build_hourly_car_sketches(
        readings_df.union(readings_df).repartition(3)
    )
    assert (
        collect_sorted_rows(
            estimate_active_cars(duplicated_input_sketches_df), "grain", "approx_cars"
        )
        == estimates
    )


def test_classifier_predicts_every_holdout_case(spark, data_dir):
    predictions = learning.gear_classifier(spark, data_dir).toArrow()
    assert_same_rows(
        predictions.drop("predicted_gear"), run_sql(HOLDOUT_CASES_SQL, data_dir)
    )
    assert set(predictions["predicted_gear"].to_pylist()) <= set(range(1, 8))


def test_classifier_outperforms_rule_based_baseline(spark, data_dirs):
    predictions_pdf = (
        learning.gear_classifier(spark, data_dirs["large_sample"]).toArrow().to_pandas()
    )
    baseline_gears = (predictions_pdf.speed // 30).clip(lower=1)
    assert (
        predictions_pdf.n_readings[
            predictions_pdf.predicted_gear != predictions_pdf.gear
        ].sum()
        <= 0.8
        * predictions_pdf.n_readings[baseline_gears != predictions_pdf.gear].sum()
    )


def test_classifier_handles_unseen_car_models_and_ignores_holdout_labels(
    spark, tmp_path
):
    readings = (
        [make_reading(1, 0, gear=3)] * 5
        + [make_reading(2, DAY, gear=7)] * 50
        + [make_reading(2, DAY, 0, 0, 7)]
    )
    data_dir = write_tables(
        tmp_path, cars=[make_car(1), make_car(2, car_model=9)], sensor_readings=readings
    )
    assert collect_sorted_rows(
        learning.gear_classifier(spark, data_dir), "speed", "predicted_gear"
    ) == [(0, 1), (60, 3)]


def test_forecast_covers_every_holdout_case(spark, data_dir):
    forecast = learning.speeding_forecast(spark, data_dir).toArrow()
    expected = run_sql(
        f"SELECT * EXCLUDE (held_out) FROM ({FORECAST_CASES_SQL}) WHERE held_out",
        data_dir,
    )
    assert_same_rows(forecast.drop("probability"), expected)
    assert all(
        0 <= probability <= 1 for probability in forecast["probability"].to_pylist()
    )


def test_forecast_outperforms_training_base_rate(spark, data_dirs):
    cases_pdf = run_sql(FORECAST_CASES_SQL, data_dirs["large_sample"]).to_pandas()
    base_rate = cases_pdf.will_speed[~cases_pdf.held_out].mean()
    forecast_pdf = (
        learning.speeding_forecast(spark, data_dirs["large_sample"])
        .toArrow()
        .to_pandas()
    )
    assert (
        (forecast_pdf.probability - forecast_pdf.will_speed) ** 2
    ).mean() <= 0.95 * ((base_rate - forecast_pdf.will_speed) ** 2).mean()


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    training_readings = [
        make_reading(1, second, 100 + second % 30) for second in range(300)
    ]
    identical_histories = [
        make_reading(car_id, DAY + second, 110 + second)
        for car_id in (1, 2)
        for second in range(5)
    ]
    readings = [
        *training_readings,
        *identical_histories,
        make_reading(1, DAY + 5, 199),
        make_reading(2, DAY + 5, 0),
    ]
    forecast_df = learning.speeding_forecast(
        spark, write_tables(tmp_path, sensor_readings=readings)
    )
    speeding_car_probs, braking_car_probs = (
        collect_sorted_rows(forecast_df.where(condition), "probability")
        for condition in ("will_speed", "!will_speed")
    )
    assert len(speeding_car_probs) == 5
    assert speeding_car_probs == braking_car_probs


def test_each_car_is_assigned_to_nearest_style_centroid(spark, data_dir, tmp_path):
    assignments = learning.driving_style_clusters(
        spark, data_dir, str(tmp_path)
    ).toArrow()
    profiles_sql = f"""
        SELECT car_id, avg(speed) / 200 AS speed_level, avg(rpm) / 8000 AS rpm_level,
            avg(if(speed > 120, 1, 0)) AS speeding_share, avg(if(gear <> speed // 30, 1, 0)) AS wrong_gear_share
        FROM sensor_readings WHERE car_id IS NOT NULL AND {ALL_NOMINAL} GROUP BY car_id HAVING count(*) >= 30
    """
    assert_same_rows(assignments.drop("style"), run_sql(profiles_sql, data_dir))

    features_pdf = assignments.to_pandas().set_index("style")[
        list(driving_styles.FEATURE_COLUMNS)
    ]
    centroids_pdf = features_pdf.groupby("style").mean()
    assert list(centroids_pdf.index) == [1, 2, 3, 4]
    assert centroids_pdf.speed_level.is_monotonic_increasing
    distances = np.linalg.norm(
        features_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert (
        distances[range(len(features_pdf)), features_pdf.index - 1]
        <= distances.min(axis=1) + 0.01
    ).all()
    stored_centroids = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/centres"), *driving_styles.FEATURE_COLUMNS
    )
    np.testing.assert_allclose(stored_centroids, centroids_pdf)


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    readings_df = frame(
        spark,
        [make_reading(1, 0, 150), make_reading(2, 0, 50), make_reading(3, 0, 150)] * 30,
    )
    assignments_df = driving_styles.with_style(
        driving_styles.build_car_profiles(readings_df)
    )
    assert collect_sorted_rows(assignments_df, "car_id", "style") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]


@pytest.mark.parametrize("gear_of", [lambda second: 3, lambda second: 1 + second % 7])
def test_no_window_outliers_when_covariance_is_singular(spark, gear_of):
    speeds = [150 if second == 100 else 50 + second % 3 for second in range(200)]
    rows = [
        make_reading(1, second, speed, 30 * speed, gear_of(second))
        for second, speed in enumerate(speeds)
    ]
    deltas_df = window_outliers.compute_window_deltas(frame(spark, rows))
    assert window_outliers.detect_outliers(
        window_outliers.train(deltas_df), deltas_df
    ).isEmpty()


def test_window_outliers_match_brute_force_and_include_a_spike(spark):
    values = [
        (199 if time == 100 else 50 + time % 3, 2000 + time**2 % 11, 1 + time % 7)
        for time in range(400)
    ]
    deltas = np.diff(
        [
            np.mean(values[max(start, 0) : start + 10], axis=0)
            for start in range(-9, 400)
        ],
        axis=0,
    )
    centred = deltas - deltas.mean(axis=0)
    scores = (centred @ np.linalg.inv(np.cov(deltas.T, bias=True)) * centred).sum(
        axis=1
    )
    expected = {
        at(start): score
        for start, score in enumerate(scores, start=-8)
        if score > 16.27
    }
    assert {at(91), at(101)} <= expected.keys()

    deltas_df = window_outliers.compute_window_deltas(
        frame(spark, [make_reading(1, time, *row) for time, row in enumerate(values)])
    )
    outliers_df = window_outliers.detect_outliers(
        window_outliers.train(deltas_df), deltas_df
    )
    assert dict(
        collect_sorted_rows(outliers_df, "window_start", "score")
    ) == pytest.approx(expected)
