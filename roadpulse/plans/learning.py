"""Jobs that train models on the archive. Models are saved and then reloaded for inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from roadpulse import schemas
from roadpulse.models import driving_styles, gearbox, learned_limits, window_outliers
from roadpulse.models import gear_classifier as classifier
from roadpulse.models import speeding_forecast as forecast
from roadpulse.models.holdout import hold_out_last_date
from roadpulse.models.model_inference import infer_models
from roadpulse.operators.messages import decode
from roadpulse.schemas import POSITION
from roadpulse.sources.tables import read_table, read_tables, stream_table
from roadpulse.sources.workspace import resolve_job_folder, write_and_read_back
from roadpulse.streaming.runner import run_available_now_to_folder


def robust_gear_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rpm per km/h for each car model and gear, robust to clutch slip and sensor faults.

    Returns one row per model and gear with at least 30 readings at 20 km/h or more.
    """
    return gearbox.fit_gear_ratios(
        *read_tables(spark, data_dir, "sensor_readings", "cars")
    )


def rpm_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rpm on speed for each car and gear; a poor fit suggests a worn clutch or a faulty sensor.

    Returns one least-squares fit per car and gear with at least 30 readings at 20 km/h or more.
    """
    return gearbox.fit_rpm_regressions(read_table(spark, data_dir, "sensor_readings"))


def gear_classifier(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a gear classifier on car model, speed and rpm, and predict gears for the archive's last day.

    The last day is held out from training. The result includes the actual and predicted gear for evaluation.
    """
    examples = classifier.build_examples(
        *read_tables(spark, data_dir, "sensor_readings", "cars")
    )
    training, holdout = hold_out_last_date(examples, "event_date")
    model = write_and_read_back(
        classifier.train(training),
        f"{resolve_job_folder(spark, folder, 'gear-classifier')}/model",
    )
    holdout_counts = holdout.groupBy("model_id", "speed", "rpm", "gear").agg(
        count("*").alias("n_readings")
    )
    return classifier.predict(model, holdout_counts)


def speeding_forecast(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Model the probability of speeding within ten seconds and score the archive's last day.

    The last day is held out from training. Returns one row per car and second, with the forecast and actual outcome.
    """
    folder = resolve_job_folder(spark, folder, "speeding-forecast")
    examples = write_and_read_back(
        forecast.cases(read_table(spark, data_dir, "sensor_readings")),
        f"{folder}/cases",
    )
    training, holdout = hold_out_last_date(examples, "event_date")
    model = write_and_read_back(forecast.train(training), f"{folder}/model")
    return forecast.predict(model, holdout).drop("event_date")


def driving_style_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster the cars into four driving styles and store each cluster's centroid.

    The features are speed, rpm, speeding rate and wrong-gear rate. Style 1 is the slowest.
    """
    folder = resolve_job_folder(spark, folder, "driving-styles")
    profiles = driving_styles.build_car_profiles(
        read_table(spark, data_dir, "sensor_readings")
    )
    clustered = driving_styles.with_style(
        write_and_read_back(profiles, f"{folder}/profiles")
    )
    write_and_read_back(
        driving_styles.compute_style_centroids(clustered), f"{folder}/centres"
    )
    return clustered


def window_outlier_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Model the second-to-second deltas of sliding-window averages and flag the outliers.

    Unlike the fixed anomaly rule, this also detects decreases and multivariate outliers.
    """
    folder = resolve_job_folder(spark, folder, "window-outliers")
    readings = read_table(spark, data_dir, "sensor_readings")
    deltas = write_and_read_back(
        window_outliers.compute_window_deltas(readings), f"{folder}/changes"
    )
    return window_outliers.detect_outliers(
        write_and_read_back(window_outliers.train(deltas), f"{folder}/model"), deltas
    )


def learned_limit_alert_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Learn each car model's speed and rpm limits from the archive and alert on sensor messages that exceed them.

    Each limit is the model's 99th percentile. Models with fewer than 100 readings fall back to the default limits.
    """
    folder = resolve_job_folder(spark, folder, "learned-limits")
    archived_readings, cars = read_tables(spark, data_dir, "sensor_readings", "cars")
    limits = write_and_read_back(
        learned_limits.train(archived_readings, cars), f"{folder}/limits"
    )
    reading_stream = decode(
        stream_table(spark, data_dir, "sensor_messages"), schemas.READING, POSITION
    )
    columns = [
        *POSITION,
        "model_id",
        *schemas.READING.names,
        "speed_limit",
        "rpm_limit",
    ]
    return run_available_now_to_folder(
        learned_limits.detect_alerts(limits, reading_stream, cars).select(columns),
        folder,
    )


def car_model_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the model of each car whose registered model is missing, unknown or ambiguous."""
    return infer_models(
        *(
            read_table(spark, data_dir, name)
            for name in ("sensor_readings", "cars", "car_models")
        )
    )
