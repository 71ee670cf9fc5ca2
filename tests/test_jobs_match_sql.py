"""Tests that each deterministic job matches its reference SQL query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadpulse.plans import (
    alerts,
    alerts_sql,
    anomalies,
    anomalies_sql,
    archive,
    archive_sql,
    catalog,
    chain,
    chain_sql,
    dimensions,
    dimensions_sql,
    driving,
    driving_sql,
    enrichment,
    enrichment_sql,
    fleet,
    fleet_sql,
    ingestion,
    ingestion_sql,
    learning,
    learning_sql,
    quality,
    quality_sql,
)
from tests.comparison import assert_same_rows, run_sql

REFERENCE_SQL_BY_JOB = {
    dimensions.dimension_tables_load: dimensions_sql.LOOKUP_ENTRIES,
    dimensions.car_dimension_load: dimensions_sql.DISTINCT_CARS,
    dimensions.car_dimension_upsert: dimensions_sql.MERGED_CARS,
    dimensions.car_catalog: dimensions_sql.CAR_CATALOG,
    dimensions.car_history: dimensions_sql.CAR_VERSIONS,
    dimensions.dimension_audit: dimensions_sql.DIMENSION_PROBLEMS,
    dimensions.driver_car_groups: dimensions_sql.CAR_POOLS,
    ingestion.sensor_publish: ingestion_sql.PUBLISHED_MESSAGES,
    ingestion.sensor_message_decode: ingestion_sql.DECODED_MESSAGES,
    ingestion.topic_archive_stream: ingestion_sql.MESSAGE_VALIDATION_RESULTS,
    ingestion.quarantine_salvage_stream: ingestion_sql.SALVAGED_READINGS,
    ingestion.reading_dedup_stream: ingestion_sql.DISTINCT_READINGS,
    enrichment.enrichment_stream: enrichment_sql.ENRICHED_MESSAGES,
    enrichment.enrichment_restart_after_refresh: enrichment_sql.ENRICHED_IN_TWO_RUNS,
    enrichment.parked_readings_replay: enrichment_sql.DEFERRED_MESSAGES,
    enrichment.enrichment_backfill: enrichment_sql.ENRICHED_ARCHIVE,
    enrichment.enrichment_as_of: enrichment_sql.ENRICHED_AS_OF,
    enrichment.latest_car_state_stream: enrichment_sql.LATEST_READINGS,
    enrichment.enrichment_loss_report: enrichment_sql.ENRICHMENT_COUNT_MISMATCHES,
    enrichment.stale_enrichment_audit: enrichment_sql.STALE_MESSAGES,
    enrichment.stale_enrichment_repair: enrichment_sql.CORRECTED_MESSAGES,
    alerts.threshold_alert_stream: alerts_sql.TOPIC_ALERTS,
    alerts.archive_alerts: alerts_sql.ARCHIVE_ALERTS,
    alerts.alert_log_ordered: alerts_sql.ALERT_LOG,
    alerts.alert_counts_stream: alerts_sql.QUARTER_HOUR_COUNTS,
    alerts.alert_cooldown_stream: alerts_sql.NOTIFICATIONS,
    alerts.alert_rates_rollup: alerts_sql.ALERT_RATES,
    alerts.threshold_sweep: alerts_sql.ALERTS_BY_SETTING,
    alerts.gear_usage_matrix: alerts_sql.GEAR_USAGE,
    alerts.driver_scorecard: alerts_sql.DRIVER_SCORES,
    alerts.top_speeders_per_brand: alerts_sql.TOP_SPEEDERS,
    anomalies.sliding_averages: anomalies_sql.SLIDING_AVERAGES,
    anomalies.rolling_averages: anomalies_sql.ROLLING_AVERAGES,
    anomalies.fleet_window_trend: anomalies_sql.FLEET_TREND,
    anomalies.anomalies_per_car: anomalies_sql.SAME_CAR_ANOMALIES,
    anomalies.anomalies_fleet_order: anomalies_sql.FLEET_ORDER_ANOMALIES,
    anomalies.anomaly_incidents: anomalies_sql.INCIDENTS,
    anomalies.anomaly_factor_sweep: anomalies_sql.ANOMALIES_BY_SETTING,
    anomalies.anomaly_detection_stream: anomalies_sql.TOPIC_ANOMALIES,
    anomalies.anomalies_per_batch_stream: anomalies_sql.PER_BATCH_ANOMALIES,
    anomalies.closed_window_averages_stream: anomalies_sql.CLOSED_WINDOWS,
    anomalies.anomalies_stateful_stream: anomalies_sql.CLOSED_WINDOW_ANOMALIES,
    anomalies.confirmed_alerts_stream: anomalies_sql.CONFIRMED_ALERTS,
    chain.telemetry_end_to_end: chain_sql.COUNTS_PER_CAR,
    archive.archive_merge: archive_sql.MERGED_EVENTS,
    archive.daily_totals_incremental: archive_sql.DAILY_TOTALS,
    archive.archive_compaction: archive_sql.DATED_READINGS,
    archive.archive_retention: archive_sql.MINUTE_SUMMARIES,
    archive.removed_car_purge: archive_sql.PURGE_SUMMARY,
    quality.topic_offset_audit: quality_sql.OFFSET_GAPS,
    quality.topic_load_profile: quality_sql.HOURLY_LOAD,
    quality.payload_field_census: quality_sql.FIELD_PROFILE,
    quality.lateness_profile: quality_sql.LATENESS_LOSSES,
    quality.faulty_car_clocks: quality_sql.FAULTY_CLOCKS,
    quality.reading_quality_profile: quality_sql.FEED_QUALITY,
    quality.approx_noisy_cars: quality_sql.NOISY_CARS,
    quality.stuck_sensor_runs: quality_sql.STUCK_RUNS,
    quality.daily_speed_drift: quality_sql.SPEED_DRIFT,
    quality.model_rpm_outliers: quality_sql.RPM_OUTLIERS,
    driving.trip_sessions_stream: driving_sql.FINISHED_TRIPS,
    driving.trip_logbook: driving_sql.TRIPS_WITH_DRIVERS,
    driving.signal_loss_stream: driving_sql.SIGNAL_LOSSES,
    driving.speeding_episodes: driving_sql.SPEEDING_EPISODES,
    driving.harsh_speed_changes: driving_sql.HARSH_SPEED_CHANGES,
    driving.gear_shift_counts: driving_sql.GEAR_SHIFTS,
    driving.daily_distance_and_idling: driving_sql.DISTANCE_AND_IDLING,
    driving.per_second_resample: driving_sql.RESAMPLED_SECONDS,
    driving.smoothed_speed: driving_sql.SMOOTHED_SPEEDS,
    fleet.fleet_roll_call: fleet_sql.DAILY_CAR_ACTIVITY,
    fleet.peak_cars_on_road: fleet_sql.HOURLY_PEAKS,
    learning.rpm_regression: learning_sql.RPM_REGRESSIONS,
    learning.window_outlier_model: learning_sql.UNUSUAL_WINDOW_CHANGES,
    learning.learned_limit_alert_stream: learning_sql.LEARNED_LIMIT_ALERTS,
    learning.car_model_inference: learning_sql.INFERRED_MODELS,
    ingestion.topic_rekey_stream: ingestion_sql.REKEYED_RECORDS,
    # The sketches are exact at this low cardinality.
    fleet.approx_active_cars: fleet_sql.EXACT_ACTIVE_CARS,
    chain.alert_detection_job: chain_sql.SIGNAL_KEYS,
    chain.live_concurrent_run: chain_sql.LIVE_ALERT_KEYS,
}

# Restrict a job's result to the rows and columns covered by its reference query.
RESULT_NORMALIZERS = {
    chain.alert_detection_job: lambda df: df.drop("msg_value"),
    chain.live_concurrent_run: lambda df: df.where("topic = 'alert-data'").drop(
        "topic", "msg_value"
    ),
}

# These jobs have no single correct result; their own test modules verify their guarantees.
JOBS_WITHOUT_REFERENCE_SQL = [
    job for job in catalog.JOBS.values() if job not in REFERENCE_SQL_BY_JOB
]


def job_name(job):
    return job.__name__


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield result futures for the selected tests. Jobs run concurrently because query planning dominates on small tables."""

    def run_job(job, dataset):
        result_df = job(spark, data_dirs[dataset])
        return RESULT_NORMALIZERS.get(job, lambda df: df)(result_df).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["job"], case["data"]): pool.submit(run_job, case["job"], case["data"])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=job_name)
def test_job_matches_reference_sql(results, data_dirs, job, data):
    assert_same_rows(
        results[job, data].result(), run_sql(REFERENCE_SQL_BY_JOB[job], data_dirs[data])
    )


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_REFERENCE_SQL, ids=job_name)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(results, job, data):
    assert results[job, data].result().num_rows == 0
