"""Check that query plans are scalable, which correctness tests on small tables cannot verify."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_seconds,
    when,
    xxhash64,
)

from roadpulse import schemas
from roadpulse.operators.as_of import with_last_edit_time
from roadpulse.operators.averages import rolling_averages
from roadpulse.operators.enrichment import enrich
from roadpulse.operators.joins import join_summary
from roadpulse.operators.registry import Dimensions
from roadpulse.operators.timeline import with_predecessor
from roadpulse.plans import alerts, anomalies, catalog, quality
from roadpulse.reports.sensor_health import lateness_losses
from tests.awkward import COLORS, MODELS
from tests.builders import at, make_car_change, frame, collect_sorted_rows
from tests.event_log import event_log
from tests.settings import with_settings

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}

# Jobs that end in a global aggregate, or that send one row per block of sorted data to a single partition.
JOBS_WITH_SINGLE_PARTITION_STEP = {
    "anomaly_factor_sweep",
    "driver_scorecard",
    "lateness_profile",
    "peak_cars_on_road",
}

# Lower the size thresholds so that Spark plans small test tables as if they were large.
LARGE_SCALE_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "2k",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(job):
        job(spark, data_dirs["sample"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed_readings(spark):
    """Yield skewed readings in which car 0 accounts for a third of the rows."""
    with with_settings(spark, LARGE_SCALE_PLAN_SETTINGS):
        yield spark.range(240_000, numPartitions=16).selectExpr(
            "md5(string(id)) AS event_id",
            "timestamp_seconds(id) AS event_time",
            "if(id % 3 = 0, 0, id % 5000) AS car_id",
            *(f"hash(id) AS {sensor}" for sensor in schemas.SENSORS),
        )


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def compute_largest_task_fraction(df):
    partition_sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize(
    "name", [name for name in catalog.JOBS if not catalog.takes_folder(name)]
)
def test_jobs_avoid_unscalable_operators_and_unexpected_single_partitions(
    plan_of, name
):
    plan = plan_of(catalog.JOBS[name])
    assert not UNSCALABLE_OPERATORS.intersection(extract_operators(plan))
    assert ("SinglePartition" in plan) == (name in JOBS_WITH_SINGLE_PARTITION_STEP)


def test_streaming_and_table_writing_jobs_have_scalable_plans(
    spark, data_dirs, tmp_path
):
    writing_jobs = [
        job for name, job in catalog.JOBS.items() if catalog.takes_folder(name)
    ]
    truncated_plan_strings = with_settings(
        spark, {"spark.sql.maxPlanStringLength": "100"}
    )
    with truncated_plan_strings, event_log(spark, tmp_path) as log, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        list(pool.map(lambda job: job(spark, data_dirs["sample"]), writing_jobs))
    for node in log.plan_nodes():
        assert node["nodeName"] not in UNSCALABLE_OPERATORS
        if node["simpleString"].startswith(
            "Exchange SinglePartition, ENSURE_REQUIREMENTS"
        ):
            while re.match(
                "Exchange|WholeStageCodegen|InputAdapter|Project", node["nodeName"]
            ):
                (node,) = node["children"]
            assert node["nodeName"].endswith("Aggregate"), node["simpleString"]


def test_sliding_averages_use_one_shuffle_and_no_sort(plan_of):
    plan = plan_of(anomalies.sliding_averages)
    assert extract_operators(plan).count("Exchange") == 1
    assert "Sort" not in extract_operators(plan)
    assert (
        "ReadSchema: struct<event_time:timestamp,car_id:bigint,speed:int,rpm:int,gear:int>"
        in plan
    )


def test_anomalies_scan_once_and_filter_before_sorting(plan_of):
    operators = extract_operators(plan_of(anomalies.anomalies_per_car))
    assert [
        operator
        for operator in operators
        if operator in ("Scan", "Exchange", "Filter", "Sort")
    ] == [
        "Scan",
        "Exchange",
        "Filter",
        "Exchange",
        "Sort",
        "Filter",
    ]


def test_payload_is_parsed_once_despite_multiple_filters(plan_of):
    assert (
        plan_of(alerts.top_speeders_per_brand).count("from_json(StructField(event_id")
        == 1
    )


def test_range_filters_are_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(speed,0), LessThanOrEqual(speed,199)" in plan_of(
        alerts.gear_usage_matrix
    )


def test_offset_audit_prunes_payload_column(plan_of):
    assert "msg_value" not in plan_of(quality.topic_offset_audit)


def test_with_predecessor_splits_hot_key_across_partitions(skewed_readings):
    assert (
        compute_largest_task_fraction(with_predecessor(skewed_readings, ["speed"], 3))
        < 0.1
    )


def test_with_predecessor_splits_five_minute_burst_across_partitions(skewed_readings):
    burst_columns = {
        "car_id": lit(0),
        "event_time": timestamp_micros(unix_seconds("event_time") * 1250),
    }
    assert (
        compute_largest_task_fraction(
            with_predecessor(skewed_readings.withColumns(burst_columns), ["speed"], 3)
        )
        < 0.25
    )


def test_fleet_order_shuffles_only_boundary_windows_of_each_car(
    spark, data_dirs, capsys
):
    result = anomalies.anomalies_fleet_order(spark, data_dirs["sample"])
    result.toArrow()
    result.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    interior_windows_branch = final_plan.partition("Union")[2].partition("FileScan")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 1)
    assert interior_windows_branch.count("Exchange hashpartitioning") == 2


def test_as_of_lookup_splits_duplicate_readings_across_partitions(
    spark, skewed_readings
):
    readings = skewed_readings.withColumn("event_time", lit(at(10)))
    changes = [
        make_car_change(1, -400, 0),
        make_car_change(2, 10, 0),
        make_car_change(3, 11, 0),
        make_car_change(4, -400, 1),
    ]
    result = with_last_edit_time(
        readings, frame(spark, changes, schemas.CAR_CHANGE), rows_per_lane=5000
    )
    assert compute_largest_task_fraction(result) < 0.1
    assert collect_sorted_rows(result.groupBy("valid_from").count()) == [
        (None, 159_936),
        (at(-400), 32),
        (at(10), 80_032),
    ]


def test_enrichment_splits_hot_key_without_broadcast(spark, skewed_readings):
    cars = spark.range(5000).selectExpr(
        "id AS car_id", "id % 9 AS driver_id", "1L AS car_model", "1L AS color_id"
    )
    lookup_tables = frame(spark, MODELS, schemas.CAR_MODEL), frame(
        spark, COLORS, schemas.CAR_COLOR
    )
    assert (
        compute_largest_task_fraction(
            enrich(skewed_readings, Dimensions(cars.distinct(), *lookup_tables))
        )
        < 0.1
    )


@pytest.mark.parametrize(
    ("report", "instant"),
    [(rolling_averages, "event_time"), (lateness_losses, "ingest_time")],
)
def test_hot_timestamp_triggers_skew_join(skewed_readings, capsys, report, instant):
    uniform_time = timestamp_micros(F.abs(xxhash64("event_id") % 10**11))
    readings = skewed_readings.withColumns(
        {"event_time": uniform_time, "ingest_time": uniform_time}
    )
    result = report(
        readings.withColumn(
            instant, when(col("car_id") == 0, lit(at(0))).otherwise(uniform_time)
        )
    )
    result.toArrow()
    result.explain()
    assert "skew=true" in capsys.readouterr().out


def test_join_summary_splits_hot_key_across_partitions(skewed_readings):
    summary = skewed_readings.groupBy("car_id").count()
    assert (
        compute_largest_task_fraction(
            join_summary(skewed_readings, summary, ["car_id"])
        )
        < 0.1
    )
