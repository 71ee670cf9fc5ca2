"""Reports on alert rates, driver rankings and threshold sensitivity."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    grouping,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from roadpulse.functions.clock import utc_date
from roadpulse.functions.rules import (
    NOMINAL_RANGES,
    STANDARD_ALERTS,
    AlertRule,
    AnomalyRule,
    expected_gear,
    is_nominal,
)
from roadpulse.operators.detection import find_anomalies
from roadpulse.operators.enrichment import with_expected_gear
from roadpulse.operators.joins import join_summary
from roadpulse.operators.ordering import with_preceding_sum
from roadpulse.operators.registry import Dimensions, with_model_id

SPEED_LIMITS = (100, 110, 120, 130, 140)
RPM_LIMITS = (5000, 5500, 6000, 6500, 7000)
GEAR_TOLERANCES = (0, 1, 2)
CANDIDATE_ANOMALY_RULES = tuple(
    AnomalyRule(speed_factor=speed_factor, rpm_factor=rpm_factor)
    for speed_factor, rpm_factor in product((1.05, 1.1, 1.2, 1.5), (1.1, 1.2, 1.5))
)

_ALERT_COUNT_COLUMNS = ("n_speeding", "n_over_rev", "n_wrong_gear", "n_alerts")
# Number of buckets between 0 and 1 used to rank alert shares.
_SHARE_BLOCKS = 65_536


def count_alerts_per_car(
    readings: DataFrame, rule: AlertRule = STANDARD_ALERTS
) -> DataFrame:
    """Count readings, alerts and alert reasons per car. Pre-aggregating avoids join skew from high-volume cars."""
    return (
        with_expected_gear(readings)
        .groupBy("car_id")
        .agg(
            count("*").alias("n_readings"),
            *rule.reason_counts(),
            count_if(rule.fires()).alias("n_alerts"),
        )
    )


def compute_alert_rates(
    readings: DataFrame, dimensions: Dimensions, rule: AlertRule = STANDARD_ALERTS
) -> DataFrame:
    """Roll up alert counts and rates for enriched readings by model, brand and fleet, labelled by ``grain``."""
    grain = when(grouping("brand_name") == 1, "fleet").when(
        grouping("model_name") == 1, "brand"
    )
    return (
        dimensions.with_names(
            count_alerts_per_car(readings, rule).join(dimensions.cars, "car_id")
        )
        .rollup("brand_name", "model_name")
        .agg(
            grain.otherwise("model").alias("grain"),
            count_distinct("car_id").alias("n_cars"),
            *(
                F.sum(name).alias(name)
                for name in ("n_readings", *_ALERT_COUNT_COLUMNS)
            ),
        )
        .select(
            "grain",
            "brand_name",
            "model_name",
            "n_readings",
            "n_cars",
            *_ALERT_COUNT_COLUMNS,
            _alert_share(),
        )
    )


def sweep_thresholds(
    readings: DataFrame,
    speed_limits: Sequence[int] = SPEED_LIMITS,
    rpm_limits: Sequence[int] = RPM_LIMITS,
    gear_tolerances: Sequence[int] = GEAR_TOLERANCES,
) -> DataFrame:
    """Count alerts and affected cars for every threshold combination in a single pass over the readings.

    For each sensor, a reading's level is the number of thresholds it exceeds, and a car's level is the maximum
    over its readings. Readings and cars are counted by level, then each combination is evaluated on those counts.
    """
    limits = {
        "speed_limit": sorted(speed_limits),
        "rpm_limit": sorted(rpm_limits),
        "gear_slack": sorted(gear_tolerances),
    }
    threshold_grid = _count_by_level(readings, limits)
    for name, thresholds in limits.items():
        threshold_grid = threshold_grid.select(
            "*", posexplode(lit(thresholds)).alias(f"{name}_place", name)
        )
    is_alert = greatest(
        *(col(f"{name}_level") > col(f"{name}_place") for name in limits)
    )
    return threshold_grid.groupBy(*limits).agg(
        zeroifnull(F.sum(when(is_alert, col("n_readings")))).alias("n_alerts"),
        zeroifnull(F.sum(when(is_alert, col("n_cars")))).alias("n_cars"),
    )


def _count_by_level(
    readings: DataFrame, limits: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Count readings and cars per combination of threshold levels, counting each car at its maximum levels."""
    metrics = (
        col("speed"),
        col("rpm"),
        F.abs(col("gear").cast("long") - expected_gear()),
    )
    levels = {
        f"{name}_level": sum(
            when(metric > threshold, 1).otherwise(0) for threshold in thresholds
        )
        for (name, thresholds), metric in zip(limits.items(), metrics)
    }
    car_level_counts = readings.withColumns(levels).groupBy("car_id", *levels).count()
    # Produce one row per car (maximum levels) and one row per level combination (reading count).
    grouped_levels = (
        car_level_counts.withColumn("levels", concat_ws(",", *levels))
        .groupingSets([["car_id"], ["levels"]], "car_id", "levels")
        .agg(
            *(F.max(name).alias(name) for name in levels),
            when(grouping("car_id") == 1, F.sum("count")).alias("n_readings"),
        )
    )
    counts = grouped_levels.groupBy(*levels).agg(
        F.sum("n_readings").alias("n_readings"), count("car_id").alias("n_cars")
    )
    # Append a row of zeros so every threshold combination appears even when the input is empty.
    return counts.union(
        readings.sparkSession.range(1).select([lit(0)] * len(counts.columns))
    )


def sweep_anomaly_rules(
    readings: DataFrame, rules: Sequence[AnomalyRule] = CANDIDATE_ANOMALY_RULES
) -> DataFrame:
    """Count anomalous windows and affected cars for each rule in a single pass over the windows.

    Windows are pre-filtered with a rule that takes the minimum of each parameter, since it matches a superset
    of the windows that any candidate rule would flag.
    """
    prefilter_rule = AnomalyRule(*map(min, zip(*map(astuple, rules))))
    rules_by_column = {f"hits_{index}": rule for index, rule in enumerate(rules)}
    counts_per_car = (
        find_anomalies(readings, rule=prefilter_rule)
        .groupBy("car_id")
        .agg(
            *(
                count_if(rule.fires()).alias(name)
                for name, rule in rules_by_column.items()
            )
        )
    )
    rule_summaries = [
        struct(
            *(lit(float(value)).alias(param) for param, value in asdict(rule).items()),
            zeroifnull(F.sum(name)).alias("n_anomalies"),
            count(when(col(name) > 0, col("car_id"))).alias("n_cars"),
        )
        for name, rule in rules_by_column.items()
    ]
    return counts_per_car.agg(array(*rule_summaries).alias("lines")).select(
        inline("lines")
    )


def compute_gear_usage(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Compute the distribution of actual gears and the mismatch rate per model and expected gear."""
    min_gear, max_gear = NOMINAL_RANGES["gear"]
    gear = col("gear")

    def count_readings_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    counts_per_car = (
        with_expected_gear(readings.where(is_nominal("speed")))
        .groupBy("car_id", "expected_gear", "gear")
        .count()
    )
    mismatch_share = try_divide(
        count_readings_if(gear != col("expected_gear")),
        count_readings_if(gear.isNotNull()),
    )
    return (
        with_model_id(counts_per_car, cars)
        .groupBy("model_id", "expected_gear")
        .agg(
            F.sum("count").alias("n_readings"),
            *(
                count_readings_if(gear == value).alias(f"gear_{value}")
                for value in range(min_gear, max_gear + 1)
            ),
            count_readings_if(gear.isNull() | ~is_nominal("gear")).alias("gear_other"),
            mismatch_share.alias("mismatch_share"),
        )
    )


def compute_driver_scores(
    readings: DataFrame, cars: DataFrame, rule: AlertRule = STANDARD_ALERTS
) -> DataFrame:
    """Compute each driver's alert share and fleet-wide risk rank. Ties get the same rank."""
    driver_stats = (
        cars.where(col("driver_id").isNotNull())
        .select("car_id", "driver_id")
        .distinct()
        .join(count_alerts_per_car(readings, rule), "car_id", "left")
        .groupBy("driver_id")
        .agg(
            count("*").alias("n_cars"),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("n_readings", "n_alerts")
            ),
        )
        .select("*", _alert_share())
    )
    share = col("alert_share")
    share_counts = driver_stats.groupBy("alert_share").count().where(share.isNotNull())
    ranks = with_preceding_sum(
        share_counts, -floor(share * _SHARE_BLOCKS), share.desc(), "count", "n_worse"
    )
    ranks = ranks.select("alert_share", (col("n_worse") + 1).alias("risk_rank"))
    return join_summary(driver_stats, ranks, ["alert_share"], "left")


def find_top_speeders(
    enriched: DataFrame, top_n: int = 3, rule: AlertRule = STANDARD_ALERTS
) -> DataFrame:
    """Return the ``top_n`` drivers per day and brand, ranked by seconds above the speed limit."""
    group_keys = ["event_date", "brand_name"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("speeding_seconds"), desc("peak_speed"), "driver_id"
    )
    return (
        enriched.dropna(subset=["driver_id", "event_time"])
        .where(col("speed") > rule.max_speed)
        .withColumn("event_date", utc_date("event_time"))
        .groupBy(*group_keys, "driver_id")
        .agg(
            count_distinct(unix_seconds("event_time")).alias("speeding_seconds"),
            F.max("speed").alias("peak_speed"),
        )
        # Spark applies this limit in each partition before the shuffle, so large brands do not cause skew.
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(*group_keys, "place", "driver_id", "speeding_seconds", "peak_speed")
    )


def _alert_share() -> Column:
    return try_divide("n_alerts", "n_readings").alias("alert_share")
