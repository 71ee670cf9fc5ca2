"""Mergeable partial aggregates of readings, so that late-arriving data can be added without a rescan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, try_divide

from roadpulse.functions.rules import STANDARD_ALERTS, AlertRule
from roadpulse.operators.enrichment import with_expected_gear

SCHEMA = """
    n_readings bigint, n_alerts bigint,
    sum_speed bigint, n_speed bigint, max_speed int,
    sum_rpm bigint, n_rpm bigint, max_rpm int
"""


def aggregate_readings(
    readings: DataFrame, keys: Sequence[str], rule: AlertRule = STANDARD_ALERTS
) -> DataFrame:
    """Compute one row of partial aggregates per group of readings."""
    sensor_aggs = [
        agg_func(sensor).alias(f"{prefix}_{sensor}")
        for sensor in ("speed", "rpm")
        for prefix, agg_func in (("sum", F.sum), ("n", count), ("max", F.max))
    ]
    count_aggs = count("*").alias("n_readings"), count_if(rule.fires()).alias(
        "n_alerts"
    )
    return with_expected_gear(readings).groupBy(*keys).agg(*count_aggs, *sensor_aggs)


def merge_aggregates() -> list[Column]:
    """Return the expressions that merge partial aggregates."""
    sum_columns = ("n_readings", "n_alerts", "sum_speed", "n_speed", "sum_rpm", "n_rpm")
    max_columns = ("max_speed", "max_rpm")
    return [
        *(F.sum(name).alias(name) for name in sum_columns),
        *(F.max(name).alias(name) for name in max_columns),
    ]


def average(sensor: str) -> Column:
    """Return the mean ``speed`` or ``rpm`` from its sum and count, or null if there are no values."""
    return try_divide(f"sum_{sensor}", f"n_{sensor}").alias(f"avg_{sensor}")
