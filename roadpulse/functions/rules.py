"""Business rules: expected gear, nominal sensor ranges, alerts and anomalies."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

KMH_PER_GEAR = 30

# Session gap: a car's trip ends when the time between readings exceeds this.
TRIP_GAP_SECONDS = 300

# Inclusive (min, max) values reported by a healthy sensor.
NOMINAL_RANGES = {"speed": (0, 199), "rpm": (0, 7999), "gear": (1, 7)}


def expected_gear() -> Column:
    """Compute the expected gear from the absolute ``speed``: one gear per full 30 km/h."""
    return F.floor(F.abs(col("speed").cast("long")) / KMH_PER_GEAR).cast("int")


def is_nominal(*sensors: str) -> Column:
    """Check that all given sensors are in their nominal range. Null if any is null and none is out of range."""
    return reduce(
        operator.and_,
        (col(sensor).between(*NOMINAL_RANGES[sensor]) for sensor in sensors),
    )


def any_null(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return reduce(operator.or_, (col(column).isNull() for column in columns))


@dataclass(frozen=True)
class AlertRule:
    """Flag readings that exceed the speed or rpm threshold, or are not in the expected gear.

    Requires ``speed``, ``rpm``, ``gear`` and ``expected_gear``. Values equal to a threshold do not trigger an alert.
    """

    max_speed: int = 120
    max_rpm: int = 6000

    def reasons(self) -> dict[str, Column]:
        """Return the three alert conditions keyed by name. A condition with a null input evaluates to false."""
        conditions = {
            "speeding": col("speed") > self.max_speed,
            "over_rev": col("rpm") > self.max_rpm,
            "wrong_gear": col("gear") != col("expected_gear"),
        }
        return {
            name: coalesce(condition, lit(False))
            for name, condition in conditions.items()
        }

    def fires(self) -> Column:
        """Return a predicate that is true if any alert condition is met."""
        return reduce(operator.or_, self.reasons().values())

    def reason_counts(self) -> list[Column]:
        """Return the aggregate expressions ``n_speeding``, ``n_over_rev`` and ``n_wrong_gear``."""
        return [
            count_if(condition).alias(f"n_{name}")
            for name, condition in self.reasons().items()
        ]


@dataclass(frozen=True)
class AnomalyRule:
    """Flag windows in which a sensor average spikes relative to the previous window.

    Gear must increase by more than ``gear_step``. Speed or rpm must increase by more than its factor and also
    exceed its floor, so that accelerating from a standstill is not flagged.
    """

    gear_step: float = 1.0
    speed_factor: float = 1.1
    speed_floor: float = 30.0
    rpm_factor: float = 1.2
    rpm_floor: float = 500.0

    def fires(self) -> Column:
        """Return the anomaly predicate over the ``avg_*`` and ``lag_avg_*`` columns."""
        is_gear_spike = col("avg_gear") - col("lag_avg_gear") > self.gear_step
        is_speed_spike = _is_spike("speed", self.speed_factor, self.speed_floor)
        is_rpm_spike = _is_spike("rpm", self.rpm_factor, self.rpm_floor)
        return is_gear_spike | is_speed_spike | is_rpm_spike


def _is_spike(sensor: str, factor: float, floor: float) -> Column:
    average = col(f"avg_{sensor}")
    return (average > floor) & (average > col(f"lag_avg_{sensor}") * factor)


STANDARD_ALERTS = AlertRule()
STANDARD_ANOMALIES = AnomalyRule()
