"""Forecast the probability that a car within the speed limit exceeds it in the next ten seconds.

Examples are binned on features known at that second: headroom below the limit, recent speeding and speed
trend. A bin's forecast is its fraction of positive examples, smoothed towards the forecast of the next
coarser bin to keep estimates stable for sparse bins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from roadpulse.functions.clock import utc_date
from roadpulse.functions.rules import STANDARD_ALERTS, AlertRule, is_nominal
from roadpulse.operators.frames import WindowFrame, aggregate_frames
from roadpulse.operators.timeline import filter_with_car_and_time

HORIZON_SECONDS = 10
TREND_SECONDS = 3
LOOKBACK_SECONDS = 10

# Inclusive lower band edges for each feature, in km/h. The most informative feature comes first.
BAND_EDGES = {
    "headroom": (1, 3, 5, 8, 12, 16, 22, 30, 50),
    "recent_excess": (-20, 1),
    "trend": (-20, -4, 0, 3, 7, 20),
}
# Number of examples at which a bin's observed rate has the same weight as the coarser bin's forecast.
PRIOR_PSEUDOCOUNT = 20


def cases(readings: DataFrame, rule: AlertRule = STANDARD_ALERTS) -> DataFrame:
    """Build one example with binned features per car and second within the limit, where ``will_speed`` is known."""
    frames = {
        "speed": WindowFrame("max(speed)", 0, 0),
        "recent_mean": WindowFrame("avg(speed)", -TREND_SECONDS, -1),
        "recent_peak": WindowFrame("max(speed)", -LOOKBACK_SECONDS, 0),
        "coming_peak": WindowFrame("max(speed)", 1, HORIZON_SECONDS),
    }
    features = {
        "headroom": rule.max_speed - col("speed"),
        "recent_excess": col("recent_peak") - rule.max_speed,
        "trend": zeroifnull(col("speed") - col("recent_mean")),
    }
    valid_readings = filter_with_car_and_time(readings).where(is_nominal("speed"))
    return (
        aggregate_frames(valid_readings, ["car_id"], unix_seconds("event_time"), frames)
        .where((col("speed") <= rule.max_speed) & col("coming_peak").isNotNull())
        .withColumns({"second_start": timestamp_seconds("step"), **features})
        .select(
            "car_id",
            "second_start",
            "speed",
            (col("coming_peak") > rule.max_speed).alias("will_speed"),
            utc_date("second_start").alias("event_date"),
            *map(_bucketize, BAND_EDGES),
        )
    )


def train(examples: DataFrame) -> DataFrame:
    """Estimate a ``probability`` for every combination of bands, including those absent from the training data."""
    all_bins = examples.sparkSession.range(1).drop("id")
    for feature, edges in BAND_EDGES.items():
        all_bins = all_bins.withColumn(
            feature, explode(sequence(lit(0), lit(len(edges))))
        )
    features = list(BAND_EDGES)
    bin_counts = (
        examples.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*features)
        .agg(
            count("will_speed").alias("n_cases"),
            count_if("will_speed").alias("n_speeding"),
        )
    )
    # These windows are bounded by the fixed number of bins. The fleet-wide rate uses add-one (Laplace) smoothing.
    probability, pseudocount = lit(0.5), 2
    for depth in range(len(features) + 1):
        level_window = Window.partitionBy(*features[:depth])
        n_speeding = F.sum("n_speeding").over(level_window)
        n_cases = F.sum("n_cases").over(level_window)
        probability = (n_speeding + probability * pseudocount) / (n_cases + pseudocount)
        pseudocount = PRIOR_PSEUDOCOUNT
    return bin_counts.select(*features, probability.alias("probability"))


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``probability`` to the output of ``cases``. The model always has one row per bin, so it is broadcast."""
    return examples.join(broadcast(model), list(BAND_EDGES)).drop(*BAND_EDGES)


def _bucketize(feature: str) -> Column:
    return sum(
        (col(feature) >= edge).cast("int") for edge in BAND_EDGES[feature]
    ).alias(feature)
