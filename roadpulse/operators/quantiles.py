"""Exact percentiles for integers in a narrow range."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def compute_exact_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``n_values`` and the requested nearest-rank percentiles for each group.

    Each percentile is the smallest value with at least that percentage of the group at or below it. Values are
    aggregated into a histogram before sorting, so a group of any size reduces to a few thousand rows when its
    values are within a sensor's nominal range.
    """
    window = Window.partitionBy(*group_keys).orderBy(value_col)
    histogram = df.groupBy(*group_keys, value_col).count()
    cumulative_counts = histogram.withColumns(
        {
            "at_or_below": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "n_values": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    percentile_exprs = [
        F.min(
            when(col("at_or_below") * 100 >= col("n_values") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative_counts.groupBy(*group_keys, "n_values").agg(*percentile_exprs)
