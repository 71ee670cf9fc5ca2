"""Joins between a large table and a lookup table that grows with it."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a summary aggregated by the join keys, tolerating key skew.

    Spark broadcasts the summary if its measured size is small enough. Otherwise adaptive query execution splits
    a skewed key across tasks, but only if both join inputs come directly from a shuffle. An aggregate on the
    join keys does not, so the summary is rebalanced first.
    """
    key_aliases = {key: f"_summary_{key}" for key in join_keys}
    equal = equal_null if null_safe else operator.eq
    condition = reduce(
        operator.and_,
        (equal(col(key), col(alias)) for key, alias in key_aliases.items()),
    )
    lookup = summary.withColumnsRenamed(key_aliases).hint("rebalance")
    return df.join(lookup, condition, how).drop(*key_aliases.values())
