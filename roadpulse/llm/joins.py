"""Prefilter a large table to reduce the data shuffled by a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

# Maximum number of rows in the filter (two longs each), regardless of the number of keys.
_FILTER_SIZE = 1 << 20


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose join keys occur in ``keys_df``, plus false positives. Must be followed by an exact join.

    The keys are hashed into a fixed-size broadcast Bloom filter, so the false positive rate grows with the key count.
    """
    bucket = pmod(xxhash64(*join_keys), lit(_FILTER_SIZE))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash(*join_keys), lit(64))
    )
    filter_df = keys_df.groupBy(bucket.alias("_cell")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (bucket == col("_cell")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(filter_df), is_bit_set, "left_semi")
