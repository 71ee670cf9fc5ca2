"""Distributed lag, running totals and row numbers for ordered data too large for one task.

A window function processes each partition in a single task. These operators split the ordered data into blocks,
do most of the work within each block, and exchange only boundary rows or aggregates between blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from roadpulse.sources.workspace import checkpoint

Key = Column | str

# Three levels cover any 64-bit id. The finest level spans the fewest bits because ids in use are densely clustered.
_ID_BLOCK_BITS = (16, 40)
# monotonically_increasing_id() stores the row index within the partition in its lower 33 bits.
_ROW_INDEX_BITS = 33


def id_levels(id_col: str, *group_keys: Key) -> list[list[Key]]:
    """Build ``with_previous`` partition levels for a 64-bit id. Each block has at most 2**24 child blocks."""
    block_ids = [shiftright(id_col, bits) for bits in _ID_BLOCK_BITS]
    return [*([*group_keys, block_id] for block_id in block_ids), list(group_keys)]


def with_previous(
    df: DataFrame,
    levels: Sequence[Sequence[Key]],
    order: Sequence[Key],
    columns: Mapping[str, str],
    keep: Column | None = None,
) -> DataFrame:
    """Add values from the previous row, equivalent to ``lag`` partitioned by the last of ``levels``.

    Each level defines blocks that are contiguous in ``order`` and consist of whole blocks from the previous
    level. Only the first row of a block lacks its predecessor, and only the last row is needed by another
    block, so each parent block sorts just two rows per child block.

    Args:
        df: Input rows, unique by ``order`` within each block of the last level.
        levels: Partition keys for each level, from finest to coarsest.
        order: The sort order.
        columns: Mapping from each output column to the source column to lag.
        keep: Result filter. Rows that fail it are dropped as soon as no other row depends on them.
    """
    finest_level, *coarser_levels = levels
    window = Window.partitionBy(*finest_level).orderBy(*order)
    lagged = df.withColumns(
        {name: lag(source).over(window) for name, source in columns.items()}
    )
    boundaries = RunBoundaries(
        opens=_is_first(window),
        closes=_is_last(window),
        spread_by=xxhash64(*finest_level),
    )
    return link_runs(lagged, boundaries, coarser_levels, order, columns, keep)


@dataclass(frozen=True)
class RunBoundaries:
    """Boundaries of contiguous runs in which every row except the first already has its lagged values.

    ``opens`` and ``closes`` flag the first and last row of a run. ``spread_by`` is a numeric salt that splits
    the interior rows into groups small enough for one task.
    """

    opens: Column
    closes: Column
    spread_by: Column


def link_runs(
    df: DataFrame,
    boundaries: RunBoundaries,
    levels: Sequence[Sequence[Key]],
    order: Sequence[Key],
    columns: Mapping[str, str],
    keep: Column | None = None,
) -> DataFrame:
    """Fill the lagged values of each run's first row from the previous run's last row. See ``with_previous``.

    Only the first and last row of each first-level block are processed at coarser levels.
    """
    keep = lit(True) if keep is None else keep
    is_start = col("_opens")
    is_end = col("_closes")
    # Interior rows are already resolved, so salt them into separate window partitions and pass them through.
    salt = when(~is_start & ~is_end, boundaries.spread_by)

    def link_levels(
        df: DataFrame, levels: Sequence[Sequence[Key]], keep: Column
    ) -> DataFrame:
        for keys in levels:
            window = Window.partitionBy(*keys, salt).orderBy(*order)
            lagged = {
                name: lag(source).over(window) for name, source in columns.items()
            }
            previous = {
                name: when(is_start, value).otherwise(col(name))
                for name, value in lagged.items()
            }
            boundary_flags = {
                "_opens": is_start & _is_first(window),
                "_closes": is_end & _is_last(window),
            }
            df = df.where(keep | is_start | is_end).withColumns(
                {**previous, **boundary_flags}
            )
        return df

    linked = link_levels(
        df.withColumns({"_opens": boundaries.opens, "_closes": boundaries.closes}),
        levels[:1],
        keep,
    )
    if levels[1:]:
        was_start = col("_was_open")
        boundary_rows = link_levels(
            linked.where(is_start | is_end).withColumn("_was_open", is_start),
            levels[1:],
            keep & was_start,
        )
        linked = linked.where(~is_start).union(
            boundary_rows.where(was_start).drop("_was_open")
        )
    return linked.where(keep).drop("_opens", "_closes")


def _is_first(window: WindowSpec) -> Column:
    return lag(lit(False), default=True).over(window)


def _is_last(window: WindowSpec) -> Column:
    return lead(lit(False), default=True).over(window)


def with_preceding_sum(
    df: DataFrame, block_id: Column, order: Key, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over preceding rows (0 for the first). See ``_with_preceding_aggregates``."""
    aggregated = _with_preceding_aggregates(df, block_id, order, value_col, F.sum)
    total = zeroifnull("_in_block") + zeroifnull("_before_block")
    return aggregated.select(*df.columns, total.alias(output_col))


def with_preceding_max(
    df: DataFrame, block_id: Column, order: Key, value_col: str, output_col: str
) -> DataFrame:
    """Add the max of ``value_col`` over preceding rows (null for the first). See ``_with_preceding_aggregates``."""
    aggregated = _with_preceding_aggregates(df, block_id, order, value_col, F.max)
    return aggregated.select(
        *df.columns, greatest("_in_block", "_before_block").alias(output_col)
    )


def _with_preceding_aggregates(
    df: DataFrame,
    block_id: Column,
    order: Key,
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add aggregates over the preceding rows in the same block and over all preceding blocks.

    Rows must be unique by ``order``. ``block_id`` must be non-null and non-decreasing in that order. A single
    task processes one row per block, so the block count must not scale with the row count.
    """
    with_block_id = df.withColumn("_block", block_id)
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        with_block_id.groupBy("_block")
        .agg(agg_func(value_col).alias("_total"))
        .select(
            "_block", agg_func("_total").over(preceding_blocks).alias("_before_block")
        )
    )
    # An inner join would add a filter to only one side, preventing Spark from reusing the upstream shuffles.
    return with_block_id.withColumn(
        "_in_block", agg_func(value_col).over(preceding_rows)
    ).join(carryover, "_block", "left")


def sort_with_salt(df: DataFrame, order: Sequence[Key]) -> DataFrame:
    """Sort like ``orderBy``, salting with the source partition id to split skewed sort keys across tasks."""
    salted = df.withColumn("_origin", spark_partition_id())
    return (
        salted.repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
    )


def number_rows(df: DataFrame, order: Sequence[Key], output_col: str) -> DataFrame:
    """Sort the rows and assign consecutive row numbers starting at 1. The sort runs eagerly.

    The result is ordered by row number, both across and within partitions.
    """
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    indexed = checkpoint(
        sort_with_salt(df, order).withColumns(
            {"_block": spark_partition_id(), "_place": row_index}
        )
    )
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per shuffle partition, regardless of input size.
    offsets = (
        indexed.groupBy("_block")
        .count()
        .select(
            "_block", zeroifnull(F.sum("count").over(preceding_blocks)).alias("_offset")
        )
    )
    row_number = col("_offset") + col("_place") + 1
    return indexed.join(broadcast(offsets), "_block").select(
        row_number.alias(output_col), *df.columns
    )
