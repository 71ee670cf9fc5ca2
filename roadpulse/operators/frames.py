"""Aggregate over overlapping time windows in a single shuffle.

Grouping by sliding window expands each reading into ten rows, and comparing adjacent windows then requires a
second shuffle and a sort. This module instead groups consecutive time steps into blocks, each stored as one wide
row of aggregates. A reading is replicated only to the blocks that need it and is partially aggregated before the
shuffle, so a high-volume car is reduced to a few rows per minute regardless of its reading count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, floor, inline, sequence

# Larger blocks reduce row replication but make the generated code slow to compile.
STEPS_PER_BLOCK = 5


@dataclass(frozen=True)
class WindowFrame:
    """A SQL ``aggregate`` over the rows at offsets ``first`` to ``last`` (inclusive) from the current step."""

    aggregate: str
    first: int
    last: int

    def at(self, offset: int) -> str:
        """Return the SQL aggregate expression for the step at ``offset`` within its block."""
        return f"{self.aggregate} FILTER (WHERE _place >= {offset + self.first} AND _place <= {offset + self.last})"


def aggregate_frames(
    df: DataFrame, keys: Sequence[str], step: Column, frames: Mapping[str, WindowFrame]
) -> DataFrame:
    """Return one row per group and integer ``step``, with one column per frame.

    The result includes every step with a non-empty frame, plus some steps with only empty frames, which the
    caller must filter out. Rows with a null step are excluded.
    """
    first_step = col("_step") - max(frame.last for frame in frames.values())
    last_step = col("_step") - min(frame.first for frame in frames.values())
    block_ids = sequence(
        floor(first_step / STEPS_PER_BLOCK), floor(last_step / STEPS_PER_BLOCK)
    )
    offsets = range(STEPS_PER_BLOCK)
    # Adjacent steps can have identical frames, so deduplicate the expressions to compute each only once.
    agg_exprs = dict.fromkeys(
        frame.at(offset) for offset in offsets for frame in frames.values()
    )
    aliases = {agg_expr: f"_cell_{index}" for index, agg_expr in enumerate(agg_exprs)}

    def build_step_struct(offset: int) -> Column:
        columns = ", ".join(
            f"{aliases[frame.at(offset)]} AS {name}" for name, frame in frames.items()
        )
        return expr(f"struct(_block * {STEPS_PER_BLOCK} + {offset} AS step, {columns})")

    return (
        df.withColumn("_step", step)
        .withColumn("_block", explode(block_ids))
        .withColumn("_place", col("_step") - col("_block") * STEPS_PER_BLOCK)
        .groupBy(*keys, "_block")
        .agg(*(expr(f"{agg_expr} AS {alias}") for agg_expr, alias in aliases.items()))
        .select(*keys, inline(array(*map(build_step_struct, offsets))))
    )
