"""Apply NumPy functions to a DataFrame's text column in Arrow batches, without a shuffle."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.llm.columns import sanitize_text
from roadpulse.llm.memory import releasing_memory

# Intermediate arrays are roughly 50x the block size. This limit keeps them in the CPU cache.
BLOCK_CHARS = 1 << 17
BLOCK_TEXTS = 1000

Texts = pa.Array | pa.ChunkedArray


def iter_text_blocks(texts: Texts) -> Iterator[list[str]]:
    """Split a batch into small blocks without splitting individual texts."""
    block, n_chars = [], 0
    for text in texts:
        block.append(text.as_py())
        n_chars += len(block[-1])
        if n_chars >= BLOCK_CHARS or len(block) == BLOCK_TEXTS:
            yield block
            block, n_chars = [], 0
    if block:
        yield block


def compute_text_columns(
    compute_fn: Callable[[list[str]], Mapping[str, ArrayLike]], schema: str
) -> dict[str, Column]:
    """Compute all columns in ``schema`` with a single Arrow UDF that applies ``compute_fn`` to each block of texts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @arrow_udf(schema)
    @releasing_memory
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = (
                pa.record_batch(dict(compute_fn(block)), schema=arrow_schema)
                for block in iter_text_blocks(texts)
            )
            yield pa.concat_arrays([block.to_struct_array() for block in blocks])

    result_struct = compute_batches(sanitize_text())
    return {name: result_struct[name] for name in arrow_schema.names}
