"""Connected components by iterative graph contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration randomly relabels the nodes and merges each node into the lowest label reachable through a task's edges.
Each iteration removes a constant fraction of the nodes, so even a very long chain takes only O(log n) iterations.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, xxhash64

from roadpulse.functions.batches import coalesce_batches
from roadpulse.sources.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Processing more edges per task reduces the number of iterations.
EDGES_PER_TASK = 500_000


def with_component(
    df: DataFrame,
    node_column: str,
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``component``, an arbitrary id shared by rows whose ``node_column`` values are connected.

    ``edges`` must have two columns of non-null 64-bit ids. Iterations run eagerly, each from a materialized table.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while n_edges := edges.count():
        # xxhash64 is one-to-one on a single 64-bit value, so relabelling cannot cause node id collisions.
        hashed_edges = edges.select(xxhash64("a").alias("a"), xxhash64("b").alias("b"))
        coalesced_edges = hashed_edges.coalesce(math.ceil(n_edges / edges_per_task))
        mapping = materialize(
            _compute_merge_mapping(coalesced_edges, edges_per_task), "component-merges"
        )
        mappings.append(mapping)
        edges = _normalize_edges(
            _apply_merge(_apply_merge(hashed_edges, "a", mapping), "b", mapping)
        )

    # The mappings shrink with each iteration, so compose them in reverse order and join the input only once.
    composed = None
    for n_rehashes, mapping in enumerate(reversed(mappings)):
        for _ in range(n_rehashes):
            mapping = mapping.select(
                xxhash64("node").alias("node"), xxhash64("into").alias("into")
            )
        composed = (
            mapping if composed is None else _apply_merge(mapping, "into", composed)
        )
    label = F.col(node_column)
    for _ in mappings:
        label = xxhash64(label)
    labelled = df.withColumn("component", label)
    return (
        labelled if composed is None else _apply_merge(labelled, "component", composed)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    return materialize(
        edges.select(*endpoints).where(F.col("a") != F.col("b")).distinct(),
        "component-edges",
    )


def _compute_merge_mapping(edges: DataFrame, edges_per_task: int) -> DataFrame:
    local_components = edges.mapInArrow(
        lambda batches: _find_local_components(
            coalesce_batches(batches, edges_per_task)
        ),
        "node bigint, into bigint",
    )
    return local_components.groupBy("node").agg(F.min("into").alias("into"))


def _apply_merge(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(
        mapping.select(F.col("node").alias(column), F.col("into").alias("_new")),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("_new", column)).select(df.columns)


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest node id in its connected component, separately for each batch of edges."""
    for batch in batches:
        nodes, endpoints = np.unique(
            np.concatenate([col.to_numpy() for col in batch.columns]),
            return_inverse=True,
        )
        left, right = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[left] != parent[right]).any():
            roots = parent[left], parent[right]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch([nodes, nodes[parent]], names=["node", "into"])
