"""Distributed set overlap search over a segmented inverted index, where each query probes only a few small segments.

Two similar sets must share one of their rarest shingles (the prefix filter of Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", WWW 2008). A set therefore only needs to probe segments that contain
one of its prefix shingles. The filter is used only for routing; each probe computes the overlap of the full sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from roadpulse.llm.divide_skip import InvertedLists
from roadpulse.llm.memory import release_memory
from roadpulse.llm.ragged import Ragged, unique_counts
from roadpulse.llm.shingles import Similarity
from roadpulse.llm.work_tables import WorkTables
from roadpulse.operators.joins import join_summary

# A segment has at most 2**SEGMENT_SET_BITS sets and, unless it holds a single set, 2**SEGMENT_SHINGLE_BITS shingles.
SEGMENT_SET_BITS = 8
SEGMENT_SHINGLE_BITS = 19
# A segment's queries are salted into buckets (``lane``) of up to roughly this size; the segment is replicated to each.
SETS_PER_BUCKET = 512
LANE_SHINGLES = 1 << 20

# Sentinel group id used when a segment's sets belong to more than one group.
_MULTIPLE_GROUPS = -1
# monotonically_increasing_id() reserves an id range of this size for each partition.
_IDS_PER_PARTITION = 1 << 33
_LINK_COLUMNS = ("group", "other_group", "n_shared", "n_union")


class SegmentSearch:
    """Similarity search over ``sets``, which has columns ``node``, ``n_shingles``, ``shingles`` and ``group``.

    Sets in the same ``group`` are known to be connected and are not compared. A probe (or visit) is a row of ``node``,
    ``n_shingles``, the ``segment`` to search, and ``looks_ahead``. If ``looks_ahead`` is false, the set is compared
    only with sets that sort before it by size and node, so each pair is compared once.
    """

    def __init__(
        self, sets: DataFrame, similarity: Similarity, work_tables: WorkTables
    ):
        self._sets = _assign_segments(sets, work_tables)
        self._similarity = similarity
        self._work = work_tables

    def likely_visits(self) -> DataFrame:
        """Return a linear number of probes that connect most near-duplicates, however many segments they span.

        Every set probes its own segment. For each prefix shingle, one representative set per segment also probes
        the segment in which that shingle is most frequent.
        """
        ranking_key = struct(col("n_shared") / col("n_shingles"), "node", "n_shingles")
        representatives = (
            self._prefixes(self._similarity.required_with_any(col("n_shingles")))
            .groupBy("shingle", "segment")
            .agg(count("*").alias("n_sets"), F.max(ranking_key).alias("delegate"))
        )
        top_segment = F.max(struct("n_sets", "segment")).over(
            Window.partitionBy("shingle")
        )["segment"]
        cross_segment = representatives.withColumn("hub", top_segment).where(
            col("hub") != col("segment")
        )
        same_segment = self._sets.select(
            "node", "n_shingles", "segment", lit(False).alias("looks_ahead")
        )
        return same_segment.union(
            cross_segment.select(
                "delegate.node", "delegate.n_shingles", "hub", lit(True)
            ).distinct()
        )

    def all_visits(self) -> DataFrame:
        """Return probes that compare each set with every candidate of equal or smaller size in another group."""
        size = col("n_shingles")
        min_size = col("smallest")
        similarity = self._similarity
        segment_group = when(
            F.min("group") == F.max("group"), F.min("group")
        ).otherwise(_MULTIPLE_GROUPS)
        routes = self._work.step(
            self._prefixes(similarity.required_with(size, size))
            .groupBy("shingle", col("segment").alias("target"))
            .agg(segment_group.alias("hosts"), F.min(size).alias("smallest"))
        )
        has_other_group = (col("hosts") != col("group")) | (
            col("hosts") == _MULTIPLE_GROUPS
        )
        max_overlap = col("n_shared") - col("place")
        is_candidate = (min_size <= size) & (
            max_overlap >= similarity.required_with(size, min_size)
        )
        # Aggregate to one row per shingle and group, so a large group's members never join with its many segments.
        target_groups = routes.groupBy("shingle", "hosts").agg(
            F.min(min_size).alias("smallest")
        )
        probes = (
            join_summary(
                self._prefixes(similarity.required_with_any(size)),
                target_groups,
                ["shingle"],
            )
            .where(has_other_group & is_candidate)
            .drop("smallest")
            .join(routes, ["shingle", "hosts"])
            .where(is_candidate)
            .select("node", "n_shingles", col("target").alias("segment"))
        )
        return probes.distinct().withColumn("looks_ahead", lit(False))

    def links(self, probes: DataFrame, spanning: bool) -> DataFrame:
        """Run the probes and return the links found: ``group``, ``other_group``, ``n_shared`` and ``n_union``.

        If ``spanning`` is true, each task skips sets that its own links have already connected to the query set.
        """
        probes = self._work.step(probes)
        similarity = self._similarity
        n_buckets = ceil(
            greatest(count("*") / SETS_PER_BUCKET, F.sum("n_shingles") / LANE_SHINGLES)
        )
        bucket_counts = self._work.step(
            probes.groupBy("segment").agg(n_buckets.alias("n_lanes"))
        )
        queries = (
            probes.drop("n_shingles")
            .join(bucket_counts, "segment")
            .join(self._sets.drop("segment"), "node")
            .withColumn("lane", pmod(xxhash64("node"), "n_lanes"))
        )
        all_buckets = explode(sequence(lit(0), col("n_lanes") - 1))
        replicated_sets = self._sets.join(bucket_counts, "segment").withColumn(
            "lane", all_buckets
        )

        def search(bucket: pa.Table) -> pa.Table:
            bucket_links = _search_bucket(bucket, similarity, spanning)
            release_memory()
            return bucket_links

        schema = ", ".join(f"`{name}` long" for name in _LINK_COLUMNS)
        combined = queries.unionByName(replicated_sets, allowMissingColumns=True)
        return combined.groupBy("segment", "lane").applyInArrow(search, schema)

    def _prefixes(self, required: Column) -> DataFrame:
        """Explode each set's prefix: enough of its rarest shingles that any overlap of ``required`` includes one."""
        prefix_length = greatest(F.size("shingles") - required + 1, lit(0)).cast("int")
        prefix_shingles = posexplode(F.slice("shingles", 1, prefix_length)).alias(
            "place", "shingle"
        )
        return (
            self._sets.withColumn("n_shared", F.size("shingles"))
            .select("*", prefix_shingles)
            .drop("shingles")
        )


def _assign_segments(sets: DataFrame, work_tables: WorkTables) -> DataFrame:
    """Add a ``segment`` id to each set.

    Sorting co-locates sets of similar size with the same minimum shingle, which covers most near-duplicates. Within
    that order, a large ``group`` fills entire segments, which its members then do not need to probe.
    """
    size_bits = ceil(log2("n_shingles")).cast("int")
    sort_keys = [size_bits, array_min("shingles"), col("group"), col("node")]
    position_cols = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id() % _IDS_PER_PARTITION,
    }
    sorted_sets = work_tables.step(
        sets.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(position_cols)
    )
    # The unpartitioned window sees only one row per shuffle partition, regardless of the number of sets.
    offsets = (
        sorted_sets.groupBy("part")
        .count()
        .select("part", F.sum("count").over(Window.orderBy("part")) - col("count"))
    )
    set_bits = greatest(
        lit(0), least(lit(SEGMENT_SET_BITS), SEGMENT_SHINGLE_BITS - size_bits)
    )
    segment_index = call_function(
        "shiftright", col("n_before") + col("place"), set_bits
    )
    with_offsets = sorted_sets.join(broadcast(offsets.toDF("part", "n_before")), "part")
    return work_tables.step(
        with_offsets.select(
            *sets.columns, (segment_index * 64 + size_bits).alias("segment")
        )
    )


def _search_bucket(
    bucket: pa.Table, similarity: Similarity, spanning: bool
) -> pa.Table:
    bucket = bucket.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    is_query = bucket["looks_ahead"].is_valid().to_numpy()
    indexed = bucket.filter(~is_query)
    queries = bucket.filter(is_query)
    indexed_sets, query_sets = (
        Ragged.from_arrow(side["shingles"].combine_chunks())
        for side in (indexed, queries)
    )
    nodes, sizes, groups = (
        indexed[name].to_numpy() for name in ("node", "n_shingles", "group")
    )
    index = InvertedLists(indexed_sets)
    n_shared = indexed_sets.sizes
    # Map the bucket's group ids to dense indices; ``components`` tracks each group's connected component.
    group_ids = unique_counts(bucket["group"].to_numpy())[0]
    components = np.arange(len(group_ids))
    group_indices = np.searchsorted(group_ids, groups)

    links = []
    for query, shingles in zip(
        queries.drop_columns("shingles").to_pylist(), query_sets.lists()
    ):
        size = query["n_shingles"]
        query_group_index = np.searchsorted(group_ids, query["group"])
        required = similarity.required_overlap(sizes + size)
        is_candidate = (required <= np.minimum(n_shared, len(shingles))) & (
            components[group_indices] != components[query_group_index]
        )
        if not query["looks_ahead"]:
            is_candidate &= (sizes < size) | ((sizes == size) & (nodes < query["node"]))
        for match_index, overlap in index.search(shingles, required, is_candidate):
            links.append(
                (
                    query["group"],
                    groups[match_index],
                    overlap,
                    size + sizes[match_index] - overlap,
                )
            )
            if spanning:
                components[components == components[group_indices[match_index]]] = (
                    components[query_group_index]
                )
                is_candidate &= (
                    components[group_indices] != components[query_group_index]
                )
    return pa.table(
        dict(
            zip(
                _LINK_COLUMNS,
                np.array(links, np.int64).reshape(-1, len(_LINK_COLUMNS)).T,
            )
        )
    )
