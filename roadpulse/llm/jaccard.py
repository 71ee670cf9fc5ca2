"""Exact n-gram Jaccard similarity self-join, and near-duplicate grouping by connected components.

Text is split on ASCII whitespace and ASCII letters are lowercased. Each document is represented by its set of
shingles; a document shorter than the shingle size forms a single shingle. Null or blank text has an empty set and
matches nothing. Two documents are linked if their similarity is at or above the threshold. Only ``doc_id`` and
``text`` affect matching. All functions in this module run their joins eagerly.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct, xxhash64

from roadpulse.llm.segment_search import SegmentSearch
from roadpulse.llm.shingles import ShingleSets, Similarity
from roadpulse.llm.work_tables import WorkTables, materialize_result
from roadpulse.operators.components import with_component
from roadpulse.operators.joins import join_summary


class JaccardJoin(NamedTuple):
    """All similar pairs in a corpus, with identical shingle sets collapsed into equivalence classes.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``class_id``, the minimum id with the same shingle set.
    ``links`` has ``class_id``, the higher ``other_class_id``, ``n_shared`` and ``n_union`` for each similar pair.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> JaccardJoin:
    """Find all similar pairs of distinct shingle sets. Output is quadratic in the size of a near-duplicate group."""
    with WorkTables(documents.sparkSession, "jaccard-join") as work:
        sets = ShingleSets(documents, similarity, work)
        search = SegmentSearch(
            sets.linkable.withColumn("group", col("node")), similarity, work
        )
        links = search.links(search.all_visits(), spanning=False)
        for side in "group", "other_group":
            links = links.join(
                sets.nodes.select(
                    col("node").alias(side), col("doc_id").alias(f"{side}_id")
                ),
                side,
            )
        id_cols = "group_id", "other_group_id"
        pairs = links.select(
            least(*id_cols).alias("class_id"),
            greatest(*id_cols).alias("other_class_id"),
            "n_shared",
            "n_union",
        )
        classes = sets.nodes.select("digest", col("doc_id").alias("class_id"))
        members = sets.rows.join(classes, "digest", "left").select(
            "doc_id", "n_shingles", coalesce("class_id", "doc_id").alias("class_id")
        )
        return JaccardJoin(
            materialize_result(members, "jaccard-members"),
            materialize_result(pairs, "jaccard-links"),
        )


def find_near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    The groups exactly match those of ``jaccard_join``, but documents that are already connected are not compared, so
    a large near-duplicate group takes roughly linear time, plus a scan of the group for each near-miss document.
    Rows with duplicate ids are separate documents. ``component_id`` is null only if every id in the group is null.
    """
    with WorkTables(documents.sparkSession, "near-duplicates") as work:
        rows = _assign_components(documents, similarity, work)
        return materialize_result(
            rows.select("doc_id", "n_shingles", "component_id"), "near-duplicate-groups"
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate documents, keeping one unmodified row with the minimum ``doc_id`` per near-duplicate group.

    Rows with null or blank text are deduplicated only on exact ``doc_id`` and ``text``.
    """
    with WorkTables(documents.sparkSession, "near-duplicates") as work:
        rows = _assign_components(documents, similarity, work)
        representatives = rows.where(
            col("doc_id").eqNullSafe(col("component_id"))
        ).groupBy("component", "doc_id")
        retained_keys = materialize_result(
            representatives.agg(F.min("text_hash").alias("text_hash")), "kept-documents"
        )
    dedup_key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
    return (
        documents.select(dedup_key.alias("key"), struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(
            retained_keys.select(struct("doc_id", "text_hash").alias("key")),
            "key",
            "left_semi",
        )
        .select("row.*")
    )


def _assign_components(
    documents: DataFrame, similarity: Similarity, work: WorkTables
) -> DataFrame:
    """Return ``ShingleSets.rows`` with ``component_id`` and a numeric ``component`` (null for rows without words)."""
    sets = ShingleSets(documents, similarity, work)
    singletons = sets.linkable.withColumn("group", col("node"))

    # Check likely pairs first so the exhaustive search can skip documents that are already connected.
    first_pass = SegmentSearch(singletons, similarity, work)
    grouped = work.step(
        _merge_groups(
            singletons, first_pass.links(first_pass.likely_visits(), spanning=True)
        )
    )
    exhaustive_pass = SegmentSearch(grouped, similarity, work)
    links = exhaustive_pass.links(exhaustive_pass.all_visits(), spanning=True)
    groups = _merge_groups(grouped.select("node", "group"), links)

    members = work.step(groups.join(sets.nodes.select("node", "doc_id"), "node"))
    components = members.groupBy("group").agg(
        F.min("node").alias("component"), F.min("doc_id").alias("component_id")
    )
    node_components = join_summary(members, components, ["group"]).select(
        "node", "component", "component_id"
    )
    nodes = sets.nodes.join(node_components, "node", "left").select(
        "digest",
        coalesce("component", "node").alias("component"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )
    return sets.rows.join(nodes, "digest", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _merge_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    connected = with_component(sets, "group", links.select("group", "other_group"))
    return connected.drop("group").withColumnRenamed("component", "group")
