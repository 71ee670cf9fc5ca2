"""Shingle sets for a corpus, deduplicated and losslessly pruned for a similarity join."""

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from roadpulse.llm.batches import compute_text_columns
from roadpulse.llm.hashing import Words, hash_word_ngrams
from roadpulse.llm.joins import prefilter_by_keys
from roadpulse.llm.ragged import unique_counts
from roadpulse.llm.work_tables import WorkTables
from roadpulse.operators.joins import join_summary

# Oversampling factor, relative to the number of shingles needed to prove that a document has no near-duplicate.
_WITNESS_MARGIN = 1.4


@dataclass(frozen=True)
class Similarity:
    """Criteria for linking two documents: shingle size in ``words`` and minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the similarity must be from 1 to 100 percent"
            )

    def required_overlap(self, total_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for two sets whose sizes sum to ``total_size``."""
        return -(-self.percent * total_size // (100 + self.percent))

    def required_with(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap required for two sets of the given sizes."""
        return ceil(self.percent * (size + other_size) / (100 + self.percent))

    def required_with_any(self, size: Column) -> Column:
        """Return a lower bound on the overlap that a set of this size needs to match any other set."""
        return ceil(self.percent * size / 100)


class ShingleSets:
    """Eagerly computed tables for one similarity join. Rows with identical, non-empty sets share a ``node``.

    - ``rows``: ``doc_id``, ``text_hash``, ``n_shingles`` and the ``digest`` of the set, for every input row.
    - ``nodes``: ``digest``, ``node``, ``n_shingles`` and the minimum ``doc_id``, for every distinct set.
    - ``linkable``: ``node``, ``n_shingles`` and the ``shingles`` shared with other nodes (rarest first), for
      every node that shares enough shingles to reach the threshold. This excludes most of a typical corpus.
    """

    def __init__(
        self, documents: DataFrame, similarity: Similarity, work_tables: WorkTables
    ):
        self._similarity = similarity
        texts = documents.select(col("doc_id").cast("long"), "text")
        sample_fraction = min(1.0, _WITNESS_MARGIN * (101 - similarity.percent) / 100)
        shingled = texts.withColumns(
            {"text_hash": xxhash64("text"), **self._shingle_columns(sample_fraction)}
        )
        sampled_sets = work_tables.step(shingled.drop("text"))
        self.rows = sampled_sets.drop("shingles")
        self.nodes = work_tables.step(self._nodes(sampled_sets))
        candidates = self.nodes.where("contends")
        # Digests are never null. Mark them non-nullable, or Spark shingles each text again to filter null join keys.
        digest = coalesce("digest", lit(b"")).alias("digest")
        full_sets = (
            prefilter_by_keys(texts, candidates, ["doc_id"])
            .withColumns(self._shingle_columns(1.0))
            .select(digest, "n_shingles", "shingles")
            .dropDuplicates(["digest"])
            .join(candidates.select("digest", "node"), "digest")
        )
        self.linkable = work_tables.step(
            self._shared_parts(work_tables.step(full_sets.drop("digest")))
        )

    def _shingle_columns(self, sample_fraction: float) -> dict[str, Column]:
        """Build columns for each full set's size and digest, and its shingles in this fraction of the hash range."""
        ngram_size = self._similarity.words
        max_hash = np.uint64(int(sample_fraction * 2**64) - 1)

        def compute_shingles(texts: list[str]) -> dict[str, list]:
            words = Words([text.encode().lower() for text in texts]).hashes()
            sets = [
                unique_counts(hashes)[0]
                for hashes in hash_word_ngrams(
                    words, ngram_size, keep_short=True
                ).lists()
            ]
            return {
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "shingles": [
                    shingles[shingles <= max_hash].view(np.int64) for shingles in sets
                ],
            }

        return compute_text_columns(
            compute_shingles, "n_shingles long, digest binary, shingles array<long>"
        )

    def _nodes(self, sampled_sets: DataFrame) -> DataFrame:
        """Deduplicate the sets and flag match candidates in the ``contends`` column.

        A shingle unique to one set cannot contribute to an overlap. All sets sample the same hash range, so a shingle
        that is unique in the sample is unique in the corpus. A set is pruned only if it has too many unique shingles.
        """
        digest_hash = xxhash64("digest").alias("owner")
        unique_shingle_counts = (
            sampled_sets.select(digest_hash, "shingles")
            .select("owner", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
            .where(col("owner") == col("last_owner"))
            .groupBy("owner")
            .agg(count("*").alias("n_private"))
        )
        size = col("n_shingles")
        can_reach_threshold = size - zeroifnull(
            "n_private"
        ) >= self._similarity.required_with_any(size)
        has_hash_collision = count("*").over(Window.partitionBy("owner")) > 1
        return (
            sampled_sets.where(size > 0)
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"))
            .select("*", digest_hash)
            .join(unique_shingle_counts, "owner", "left")
            .select(
                "digest",
                "n_shingles",
                "doc_id",
                (can_reach_threshold | has_hash_collision).alias("contends"),
            )
            .withColumn("node", monotonically_increasing_id())
        )

    def _shared_parts(self, sets: DataFrame) -> DataFrame:
        postings = sets.select(
            "node", "n_shingles", explode("shingles").alias("shingle")
        )
        shared_shingles = postings.groupBy("shingle").count().where(col("count") > 1)
        rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        return (
            join_summary(postings, shared_shingles, ["shingle"])
            .repartition("node")
            .groupBy("node", "n_shingles")
            .agg(rarest_first.alias("shingles"))
            .where(
                F.size("shingles")
                >= self._similarity.required_with_any(col("n_shingles"))
            )
        )
