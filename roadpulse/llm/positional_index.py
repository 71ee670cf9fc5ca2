"""A positional inverted index over a corpus, built and searched using only DataFrame operations.

Documents are partitioned into small segments, and each task indexes one segment into a Parquet file sorted by term.
This avoids shuffling postings and spreads even the most frequent term across all files. Terms are 64-bit word hashes.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from roadpulse.llm.columns import lower_ascii
from roadpulse.llm.joins import prefilter_by_keys
from roadpulse.llm.work_tables import WorkTables, materialize_result

# Broadcast up to this many query term rows (a few numeric columns each). Larger queries use a shuffle join.
MAX_BROADCAST_TERMS = 2_000_000
# Target text size per segment. Sorting a segment's postings takes about 15 times as much memory.
SEGMENT_BYTES = 3 << 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Rows with a null term hold document metadata: the ``doc_id``, and the word count in ``position``.
_POSTING_SCHEMA = "term long, doc long, position int, doc_id long"
_MATCH_KEYS = ["phrase", "doc", "start"]


def tokenize_for_index() -> Column:
    """Split ``text`` into runs of digits, letters and non-ASCII characters, lowercasing ASCII letters only."""
    return regexp_extract_all(
        lower_ascii(coalesce(col("text").cast("string"), lit(""))), lit(_WORD), 0
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored at ``path``. Each indexed row gets a unique surrogate key ``doc``, regardless of ``doc_id``."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> Self:
        """Write a posting for every word of every document. ``path`` must not already exist."""
        texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        n_bytes = texts.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0
        n_segments = max(
            documents.sparkSession.sparkContext.defaultParallelism,
            n_bytes // SEGMENT_BYTES + 1,
        )
        tokenized_df = texts.repartition(n_segments, "doc_id", "text").select(
            "doc_id",
            tokenize_for_index().alias("words"),
            monotonically_increasing_id().alias("doc"),
        )
        padded_words = concat("words", array(lit(None).cast("string")))
        is_word = col("word").isNotNull()
        entries = tokenized_df.select(
            "doc", "doc_id", posexplode_outer(padded_words).alias("position", "word")
        ).select(
            when(is_word, xxhash64("word")).alias("term"),
            "doc",
            "position",
            when(~is_word, col("doc_id")).alias("doc_id"),
        )
        entries.sortWithinPartitions("term").write.parquet(path)
        return cls(documents.sparkSession, path)

    def postings(self) -> DataFrame:
        """Return all postings as ``term``, ``doc`` and zero-based ``position``."""
        return self._entries().where(col("term").isNotNull()).drop("doc_id")

    def documents(self) -> DataFrame:
        """Return ``doc``, ``doc_id`` and ``n_words`` for every indexed row, including rows with no words."""
        metadata_df = self._entries().where(col("term").isNull())
        return metadata_df.select(
            "doc", "doc_id", col("position").cast("long").alias("n_words")
        )

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    ) -> DataFrame:
        """Return all phrase matches as ``phrase``, ``doc``, ``start`` and ``distance``. Executes eagerly.

        ``phrases`` must have a unique numeric ID ``phrase`` and a ``words`` array. A match is anchored at the first
        word, and every other word must be within ``slop`` positions of its expected position. ``distance`` is the
        largest such deviation, so 0 means an exact match. Empty phrases never match.

        Candidates come from the posting list of a phrase's rarest term, shifted by the term's offset. The second
        rarest removes nearly all false positives, so the long posting lists of common terms are probed only around
        true matches.
        """
        phrases_with_length = phrases.withColumn("n_terms", size("words"))
        words = phrases_with_length.select(
            "phrase", "n_terms", posexplode("words").alias("offset", "word")
        )
        with WorkTables(self.spark, "phrase-search") as tables:
            terms = tables.step(
                words.select(
                    "phrase", "n_terms", "offset", xxhash64("word").alias("term")
                )
            )
            hint = (
                "broadcast"
                if terms.count() * (2 * slop + 1) <= max_broadcast_terms
                else "merge"
            )
            ranked_df = tables.step(self._rank_by_rarity(terms, hint)).withColumn(
                "deviation", _explode_position_offsets(slop)
            )
            rank = col("rank")
            candidates = tables.step(
                self._candidates(ranked_df.where(rank == 1).hint(hint), slop)
            )
            candidates = tables.step(
                self._intersect(
                    candidates, ranked_df.where(rank == 2).hint(hint), 1, lit(2)
                )
            )
            matches = self._intersect(
                candidates, ranked_df.where(rank > 2).hint(hint), 2, col("n_terms")
            )
            return materialize_result(
                matches.select(*_MATCH_KEYS, "distance"), "phrase-matches"
            )

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(_POSTING_SCHEMA).parquet(self.path)

    def _rank_by_rarity(self, terms: DataFrame, hint: str) -> DataFrame:
        """Rank each phrase's terms by ascending corpus frequency, dropping phrases with a term not in the corpus."""
        frequencies = (
            self.postings()
            .join(terms.select("term").hint(hint), "term", "left_semi")
            .groupBy("term")
            .count()
        )
        phrase_window = Window.partitionBy("phrase")
        return (
            terms.join(frequencies, "term")
            .withColumn("n_found", count("*").over(phrase_window))
            .withColumn(
                "rank", row_number().over(phrase_window.orderBy("count", "offset"))
            )
            .where(col("n_found") == col("n_terms"))
            .select("phrase", "n_terms", "offset", "term", "rank")
        )

    def _candidates(self, rarest_terms: DataFrame, slop: int) -> DataFrame:
        start = col("position") - col("offset") - col("deviation")
        hits = (
            self.postings()
            .join(rarest_terms, "term")
            .withColumns({"start": start, "distance": F.abs("deviation")})
        )
        candidates = hits.where(col("start") >= 0).select(
            *_MATCH_KEYS, "n_terms", "distance"
        )
        # Deduplicate only when slop is nonzero; otherwise two postings cannot produce the same start.
        return (
            candidates.groupBy(*_MATCH_KEYS, "n_terms").agg(
                F.min("distance").alias("distance")
            )
            if slop
            else candidates
        )

    def _intersect(
        self, candidates: DataFrame, terms: DataFrame, n_checked: int, last_rank: Column
    ) -> DataFrame:
        """Keep the candidates that also match ``terms``, which covers ranks ``n_checked + 1`` to ``last_rank``."""
        join_keys = ["term", "doc", "position"]
        expected_df = candidates.join(terms.drop("n_terms"), "phrase").withColumn(
            "position", col("start") + col("offset") + col("deviation")
        )
        postings = prefilter_by_keys(
            self.postings().join(terms.select("term"), "term", "left_semi"),
            expected_df,
            join_keys,
        )
        matched_df = (
            expected_df.join(postings, join_keys)
            .groupBy(*_MATCH_KEYS, "n_terms", "rank")
            .agg(F.min(greatest("distance", F.abs("deviation"))).alias("distance"))
            .groupBy(*_MATCH_KEYS, "n_terms")
            .agg(F.max("distance").alias("distance"), count("*").alias("n_found"))
            .where(col("n_found") == last_rank - n_checked)
        )
        return matched_df.drop("n_found").unionByName(
            candidates.where(col("n_terms") <= n_checked)
        )


def _explode_position_offsets(slop: int) -> Column:
    """Generate one row per allowed deviation from a word's expected position. The first word is the fixed anchor."""
    max_deviation = when(col("offset") == 0, 0).otherwise(slop)
    return explode(sequence(-max_deviation, max_deviation))
