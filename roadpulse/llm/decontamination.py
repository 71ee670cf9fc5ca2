"""Find and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from roadpulse.llm.positional_index import PositionalIndex, tokenize_for_index
from roadpulse.llm.work_tables import WorkTables, materialize_result

WINDOW_WORDS = 10


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Find occurrences of n-grams from ``benchmark`` (``item_id``, ``text``) in an indexed corpus. Runs eagerly.

    An n-gram is ``ngram_size`` consecutive words of an item; a shorter, non-empty item forms a single n-gram. Returns
    ``doc``, the word range [``start``, ``end``), ``item_id`` and ``distance``; see ``PositionalIndex.search``.
    """
    items = benchmark.select("item_id", tokenize_for_index().alias("words")).where(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngram_array = transform(starts, lambda start: F.slice("words", start, ngram_size))
    with WorkTables(index.spark, "benchmark-windows") as work:
        ngrams = work.step(
            items.select("item_id", explode(ngram_array).alias("words")).distinct()
        )
        phrases = work.step(
            ngrams.select("words")
            .distinct()
            .withColumn("phrase", monotonically_increasing_id())
        )
        phrase_items = ngrams.join(phrases, "words").select(
            "phrase", "item_id", size("words").alias("length")
        )
        matches = index.search(phrases, slack).join(phrase_items, "phrase")
        end = (col("start") + col("length")).alias("end")
        return materialize_result(
            matches.select("doc", "start", end, "item_id", "distance"),
            "benchmark-matches",
        )


def compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Index the documents, search for benchmark n-grams, and report contamination per row. Runs eagerly.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match) and ``items`` (the distinct
    matched item ids, as sorted strings). Null text is treated as empty in both inputs. Rows with a null or duplicate
    ``doc_id`` are searched independently, and other columns are ignored. An item with a null id counts towards
    ``n_hit`` but is omitted from ``items``. An empty benchmark matches nothing.
    Text is never truncated, and an empty corpus returns no rows.
    """
    with WorkTables(documents.sparkSession, "corpus-index") as work:
        index = PositionalIndex.build(documents, work.new_path())
        matches = find_benchmark_matches(index, benchmark, ngram_size, slack)
        preceding_rows = (
            Window.partitionBy("doc")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        end = when(col("end").isNotNull(), least("end", "n_words"))
        n_newly_covered = greatest(
            end - greatest("start", F.max("end").over(preceding_rows)), lit(0)
        )
        report = (
            index.documents()
            .join(matches, "doc", "left")
            .withColumn("n_hit", n_newly_covered)
            .groupBy("doc", "doc_id", "n_words")
            .agg(
                F.sum("n_hit").alias("n_hit"),
                sort_array(collect_set(col("item_id").cast("string"))).alias("items"),
            )
        )
        return materialize_result(report.drop("doc"), "contamination")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Drop rows that contain a benchmark passage, along with any rows sharing their ``doc_id`` (null-safe)."""
    contaminated = compute_contamination(documents, benchmark, ngram_size, slack).where(
        col("n_hit") > 0
    )
    # Materializing gives Spark size statistics, so it can broadcast a small table and avoid shuffling the documents.
    ids = materialize_result(
        contaminated.select("doc_id").distinct(), "contaminated-ids"
    )
    return documents.join(
        ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti"
    )
