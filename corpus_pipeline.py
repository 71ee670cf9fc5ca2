"""Corpus preprocessing pipeline: filter toxic, low-quality, duplicate and contaminated documents, then tokenize.

Each stage takes the Spark session, the previous stage's output, and the input directory containing the label and
benchmark tables. All stages except the last only filter rows and preserve any extra columns. Every stage accepts an
empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import jobs
from roadpulse.llm.decontamination import drop_contaminated
from roadpulse.llm.jaccard import drop_near_duplicates
from roadpulse.llm.quality import drop_low_quality
from roadpulse.llm.toxicity import drop_toxic
from roadpulse.sources.files import Files
from roadpulse.sources.workspace import write_and_read_back, new_work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model. Null texts, empty texts and duplicate rows are retained."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, too repetitive or rejected by the quality model."""
    return drop_low_quality(docs, jobs.quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per near-duplicate cluster. Texts without words never match."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of any ``doc_id`` whose text contains a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text produces no ids."""
    return jobs.encode_and_decode(docs, store_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory.

    Each intermediate table is deleted once the next stage completes.
    """
    work_dir = new_work_folder(spark, "corpus-pipeline")
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_stage_name = None
    for stage_name, stage in STAGES:
        docs = write_and_read_back(
            stage(spark, docs, sf_dir), f"{work_dir}/{stage_name}"
        )
        if previous_stage_name:
            Files(spark, work_dir).remove(f"{work_dir}/{previous_stage_name}")
        previous_stage_name = stage_name
    return docs
