"""Predefined corpus jobs. Each takes a SparkSession and a directory with one ``<table>.parquet`` per input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, avg, col, crc32, octet_length, sha2, size

from roadpulse.llm import bpe
from roadpulse.llm.decontamination import compute_contamination
from roadpulse.llm.jaccard import find_near_duplicate_groups
from roadpulse.llm.language import LanguageModel, with_language
from roadpulse.llm.license_templates import LICENSE_TEMPLATES
from roadpulse.llm.licenses import LicenseScanner, read_templates, with_licenses
from roadpulse.llm.quality import QualityModel, with_quality
from roadpulse.llm.token_counts import with_token_counts
from roadpulse.llm.token_shards import TokenShards
from roadpulse.llm.toxicity import ToxicityModel, with_toxicity
from roadpulse.llm.training import is_held_out
from roadpulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRules,
    read_hosts,
    with_url_verdict,
)
from roadpulse.llm.vocabulary import ByteLevelVocabulary, get_tokenizer_path
from roadpulse.llm.work_tables import materialize_result
from roadpulse.sources.workspace import resolve_job_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
END_OF_DOCUMENT = 1

# Crawl policy rules: (host, path prefix, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
# Blocklist of adult, advertising, gambling and spam hosts. Applies only when no crawl policy rule matches.
BLOCKED_HOSTS = [
    f"{site}.{domain}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for domain in ("example.com", "example.net", "example.org")
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context window."""
    counts_df = with_token_counts(
        read_table(spark, data_dir, "documents"), _load_byte_vocabulary()
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and score, and whether it is suitable for training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality(documents, quality_model(spark, data_dir)).drop("text")


def compressed_token_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token IDs, then read back each document's offset and checksum."""
    shards = TokenShards(resolve_job_folder(spark, folder, "token-shards"))
    shards.write(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(WORD_VOCABULARY),
        END_OF_DOCUMENT,
    )
    return shards.read(spark).select(
        "doc_id", "start", "n_tokens", crc32("id_bytes").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the training split and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = with_language(
        documents, LanguageModel.train(documents.where(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests for verifying the token IDs and decoded text."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).drop("id_bytes")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the training split and score every document."""
    scored_df = with_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, with a count and digest of the matched items."""
    report = compute_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def license_findings(
    spark: SparkSession, data_dir: str, template_folder: str | None = None
) -> DataFrame:
    """Detect license texts and notices in each document. ``template_folder`` adds extra templates, one per file."""
    extras = read_templates(spark, template_folder) if template_folder else []
    scanned_df = with_licenses(
        read_table(spark, data_dir, "documents"),
        LicenseScanner([*LICENSE_TEMPLATES, *extras]),
    )
    return scanned_df.select("doc_id", "license", "dice", "matches")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist_path: str | None = None
) -> DataFrame:
    """Check each page URL against the crawl policy and blocklist. ``blocklist_path`` overrides ``BLOCKED_HOSTS``."""
    rules = UrlRules.build(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    hosts = (
        read_hosts(spark, blocklist_path)
        if blocklist_path
        else spark.createDataFrame(BLOCKED_HOSTS, "string")
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return with_url_verdict(pages, rules, UrlRules.blocking(hosts)).drop("url")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the corpus quality model on the labels in the training split."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return QualityModel.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the corpus toxicity model on the training split, using the fraction of toxic labels as the prior."""
    documents, labels = (
        read_table(spark, data_dir, name).where(~is_held_out())
        for name in ("documents", "labels")
    )
    is_toxic = col("toxic") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0]
    return ToxicityModel.train(documents, labels.where(is_toxic), prior or 0.0)


def encode_and_decode(documents: DataFrame, store_ids: bool = False) -> DataFrame:
    """Return each document's token count, token IDs, and digests of the IDs and the decoded text.

    With ``store_ids``, the IDs are materialized in the shared directory before decoding. This uses disk space, but
    each task needs one Python worker instead of two, which matters because Spark retains workers for later jobs.
    """
    vocabulary = _load_byte_vocabulary()
    encoded_df = bpe.encode(documents, vocabulary)
    return bpe.decode(
        materialize_result(encoded_df, "token-ids") if store_ids else encoded_df,
        vocabulary,
    ).select(
        "doc_id",
        (octet_length("id_bytes") / 4).cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "id_bytes",
    )


def _load_byte_vocabulary() -> ByteLevelVocabulary:
    return ByteLevelVocabulary(get_tokenizer_path(BYTE_VOCABULARY))
