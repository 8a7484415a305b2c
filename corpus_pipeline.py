"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, decontamination, and tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory of the input tables.
Its output is written to Parquet and read back, so an executor loss recomputes at most part of one stage.

Every stage except the last preserves its input columns, regardless of their names. All stages accept empty input
and nulls in any column. Duplicate rows are processed identically until the near-duplicate stage deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchtrail.llm.bpe import encode_documents
from touchtrail.llm.decontamination import drop_contaminated
from touchtrail.llm.line_dedup import strip_shared_lines
from touchtrail.llm.plans import RANKS_FILE, read_table, vocabulary_path
from touchtrail.llm.quality_rules import drop_low_quality
from touchtrail.llm.simhash import drop_near_duplicates
from touchtrail.runtime import make_unique_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and recompute `n_chars` if present. No rows are dropped."""
    cleaned_df = strip_shared_lines(docs)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, token count, and SHA-256 digest of the decoded text for each document."""
    return encode_documents(docs, vocabulary_path(RANKS_FILE), round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output to `<target>/<stage name>`.

    `target` defaults to a new directory under `spark.checkpoint.dir`.
    """
    target = target or make_unique_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{target}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{target}/{name}")
    return docs
