"""Predefined jobs. Each takes a SparkSession and a directory of Parquet tables, and returns one row per document.

The directory must contain `documents.parquet` and, for some jobs, `labels.parquet` or `benchmark.parquet`. Vocabulary
files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchtrail.llm.arrays import flatten_lists
from touchtrail.llm.bpe import encode_documents
from touchtrail.llm.decontamination import flag_contaminated
from touchtrail.llm.language_model import score_documents, train_language_model
from touchtrail.llm.line_dedup import drop_shared_lines
from touchtrail.llm.quality_classifier import score_quality, train_quality_model
from touchtrail.llm.quality_rules import REPEATED_PASSAGES, TOO_SHORT, assess_quality
from touchtrail.llm.simhash import group_near_duplicates
from touchtrail.llm.substring_dedup import drop_repeated_passages
from touchtrail.llm.tasks import Columns, map_partitions
from touchtrail.llm.token_files import read_token_files, write_token_files
from touchtrail.runtime import make_unique_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
MIN_QUALITY_SCORE = 0.3

# DuckDB SQL equivalent of `shared_line_report`.
SHARED_LINE_REPORT_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out(folds: int) -> Column:
    """Flag one in `folds` documents as held out, using a CRC32 of the id so other systems can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's line count, number of boilerplate lines dropped, and a digest of the remaining text."""
    cleaned = drop_shared_lines(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_quality(read_table(spark, folder, "documents"), report=metrics)
    base_failed = TOO_SHORT.rejects(F.col) | REPEATED_PASSAGES.rejects(F.col)
    return assessed.select(
        "doc_id",
        *metrics,
        base_failed.alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(read_table(spark, folder, "documents"))
    return grouped.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on 90% of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(10)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.counts.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and return the remaining text and the removed spans."""
    cleaned = drop_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "repeated_bytes", "removed_bytes", "removed_spans", "text"
    )


def learned_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality, using a model trained on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(5)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document is contaminated, the benchmark items it matches, and the similarity."""
    flagged = flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "leaked_items", "leak_similarity")


def token_round_trip_report(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded bytes."""
    ranks_path = vocabulary_path(RANKS_FILE, tokenizer_dir)
    return encode_documents(
        read_table(spark, folder, "documents"), ranks_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    target = target or make_unique_path(spark, "tokens")
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, folder, "documents"), target, tokenizer_path, END_ID
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_partitions(read_token_files(spark, target), _with_checksums, schema)


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        ids, offsets = flatten_lists(batch["ids"])
        checksums = [
            zlib.crc32(ids[start:stop].astype("<u4"))
            for start, stop in zip(offsets, offsets[1:])
        ]
        yield [batch["doc_id"], batch["start"], batch["n_tokens"], checksums]
