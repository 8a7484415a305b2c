"""Text column expressions and helpers for keying corpus rows and joining per-row results back to them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.operators.skew import salted_join
from touchtrail.runtime import write_and_reread

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Results are keyed by document id and text checksum, to distinguish rows that share an id.
ROW_KEY = ["doc_id", "version"]
ROWS_PER_SALT = 2_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def row_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version")
    )


def row_key_join_condition(key: Column, other: Column) -> Column:
    """Build the join condition for two structs that contain the ROW_KEY fields."""
    return key["doc_id"].eqNullSafe(other["doc_id"]) & (
        key["version"] == other["version"]
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ROW_KEY columns and `text`, replacing null text with an empty string."""
    return docs.select(
        *[row_key()[name].alias(name) for name in ROW_KEY],
        text_or_empty().alias("text"),
    )


def join_row_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` and add columns derived from each row's result struct, which is null if unmatched.

    `results` must have at most one row per ROW_KEY. It grows with the corpus and is far larger in memory than on
    disk, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    packed = results.select(F.struct("*").alias(result_col)).hint("shuffle_hash")
    # Compute the key before the join so that texts are shuffled only if they are used downstream.
    joined = docs.withColumn(key_col, row_key()).join(
        packed, row_key_join_condition(F.col(key_col), F.col(result_col)), "left"
    )
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def skew_aware_join(
    occurrences: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Join materialized `occurrences` with `lookup_df`, salting skewed keys by `doc_id` to spread them over tasks."""
    return salted_join(
        occurrences, lookup_df, key, spread_by="doc_id", rows_per_salt=ROWS_PER_SALT
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its shuffle files on the executors."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_and_reread(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
