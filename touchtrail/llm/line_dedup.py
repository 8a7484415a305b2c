"""Line-level deduplication to remove boilerplate shared by many documents. Uses only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.llm.corpus import (
    ASCII_WHITESPACE,
    ROW_KEY,
    evaluate_once,
    skew_aware_join,
    lower_ascii,
    store,
    text_or_empty,
    select_keyed_texts,
    join_row_results,
)

MIN_DOCUMENTS = 3
MIN_LENGTH = 20


def drop_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Deduplicate shared lines, keeping each only in the document with the largest id that contains it.

    Texts are split on \\n, and lines are compared after trimming ASCII whitespace and lowercasing A-Z. Only line
    digests and positions are shuffled to find duplicates; texts are shuffled at most once, to be rebuilt.

    Args:
        min_documents: Minimum number of distinct ids that must contain a line for it to be shared. Repeats within
            a document and rows with the same id count once. Rows with a null id are not counted, but shared lines
            are still removed from them.
        min_length: Lines with fewer code points than this are always kept.

    Returns:
        All rows and columns, with the deduplicated `text`, the original line count `n_lines`, and `n_dropped`.
        A null or empty text counts as one empty line, and a text with every line removed becomes empty. Existing
        columns with these names are replaced, and empty input returns no rows.
    """
    drop_positions = _find_positions_to_drop(docs, min_documents, min_length)
    return join_row_results(
        docs,
        drop_positions,
        lambda result: {
            "text": _rebuild_text(result["positions"]),
            "n_lines": F.size(F.split(text_or_empty(), "\n")).cast("long"),
            "n_dropped": F.coalesce(F.array_size(result["positions"]), F.lit(0)).cast(
                "long"
            ),
        },
    )


def strip_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Deduplicate lines like `drop_shared_lines`, but only update `text` and add no columns."""
    drop_positions = _find_positions_to_drop(docs, min_documents, min_length)
    return join_row_results(
        docs,
        drop_positions,
        lambda result: {"text": _rebuild_text(result["positions"])},
    )


def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    lines = store(_hash_lines(docs, min_length))
    shared_lines = store(
        lines.groupBy("digest")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    return store(
        skew_aware_join(lines, shared_lines, "digest")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(ROW_KEY)
        .agg(F.collect_set("position").alias("positions"))
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    stripped = F.btrim("line", F.lit(ASCII_WHITESPACE))
    return (
        select_keyed_texts(docs)
        .select(*ROW_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .filter(F.length(stripped) >= min_length)
        .select(
            *ROW_KEY, "position", F.unhex(F.md5(lower_ascii(stripped))).alias("digest")
        )
    )


def _rebuild_text(drop_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
        )
        return F.array_join(
            F.transform(keep_positions, lambda position: lines[position]), "\n"
        )

    text = text_or_empty()
    return F.when(drop_positions.isNull(), text).otherwise(
        evaluate_once(F.split(text, "\n"), join_remaining_lines)
    )
