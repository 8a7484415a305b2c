"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash (Xia et al., "FastCDC", USENIX ATC 2016) is computed over each text, and a chunk ends wherever the
hash is the minimum of some `window` consecutive positions. Cut points therefore depend only on nearby bytes: two
copies of a passage are chunked the same way regardless of what precedes them, and their chunks have equal digests.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchtrail.llm.arrays import flatten_bytes, hash_spans
from touchtrail.llm.corpus import (
    ROW_KEY,
    evaluate_once,
    skew_aware_join,
    store,
    text_or_empty,
    select_keyed_texts,
    join_row_results,
)
from touchtrail.llm.tasks import Columns, map_texts

GEAR_BYTES = 32
WINDOW = 64
MIN_SPAN_BYTES = 160

_GEAR_TABLE = hash_spans(
    np.arange(256, dtype=np.uint8), np.arange(256), np.arange(1, 257)
).astype(np.uint32)
_MAX_WORD_BYTES = 24


def drop_repeated_passages(
    docs: DataFrame, min_span_bytes: int = MIN_SPAN_BYTES, window: int = WINDOW
) -> DataFrame:
    """Remove from each document the passages that also occur in a document with a smaller id.

    A span is a run of chunks whose digests occur in other documents. Each end lies less than `window` bytes inside
    the actual passage, so a passage of `min_span_bytes + 2 * window` bytes is always detected, except that one
    starting in short-period repetitive text may need to be longer. Most much shorter passages are detected too.
    Spans are aligned to word boundaries if there is whitespace nearby, and always to character boundaries.

    Repeats within one document or one id are kept. Rows with a null id are left as is and never cause removals.

    Returns:
        All rows and columns, with the deduplicated `text` (empty for null); `removed_spans`, each with `start` and
        `end` as byte offsets into the original UTF-8 text; `removed_bytes`; and `repeated_bytes`, which also
        counts passages retained because this document is their first occurrence. Existing columns with these names
        are overwritten. Empty input produces empty output.
    """
    chunks = store(
        map_texts(
            select_keyed_texts(docs).dropna(subset="doc_id"),
            lambda batch: _chunk_rows(batch, window),
            "doc_id long, version int, start int, size int, digest long",
        )
    )
    shared_digests = store(
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last_holder"))
        .filter(F.col("owner") < F.col("last_holder"))
        .select("digest", "owner")
    )
    # Emit chunks from later documents twice, so they count toward both repeated and removed runs.
    removed_flags = F.when(
        F.col("doc_id") > F.col("owner"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    runs = _merge_overlapping_chunks(
        skew_aware_join(chunks, shared_digests, "digest").withColumn(
            "removed", F.explode(removed_flags)
        )
    )
    length = F.col("end") - F.col("start")
    spans_by_row = (
        runs.filter(length >= min_span_bytes)
        .groupBy(ROW_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("removed"), F.struct("start", "end")))
            ).alias("spans"),
            F.sum(F.when(~F.col("removed"), length)).alias("repeated_bytes"),
        )
    )
    text_bytes = text_or_empty().cast("binary")
    spans = F.col("removed_spans")
    docs_with_spans = join_row_results(
        docs,
        store(spans_by_row),
        lambda result: {
            "removed_spans": F.coalesce(
                evaluate_once(
                    text_bytes,
                    lambda data: _shrink_spans_to_boundaries(data, result["spans"]),
                ),
                F.array(),
            ),
            "repeated_bytes": F.coalesce(result["repeated_bytes"], F.lit(0)),
        },
    )
    removed_bytes = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    deduplicated_text = evaluate_once(
        text_bytes, lambda data: _remove_spans(data, spans)
    )
    return docs_with_spans.withColumns(
        {"text": deduplicated_text, "removed_bytes": removed_bytes}
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + gear[byte]` at every byte, doubling the number of bytes covered on each pass."""
    hashes, width = _GEAR_TABLE[data], 1
    while width < GEAR_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def find_chunks(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and end offset of each chunk in `data`.

    A chunk runs from one cut point to the next, plus the preceding GEAR_BYTES that determined its first cut point.
    This makes even the shortest chunk too long to match by chance.
    """
    hashes = gear_hashes(data) | 1
    # Zero out hashes that still depend on the previous text. Windows containing a zero produce no cut point.
    warmup_positions = (offsets[:-1, None] + np.arange(GEAR_BYTES - 1)).ravel()
    hashes[warmup_positions[warmup_positions < len(data)]] = 0
    window_minima = _sliding_reduce(np.minimum, np.pad(hashes, window - 1), window)
    cut_points = np.flatnonzero(
        (hashes == _sliding_reduce(np.maximum, window_minima, window)) & (hashes != 0)
    )
    text_indices = np.searchsorted(offsets, cut_points, side="right") - 1
    keep_mask = _thin_cut_points(cut_points, hashes[cut_points], text_indices, window)
    cut_points = cut_points[keep_mask] + 1
    text_indices = text_indices[keep_mask]
    same_text = text_indices[:-1] == text_indices[1:]
    return (
        text_indices[1:][same_text],
        cut_points[:-1][same_text] - GEAR_BYTES,
        cut_points[1:][same_text],
    )


def _thin_cut_points(
    cut_points: np.ndarray, hashes: np.ndarray, text_indices: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of cut points to keep: about one per window in periodic text, where minima tie every few bytes."""
    indices = np.arange(len(cut_points))
    period = np.diff(cut_points, prepend=-1)
    is_tie = (np.diff(hashes, prepend=0) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    tie_rank = indices - np.maximum.accumulate(np.where(is_tie, 0, indices))
    return tie_rank % np.maximum(window // period, 1) == 0


def _sliding_reduce(reducer: Callable, values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width < window:
        step = min(width, window - width)
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values


def _chunk_rows(batch: pa.RecordBatch, window: int) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    text_indices, starts, ends = find_chunks(data, offsets, window)
    keys = [batch[name].take(text_indices) for name in ROW_KEY]
    return [
        *keys,
        starts - offsets[text_indices],
        ends - starts,
        hash_spans(data, starts, ends),
    ]


def _merge_overlapping_chunks(chunks: DataFrame) -> DataFrame:
    """Merge overlapping chunks per ROW_KEY and `removed` flag."""
    window_spec = Window.partitionBy(*ROW_KEY, "removed").orderBy("start")
    is_run_start = F.col("start") > F.lag("end", default=-1).over(window_spec)
    return (
        chunks.select(
            *ROW_KEY, "removed", "start", (F.col("start") + F.col("size")).alias("end")
        )
        .repartition(*ROW_KEY)
        .withColumn("run", F.count_if(is_run_start).over(window_spec))
        .groupBy(*ROW_KEY, "removed", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _shrink_spans_to_boundaries(data: Column, spans: Column) -> Column:
    """Move both ends of each span inward to the nearest whitespace, falling back to a UTF-8 character boundary."""

    def find_boundary(offset: Column, direction: int) -> Column:
        def find_first(predicate: Callable[[Column], Column]) -> Column:
            positions = F.sequence(offset, offset + direction * _MAX_WORD_BYTES)
            return F.get(
                F.filter(
                    positions,
                    lambda position: predicate(F.substring(data, position + 1, 1)),
                ),
                0,
            )

        return F.coalesce(
            find_first(lambda byte: byte <= F.lit(b" ")),
            find_first(lambda byte: ~byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))),
        )

    aligned = F.transform(
        spans,
        lambda s: F.struct(
            find_boundary(s["start"], 1).alias("start"),
            find_boundary(s["end"], -1).alias("end"),
        ),
    )
    return F.filter(aligned, lambda span: span["start"] < span["end"])


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(data))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")
