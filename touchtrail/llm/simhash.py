"""Group near-duplicate documents by SimHash fingerprint (Charikar, STOC 2002)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.llm.arrays import (
    Words,
    hash_spans,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from touchtrail.llm.corpus import (
    ROW_KEY,
    skew_aware_join,
    row_key,
    store,
    select_keyed_texts,
    temp_column_name,
    join_row_results,
)
from touchtrail.llm.hamming import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    find_near_duplicate_edges,
)
from touchtrail.llm.tasks import map_texts
from touchtrail.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add each document's `fingerprint` (a long) and the `component_id` of its near-duplicate group.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, with no false negatives.
    Each group is a connected component, identified by its smallest id. Fingerprints are deduplicated before the
    search, so exact duplicates do not add to its cost.

    Texts without words have a zero fingerprint and are linked like any other. Rows that share an id are linked
    only through their fingerprints. A group whose ids are all null has a null `component_id`. All rows and columns
    are preserved, but existing columns with the output names are overwritten. Empty input produces empty output.
    """
    return join_row_results(
        docs,
        _assign_components(docs, shingle_words, max_distance, max_bucket_size),
        lambda result: {name: result[name] for name in ("fingerprint", "component_id")},
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per `group_near_duplicates` group, choosing one with the smallest id."""
    assignments = _assign_components(docs, shingle_words, max_distance, MAX_BUCKET_SIZE)
    join_key = temp_column_name()
    min_id_groups = assignments.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).groupBy("group", "doc_id")
    canonical_keys = min_id_groups.agg(
        F.struct("doc_id", F.min("version")).cast("string").alias(join_key)
    )
    canonical_docs = docs.withColumn(join_key, row_key().cast("string")).join(
        canonical_keys.hint("merge"), join_key, "left_semi"
    )
    # The only remaining duplicates share a row key, and the join has already co-located them.
    return canonical_docs.dropDuplicates([join_key]).drop(join_key)


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the shingle hashes.

    A shingle is `shingle_words` consecutive words, joined by spaces and with A-Z lowercased. Repeated shingles
    count once per occurrence, and a text with fewer words is a single shingle.
    """
    words = Words.of(texts, lower=True)
    n_words = np.diff(words.first)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_offsets = sizes_to_offsets(n_shingles)
    text_indices = offsets_to_parent_indices(shingle_offsets)
    start_word = (
        np.arange(len(text_indices)) + (words.first - shingle_offsets)[text_indices]
    )
    end_word = np.minimum(start_word + shingle_words, words.first[text_indices + 1])
    hashes = hash_spans(
        words.data, words.offsets[start_word], words.offsets[end_word] - 1
    )

    fingerprints = np.zeros(len(texts), np.int64)
    non_empty = np.flatnonzero(n_shingles)
    for bit in range(FINGERPRINT_BITS):
        bit_counts = np.add.reduceat(hashes >> bit & 1, shingle_offsets[non_empty])
        fingerprints[non_empty] |= (2 * bit_counts > n_shingles[non_empty]).astype(
            np.int64
        ) << bit
    return fingerprints


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return `fingerprint`, `component_id` and `group` (the group's representative fingerprint) per ROW_KEY."""
    fingerprinted = map_texts(
        select_keyed_texts(docs),
        lambda batch: [
            batch["doc_id"],
            batch["version"],
            compute_fingerprints(batch["text"], shingle_words),
        ],
        "doc_id long, version int, fingerprint long",
    )
    row_fingerprints = store(fingerprinted.dropDuplicates(ROW_KEY))
    unique_fingerprints = store(
        row_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = connected_components(
        find_near_duplicate_edges(unique_fingerprints, max_distance, max_bucket_size)
    ).toDF("fingerprint", "group")
    fingerprint_groups = store(
        unique_fingerprints.join(components, "fingerprint", "left").withColumn(
            "group", F.coalesce("group", "fingerprint")
        )
    )
    component_ids = fingerprint_groups.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return store(
        skew_aware_join(
            row_fingerprints,
            skew_aware_join(fingerprint_groups, component_ids, "group").drop("doc_id"),
            "fingerprint",
        )
    )
