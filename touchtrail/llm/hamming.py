"""Find near-duplicate 64-bit fingerprints by Hamming distance, using covering locality-sensitive hashing (LSH).

Based on Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016). Each bit position is assigned a
non-zero vector of radius + 1 bits, and each non-zero vector v defines a hash table whose mask keeps the positions
that are not orthogonal to v. The vectors of up to `radius` differing positions cannot span the whole space, so some
v is orthogonal to all of them, and in that table the two fingerprints hash to the same bucket.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.llm.corpus import store
from touchtrail.llm.tasks import Columns, map_partitions
from touchtrail.operators.skew import find_skewed_keys

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 4_096

_BUCKET_KEY = ["mask", "kept_bits"]
_EDGE_BATCH_SIZE = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within Hamming distance `radius`.

    Each bucket yields a spanning forest, so it has fewer edges than members. Buckets larger than `max_bucket_size`
    are split again before searching, using masks over the half of the bits in which their members still differ. This
    adds no false negatives and terminates after a few levels, because few free bits allow few distinct fingerprints.

    Args:
        fingerprints: A materialized DataFrame with distinct values in a long column `fingerprint`.
    """
    if not 0 <= radius < max_bucket_size.bit_length() - 1:
        raise ValueError(
            f"a radius of {radius} needs buckets of at least 2 ** (radius + 1), not {max_bucket_size}"
        )
    assign_buckets = partial(_assign_covering_buckets, radius=radius)
    search = partial(_search_buckets, radius=radius)
    pending_df = fingerprints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    edge_dfs = []
    while pending_df is not None:
        entries = map_partitions(
            pending_df, assign_buckets, "mask long, fingerprint long"
        )
        entries = entries.withColumn(
            "kept_bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        skewed_keys = find_skewed_keys(entries, _BUCKET_KEY, max_bucket_size)
        unskewed_df = (
            entries
            if skewed_keys is None
            else entries.join(skewed_keys, _BUCKET_KEY, "left_anti")
        )
        sorted_df = unskewed_df.repartition(*_BUCKET_KEY).sortWithinPartitions(
            *_BUCKET_KEY, "fingerprint"
        )
        edge_dfs.append(
            store(map_partitions(sorted_df, search, "a long, b long").distinct())
        )
        pending_df = (
            None
            if skewed_keys is None
            else store(entries.join(skewed_keys, _BUCKET_KEY, "left_semi").distinct())
        )
    return reduce(DataFrame.union, edge_dfs)


@cache
def covering_masks(radius: int, agreed: int = 0) -> np.ndarray:
    """Build masks that include the `agreed` bits, such that any `radius` other bits are excluded by some mask."""
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not agreed >> bit & 1]
    vectors = range(1, 2 ** (radius + 1))
    # Assign unit vectors first so that every mask gains a bit even when few bits are free.
    ordered = sorted(
        random.Random(0).sample(vectors, len(vectors)),
        key=lambda vector: vector.bit_count() > 1,
    )
    masks = [
        sum(
            1 << bit
            for bit, u in zip(free_bits, cycle(ordered))
            if (u & v).bit_count() % 2
        )
        for v in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64) | agreed


def _assign_covering_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[Columns]:
    for batch in batches:
        parent_masks = batch["mask"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        for mask in np.unique(parent_masks):
            masks = covering_masks(radius, int(mask))
            members = fingerprints[parent_masks == mask]
            yield np.repeat(masks, len(members)), np.tile(members, len(masks))


def _search_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[Columns]:
    """Find edges in entries sorted by bucket, buffering each batch's last bucket as it may continue in the next."""
    entries = np.empty((0, 3), np.int64)
    for batch in filter(len, batches):
        entries = np.vstack(
            [
                entries,
                np.column_stack(
                    [batch[name] for name in [*_BUCKET_KEY, "fingerprint"]]
                ),
            ]
        )
        buckets = np.concatenate(
            [[0], np.cumsum((entries[1:, :2] != entries[:-1, :2]).any(axis=1))]
        )
        is_complete = buckets < buckets[-1]
        yield _find_spanning_edges(
            buckets[is_complete], entries[is_complete, 2], radius
        )
        entries = entries[~is_complete]
    yield _find_spanning_edges(np.zeros(len(entries), np.int64), entries[:, 2], radius)


def _find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Columns:
    """Link each fingerprint to the first member of its connected component within its bucket."""
    indices = np.arange(len(buckets))
    last_in_bucket = np.searchsorted(buckets, buckets, side="right") - 1
    roots = indices
    unsigned = fingerprints.view(np.uint64)
    left = indices[indices < last_in_bucket]
    step = 1
    pending = []
    n_pending = 0
    while len(left):
        matches = left[
            np.bitwise_count(unsigned[left] ^ unsigned[left + step]) <= radius
        ]
        pending.append(np.stack([matches, matches + step]))
        n_pending += len(matches)
        left = left[left + step < last_in_bucket[left]]
        step = step + 1
        if n_pending > _EDGE_BATCH_SIZE or not len(left):
            roots = _union_find(roots, np.hstack(pending))
            pending = []
            n_pending = 0
    has_parent = roots != indices
    return fingerprints[roots[has_parent]], fingerprints[has_parent]


def _union_find(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over `edges` (shape 2 x n) and return the smallest index in each element's set."""
    roots = roots.copy()
    while (edges := np.sort(roots[edges], axis=0)).size:
        edges = edges[:, edges[0] != edges[1]]
        np.minimum.at(roots, edges[1], edges[0])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
