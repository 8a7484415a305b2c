"""Distributed unigram and bigram counts, partitioned into a grid so that no executor holds them all.

Tokens are identified by their 64-bit hashes and hash-partitioned into `stripes`. A tile holds the bigrams whose
context is in stripe `row` and whose word is in stripe `column`. Each tile therefore needs only two vocabulary
stripes, and a frequent context is spread across a whole row. Tasks exchange packed arrays of a few bytes per token.

Data is sent to a tile as *parts*: rows with `row`, `column`, `kind` and packed `data`. Each tile's task receives
its parts sorted by `kind`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.llm.arrays import (
    Words,
    sizes_to_offsets,
    offsets_to_parent_indices,
    pack,
    unpack,
)
from touchtrail.llm.corpus import store
from touchtrail.llm.tasks import (
    Columns,
    Record,
    map_partitions,
    single_row_batch,
    stream_groups,
    slice_text_batches,
)
from touchtrail.operators.joins import union_by_name

TILE_KEY = ["row", "column"]
BLOCK_TOKENS = 3_000_000
# Terminates each text and serves as the context of its first word.
BOUNDARY_TOKEN = 0

_WORD_BITS = 32
_PAIRS_PER_MERGE = 1 << 20


@dataclass(frozen=True)
class BigramCounts:
    """Materialized unigram and bigram counts for a corpus.

    Attributes:
        vocabulary: One row per `stripe`, with its sorted token hashes and their counts packed in `data`.
        tiles: One row per tile, with its number of `tokens` and its sorted pair keys and counts packed in `data`.
    """

    vocabulary: DataFrame
    tiles: DataFrame
    stripes: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class TilePairs:
    """The bigrams of a text block that belong to one tile, with the index of each bigram's source text."""

    row: int
    column: int
    contexts: np.ndarray
    words: np.ndarray
    texts: np.ndarray


def count_bigrams(texts: DataFrame, tokens_per_tile: int) -> BigramCounts:
    """Count unigrams and bigrams in `text`, lowercasing A-Z and appending a boundary token to each text."""
    texts = texts.select("text")
    partial_counts = map_partitions(texts, _count_tokens, "token long, count long")
    counts = store(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    n_distinct, n_tokens = counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    stripes = max(1, math.ceil(math.sqrt(n_tokens / tokens_per_tile)))
    vocabulary = store(_group_by_stripe(counts, stripes))
    pairs = map_partitions(
        texts,
        partial(_count_pairs, stripes=stripes),
        "row int, column int, data binary",
    )
    parts = union_tagged(*replicate_to_tiles(vocabulary, stripes), pairs)
    tiles = map_tiles(
        parts, stripes, _merge_pairs, "row int, column int, tokens long, data binary"
    )
    return BigramCounts(vocabulary, store(tiles), stripes, n_tokens, n_distinct)


def replicate_to_tiles(
    stripe_df: DataFrame, stripes: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate each stripe's `data` to every tile in its row and, separately, to every tile in its column."""
    stripe = F.col("stripe")
    all_stripes = F.explode(F.sequence(F.lit(0), F.lit(stripes - 1)))
    return (
        stripe_df.select(stripe.alias("row"), all_stripes.alias("column"), "data"),
        stripe_df.select(all_stripes.alias("row"), stripe.alias("column"), "data"),
    )


def union_tagged(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, setting `kind` to each one's position in the argument list."""
    return union_by_name(
        *[df.withColumn("kind", F.lit(kind)) for kind, df in enumerate(dfs)]
    )


def map_tiles(parts: DataFrame, stripes: int, func: Callable, schema: str) -> DataFrame:
    """Stream the parts of each tile through `func`, using one task per tile."""
    partitioning = (stripes * stripes, F.col("row") * stripes + F.col("column"))
    return stream_groups(parts, TILE_KEY, ["kind"], func, schema, partitioning)


def unpack_next(parts: Iterator[Record]) -> list[np.ndarray]:
    return unpack(next(parts)["data"])


def iter_token_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield blocks of about BLOCK_TOKENS tokens as (columns other than `text`, tokens, per-text offsets)."""
    rows, tokens, sizes = [], [], []
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"], lower=True)
        rows.append(batch.drop_columns("text").take(np.arange(batch.num_rows)))
        tokens.append(np.insert(words.hashes(), words.first[1:], BOUNDARY_TOKEN))
        sizes.append(np.diff(words.first) + 1)
        if sum(map(len, tokens)) >= BLOCK_TOKENS:
            yield _flush_block(rows, tokens, sizes)
    if rows:
        yield _flush_block(rows, tokens, sizes)


def partition_pairs_by_tile(
    tokens: np.ndarray, offsets: np.ndarray, stripes: int
) -> Iterator[TilePairs]:
    stripe = (tokens % stripes).astype(np.min_scalar_type(stripes * stripes))
    # The last token is a boundary, so rolling gives the first word of every text the right context.
    tile = np.roll(stripe, 1) * stripes + stripe
    order = np.argsort(tile, kind="stable")
    text_ids = offsets_to_parent_indices(offsets)
    for idx in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
        yield TilePairs(
            *divmod(int(tile[idx[0]]), stripes),
            tokens[idx - 1],
            tokens[idx],
            text_ids[idx],
        )


def dictionary_encode(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input's index into them, which reduces shuffle size."""
    encoded = pa.array(hashes).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty(len(distinct), np.int64)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[encoded.indices.to_numpy()]


def find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted array `keys`, or `len(keys)` if it is missing."""
    indices = np.searchsorted(keys, queries)
    return (
        np.where(keys.take(indices, mode="clip") == queries, indices, len(keys))
        if len(keys)
        else indices
    )


def encode_pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Pack each pair of stripe-local context and word indices into one integer key."""
    return contexts << _WORD_BITS | words


def decode_pair_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> _WORD_BITS, keys & (1 << _WORD_BITS) - 1


def _flush_block(
    rows: list, tokens: list, sizes: list
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    block = (
        pa.Table.from_batches(rows),
        np.concatenate(tokens),
        sizes_to_offsets(np.concatenate(sizes)),
    )
    for buffer in (rows, tokens, sizes):
        buffer.clear()
    return block


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, tokens, _ in iter_token_blocks(batches):
        yield np.unique(tokens, return_counts=True)


def _group_by_stripe(counts: DataFrame, stripes: int) -> DataFrame:
    """Pack the token counts into one row per stripe, including empty stripes."""

    def pack_stripe(key: tuple, _: pa.Table, group: pa.Table) -> pa.Table:
        group = group.sort_by("token")
        data = pack(group["token"].to_numpy(), group["count"].to_numpy())
        return pa.table({"stripe": pa.array(key), "data": [data]})

    stripe_ids = counts.sparkSession.range(stripes).select(
        F.col("id").cast("int").alias("stripe")
    )
    keyed = counts.withColumn("stripe", F.pmod("token", F.lit(stripes)).cast("int"))
    return (
        stripe_ids.groupBy("stripe")
        .cogroup(keyed.groupBy("stripe"))
        .applyInArrow(pack_stripe, "stripe int, data binary")
    )


def _count_pairs(batches: Iterator[pa.RecordBatch], stripes: int) -> Iterator[Columns]:
    for _, tokens, offsets in iter_token_blocks(batches):
        for pairs in partition_pairs_by_tile(tokens, offsets, stripes):
            (contexts, context_codes), (words, word_codes) = dictionary_encode(
                pairs.contexts
            ), dictionary_encode(pairs.words)
            keys, counts = np.unique(
                encode_pair_keys(context_codes, word_codes), return_counts=True
            )
            yield single_row_batch(
                pairs.row, pairs.column, pack(contexts, words, keys, counts)
            )


def _merge_pairs(tile: tuple, parts: Iterator[Record]) -> Iterator[Columns]:
    (all_contexts, _), (all_words, _) = unpack_next(parts), unpack_next(parts)
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for part in parts:
        contexts, words, local_keys, local_counts = unpack(part["data"])
        context_codes, word_codes = decode_pair_keys(local_keys)
        keys.append(
            encode_pair_keys(
                find_sorted_indices(all_contexts, contexts)[context_codes],
                find_sorted_indices(all_words, words)[word_codes],
            )
        )
        counts.append(local_counts)
        if sum(map(len, keys[1:])) >= _PAIRS_PER_MERGE:
            keys, counts = ([merged] for merged in _sum_by_key(keys, counts))
    keys, counts = _sum_by_key(keys, counts)
    yield single_row_batch(*tile, int(counts.sum()), pack(keys, counts))


def _sum_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    all_keys = np.concatenate(keys)
    order = np.argsort(all_keys, kind="stable")
    all_keys = all_keys[order]
    group_starts = np.flatnonzero(np.diff(all_keys, prepend=-1))
    return all_keys[group_starts], np.add.reduceat(
        np.concatenate(counts)[order], group_starts
    )
