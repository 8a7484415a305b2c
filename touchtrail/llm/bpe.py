"""Linear-time byte-level BPE that produces exactly the same tokens as rank-based merging.

Based on van Antwerpen and Neubeck, "So many tokens, so little time" (2024). A token sequence is the BPE encoding of
its bytes if and only if every adjacent pair is the encoding of its own bytes. The encoder therefore greedily takes
the longest token at each position and backtracks to shorter ones when an adjacent pair is incompatible.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.llm.arrays import unflatten_bytes, flatten_bytes, flatten_lists
from touchtrail.llm.corpus import select_keyed_texts
from touchtrail.llm.pieces import ID_LIST_TYPE, SPLIT_PATTERN, PieceEncoder, decode_utf8
from touchtrail.llm.tasks import Columns, map_partitions, map_texts

PAIR_CACHE_SIZE = 1 << 18

# Maps each byte to one character and back, because the automaton works on strings.
_BYTE_ENCODING = "latin-1"


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and the token `ids` for each row, without a shuffle. Null or empty text yields no ids.

    Special tokens are encoded as ordinary text. Null and duplicate document ids are passed through, other columns
    are ignored, and empty input returns no rows.

    Args:
        ranks_path: Local file with one base64 token and its rank per line. It is sent to the executors.
        pattern: Pre-tokenization regex. Each match is encoded separately.
        round_trip: Also decode the ids in the same task, into a binary column `decoded`.
    """
    ranks = Path(ranks_path).read_bytes()

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = load_codec(ranks, pattern)
        ids = codec.encode_all(batch["text"])
        return [batch["doc_id"], ids, *([codec.decode_all(ids)] if round_trip else [])]

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return map_texts(select_keyed_texts(docs).drop("version"), encode_batch, schema)


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return `doc_id` and the bytes `decoded` from each row's `ids`. Null is treated as empty; unknown ids raise."""
    ranks = Path(ranks_path).read_bytes()
    return map_partitions(
        encoded_df.select(
            F.col("doc_id").cast("long"), F.array_compact("ids").alias("ids")
        ),
        lambda batches: (
            [batch["doc_id"], load_codec(ranks).decode_all(batch["ids"])]
            for batch in batches
        ),
        "doc_id long, decoded binary",
    )


@lru_cache(maxsize=2)
def load_codec(ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> BpeCodec:
    """Build a codec from a ranks file's contents. Later tasks in the process reuse the codec and its caches."""
    entries = (line.split() for line in ranks_file.splitlines() if line)
    return BpeCodec(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


class BpeCodec:
    """BPE encoder and decoder for a vocabulary in which token ids are ranks and every single byte is a token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = {
            token.decode(_BYTE_ENCODING): rank for token, rank in ranks.items() if token
        }
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._split = regex.compile(pattern).findall
        self._fit = lru_cache(PAIR_CACHE_SIZE)(
            lambda left, right: self._merged(left + right) == [left, right]
        )
        self._in_bulk = (
            PieceEncoder(self._encode_each)
            if pattern == SPLIT_PATTERN
            else self._encode_each
        )

    def encode(self, text: str) -> list[int]:
        pieces = (piece.encode().decode(_BYTE_ENCODING) for piece in self._split(text))
        return [self._ranks[token] for piece in pieces for token in self._tokens(piece)]

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        return self._in_bulk(texts)

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        values, offsets = flatten_lists(ids)
        tokens = self._bytes.take(values)
        if tokens.null_count:
            raise IndexError(
                f"no token has the id {values[np.argmax(tokens.is_null())]}"
            )
        data, token_offsets = flatten_bytes(tokens)
        return unflatten_bytes(data, token_offsets[offsets]).cast(pa.binary())

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self.encode, decode_utf8(texts)), ID_LIST_TYPE)

    def _tokens(self, piece: str) -> list[str]:
        if piece in self._ranks:
            return [piece]
        # The automaton yields matches by end position, so the last match for each start is the longest.
        longest_at = {
            end + 1 - len(token): token for end, token in self._automaton.iter(piece)
        }
        tokens = []
        dead_ends = set()
        pos = 0
        candidate = longest_at[0]
        while True:
            end = pos + len(candidate)
            if (
                candidate in self._ranks
                and end not in dead_ends
                and (not tokens or self._fit(tokens[-1], candidate))
            ):
                tokens.append(candidate)
                if end == len(piece):
                    return tokens
                pos, candidate = end, longest_at[end]
                continue
            if len(candidate) <= 1:
                # A prefix has only one encoding with compatible adjacent tokens, so no position is retried.
                if len(tokens) > 1:
                    dead_ends.add(pos)
                candidate = tokens.pop()
                pos -= len(candidate)
            candidate = candidate[:-1]

    def _merged(self, pair: str) -> list[str]:
        """Apply standard rank-based BPE merging to the concatenated bytes of two tokens."""
        parts = list(pair)
        get_rank = self._ranks.get
        no_merge_rank = len(self._bytes)
        while len(parts) > 1:
            ranks = [
                get_rank(left + right, no_merge_rank)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == no_merge_rank:
                break
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts
