"""Cached encoding of the distinct words in a corpus, for byte-level BPE with the GPT-2 split pattern.

The pattern never matches across certain boundaries, which can be detected from the neighbouring bytes alone. Texts are
split at these boundaries in a vectorized pass, and only pieces missing from the per-process cache are tokenized.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchtrail.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
)
from touchtrail.llm.corpus import ASCII_WHITESPACE

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_LIST_TYPE = pa.list_(pa.int32())
PIECE_CACHE_SIZE = 1_000_000
MAX_CACHED_PIECE_LENGTH = 32

# Leading bytes of non-ASCII whitespace characters and of special tokens.
_POSSIBLE_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3<"
_PIECE_BATCH_SIZE = 512


def _make_byte_lookup(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_IS_WHITESPACE = _make_byte_lookup(ASCII_WHITESPACE.encode())
_MAY_BE_WHITESPACE = _make_byte_lookup(
    ASCII_WHITESPACE.encode() + _POSSIBLE_WHITESPACE_LEAD_BYTES
)
_IS_LETTER = _make_byte_lookup(string.ascii_letters.encode())
_IS_WORD_TERMINATOR = _make_byte_lookup(f"{ASCII_WHITESPACE}.,;:!?*#$%&".encode())


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in `data` where the text on each side can be encoded independently.

    A split is safe before the last whitespace preceding a non-whitespace character, and after a word's last letter.
    """
    raw = data.tobytes()
    is_whitespace, may_be_whitespace, is_letter, is_terminator = (
        np.frombuffer(raw.translate(lookup), bool)
        for lookup in (
            _IS_WHITESPACE,
            _MAY_BE_WHITESPACE,
            _IS_LETTER,
            _IS_WORD_TERMINATOR,
        )
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_whitespace[:-1] & ~may_be_whitespace[1:]
    is_split[1:-1] |= is_letter[:-1] & is_terminator[1:]
    return is_split


class PieceEncoder:
    """Encodes arrays of texts using a bounded cache of the most frequently used pieces.

    Args:
        encode: Returns the list of token ids for each piece in an array.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._uses = np.zeros(0)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        is_split = find_safe_split_points(data)
        # Discard splits before a text's last byte, since they may depend on the first byte of the next text.
        is_split[offsets - 1] = False
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        pieces = unflatten_bytes(data, split_points).dictionary_encode()
        ids, piece_offsets = flatten_lists(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return unflatten_lists(
            ids, piece_offsets[np.searchsorted(split_points, offsets)]
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_misses = np.delete(np.arange(len(pieces)), input_indices[cache_hits])
        uncached = pieces.take(cache_misses)
        encoded = [
            self._encode(uncached.slice(start, _PIECE_BATCH_SIZE))
            for start in range(0, len(uncached), _PIECE_BATCH_SIZE)
        ]
        ids = pa.concat_arrays([self._ids.take(cache_hits), *encoded])
        self._uses[cache_hits] += 1
        self._remember(uncached, ids[len(cache_hits) :])
        return ids.take(
            np.argsort(np.concatenate([input_indices[cache_hits], cache_misses]))
        )

    def _remember(self, pieces: pa.Array, ids: pa.ListArray) -> None:
        if len(self._pieces) > PIECE_CACHE_SIZE:
            most_used = np.argsort(self._uses, kind="stable")[
                -PIECE_CACHE_SIZE * 3 // 4 :
            ]
            self._pieces, self._ids, self._uses = (
                self._pieces.take(most_used),
                self._ids.take(most_used),
                self._uses[most_used] // 2,
            )
        is_cacheable = pc.less_equal(pc.binary_length(pieces), MAX_CACHED_PIECE_LENGTH)
        self._pieces = pa.concat_arrays([self._pieces, pieces.filter(is_cacheable)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(is_cacheable)])
        self._uses = np.pad(self._uses, (0, len(self._pieces) - len(self._uses)))


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, substituting replacement characters for invalid bytes."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
