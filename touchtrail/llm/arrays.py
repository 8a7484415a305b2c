"""Represent batches of strings or lists as flat arrays with offsets for vectorized NumPy processing."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from touchtrail.llm.corpus import ASCII_WHITESPACE, ASCII_UPPERCASE

HASH_SEED = 42
SPACE = ord(" ")

_WHITESPACE_TO_SPACES = bytes.maketrans(
    ASCII_WHITESPACE.encode(), b" " * len(ASCII_WHITESPACE)
)
_WHITESPACE_TO_SPACES_AND_LOWERCASE = _WHITESPACE_TO_SPACES.translate(
    bytes.maketrans(ASCII_UPPERCASE.encode(), ASCII_UPPERCASE.lower().encode())
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_ARRAY_HEADER = struct.Struct("<QB")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric or boolean lists to values and offsets, like `flatten_bytes`. Null lists count as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def unflatten_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent text or list for each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span with XXH64, returning signed integers like Spark's `xxhash64`."""
    spans = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, spans, repeat(HASH_SEED)), np.uint64, len(starts)
    ).view(np.int64)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace.

    Attributes:
        data: The bytes of all words, each followed by one space.
        offsets: The start offset of each word in `data`, followed by the length of `data`.
        first: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool) -> Words:
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        raw, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts, empty, space)
        )
        normalized = np.frombuffer(
            raw.tobytes().translate(
                _WHITESPACE_TO_SPACES_AND_LOWERCASE if lower else _WHITESPACE_TO_SPACES
            ),
            np.uint8,
        )
        keep_mask = normalized != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        data = normalized[keep_mask]
        offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(data, offsets, np.searchsorted(word_ends, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Nearly all words fit in two uint64 values and take the vectorized path."""
        starts, ends = self.offsets[:-1], self.offsets[1:]
        uint64_windows = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1
        )

        def read_uint64(span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
            return uint64_windows[span_starts] & _LOW_BYTE_MASKS.take(
                span_ends - span_starts, mode="clip"
            )

        # The finalizer maps zero to zero. Inverting the bits avoids a zero input, as UTF-8 never contains 0xFF.
        hashes = _splitmix64_finalize(~read_uint64(starts, ends))
        over_8_bytes = np.flatnonzero(ends - starts > 8)
        hashes[over_8_bytes] = _splitmix64_finalize(
            hashes[over_8_bytes]
            ^ read_uint64(starts[over_8_bytes] + 8, ends[over_8_bytes])
        )
        over_16_bytes = over_8_bytes[ends[over_8_bytes] - starts[over_8_bytes] > 16]
        hashes[over_16_bytes] = hash_spans(
            self.data, starts[over_16_bytes], ends[over_16_bytes]
        )
        return hashes.view(np.int64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer in place, using its standard shifts and multipliers."""
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        values ^= values >> shift
        values *= multiplier
    return values


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays into one compressed blob. Bytes are grouped by significance to improve compression."""
    parts = []
    for array in arrays:
        unsigned = np.ascontiguousarray(array, "<i8").view("<u8")
        width = (int(unsigned.max(initial=0)).bit_length() + 7) // 8
        value_bytes = unsigned.view(np.uint8)
        parts += [
            _ARRAY_HEADER.pack(len(array), width),
            *(value_bytes[byte_index::8].copy() for byte_index in range(width)),
        ]
    return zstandard.compress(b"".join(parts), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack`, returning all arrays as int64."""
    raw = zstandard.decompress(packed)
    offset = 0
    arrays = []
    while offset < len(raw):
        size, width = _ARRAY_HEADER.unpack_from(raw, offset)
        offset += _ARRAY_HEADER.size
        value_bytes = np.zeros((size, 8), np.uint8)
        for byte_index in range(width):
            value_bytes[:, byte_index] = np.frombuffer(raw, np.uint8, size, offset)
            offset += size
        arrays.append(value_bytes.view("<i8").ravel())
    return arrays
