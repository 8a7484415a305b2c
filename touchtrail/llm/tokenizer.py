"""Wrappers that apply Hugging Face `tokenizers` to Arrow arrays of text."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, processors
from tokenizers.pre_tokenizers import ByteLevel

from touchtrail.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
)
from touchtrail.llm.pieces import (
    ID_LIST_TYPE,
    PieceEncoder,
    decode_utf8,
    find_safe_split_points,
)

_ALPHABET = frozenset(ByteLevel.alphabet())
# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at 256.
_UNICODE_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if chr(byte) not in _ALPHABET), 256)
)


@lru_cache(maxsize=2)
def load_tokenizer(definition: str, markers: tuple[str, ...] = ()) -> ArrayTokenizer:
    """Load a tokenizer from JSON without truncation or padding, single-threaded by default as each task has one core.

    The tokenizer and its internal cache are reused by later tasks in the same process.

    Args:
        markers: Strings to add as special tokens.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(markers))
    # A post-processor may trim whitespace from the offsets, which would leave whitespace tokens with empty spans.
    tokenizer.post_processor = processors.Sequence([])
    return (
        ByteTokenizer(tokenizer)
        if _supports_safe_splitting(json.loads(tokenizer.to_str()))
        else ArrayTokenizer(tokenizer)
    )


class ArrayTokenizer:
    """Generic wrapper that passes each full text to the library. Works with any tokenizer type."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self.encode_with_spans(texts)[0]

    def encode_with_spans(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and each token's start and end character offsets in the concatenated texts."""
        ids = []
        spans = [np.empty((0, 2), np.int64)]
        char_offset = 0
        for text in decode_utf8(texts):
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            ids.append(encoding.ids)
            spans.append(
                np.array(encoding.offsets, np.int64).reshape(-1, 2) + char_offset
            )
            char_offset += len(text)
        return pa.array(ids, ID_LIST_TYPE), np.concatenate(spans)

    def decode(self, ids: pa.ListArray) -> list[str]:
        return self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False)


class ByteTokenizer(ArrayTokenizer):
    """Fast path for plain, lossless byte-level BPE. Gives identical results but encodes each distinct word only once."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        bytes_by_id = {
            token_id: token.translate(_UNICODE_TO_BYTE).encode(
                "latin-1", errors="replace"
            )
            for token, token_id in tokenizer.get_vocab().items()
        }
        bytes_by_id |= {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._bytes = pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.large_binary(),
        )
        self._sizes = np.diff(flatten_bytes(self._bytes)[1])
        self._in_bulk = PieceEncoder(self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._in_bulk(texts)

    def encode_with_spans(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        ids = self.encode(texts)
        byte_offsets = sizes_to_offsets(self._sizes[flatten_lists(ids)[0]])
        is_char_start = flatten_bytes(texts)[0] >> 6 != 0b10
        char_offsets = sizes_to_offsets(is_char_start)
        return (
            ids,
            np.stack(
                [
                    char_offsets[byte_offsets[:-1] + 1] - 1,
                    char_offsets[byte_offsets[1:]],
                ]
            ).T,
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids, offsets = flatten_lists(ids)
        data, byte_offsets = flatten_bytes(self._bytes.take(flat_ids))
        return decode_utf8(unflatten_bytes(data, byte_offsets[offsets]))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        words = [decode_utf8(pieces)]
        (encoding,) = self.tokenizer.encode_batch_fast(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return unflatten_lists(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._sizes[ids]), flatten_bytes(pieces)[1]
            ),
        )


def _supports_safe_splitting(definition: dict) -> bool:
    """Check for plain byte-level BPE with the GPT-2 pattern and no added token that can match across a split point."""

    def is_split_safe(token: dict) -> bool:
        space_prefixed = np.frombuffer(f" {token['content']}".encode(), np.uint8)
        return not (
            find_safe_split_points(space_prefixed).any()
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        )

    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    ]
    unsupported_options += [
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    ]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
            model.get("type"),
        )
        == ("ByteLevel", True, "BPE")
        and not any(unsupported_options)
        and model["vocab"].keys() >= _ALPHABET
        and all(map(is_split_safe, definition["added_tokens"]))
    )
