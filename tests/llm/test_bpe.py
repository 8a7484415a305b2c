from __future__ import annotations

import random
import time
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.texts import (
    collect_sorted,
    make_corpus_df,
    make_edge_case_rows,
    sort_rows,
    table,
)
from touchtrail.llm.bpe import BpeCodec, decode_documents, encode_documents, load_codec
from touchtrail.llm.plans import RANKS_FILE, vocabulary_path

BOUNDARY_CHARS = (
    " \t\n\r\x1c\x85\u00a0\u1680\u2003\u3000«—'sStrevmld.,!<|1²é漢\U0001f600"
)


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, database=None, max_examples=200)
@example(texts=["a\n\n", "b", "", "\n", "c"])
@given(
    texts=st.lists(
        st.text(BOUNDARY_CHARS) | st.text(st.characters(max_codepoint=0x52F))
    )
)
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    path = vocabulary_path(name)
    codec = load_codec(Path(path).read_bytes())
    reference = plain.tiktoken_encoding(path)
    ids = codec.encode_all(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode_all(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(10))
def test_backtracking_matches_tiktoken_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = rng.sample(
        [bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)],
        30,
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    codec = BpeCodec(ranks, ".+")
    reference = tiktoken.Encoding(
        "ab", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("ab", k=size)) for size in range(100)]
    assert list(map(codec.encode, texts)) == list(map(reference.encode_ordinary, texts))


def test_encodes_long_word_in_linear_time(ranks_path):
    codec = load_codec(Path(ranks_path).read_bytes())

    def time_encoding(repeats: int) -> float:
        start_time = time.process_time()
        codec.encode("aaabtherere" * repeats)
        return time.process_time() - start_time

    assert time_encoding(40_000) < 80 * time_encoding(2_000)


def test_document_encode_decode_round_trip(spark, ranks_path):
    rows = make_edge_case_rows()
    reference = plain.tiktoken_encoding(ranks_path)
    encoded_df = encode_documents(make_corpus_df(spark, rows), ranks_path)
    assert collect_sorted(encoded_df, "doc_id", "ids") == sort_rows(
        (n, reference.encode_ordinary(text or "")) for n, text in rows
    )
    decoded_df = decode_documents(encoded_df, ranks_path)
    assert collect_sorted(decoded_df, "doc_id", "decoded") == sort_rows(
        (n, (text or "").encode()) for n, text in rows
    )


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark, ranks_path):
    decoded_df = decode_documents(
        table(spark, "doc_id long, ids array<int>", [(1, None), (2, [64, None])]),
        ranks_path,
    )
    assert collect_sorted(decoded_df, "doc_id", "decoded") == [(1, b""), (2, b"a")]
    with pytest.raises(IndexError):
        load_codec(Path(ranks_path).read_bytes()).decode_all(pa.array([[50_256]]))
