from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS
from touchtrail.llm.chat import MARKERS
from touchtrail.llm.plans import vocabulary_path
from touchtrail.llm.tokenizer import ArrayTokenizer, ByteTokenizer, load_tokenizer

fragments = st.sampled_from(
    [*MARKERS, "<|endoftext|>", "word", "'s", *" \n.<|é漢\u2003\U0001f600"]
) | st.text(max_size=3)


@settings(deadline=None, database=None)
@given(texts=st.lists(st.lists(fragments).map("".join)))
@example(texts=[text or "" for text in EDGE_CASE_TEXTS])
def test_ids_spans_and_decoded_texts_match_reference_tokenizer(tokenizer_path, texts):
    byte_tokenizer = load_tokenizer(
        Path(tokenizer_path).read_text(encoding="utf-8"), MARKERS
    )
    reference_tokenizer = ArrayTokenizer(byte_tokenizer.tokenizer)
    text_array = pa.array(texts, pa.string())
    (ids, spans), (expected_ids, expected_spans) = byte_tokenizer.encode_with_spans(
        text_array
    ), reference_tokenizer.encode_with_spans(text_array)
    assert isinstance(byte_tokenizer, ByteTokenizer)
    assert (ids.to_pylist(), spans.tolist()) == (
        expected_ids.to_pylist(),
        expected_spans.tolist(),
    )
    assert byte_tokenizer.decode(ids) == reference_tokenizer.decode(ids) == texts


def test_spans_have_gaps_when_tokenizer_drops_whitespace():
    tokenizer = load_tokenizer(
        Path(vocabulary_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    _, spans = tokenizer.encode_with_spans(pa.array(["Hello  world", "", " again"]))
    assert spans.tolist() == [[0, 5], [7, 12], [13, 18]]
