from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from touchtrail.llm import tasks
from touchtrail.llm.arrays import Words, pack, unpack


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*" \t\n\v\f\r\x1c\xa0aAÉ\U0001f600\0", "\0" * 8, "seven.."]
            )
        ).map("".join)
    )
)
def test_vectorized_word_split_matches_reference_without_hash_collisions(texts):
    words = Words.of(pa.array(["left out", *texts])[1:], lower=True)
    actual = words.data.tobytes().decode().split(" ")[:-1]
    hashes = words.hashes().tolist()
    assert [actual[start:stop] for start, stop in pairwise(words.first)] == [
        plain.words(plain.lower(t)) for t in texts
    ]
    assert (
        len(set(actual))
        == len(set(hashes) - {0})
        == len(set(zip(actual, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))))
def test_pack_unpack_round_trip(lists):
    assert [
        array.tolist()
        for array in unpack(pack(*[np.array(values, np.int64) for values in lists]))
    ] == lists


def test_slice_text_batches_preserves_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": ["", "four", "four", "x" * 35, "", "ten letters"]})
    assert [
        len(batch_slice) for batch_slice in tasks.slice_text_batches([batch[:0], batch])
    ] == [3, 2, 1]
