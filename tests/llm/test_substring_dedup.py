from __future__ import annotations

import random

import numpy as np

from tests.comparing import index_by_key
from tests.llm.texts import (
    assert_extra_columns_preserved,
    collect_sorted,
    make_corpus_df,
    make_edge_case_rows,
    sort_rows,
    make_text,
)
from touchtrail.llm.substring_dedup import (
    MIN_SPAN_BYTES,
    WINDOW,
    drop_repeated_passages,
    find_chunks,
    gear_hashes,
)


def chunk_texts(*texts: str) -> list[list[bytes]]:
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
    chunks = list(zip(*find_chunks(np.frombuffer(data, np.uint8), offsets, WINDOW)))
    return [
        [data[start:end] for text_index, start, end in chunks if text_index == i]
        for i in range(len(texts))
    ]


def test_vectorized_gear_hashes_match_rolling_hashes():
    data = np.frombuffer(make_text(1).encode(), np.uint8)
    rolling_hashes = [0]
    for offset in range(len(data)):
        rolling_hashes.append(
            (2 * rolling_hashes[-1] + int(gear_hashes(data[offset : offset + 1])[0]))
            % 2**32
        )
    assert gear_hashes(data).tolist() == rolling_hashes[1:]


def test_chunks_are_stable_under_insertion_and_independent_of_adjacent_texts():
    text = make_text(1, 1_000)
    (baseline_chunks,), (_, batched_chunks, edited_chunks, _) = chunk_texts(
        text
    ), chunk_texts("x", text, text[:3_000] + "new" + text[3_000:], "")
    assert batched_chunks == baseline_chunks
    assert (
        len(set(baseline_chunks) - set(edited_chunks)) <= 6 < len(baseline_chunks) / 20
    )
    assert 20 < len(chunk_texts("ab" * 1_000)[0]) < 40


def test_duplicate_passages_are_kept_only_in_first_document(spark, many_salts):
    passages = [make_text(seed, 51) for seed in range(40)] + [make_text(40, 200)] * 20
    assert (
        min(len(passage.encode()) for passage in passages)
        >= MIN_SPAN_BYTES + 2 * WINDOW
    )
    contexts = {
        1 + n: (make_text(1_000 + n, n), make_text(2_000 + n, 60 - n))
        for n in range(len(passages))
    }
    rows = [(0, "\n".join(passages[:41]))] + [
        (n, f"{prefix}\t{passages[n - 1]}\t{suffix}")
        for n, (prefix, suffix) in contexts.items()
    ]
    deduplicated_df = drop_repeated_passages(make_corpus_df(spark, rows))
    docs_by_id = index_by_key(deduplicated_df, "doc_id")
    assert (docs_by_id[0]["text"], docs_by_id[0]["removed_bytes"]) == (rows[0][1], 0)
    assert docs_by_id[0]["repeated_bytes"] > 41 * MIN_SPAN_BYTES
    for doc_id, text in rows[1:]:
        row, data, (prefix, suffix) = (
            docs_by_id[doc_id],
            text.encode(),
            contexts[doc_id],
        )
        (span,) = row["removed_spans"]
        assert (
            data[span["start"] : span["end"]].decode().strip() in passages[doc_id - 1]
        )
        assert row["text"].encode() == data[: span["start"]] + data[span["end"] :]
        assert row["text"].startswith(prefix) and row["text"].endswith(suffix)
        assert set(row["text"].split()) <= set(text.split())
        assert (
            row["removed_bytes"] >= len(passages[doc_id - 1].encode()) - 2 * WINDOW - 20
        )
    assert_extra_columns_preserved(deduplicated_df)


def test_text_without_spaces_is_split_at_character_boundaries(spark):
    passage = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x9000), k=300)))
    docs_by_id = index_by_key(
        drop_repeated_passages(
            make_corpus_df(spark, [(1, passage), (2, "x" + passage)])
        ),
        "doc_id",
    )
    assert len(docs_by_id[2]["text"]) < 50 and set(docs_by_id[2]["text"]) <= {
        "x",
        *passage,
    }


def test_preserves_edge_cases_short_repeats_and_intra_document_repeats(spark):
    rows = [*make_edge_case_rows(), (None, make_text(100)), (200, make_text(200) * 5)]
    rows += [
        (300 + n, f"{make_text(300 + n)} {make_text(7, 15)} {make_text(400 + n)}")
        for n in range(5)
    ]
    deduplicated_df = drop_repeated_passages(make_corpus_df(spark, rows))
    assert collect_sorted(
        deduplicated_df, "doc_id", "text", "removed_spans"
    ) == sort_rows((doc_id, text or "", []) for doc_id, text in rows)
