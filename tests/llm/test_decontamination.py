from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.texts import (
    assert_extra_columns_preserved,
    collect_sorted,
    make_corpus_df,
    make_edge_case_rows,
    sort_rows,
    make_text,
    table,
)
from touchtrail.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    simhash,
    join_within_hamming_radius,
)

ITEMS_SCHEMA = "item_id long, text string"


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_similar_windows(
    rows: list[tuple], items: list[tuple]
) -> dict[tuple, float]:
    """Compare each item with every window of the same length and return weighted Jaccard similarities >= 0.8."""
    item_counts = Counter(
        shingle for _, item in items for shingle in shingles(item.split())
    )

    def sum_idf(shingle_set: set[tuple]) -> int:
        return sum(
            round(100 * math.log1p(len(items) / max(item_counts[shingle], 1)))
            for shingle in shingle_set
        )

    similarities = {}
    for doc_id, words in ((doc_id, text.split()) for doc_id, text in rows):
        for item_id, item in ((item_id, text.split()) for item_id, text in items):
            for start in range(max(len(words) - len(item), 0) + 1):
                window = shingles(words[start : start + len(item)])
                similarities[doc_id, item_id, start] = sum_idf(
                    window & shingles(item)
                ) / sum_idf(window | shingles(item))
    return {
        key: similarity for key, similarity in similarities.items() if similarity >= 0.8
    }


def test_simhash_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(0)
    hash_lists = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)] for size in range(12)
    ]
    result_df = table(
        spark, "hashes array<long>", [(values,) for values in hash_lists]
    ).select(simhash(F.col("hashes")))
    assert [value % 2**64 for (value,) in result_df.collect()] == list(
        map(plain.majority_bits, hash_lists)
    )


@pytest.mark.parametrize("radius", [3, 14])
def test_hamming_join_returns_exactly_the_fingerprints_within_radius(spark, radius):
    rng = random.Random(radius)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(400)
    ]
    flip_masks.append(sum(1 << bit % 4 * 16 + bit // 4 for bit in range(radius)))
    window_rows = [(i, 9, mask - 2**63) for i, mask in enumerate(flip_masks)]
    windows_df = table(spark, "window long, size int, fingerprint long", window_rows)
    passages_df = table(
        spark,
        "passage long, size int, fingerprint long",
        [(1, 9, -(2**63)), (2, 10, -(2**63))],
    )
    actual = collect_sorted(
        join_within_hamming_radius(windows_df, passages_df, radius), "window", "passage"
    )
    assert actual == sort_rows((i, 1) for i in range(0, 401, 2))


def test_find_leaks_matches_brute_force_reference(spark, many_salts):
    template = make_text(50, 9)
    items = [(n, f"{template} {make_text(n, 10 + 12 * (n % 8))}") for n in range(12)]
    rows = [(100, items[7][1].rsplit(" ", 6)[0]), (101, f"{template} {make_text(60)}")]
    for i, (_, item) in enumerate(items * 3):
        words = item.split()
        words[len(words) // 2 : len(words) // 2 + i % 3] = ["edited"] * (i // 12)
        rows.append(
            (
                i,
                " ".join(
                    [*make_text(200 + i, i).split(), *words, make_text(300 + i, 20)]
                ),
            )
        )
    rows += [(200 + n, items[0][1]) for n in range(10)]
    leaks_df = find_leaks(
        make_corpus_df(spark, rows), table(spark, ITEMS_SCHEMA, items)
    )
    actual = {
        row[:3]: row[3]
        for row in collect_sorted(leaks_df, "doc_id", "item_id", "start", "similarity")
    }
    expected = brute_force_similar_windows(rows, items)
    assert actual == pytest.approx({key: expected[key] for key in actual})
    assert len(actual) > 0.95 * len(expected) > 100
    assert {
        key for key, similarity in expected.items() if similarity > 0.9
    } <= actual.keys()


def test_flags_contamination_despite_case_punctuation_or_missing_answer(spark):
    question = make_text(1, 12)
    answer = make_text(2, 30)
    items = [(1, f"{question}?\n{answer}."), (2, make_text(3, 5)), (2, make_text(3, 5))]
    items += [(3, "one"), (4, None), (None, make_text(100))]
    contaminated_rows = [
        (200, f"{make_text(4)} **{question.upper()}** {answer.replace(' ', ',  ')}")
    ]
    contaminated_rows += [(100, f"{question} {make_text(3, 5)}")]
    flagged_df = flag_contaminated(
        make_corpus_df(
            spark, [*make_edge_case_rows(), *contaminated_rows, (None, answer)]
        ),
        table(spark, ITEMS_SCHEMA, items),
    )
    expected = [(doc_id, False, [], 0.0) for doc_id, _ in make_edge_case_rows()]
    expected += [
        (200, True, [1], 1.0),
        (100, True, [1, 2], 1.0),
        (None, True, [1], 1.0),
    ]
    assert collect_sorted(
        flagged_df, "doc_id", "contaminated", "leaked_items", "leak_similarity"
    ) == sort_rows(expected)
    assert_extra_columns_preserved(flagged_df)


@pytest.mark.parametrize(
    ("items", "kept"),
    [([(1, f"{make_text(1)}\n{make_text(2)}")], [2, 3, 3]), ([], [1, 2, 3, 3])],
)
def test_drop_contaminated_preserves_clean_documents(spark, items, kept):
    docs = make_corpus_df(
        spark,
        [
            (1, f"{make_text(1)} {make_text(2)}"),
            (2, make_text(1)),
            (3, None),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(
        docs,
        table(spark, ITEMS_SCHEMA, items),
        ContaminationConfig(min_line_words=None),
    )
    assert (
        clean_df.columns,
        [doc_id for (doc_id,) in collect_sorted(clean_df, "doc_id")],
    ) == (docs.columns, kept)
