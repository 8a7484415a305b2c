from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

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
from touchtrail.llm.hamming import covering_masks, find_near_duplicate_edges
from touchtrail.llm.simhash import drop_near_duplicates, group_near_duplicates


@pytest.mark.parametrize("level", [0, 1, 2])
def test_masks_cover_every_four_bit_difference(level):
    parent_mask = 0
    for _ in range(level):
        parent_mask = int(covering_masks(4, parent_mask)[7])
    free_bits = [1 << bit for bit in range(64) if not parent_mask >> bit & 1]
    differences = np.array(
        [sum(flipped_bits) for flipped_bits in combinations(free_bits, 4)], np.uint64
    ).view(np.int64)
    masks = covering_masks(4, parent_mask)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert (
        np.bitwise_count((masks ^ parent_mask).view(np.uint64)).min()
        >= len(free_bits) / 4
    )


@pytest.mark.parametrize("max_bucket", [32, 4_096])
def test_connected_components_match_brute_force_with_skewed_buckets(spark, max_bucket):
    rng = random.Random(1)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(200):
        chain.append(flip_random_bits(chain[-1], 5 if step % 20 == 0 else 4))
    fingerprints = sorted(
        value - 2**63
        for value in {
            *chain,
            *(flip_random_bits(centre, rng.randint(1, 6)) for _ in range(300)),
        }
    )
    edges_df = find_near_duplicate_edges(
        table(spark, "fingerprint long", [(value,) for value in fingerprints]),
        4,
        max_bucket,
    )
    assert plain.connected_components(
        fingerprints, collect_sorted(edges_df, "a", "b")
    ) == plain.hamming_components(fingerprints, 4)


def test_near_duplicate_groups_match_brute_force(spark, many_salts):
    words, edited_rows = make_text(1, 400).split(), []
    for step in range(30):
        words[13 * step] = "edited"
        edited_rows.append((200 + step, " ".join(words)))
    reformatted_rows = [
        (300 + n, make_text(2).replace("ka", "KA").replace(" ", " " * n))
        for n in range(1, 20)
    ]
    rows = [*make_edge_case_rows(), *edited_rows, *reformatted_rows]
    fingerprints = [plain.fingerprint(text) for _, text in rows]
    component_ids = {}
    for component in plain.hamming_components(fingerprints, 4):
        doc_ids = [
            doc_id
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
            if fingerprint in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    assert len(set(component_ids.values())) < len(component_ids) - 10

    grouped_df = group_near_duplicates(make_corpus_df(spark, rows))
    actual = collect_sorted(grouped_df, "doc_id", "fingerprint", "component_id")
    expected = [
        (doc_id, fingerprint, component_ids[fingerprint])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert sort_rows(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sort_rows(expected)
    assert_extra_columns_preserved(grouped_df)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (2, make_text(1)),
        (1, make_text(1)),
        (1, make_text(1)),
        (1, make_text(2)),
        (4, None),
        (3, ""),
        (None, make_text(1)),
    ]
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(spark, [*rows, (None, make_text(3)), (None, make_text(3))])
    )
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(
        [(1, make_text(1)), (1, make_text(2)), (3, ""), (None, make_text(3))]
    )
    assert deduplicated_df.columns == make_corpus_df(spark, []).columns
