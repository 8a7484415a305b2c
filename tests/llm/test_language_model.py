from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import index_by_key, collect_records
from tests.llm import plain
from tests.llm.texts import make_corpus_df, make_edge_case_rows
from touchtrail.llm import bigrams, seating
from touchtrail.llm.arrays import Words, unpack
from touchtrail.llm.language_model import (
    LanguageModel,
    SeatingSample,
    score_documents,
    train_language_model,
)

VOCABULARY = [f"w{i}" for i in range(30)]


def make_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(80):
        word_ids.append((7 * word_ids[-1] + rng.randrange(3)) % len(VOCABULARY))
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


TRAINING_ROWS = [
    *make_edge_case_rows(),
    *[(200 + seed, make_markov_text(seed)) for seed in range(100)],
    (400, "la " * 2_000),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(
        make_corpus_df(spark, TRAINING_ROWS),
        burn_in=1,
        samples=2,
        tokens_per_tile=5_000,
    )


def token_hashes(text: str | None) -> list[int]:
    words = Words.of(pa.array(plain.tokenize(text)), lower=False)
    return [bigrams.BOUNDARY_TOKEN, *words.hashes().tolist(), bigrams.BOUNDARY_TOKEN]


def make_reference_predictor(model: LanguageModel, sample: SeatingSample):
    """Build a reference hierarchical Pitman-Yor predictor from training bigram counts and the sample's table counts."""
    vocab_by_stripe = {
        row["stripe"]: unpack(row["data"])[0].tolist()
        for row in collect_records(model.counts.vocabulary)
    }
    sample_tiles = index_by_key(sample.dishes, "row", "column")
    tables = Counter()
    parent_tables = Counter()
    for (row, column), tile in index_by_key(
        model.counts.tiles, "row", "column"
    ).items():
        pairs = zip(
            *bigrams.decode_pair_keys(unpack(tile["data"])[0]),
            *unpack(sample_tiles[row, column]["data"]),
        )
        tables.update(
            {
                (vocab_by_stripe[row][context], vocab_by_stripe[column][word]): count
                for context, word, count in pairs
            }
        )
    for stripe in collect_records(sample.stripes):
        parent_tables.update(
            dict(zip(vocab_by_stripe[stripe["stripe"]], unpack(stripe["data"])[2]))
        )
    bigram_counts = Counter(
        pair for _, text in TRAINING_ROWS for pair in pairwise(token_hashes(text))
    )
    context_counts = Counter()
    context_tables = Counter()
    parent_counts = Counter()
    for (context, word), count in bigram_counts.items():
        assert 1 <= tables[context, word] <= count
        context_counts[context] += count
        context_tables[context] += tables[context, word]
        parent_counts[word] += tables[context, word]
    assert len(bigram_counts) < tables.total() < bigram_counts.total()
    strength = sample.totals.strength
    base_weight = 1 + 0.8 * parent_tables.total()
    parent_total = 1 + parent_counts.total()

    def predict(context: int, word: int) -> float:
        parent_prob = (
            parent_counts[word]
            - 0.8 * parent_tables[word]
            + base_weight / (len(parent_counts) + 1)
        ) / parent_total
        discounted_count = bigram_counts[context, word] - 0.8 * tables[context, word]
        return (
            discounted_count + (strength + 0.8 * context_tables[context]) * parent_prob
        ) / (strength + context_counts[context])

    return predict


def test_scores_match_reference_with_edge_cases_and_replicated_tiles(spark, model):
    rows = [
        *make_edge_case_rows(),
        (500, make_markov_text(500)),
        (501, "never seen W1 w7"),
    ]
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in plain.tokenize(text)
    )
    predictors = [make_reference_predictor(model, sample) for sample in model.samples]

    def make_expected_row(doc_id: int | None, text: str | None) -> dict:
        mean_probs = [
            np.mean([predict(*pair) for predict in predictors])
            for pair in pairwise(token_hashes(text))
        ]
        score = sum(map(math.log10, mean_probs))
        return {
            "doc_id": doc_id,
            "n_tokens": len(mean_probs),
            "n_known": sum(token in counts for token in plain.tokenize(text)),
            "base_score": plain.base_score(text, counts),
            "score": score,
            "perplexity": 10 ** (-score / len(mean_probs)),
        }

    def sort_records(records) -> list[dict]:
        return sorted(records, key=lambda row: (str(row["doc_id"]), row["score"]))

    scores = collect_records(
        score_documents(make_corpus_df(spark, rows), model, text_bytes_per_task=10_000)
    )
    assert (model.counts.stripes, model.counts.n_tokens) == (3, counts.total())
    for actual, expected in zip(
        sort_records(scores),
        sort_records(make_expected_row(*row) for row in rows),
        strict=True,
    ):
        assert actual.pop("doc_id") == expected.pop("doc_id")
        assert actual == pytest.approx(expected, rel=1e-9)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    shuffled = " ".join(random.Random(0).sample(make_markov_text(600).split(), 81))
    scores = index_by_key(
        score_documents(
            make_corpus_df(spark, [(1, make_markov_text(600)), (2, shuffled)]), model
        ),
        "doc_id",
    )
    assert scores[1]["score"] > 0.7 * scores[1]["base_score"]
    assert scores[1]["base_score"] == pytest.approx(scores[2]["base_score"])
    assert scores[2]["perplexity"] > 5 * scores[1]["perplexity"]


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    empty_model = train_language_model(make_corpus_df(spark, []), burn_in=0, samples=1)
    (row,) = collect_records(
        score_documents(make_corpus_df(spark, [(1, "a b")]), empty_model)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )


def test_block_sampled_table_counts_match_sequential_chinese_restaurant_process():
    customers = 5
    new_table_weight = 0.7
    discount = 0.8
    weights = Counter()
    for new_table_flags in product([False, True], repeat=customers - 1):
        tables, weight = 1, 1.0
        for n_seated, is_new_table in enumerate(new_table_flags, 1):
            weight *= new_table_weight if is_new_table else n_seated - discount * tables
            tables += is_new_table
        weights[tables] += weight
    samples = seating.sample_table_counts(
        np.full(50_000, customers),
        np.full(50_000, new_table_weight),
        discount,
        np.random.default_rng(0),
    )
    expected = [weights[tables] / weights.total() for tables in range(customers + 1)]
    assert np.bincount(samples) / len(samples) == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("customers", [257, 2_000])
@pytest.mark.parametrize("appeal", [0.01, 3, 60, 400, 10_000])
def test_table_counts_for_frequent_bigrams_match_exact_mean_and_std(customers, appeal):
    tables = np.arange(1, customers + 1)
    log_weights = seating.log_stirling(0.8, 2_000)[
        customers, tables
    ] + tables * math.log(appeal)
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(tables, weights=weights)
    std = math.sqrt(np.average((tables - mean) ** 2, weights=weights))
    samples = seating.sample_table_counts(
        np.full(20_000, customers),
        np.full(20_000, appeal),
        0.8,
        np.random.default_rng(0),
    )
    assert samples.mean() == pytest.approx(mean, abs=0.25 * std)
    assert samples.std() == pytest.approx(std, rel=0.15)


def test_recovers_strength_parameter_from_simulated_data():
    rng = np.random.default_rng(0)
    tables = np.ones(500, np.int64)
    for n_seated in range(1, 200):
        tables += rng.random(500) < (50 + 0.8 * tables) / (50 + n_seated)
    log_likelihood = seating.strength_log_likelihood(np.full(500, 200), tables, 0.8)
    assert seating.sample_strength(log_likelihood, rng) == pytest.approx(50, rel=0.15)
