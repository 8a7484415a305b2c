from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_records
from tests.llm.texts import (
    collect_sorted,
    make_corpus_df,
    make_edge_case_rows,
    make_text,
    table,
)
from touchtrail.llm import plans
from touchtrail.llm.network import fit_temperature, fit_network
from touchtrail.llm.quality_classifier import (
    train_word_vectors,
    extract_features,
    score_quality,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_documents_are_ranked_and_calibrated(spark, large_sample_feeds):
    scored_df = plans.learned_quality_scores(spark, large_sample_feeds).where(
        "held_out"
    )
    labeled_pdf = scored_df.join(
        plans.read_table(spark, large_sample_feeds, "labels"), "doc_id"
    ).toPandas()
    positives = labeled_pdf[labeled_pdf.quality == 1]
    negatives = labeled_pdf[labeled_pdf.quality == 0]
    assert (
        positives.score.to_numpy()[:, None] > negatives.score.to_numpy()
    ).mean() > 0.98
    assert positives.predicted.mean() > 0.98 and negatives.predicted.mean() < 0.1
    assert labeled_pdf.score.mean() == pytest.approx(
        labeled_pdf.quality.mean(), abs=0.01
    )


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    texts = [
        f"{make_text(seed, 1)} {word} {make_text(seed + 1, 1)}"
        for seed in range(30)
        for word in ("cat", "dog")
    ]
    docs_df = make_corpus_df(
        spark, list(enumerate([*texts, *[f"{n} tax {n + 1}" for n in range(30)]]))
    )
    vectors = train_word_vectors(docs_df)
    assert np.array_equal(vectors, train_word_vectors(docs_df.repartition(2)))
    related_similarity, unrelated_similarity = (
        2 * extract_features(pa.array(["cat dog", "cat tax"]), vectors)[:, 2]
    )
    assert related_similarity == pytest.approx(1) and unrelated_similarity < 0.6


def test_score_depends_only_on_text(spark):
    rows = [
        *make_edge_case_rows(),
        *[(200 + n, make_text(n) if n % 2 else "spam " * n) for n in range(40)],
    ]
    labels = [(200 + n, n % 2) for n in range(40)] + [
        (100, 1),
        (202, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (2, 7),
    ]
    model = train_quality_model(
        make_corpus_df(spark, rows),
        table(spark, LABELS_SCHEMA, labels),
        max_examples=35,
    )
    scored_rows = collect_sorted(
        score_quality(make_corpus_df(spark, rows), model), "doc_id", "score"
    )
    expected = [
        model.network.probabilities(
            extract_features(pa.array([text or ""]), model.word_vectors)
        )[0]
        for _, text in rows
    ]
    assert sorted(score for _, score in scored_rows) == pytest.approx(sorted(expected))
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert [dict(scored_rows)[200 + n] > 0.5 for n in range(40)] == [False, True] * 20


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_corpus_df(spark, [(1, make_text(1)), (2, None)])
    model = train_quality_model(docs_df, table(spark, LABELS_SCHEMA, []))
    assert [row["score"] for row in collect_records(score_quality(docs_df, model))] == [
        0.5,
        0.5,
    ]


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3_000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_network(features[:2_000], labels[:2_000], scale=np.ones(2))
    assert (
        (network.probabilities(features[2_000:]) > 0.5) == labels[2_000:]
    ).mean() > 0.97
    high_temperature_network = replace(network, temperature=10 * network.temperature)
    assert (
        high_temperature_network.probabilities(features).std()
        < network.probabilities(features).std()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
