"""A document quality classifier built on random-indexing word vectors (Sahlgren, 2005) and a small neural network.

Words are hashed into a fixed number of buckets, each with a sparse random *index vector*. A bucket's *word vector*
is the sum of the index vectors of all adjacent words across the corpus, so words used in similar contexts get similar
vectors without supervision. Document features are computed by pooling the word vectors in several ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.llm.arrays import (
    Words,
    unflatten_lists,
    flatten_lists,
    offsets_to_parent_indices,
    pack,
    unpack,
)
from touchtrail.llm.corpus import ROW_KEY, store, select_keyed_texts
from touchtrail.llm.network import Network, fit_network
from touchtrail.llm.tasks import (
    Columns,
    Record,
    map_partitions,
    map_texts,
    single_row_batch,
    stream_groups,
    slice_text_batches,
)
from touchtrail.operators.joins import with_broadcast_hint

# The word vectors use NUM_HASH_BUCKETS * EMBEDDING_DIM * 4 bytes (16 MB), regardless of corpus size.
NUM_HASH_BUCKETS = 1 << 17
EMBEDDING_DIM = 32
NONZEROS = 4
MAX_EXAMPLES = 50_000

_N_SUMMARIES = 5
_N_FEATURES = _N_SUMMARIES + 2 * EMBEDDING_DIM


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> QualityModel:
    """Train word vectors on all of `docs`, and the network on the labelled documents.

    Args:
        labels: `doc_id` and `quality` (1 for good, 0 for bad). Other values, nulls and unmatched ids are ignored.
            Duplicate rows count as one example, and conflicting labels resolve to 0. With no examples, every
            text scores 0.5.
        max_examples: Maximum size of the random sample used to fit the network on the driver.
    """
    texts = select_keyed_texts(docs)
    vectors = train_word_vectors(texts, seed)
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = _sample_by_hash(
        store(texts.select(ROW_KEY).distinct().join(valid_labels, "doc_id")),
        max_examples,
        seed,
    )
    examples = texts.join(with_broadcast_hint(sampled_labels, max_examples), ROW_KEY)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = extract_features(batch["text"], broadcast_vectors.value)
        feature_lists = unflatten_lists(
            features.ravel(), np.arange(0, features.size + 1, _N_FEATURES)
        )
        return [batch["doc_id"], batch["version"], batch["quality"], feature_lists]

    sample = map_texts(
        examples,
        featurize_batch,
        "doc_id long, version int, quality long, features array<float>",
    )
    sample = (
        sample.dropDuplicates(ROW_KEY)
        .toArrow()
        .sort_by([(name, "ascending") for name in ROW_KEY])
    )
    features = flatten_lists(sample["features"].combine_chunks())[0].reshape(
        -1, _N_FEATURES
    )
    return QualityModel(
        vectors,
        fit_network(
            features,
            sample["quality"].to_numpy(),
            _compute_feature_scale(features),
            seed,
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the row is high quality. Uses only the text, with no shuffle.

    A null or empty text has no word vectors to pool, so it is scored with an all-zero feature vector.
    Null and duplicate ids are passed through, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            broadcast_model.value.network.probabilities(
                extract_features(batch["text"], broadcast_model.value.word_vectors)
            ),
        ]

    return map_texts(
        select_keyed_texts(docs).drop("version"),
        score_batch,
        "doc_id long, score double",
    )


def train_word_vectors(texts: DataFrame, seed: int = 0) -> np.ndarray:
    """Return a matrix with one unit column vector per hash bucket. Buckets with no co-occurrences get a zero vector.

    Each task pre-aggregates a full matrix, and the matrices are summed by dimension, so frequent words cause no skew.
    """

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rng = np.random.default_rng(seed)
        row_offsets = (
            rng.integers(EMBEDDING_DIM, size=(NONZEROS, NUM_HASH_BUCKETS))
            * NUM_HASH_BUCKETS
        )
        sums = np.zeros(EMBEDDING_DIM * NUM_HASH_BUCKETS, np.int32)
        for batch in slice_text_batches(batches):
            buckets, text_offsets = _hash_words_to_buckets(batch["text"])
            is_same_text = np.diff(offsets_to_parent_indices(text_offsets)) == 0
            left = buckets[:-1][is_same_text]
            right = buckets[1:][is_same_text]
            for nonzero_index, offsets in enumerate(row_offsets):
                sign = np.int32(1 if nonzero_index % 2 else -1)
                np.add.at(sums, offsets[left] + right, sign)
                np.add.at(sums, offsets[right] + left, sign)
        for dimension, values in enumerate(
            sums.reshape(EMBEDDING_DIM, NUM_HASH_BUCKETS)
        ):
            yield single_row_batch(dimension, pack(np.abs(values), values < 0))

    def merge_partial_sums(
        dimension: tuple, parts: Iterator[Record]
    ) -> Iterator[Columns]:
        partial_sums = (
            np.where(is_negative, -magnitude, magnitude)
            for magnitude, is_negative in (unpack(part["data"]) for part in parts)
        )
        yield single_row_batch(*dimension, pack(sum(partial_sums)))

    schema = "dimension int, data binary"
    parts = map_partitions(texts.select("text"), compute_partial_sums, schema)
    vectors = np.zeros((EMBEDDING_DIM, NUM_HASH_BUCKETS), np.float32)
    for dimension, data in stream_groups(
        parts, ["dimension"], [], merge_partial_sums, schema
    ).collect():
        (vectors[dimension],) = unpack(data)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1)


def extract_features(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return a feature vector for each text.

    Each holds five summary statistics, followed by the mean and standard deviation of the text's word vectors.
    The statistics are the log word count, the fraction of distinct vectors, the mean similarity at lags 1 and 2,
    and the norm of the mean vector, which measures overall pairwise similarity.
    """
    buckets, text_offsets = _hash_words_to_buckets(texts)
    non_empty = np.flatnonzero(np.diff(text_offsets))
    starts = text_offsets[non_empty]
    word_counts = np.diff(text_offsets)[non_empty]
    text_indices = offsets_to_parent_indices(text_offsets)

    def mean_pool(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts) / word_counts

    means = []
    stds = []
    similarities = np.zeros((2, len(buckets)), np.float32)
    for dimension in word_vectors:
        values = dimension[buckets]
        means.append(mean_pool(values))
        stds.append(np.sqrt(np.maximum(mean_pool(values * values) - means[-1] ** 2, 0)))
        for lag, similarity in enumerate(similarities, 1):
            similarity[lag:] += values[lag:] * values[:-lag]
    for lag, similarity in enumerate(similarities, 1):
        similarity[lag:] *= text_indices[lag:] == text_indices[:-lag]
    is_first_occurrence = (
        np.diff(
            np.sort(text_indices * np.int64(NUM_HASH_BUCKETS) + buckets), prepend=-1
        )
        > 0
    )
    summaries = [
        np.log1p(word_counts),
        mean_pool(is_first_occurrence.astype(np.int32)),
        *map(mean_pool, similarities),
        np.linalg.norm(means, axis=0),
    ]
    features = np.zeros((len(texts), _N_FEATURES), np.float32)
    features[non_empty] = np.transpose([*summaries, *means, *stds])
    return features


def _sample_by_hash(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the `size` rows with the lowest hashes. A prefilter sends only about twice that many to the final task."""
    normalized_hash = F.xxhash64(F.lit(seed), *ROW_KEY) / 2.0**64 + 0.5
    return store(
        df.filter(normalized_hash * df.count() <= 2 * size + 100)
        .orderBy(normalized_hash)
        .limit(size)
    )


def _hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash bucket and the offset of each text's first word.

    Case and punctuation are preserved because they are quality signals.
    """
    words = Words.of(texts, lower=False)
    return words.hashes() % NUM_HASH_BUCKETS, words.first


def _compute_feature_scale(features: np.ndarray) -> np.ndarray:
    """Return per-feature standard deviations, scaled up for the pooled vectors to limit overfitting with few labels."""
    stds = features.std(axis=0, dtype=float) if len(features) else np.zeros(_N_FEATURES)
    stds[_N_SUMMARIES:] *= 3
    return np.where(stds > 1e-6, stds, 1)
