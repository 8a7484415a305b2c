"""A hierarchical Pitman-Yor bigram model (Teh, ACL 2006), trained on a full corpus and used to compute perplexity.

The model uses the Chinese restaurant representation. Each context (the previous token) has a restaurant whose
customers are the tokens that followed it. Each of its tables adds a customer to a parent restaurant shared by all
contexts. The parent's base distribution is uniform over the vocabulary plus one unknown word.

Seating arrangements are sampled with blocked Gibbs sweeps. Each sweep draws a weight for every context and every word
from the previous seating. Given those, all bigrams are independent, so the tiles of `bigrams` resample them in
parallel. The stripes then aggregate the table counts and resample the parent, and the strength parameter of the context
restaurants is redrawn. Only aggregates are collected to the driver; the vocabulary and model are never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchtrail.llm import bigrams
from touchtrail.llm.arrays import pack, unpack
from touchtrail.llm.bigrams import (
    BOUNDARY_TOKEN,
    TILE_KEY,
    BigramCounts,
    dictionary_encode,
    union_tagged,
    find_sorted_indices,
    unpack_next,
    replicate_to_tiles,
)
from touchtrail.llm.corpus import store, select_keyed_texts
from touchtrail.llm.seating import (
    sample_strength,
    sample_table_counts,
    strength_log_likelihood,
)
from touchtrail.llm.tasks import (
    Columns,
    Record,
    map_partitions,
    single_row_batch,
    stream_groups,
)
from touchtrail.operators.joins import with_broadcast_hint

PARENT_STRENGTH = 1.0
BASE_SMOOTHING = 0.1
TOKENS_PER_TILE = 4_000_000
TEXT_BYTES_PER_TASK = 64 << 20

_MIN_NEW_TABLE_WEIGHT = 1e-30
_KEY_COLUMNS = ["doc_id", "no_id", "version"]
_SUM_COLUMNS = ["ends", "n_tokens", "n_known", "base_score", "score"]
_RESPONSE_BATCH_SIZE = 64


class _RandomStream(IntEnum):
    CONTEXT_WEIGHTS, WORD_SHARES, TABLES, PARENT_WEIGHT, PARENT_TABLES, STRENGTH = (
        range(6)
    )


@dataclass(frozen=True)
class SamplerState:
    """Global state of the Gibbs sampler after a number of sweeps, shared by all tasks."""

    discount: float
    n_dishes: int
    seed: int
    sweeps: int = 0
    strength: float = 0.0
    parent_customers: int = 0
    parent_tables: int = 0

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a generator for this sweep and stream key that is deterministic across tasks and retries."""
        return np.random.default_rng([self.seed, self.sweeps, *stream_key])

    def parent_mass(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the parent's unnormalized predictive word probabilities. Divide by `parent_total` to normalize."""
        new_table_mass = PARENT_STRENGTH + self.discount * self.parent_tables
        return customers - self.discount * tables + new_table_mass / self.n_dishes

    @property
    def parent_total(self) -> float:
        return PARENT_STRENGTH + self.parent_customers


@dataclass(frozen=True)
class SeatingSample:
    """One Gibbs sample of the seating arrangement.

    Attributes:
        dishes: One row per tile. `data` holds the table count of each bigram.
        stripes: One row per stripe. `data` holds each token's table count as a context, and its customer and
            table counts in the parent.
    """

    dishes: DataFrame
    stripes: DataFrame
    totals: SamplerState


@dataclass(frozen=True)
class LanguageModel:
    counts: BigramCounts
    samples: Sequence[SeatingSample]


def train_language_model(
    docs: DataFrame,
    discount: float = 0.8,
    burn_in: int = 4,
    samples: int = 3,
    seed: int = 0,
    tokens_per_tile: int = TOKENS_PER_TILE,
) -> LanguageModel:
    """Train on every row of `docs`, including duplicates. If `docs` is empty, every token is unknown.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is added per text.

    Args:
        burn_in: Number of initial sweeps to discard. The chain starts with one table per bigram, as in Kneser-Ney.
        samples: Number of Gibbs samples to average predictions over.
        tokens_per_tile: Bounds task memory, at about 50 bytes per token.
    """
    if not 0 < discount < 1 or samples < 1:
        raise ValueError(
            "the discount must lie between 0 and 1, and at least one sample must be kept"
        )
    counts = bigrams.count_bigrams(select_keyed_texts(docs), tokens_per_tile)
    initial_state = SamplerState(
        discount, counts.n_distinct + 1, seed, parent_tables=counts.n_distinct
    )
    chain = [_run_gibbs_sweep(counts, initial_state, None, keep=False)]
    for sweep in range(burn_in + samples):
        chain.append(
            _run_gibbs_sweep(
                counts, chain[-1].totals, chain[-1].stripes, keep=sweep >= burn_in
            )
        )
    return LanguageModel(counts, chain[-samples:])


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    text_bytes_per_task: int = TEXT_BYTES_PER_TASK,
) -> DataFrame:
    """Score each row of `docs` with the model. A null or empty text consists of only its end token.

    Returns:
        One row per input row, with `doc_id`; `n_tokens`; `n_known`, the number of tokens seen in training; `score`,
        the log10 probability of the text, with each token's probability averaged over the samples; `perplexity`;
        and `base_score`, the log10 probability under a unigram baseline with additive smoothing (BASE_SMOOTHING).
    """
    counts = model.counts
    texts = select_keyed_texts(docs)
    model_parts = [
        *replicate_to_tiles(counts.vocabulary, counts.stripes),
        counts.tiles.drop("tokens"),
    ]
    for sample in model.samples:
        model_parts += [
            sample.dishes,
            *replicate_to_tiles(sample.stripes, counts.stripes),
        ]
    requests = map_partitions(
        texts,
        partial(_build_score_requests, stripes=counts.stripes),
        "row int, column int, data binary",
    )
    parts = union_tagged(
        *model_parts, requests.withColumn("origin", F.spark_partition_id())
    )

    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks, n_tasks = _allocate_tile_tasks(counts, text_bytes / text_bytes_per_task)
    request_task = F.array(F.col("tasks")[F.col("origin") % F.size("tasks")])
    task = F.explode(F.when(F.isnull("origin"), F.col("tasks")).otherwise(request_task))
    parts = parts.join(tasks, TILE_KEY).select(
        task.alias("task"), "kind", "origin", "data"
    )

    score_fn = partial(
        _score_tile,
        samples=[sample.totals for sample in model.samples],
        n_tokens=counts.n_tokens,
    )
    replies = stream_groups(
        parts,
        ["task"],
        ["kind"],
        score_fn,
        "origin int, data binary",
        (n_tasks, F.col("task")),
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores = stream_groups(replies, ["origin"], [], _sum_tile_scores, schema)
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _allocate_tile_tasks(
    counts: BigramCounts, workload: float
) -> tuple[DataFrame, int]:
    """Return each tile's `tasks` and the total task count. Hot tiles are replicated across tasks to reduce skew."""
    n_replicas = F.floor(F.col("tokens") / max(counts.n_tokens, 1) * workload) + 1
    end_offset = F.sum(n_replicas).over(Window.orderBy(TILE_KEY))
    tasks = store(
        counts.tiles.select(
            *TILE_KEY,
            F.sequence(end_offset - n_replicas, end_offset - 1)
            .cast("array<int>")
            .alias("tasks"),
        )
    )
    n_tasks = tasks.select(F.explode("tasks")).count()
    return with_broadcast_hint(tasks, n_tasks), n_tasks


def _run_gibbs_sweep(
    counts: BigramCounts, last: SamplerState, last_stripes: DataFrame | None, keep: bool
) -> SeatingSample:
    replicated_stripes = (
        () if last_stripes is None else replicate_to_tiles(last_stripes, counts.stripes)
    )
    schema = "row int, column int, data binary, by_context binary, by_word binary"
    table_counts = bigrams.map_tiles(
        union_tagged(counts.tiles, *replicated_stripes),
        counts.stripes,
        partial(_resample_tile, last=last),
        schema,
    )
    table_counts = store(table_counts) if keep else table_counts
    marginals = table_counts.selectExpr(
        "stack(2, row, 1, by_context, column, 2, by_word) AS (stripe, kind, data)"
    )
    parts = union_tagged(counts.vocabulary).unionByName(marginals)
    partitioning = (counts.stripes, F.col("stripe"))
    schema = (
        "stripe int, data binary, customers long, tables long, evidence array<double>"
    )
    stripes = store(
        stream_groups(
            parts,
            ["stripe"],
            ["kind"],
            partial(_resample_parent, last=last),
            schema,
            partitioning,
        )
    )
    _, customers, tables, log_likelihoods = zip(*sorted(stripes.drop("data").collect()))
    strength = sample_strength(
        np.sum(log_likelihoods, axis=0), last.random(_RandomStream.STRENGTH)
    )
    state = SamplerState(
        last.discount,
        last.n_dishes,
        last.seed,
        last.sweeps + 1,
        strength,
        sum(customers),
        sum(tables),
    )
    return SeatingSample(table_counts.select(*TILE_KEY, "data"), stripes, state)


def _resample_tile(
    tile: tuple, parts: Iterator[Record], last: SamplerState
) -> Iterator[Columns]:
    row, column = tile
    keys, customers = unpack_next(parts)
    contexts, words = bigrams.decode_pair_keys(keys)
    tables = np.ones_like(customers)
    if last.sweeps:
        (context_tables, _, _), (_, *parent_counts) = unpack_next(parts), unpack_next(
            parts
        )
        shape = last.strength / last.discount + context_tables
        context_weights = last.discount * last.random(
            _RandomStream.CONTEXT_WEIGHTS, row
        ).gamma(shape)
        word_weights = (
            last.random(_RandomStream.WORD_SHARES, column).gamma(
                last.parent_mass(*parent_counts)
            )
            / last.parent_total
        )
        repeated = np.flatnonzero(customers > 1)
        new_table_weights = np.maximum(
            context_weights[contexts[repeated]] * word_weights[words[repeated]],
            _MIN_NEW_TABLE_WEIGHT,
        )
        tables[repeated] = sample_table_counts(
            customers[repeated],
            new_table_weights,
            last.discount,
            last.random(_RandomStream.TABLES, row, column),
        )
    yield single_row_batch(
        row,
        column,
        pack(tables),
        pack(np.bincount(contexts, tables)),
        pack(np.bincount(words, tables)),
    )


def _resample_parent(
    stripe: tuple, parts: Iterator[Record], last: SamplerState
) -> Iterator[Columns]:
    # Every token has exactly one successor, so its count is also the customer count of its restaurant.
    _, token_counts = unpack_next(parts)
    marginals = np.zeros((2, len(token_counts)), np.int64)
    for part in parts:
        (sums,) = unpack(part["data"])
        marginals[part["kind"] - 1, : len(sums)] += sums
    context_tables, customers = marginals
    weight = last.random(_RandomStream.PARENT_WEIGHT).gamma(
        PARENT_STRENGTH / last.discount + last.parent_tables
    )
    new_table_weights = np.full(len(customers), last.discount * weight / last.n_dishes)
    tables = sample_table_counts(
        customers,
        new_table_weights,
        last.discount,
        last.random(_RandomStream.PARENT_TABLES, *stripe),
    )
    log_likelihood = strength_log_likelihood(
        token_counts, context_tables, last.discount
    )
    yield single_row_batch(
        *stripe,
        pack(context_tables, customers, tables),
        int(customers.sum()),
        int(tables.sum()),
        log_likelihood,
    )


def _build_score_requests(
    batches: Iterator[pa.RecordBatch], stripes: int
) -> Iterator[Columns]:
    for rows, tokens, offsets in bigrams.iter_token_blocks(batches):
        ids = rows["doc_id"]
        keys = [
            column.to_numpy()
            for column in (ids.fill_null(0), ids.is_null(), rows["version"])
        ]
        for pairs in bigrams.partition_pairs_by_tile(tokens, offsets, stripes):
            (contexts, context_codes), (words, word_codes) = dictionary_encode(
                pairs.contexts
            ), dictionary_encode(pairs.words)
            texts, text_codes = dictionary_encode(pairs.texts)
            # Sort by context and word so the tile can look up each bigram once, in a single sequential pass.
            order = np.lexsort(
                [
                    codes.astype(np.min_scalar_type(codes.max()))
                    for codes in (word_codes, context_codes)
                ]
            )
            occurrences = [
                codes[order] for codes in (context_codes, word_codes, text_codes)
            ]
            yield single_row_batch(
                pairs.row,
                pairs.column,
                pack(contexts, words, *occurrences, *[key[texts] for key in keys]),
            )


def _score_tile(
    _: tuple, parts: Iterator[Record], samples: Sequence[SamplerState], n_tokens: int
) -> Iterator[Columns]:
    """For each request, yield its document keys and this tile's partial sums of _SUM_COLUMNS."""
    predictor = _TilePredictor(parts, samples)
    base_total = n_tokens + BASE_SMOOTHING * samples[0].n_dishes
    for request in parts:
        contexts, words, context_codes, word_codes, text_codes, *keys = unpack(
            request["data"]
        )
        is_new_pair = (
            np.diff(bigrams.encode_pair_keys(context_codes, word_codes), prepend=-1) > 0
        )
        context_codes, word_codes, pair_codes = (
            context_codes[is_new_pair],
            word_codes[is_new_pair],
            np.cumsum(is_new_pair) - 1,
        )
        word_indices = find_sorted_indices(predictor.words, words)
        word_counts = predictor.word_counts[word_indices]
        per_word = [
            words == BOUNDARY_TOKEN,
            np.ones(len(words)),
            word_counts > 0,
            np.log10((word_counts + BASE_SMOOTHING) / base_total),
        ]
        probs = predictor.probabilities(
            find_sorted_indices(predictor.contexts, contexts)[context_codes],
            word_indices[word_codes],
        )
        per_pair = [*(values[word_codes] for values in per_word), np.log10(probs)]
        sums = [
            np.bincount(text_codes, values[pair_codes]).view(np.int64)
            for values in per_pair
        ]
        yield single_row_batch(request["origin"], pack(*keys, *sums))


def _sum_tile_scores(_: tuple, replies: Iterator[Record]) -> Iterator[Columns]:
    """Aggregate the partial sums from all tiles into scores for the rows of one input partition."""

    def sum_by_key(tables: Sequence[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by(_KEY_COLUMNS, use_threads=False)
            .aggregate([(name, "sum") for name in _SUM_COLUMNS])
        )
        return totals.rename_columns([*_KEY_COLUMNS, *_SUM_COLUMNS])

    def decode_reply(reply: Record) -> pa.Table:
        arrays = dict(zip([*_KEY_COLUMNS, *_SUM_COLUMNS], unpack(reply["data"])))
        return pa.table(
            arrays | {name: arrays[name].view(float) for name in _SUM_COLUMNS}
        )

    running_totals = []
    while batch := list(islice(replies, _RESPONSE_BATCH_SIZE)):
        running_totals = [sum_by_key([*running_totals, *map(decode_reply, batch)])]
    ids, is_null_id, _, end_counts, *sums = (
        column.to_numpy() for column in running_totals[0].columns
    )
    # Duplicate rows were summed together. Each has one end token, so the end token count is the number of copies.
    row_indices = np.repeat(np.arange(len(ids)), end_counts.astype(int))
    yield [
        pa.array(ids[row_indices], mask=is_null_id[row_indices] > 0),
        *[(values / end_counts)[row_indices] for values in sums],
    ]


class _TilePredictor:
    """One tile's shard of the model. Each lookup array has an extra fallback entry for `find_sorted_indices` misses."""

    def __init__(self, parts: Iterator[Record], samples: Sequence[SamplerState]):
        (self.contexts, context_counts), (self.words, word_counts) = unpack_next(
            parts
        ), unpack_next(parts)
        self.keys, customers = unpack_next(parts)
        self.word_counts = np.append(word_counts, 0)
        self.at_old_tables = np.zeros(len(self.keys) + 1)
        self.at_new_table, self.in_parent = [], []
        contexts, _ = bigrams.decode_pair_keys(self.keys)
        for state in samples:
            (tables,), (context_tables, _, _), (_, *parent_counts) = (
                unpack_next(parts) for _ in range(3)
            )
            normalizer = state.strength + context_counts
            self.at_old_tables[:-1] += (
                customers - state.discount * tables
            ) / normalizer[contexts]
            self.at_new_table.append(
                np.append(
                    (state.strength + state.discount * context_tables) / normalizer, 1
                )
            )
            self.in_parent.append(
                state.parent_mass(*np.pad(parent_counts, [(0, 0), (0, 1)]))
                / state.parent_total
            )

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the probability of each word given its context, averaged over the samples."""
        total = self.at_old_tables[
            find_sorted_indices(self.keys, bigrams.encode_pair_keys(contexts, words))
        ]
        for backoff_weights, parent_probs in zip(self.at_new_table, self.in_parent):
            total += backoff_weights[contexts] * parent_probs[words]
        return total / len(self.in_parent)
