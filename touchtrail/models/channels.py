"""Measure each medium's contribution from converting and non-converting paths."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.models.logistic import INTERCEPT_INDEX, fit_logistic
from touchtrail.operators.ordered import scan
from touchtrail.operators.paths import build_medium_sequences, path_count_aggregates
from touchtrail.runtime import materialize, create_df_from_columns
from touchtrail.schemas import LONG, DOUBLE, STRING, make_schema

OTHER_PLAYER = "other"
MAX_PLAYERS = 16

# PrefixSpan processes a projected database in a single task once it has at most this many items.
_MAX_ITEMS_PER_TASK = 1_000_000


def compute_shapley_values(state_sets: DataFrame, named_players: int) -> DataFrame:
    """Compute each medium's Shapley value: its mean marginal contribution to the conversion rate.

    The most common media are individual players and the rest are grouped into one. Spark aggregates the paths
    to one row per coalition, so the work on the driver depends only on `named_players`, not on data volume.

    Args:
        state_sets: The result of `count_state_sets`.
    """
    if not 0 < named_players < MAX_PLAYERS:
        raise ValueError(f"named_players must lie from 1 to {MAX_PLAYERS - 1}")
    state_sets = materialize(state_sets)
    top_media = (
        _aggregate_by_state(state_sets)
        .orderBy(F.desc("paths"), "medium_state")
        .limit(named_players)
    )
    players = [row.medium_state for row in top_media.collect()]
    other_media = F.array_except("states", F.lit(players).cast("array<string>"))
    membership_flags = [
        *(F.array_contains("states", player) for player in players),
        F.size(other_media) > 0,
    ]
    coalition_mask = sum(
        flag.cast("int") * (1 << bit) for bit, flag in enumerate(membership_flags)
    )
    coalition_rows = (
        state_sets.groupBy(coalition_mask.alias("coalition"))
        .agg(*path_count_aggregates())
        .collect()
    )
    if any(row.coalition >> len(players) for row in coalition_rows):
        players.append(OTHER_PLAYER)

    counts = np.zeros((1 << len(players), 2), dtype=np.int64)
    for row in coalition_rows:
        counts[row.coalition] = row.paths, row.converting_paths
    coalitions = np.arange(len(counts))
    coalitions_by_player = [
        coalitions[coalitions >> bit & 1 == 1] for bit in range(len(players))
    ]
    subset_sums = counts.copy()
    for bit, with_player in enumerate(coalitions_by_player):
        subset_sums[with_player] += subset_sums[with_player ^ 1 << bit]
    conversion_rates = subset_sums[:, 1] / np.maximum(subset_sums[:, 0], 1)
    # Shapley weights by coalition size: the fraction of permutations in which a given member completes the coalition.
    weights = np.array(
        [
            0,
            *(
                1 / (size * math.comb(len(players), size))
                for size in range(1, len(players) + 1)
            ),
        ]
    )
    shapley_values = [
        weights[np.bitwise_count(with_player)]
        @ (conversion_rates[with_player] - conversion_rates[with_player ^ 1 << bit])
        for bit, with_player in enumerate(coalitions_by_player)
    ]
    path_counts, converting_counts = (
        [counts[with_player, count_index].sum() for with_player in coalitions_by_player]
        for count_index in (0, 1)
    )
    schema = make_schema(
        player=STRING, paths=LONG, converting_paths=LONG, shapley_value=DOUBLE
    )
    return create_df_from_columns(
        state_sets.sparkSession,
        schema,
        players,
        path_counts,
        converting_counts,
        shapley_values,
    )


def estimate_channel_odds_ratios(state_sets: DataFrame, penalty: float) -> DataFrame:
    """Estimate each medium's conversion odds ratio with L2-regularised logistic regression.

    Paths with the same media form one weighted example. The odds are null if all paths have the same outcome.

    Args:
        state_sets: The result of `count_state_sets`.
        penalty: Regularisation strength. The objective is mean log loss + penalty * sum of squared weights.
    """
    state_sets = materialize(
        state_sets.withColumn("example", F.monotonically_increasing_id())
    )
    state_counts = _aggregate_by_state(state_sets)
    path_count, converting_count = state_sets.agg(*path_count_aggregates()).first()
    if not converting_count or converting_count == path_count:
        return state_counts.withColumns(
            dict.fromkeys(["odds_ratio", "base_odds"], F.lit(None).cast(DOUBLE))
        )
    indexed_media = materialize(
        scan(
            state_counts.withColumn("one", F.lit(1)),
            ["one"],
            ["medium_state"],
            totals={"input": "one"},
        )
    )
    examples = (
        state_sets.withColumn("medium_state", F.explode("states"))
        .join(indexed_media.select("medium_state", "input"), "medium_state")
        .groupBy(
            "example",
            F.col("paths").alias("trials"),
            F.col("converting_paths").alias("successes"),
        )
        .agg(F.sort_array(F.collect_list("input")).alias("inputs"))
    )
    weights = fit_logistic(examples, penalty)
    base_odds = (
        weights.filter(F.col("input") == INTERCEPT_INDEX)
        .select(F.exp("weight"))
        .scalar()
    )
    return indexed_media.join(weights, "input").select(
        *state_counts.columns,
        F.exp("weight").alias("odds_ratio"),
        base_odds.alias("base_odds"),
    )


def mine_frequent_sequences(
    journeys: DataFrame, least_percent: int, longest: int
) -> DataFrame:
    """Mine frequent sequential patterns of two to `longest` media, allowing gaps.

    A pattern must occur in at least `least_percent` percent of journeys, and in no fewer than two. Journeys are
    not truncated: only consecutive repeats of a medium are capped, at the maximum pattern length.
    """
    sequences = materialize(
        build_medium_sequences(journeys, longest).select(
            F.transform("media", lambda m: F.array(m)).alias("sequence")
        )
    )
    sequence_count = max(sequences.count(), 1)
    min_count = max(math.ceil(sequence_count * least_percent / 100), 2)
    prefix_span = PrefixSpan(
        minSupport=min((min_count - 0.5) / sequence_count, 1.0),
        maxPatternLength=longest,
        maxLocalProjDBSize=_MAX_ITEMS_PER_TASK,
    )
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .filter((F.size("sequence") >= 2) & (F.col("freq") >= min_count))
        .select(
            *[
                F.get(F.flatten("sequence"), index).alias(f"step_{index + 1}")
                for index in range(longest)
            ],
            F.col("freq").alias("conversions"),
            (F.col("freq") / sequence_count).alias("support"),
        )
    )


def _aggregate_by_state(state_sets: DataFrame) -> DataFrame:
    return (
        state_sets.withColumn("medium_state", F.explode("states"))
        .groupBy("medium_state")
        .agg(*path_count_aggregates())
    )
