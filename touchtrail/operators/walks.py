"""Absorbing Markov chains: the expected total reward of a random walk before absorption.

Plain fixed-point iteration needs as many iterations as the walks have steps, so two optimizations are applied.
First, crawlers can produce linear chains of a million pages that nobody else visits. Path compression bypasses
states with a single outgoing transition, halving each chain per pass without adding transitions. Second, visitors
cycle among the same pages, so the partial sums are extrapolated by least squares every few steps, as in restarted
GMRES (Saad and Schultz, 1986).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.metrics import coalesce_zero, total
from touchtrail.operators.joins import union_by_name
from touchtrail.runtime import materialize, write_and_reread

STEPS_PER_PASS = 8
TOLERANCE = 1e-13
NEGLIGIBLE_THRESHOLD = 1e-20

_GAIN_COLUMNS = [f"gain_{step}" for step in range(STEPS_PER_PASS + 1)]


def solve_expected_rewards(transitions: DataFrame, rewards: DataFrame) -> DataFrame:
    """Solve value = reward + sum of probability * value of the next state, for each kind of reward.

    Args:
        transitions: `state`, `next_state` and `probability`. A state's absorption probability is 1 minus the
            sum of its outgoing probabilities; every walk must eventually be absorbed.
        rewards: `state`, `kind` and the reward `value` earned on each visit.

    Returns:
        `state`, `kind` and the expected total `value`; rows with a value of 0 may be omitted.
    """
    transitions, rewards = _compress_linear_chains(transitions, rewards)
    return solve_fixed_point(
        transitions.withColumnRenamed("probability", "factor"), rewards
    )


def solve_fixed_point(
    coefficients: DataFrame, constants: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Solve value = constant + sum of factor * value of the next state, assuming fixed-point iteration converges.

    Each pass runs one job, which shuffles `coefficients` once for all steps, and writes one table.

    Args:
        coefficients: `state`, `next_state` and `factor`; must already be materialized.
        constants: `state`, `kind` and `value`, with one row per state and kind.
        tolerance: Stop when no absolute residual exceeds this fraction of the largest absolute constant.
    """
    solution = write_and_reread(constants).select(
        "state", "kind", F.col("value").alias("residual")
    )
    solution = solution.withColumn("value", F.lit(0.0))

    def compute_max_residual() -> float:
        return solution.agg(coalesce_zero(F.max(F.abs("residual")))).first()[0]

    absolute_tolerance = tolerance * compute_max_residual()
    while compute_max_residual() > absolute_tolerance:
        solution = _extrapolated(
            write_and_reread(_propagate_residuals(coefficients, solution))
        )
    return solution.select("state", "kind", "value")


def _propagate_residuals(coefficients: DataFrame, solution: DataFrame) -> DataFrame:
    """Return the current values, with the gain contributed by the residuals at each propagation step."""
    gains = initial_gains = solution.withColumnRenamed("residual", _GAIN_COLUMNS[0])
    for step in range(1, len(_GAIN_COLUMNS)):
        gain_columns = _GAIN_COLUMNS[: step + 1]
        propagated = coefficients.join(
            gains.withColumnRenamed("state", "next_state"), "next_state"
        ).select(
            "state",
            "kind",
            *[
                (F.col("factor") * F.col(prev)).alias(curr)
                for prev, curr in pairwise(gain_columns)
            ],
        )
        sums = [total(name).alias(name) for name in ("value", *gain_columns)]
        gains = (
            union_by_name(initial_gains, propagated).groupBy("state", "kind").agg(*sums)
        )
    return gains


def _extrapolated(gains: DataFrame) -> DataFrame:
    """Add the gains to the values, with a least-squares correction if it significantly reduces the residual."""
    deltas = [F.col(prev) - F.col(curr) for prev, curr in pairwise(_GAIN_COLUMNS)]
    vectors = [*deltas, F.col(_GAIN_COLUMNS[-1])]
    grouped = gains.select(
        "*", F.posexplode(F.array(vectors)).alias("row", "own")
    ).groupBy("row")
    gram_matrix = np.array(
        sorted(
            grouped.agg(*[F.sum(F.col("own") * vector) for vector in vectors]).collect()
        )
    )[:, 1:]
    norms = np.sqrt(np.diag(gram_matrix)).clip(np.finfo(float).tiny ** 0.25)
    cosines = gram_matrix / np.outer(norms, norms)
    weights = np.linalg.lstsq(cosines[:-1, :-1], cosines[:-1, -1], rcond=1e-13)[0]
    # Plain iteration always converges eventually, whereas a poor extrapolation could undo its progress.
    should_extrapolate = cosines[-1, :-1] @ weights > 0.1
    weights = (should_extrapolate * weights * norms[-1] / norms[:-1]).tolist()
    value = F.col("value") + sum(
        (1 + weight) * F.col(gain) for weight, gain in zip(weights, _GAIN_COLUMNS)
    )
    residual = vectors[-1] - sum(
        weight * delta for weight, delta in zip(weights, deltas)
    )
    return gains.select(
        "state", "kind", residual.alias("residual"), value.alias("value")
    )


def _compress_linear_chains(
    transitions: DataFrame, rewards: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return an equivalent system that bypasses states of out-degree 1, adding their rewards to their predecessors."""
    transitions = write_and_reread(
        transitions.select("state", "next_state", "probability")
    )
    while True:
        chain_states = materialize(
            transitions.groupBy("state")
            .agg(
                F.count("*").alias("ways"),
                F.max(F.struct("next_state", "probability")).alias("onward"),
            )
            .filter(F.col("ways") == 1)
            .select(F.col("state").alias("next_state"), "onward")
        )
        incoming = transitions.join(chain_states, "next_state")
        if incoming.isEmpty():
            return transitions, rewards
        bypassed_rewards = incoming.join(
            rewards.withColumnRenamed("state", "next_state"), "next_state"
        )
        rewards = write_and_reread(
            union_by_name(
                rewards,
                bypassed_rewards.withColumn(
                    "value", F.col("value") * F.col("probability")
                ),
            )
            .groupBy("state", "kind")
            .agg(F.sum("value").alias("value"))
        )
        two_step_probability = (
            F.col("probability") * F.col("onward.probability")
        ).alias("probability")
        bypasses = incoming.select(
            "state", "onward.next_state", two_step_probability
        ).filter(F.col("probability") > NEGLIGIBLE_THRESHOLD)
        transitions = write_and_reread(
            union_by_name(
                transitions.join(chain_states, "next_state", "left_anti"), bypasses
            )
        )
