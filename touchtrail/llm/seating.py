"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process, vectorized over dishes.

Predictions depend on a seating arrangement only through each dish's table count. Given the weight of a new table,
all customers of a dish can be resampled as a block: they occupy t tables with probability proportional to
S(customers, t) * new_table_weight ** t, where S is the generalized Stirling number for the discount (Teh, "A Bayesian
interpretation of interpolated Kneser-Ney", 2006).
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np

MAX_TABULATED_CUSTOMERS = 256
# Candidate values for the strength (concentration) parameter, with a uniform prior.
STRENGTH_GRID = np.geomspace(0.1, 1e5, 61)

_DISH_BATCH_SIZE = 1 << 14
_BISECTION_STEPS = 50
_EPSILON = 1e-15
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def sample_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count given its customer count."""
    tables = np.minimum(customers, 1)
    tabulated = np.flatnonzero((customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS))
    tabulated = tabulated[np.argsort(customers[tabulated], kind="stable")]
    batch_starts = np.union1d(
        np.flatnonzero(np.diff(customers[tabulated])) + 1,
        np.arange(0, len(tabulated), _DISH_BATCH_SIZE),
    )
    for dishes in np.split(tabulated, batch_starts)[1:]:
        tables[dishes] = _sample_tabulated(
            customers[dishes[0]], new_table_weight[dishes], discount, rng
        )
    untabulated = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    tables[untabulated] = _sample_by_saddle_point(
        customers[untabulated], new_table_weight[untabulated], discount, rng
    )
    return tables


def strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the log-likelihood of each STRENGTH_GRID value, up to a constant, given per-restaurant totals."""

    def sum_log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        lengths, counts = np.unique(lengths, return_counts=True)
        return (
            _log_gamma(bases[:, None] + lengths) - _log_gamma(bases[:, None])
        ) @ counts

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, tables
    ) - sum_log_rising_factorials(STRENGTH_GRID, customers)


def sample_strength(log_likelihood: np.ndarray, rng: np.random.Generator) -> float:
    return float(
        STRENGTH_GRID[np.argmax(log_likelihood + rng.gumbel(size=len(STRENGTH_GRID)))]
    )


@cache
def log_stirling(discount: float, most: int = MAX_TABULATED_CUSTOMERS) -> np.ndarray:
    """Tabulate log S(customers, tables) up to `most`, using S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t)."""
    log_s = np.full((most + 1, most + 1), -np.inf)
    log_s[1, 1] = 0.0
    for customers in range(1, most):
        tables = np.arange(1, customers + 1)
        log_s[customers + 1, tables] = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables + 1] = np.logaddexp(
            log_s[customers + 1, tables + 1], log_s[customers, tables]
        )
    return log_s


def _sample_tabulated(
    customers: int,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    tables = np.arange(1, customers + 1)[:, None]
    log_weights = log_stirling(discount)[customers, tables] + tables * np.log(
        new_table_weight
    )
    cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
    return 1 + (cumulative < rng.random(len(new_table_weight)) * cumulative[-1]).sum(
        axis=0
    )


def _sample_by_saddle_point(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a moment-matched beta-binomial, in constant time for any number of customers.

    The number of tables beyond the first is Poisson with independent table sizes, conditioned on all sizes summing
    to the customer count. `odds` tilts the size distribution so this holds in expectation, which yields both moments.
    """
    low = np.full(len(customers), -40.0)
    high = np.log(customers / (1 - discount))
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        odds = np.exp(mid)
        first_table_size = (1 - discount) * odds
        other_tables_size = new_table_weight * odds * (1 + odds) ** -discount
        exceeds_target = first_table_size + other_tables_size > customers - 1
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    mean = -new_table_weight / discount * np.expm1(-discount * np.log1p(odds))
    variance = mean - other_tables_size**2 / (
        other_tables_size * (1 + first_table_size) + first_table_size * (1 + odds)
    )
    trials = np.clip(
        np.ceil(mean**2 / np.maximum(mean - variance, mean**2 / customers)),
        1,
        customers - 1,
    )
    success_prob = np.clip(mean / trials, _EPSILON, 1 - _EPSILON)
    # Add overdispersion where the binomial variance is too low even at the maximum number of trials.
    correlation = np.clip(
        (variance / (mean * (1 - success_prob)) - 1) / trials, _EPSILON, 0.5
    )
    success_prob = rng.beta(
        success_prob * (1 / correlation - 1), (1 - success_prob) * (1 / correlation - 1)
    )
    return 1 + rng.binomial(trials.astype(np.int64), success_prob)
