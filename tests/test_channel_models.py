"""Test the data-driven attribution models against naive reference implementations."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.builders import make_df
from tests.comparing import index_by_key, run_reference_sql, collect_records
from touchtrail.models.channels import (
    estimate_channel_odds_ratios,
    compute_shapley_values,
)
from touchtrail.plans import channels
from touchtrail.plans.ads import media_mix_regression
from touchtrail.plans.sessions import page_conversion_probability
from touchtrail.schemas import LONG, STRING, make_schema
from touchtrail.settings import DEFAULT_SETTINGS

STATE_SETS_SCHEMA = make_schema(
    states=ArrayType(STRING), paths=LONG, converting_paths=LONG
)


@pytest.fixture(params=["sample_feeds", "odd_feeds"])
def feeds(request) -> str:
    return request.getfixturevalue(request.param)


def get_path_state_sets(feeds: str) -> list[tuple[frozenset, bool]]:
    paths = collect_records(run_reference_sql("channel_paths", feeds))
    return [
        (frozenset(path["states"]), path["outcome"] == "conversion") for path in paths
    ]


def absorption_probabilities(
    transition_counts: Counter, absorbing_state: object
) -> dict:
    """Return the probability of ending in `absorbing_state` from each state with outgoing transitions."""
    state_index = {
        state: i for i, state in enumerate({source for source, _ in transition_counts})
    }
    coefficients = np.zeros((len(state_index), len(state_index)))
    rhs = np.zeros(len(state_index))
    for (source, target), count in transition_counts.items():
        coefficients[state_index[source], state_index[source]] += count
        if target in state_index:
            coefficients[state_index[source], state_index[target]] -= count
        elif target == absorbing_state:
            rhs[state_index[source]] += count
    return dict(zip(state_index, np.linalg.solve(coefficients, rhs)))


def test_markov_credit_matches_reference_removal_effects(spark, feeds):
    transitions = index_by_key(
        run_reference_sql("channel_transitions", feeds), "from_state", "to_state"
    )

    def compute_conversion_probability(removed_state: str | None) -> float:
        transition_counts = Counter()
        for (source, target), row in transitions.items():
            transition_counts[
                source, "lost" if target == removed_state else target
            ] += row["transitions"]
        return absorption_probabilities(transition_counts, "conversion")["start"]

    removal_effects = {
        state: 1
        - compute_conversion_probability(state) / compute_conversion_probability(None)
        for state, _ in transitions
        if state != "start"
    }
    revenue = sum(
        row["first_touch_value"] or 0
        for row in collect_records(run_reference_sql("customer_journeys", feeds))
    )
    assert index_by_key(
        channels.markov_removal_credit(spark, feeds), "medium_state"
    ) == {
        state: {
            "medium_state": state,
            "base_probability": pytest.approx(
                compute_conversion_probability(None), rel=1e-9
            ),
            "probability_without": pytest.approx(
                compute_conversion_probability(state), rel=1e-9
            ),
            "removal_effect": pytest.approx(effect, rel=1e-9),
            "credit_share": pytest.approx(
                effect / sum(removal_effects.values()), rel=1e-9
            ),
            "credited_revenue": pytest.approx(
                revenue * effect / sum(removal_effects.values()), rel=1e-9
            ),
        }
        for state, effect in removal_effects.items()
    }


def test_page_conversion_probabilities_match_absorption_probabilities(spark, feeds):
    converting_sessions = {
        row["session_id"]
        for row in collect_records(run_reference_sql("conversion_sessions", feeds))
    }
    pages_by_session = defaultdict(list)
    for row in sorted(
        collect_records(run_reference_sql("numbered_events", feeds)),
        key=lambda row: row["place"],
    ):
        if (
            row["visitor_id"] is not None
            and row["event_type"] == "page_view"
            and row["page_url"] is not None
        ):
            pages_by_session[row["session_id"]].append(
                re.split("[?#]", row["page_url"])[0]
            )
    transition_counts = Counter(
        edge
        for session_id, pages in pages_by_session.items()
        for edge in pairwise([*pages, session_id in converting_sessions])
    )
    view_counts = Counter(page for pages in pages_by_session.values() for page in pages)
    assert index_by_key(page_conversion_probability(spark, feeds), "page") == {
        page: {
            "page": page,
            "page_views": view_counts[page],
            "success_exits": transition_counts[page, True],
            "failure_exits": transition_counts[page, False],
            "conversion_probability": pytest.approx(probability, abs=1e-10),
        }
        for page, probability in absorption_probabilities(
            transition_counts, True
        ).items()
    }


def test_shapley_values_match_sum_over_all_coalitions(spark, feeds):
    paths = get_path_state_sets(feeds)
    state_counts = Counter(state for states, _ in paths for state in states)
    top_states = sorted(state_counts, key=lambda state: (-state_counts[state], state))[
        :8
    ]
    paths = [
        ({state if state in top_states else "other" for state in states}, converted)
        for states, converted in paths
    ]
    players = set().union(*(states for states, _ in paths))

    @cache
    def compute_coalition_value(coalition: frozenset) -> float:
        outcomes = [converted for states, converted in paths if states <= coalition]
        return sum(outcomes) / max(len(outcomes), 1)

    def average_marginal_contributions(player: str, size: int) -> float:
        coalitions = map(frozenset, combinations(players - {player}, size))
        return np.mean(
            [
                compute_coalition_value(coalition | {player})
                - compute_coalition_value(coalition)
                for coalition in coalitions
            ]
        )

    def compute_reference_shapley_value(player: str) -> float:
        return np.mean(
            [
                average_marginal_contributions(player, size)
                for size in range(len(players))
            ]
        )

    assert index_by_key(channels.shapley_channel_credit(spark, feeds), "player") == {
        player: {
            "player": player,
            "paths": sum(player in states for states, _ in paths),
            "converting_paths": sum(
                player in states and converted for states, converted in paths
            ),
            "shapley_value": pytest.approx(
                compute_reference_shapley_value(player), abs=1e-12
            ),
        }
        for player in players
    }


def test_shapley_values_omit_other_bucket_below_player_limit(spark):
    state_sets = [
        {"states": ["a"], "paths": 4, "converting_paths": 1},
        {"states": ["a", "b"], "paths": 4, "converting_paths": 3},
    ]
    rows_by_player = index_by_key(
        compute_shapley_values(
            make_df(spark, STATE_SETS_SCHEMA, state_sets), named_players=8
        ),
        "player",
    )
    assert {player: row["shapley_value"] for player, row in rows_by_player.items()} == {
        "a": 0.375,
        "b": 0.125,
    }


def test_learned_weights_match_newtons_method(spark, feeds):
    paths = get_path_state_sets(feeds)
    media = sorted(set().union(*(states for states, _ in paths)))
    features = np.array(
        [[1, *(medium in states for medium in media)] for states, _ in paths],
        dtype=float,
    )
    labels = np.array([converted for _, converted in paths])
    l2_penalty = np.diag([0] + [0.001 * len(paths)] * len(media))
    weights = np.zeros(len(media) + 1)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + l2_penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty @ weights
        )
    assert index_by_key(
        channels.learned_channel_weights(spark, feeds), "medium_state"
    ) == {
        medium: {
            "medium_state": medium,
            "paths": features[:, i].sum(),
            "converting_paths": features[labels, i].sum(),
            "odds_ratio": pytest.approx(math.exp(weights[i]), rel=1e-10),
            "base_odds": pytest.approx(math.exp(weights[0]), rel=1e-10),
        }
        for i, medium in enumerate(media, 1)
    }


def test_regularized_loss_gradient_is_zero_at_fitted_odds(spark):
    counts = {"a": (900, 30), "b": (50, 20), "ab": (200, 90), "abc": (3, 3)}
    rows = [
        {"states": list(states), "paths": n, "converting_paths": conversions}
        for states, (n, conversions) in counts.items()
    ]
    state_sets_df = make_df(spark, STATE_SETS_SCHEMA, rows)
    odds = index_by_key(
        estimate_channel_odds_ratios(state_sets_df, 0.0005), "medium_state"
    )
    fitted_odds = {
        states: odds["a"]["base_odds"]
        * math.prod(odds[s]["odds_ratio"] for s in states)
        for states in counts
    }
    residuals = {
        states: (conversions - n * fitted_odds[states] / (1 + fitted_odds[states]))
        / 1153
        for states, (n, conversions) in counts.items()
    }
    assert sum(residuals.values()) == pytest.approx(0, abs=1e-12)
    for state, row in odds.items():
        log_likelihood_gradient = sum(
            residual for states, residual in residuals.items() if state in states
        )
        assert log_likelihood_gradient == pytest.approx(
            2 * 0.0005 * math.log(row["odds_ratio"]), abs=1e-12
        )


def test_odds_are_null_when_all_paths_have_same_outcome(spark):
    state_sets_df = make_df(
        spark, STATE_SETS_SCHEMA, [{"states": ["a"], "paths": 2, "converting_paths": 0}]
    )
    (row,) = collect_records(
        estimate_channel_odds_ratios(state_sets_df, penalty=0.0005)
    )
    assert (row["paths"], row["odds_ratio"], row["base_odds"]) == (2, None, None)


def test_frequent_sequences_match_brute_force_subsequence_counts(spark, feeds):
    patterns_by_conversion = defaultdict(lambda: {()})
    for row in sorted(
        collect_records(run_reference_sql("customer_journeys", feeds)),
        key=lambda row: row["touchpoint_position"],
    ):
        subsequences = patterns_by_conversion[row["conversion_id"]]
        subsequences |= {
            (*pattern, row["touchpoint_medium"] or "(none)")
            for pattern in subsequences
            if len(pattern) < 4
        }
    support_counts = Counter(
        pattern
        for patterns in patterns_by_conversion.values()
        for pattern in patterns
        if len(pattern) > 1
    )
    actual = index_by_key(
        channels.frequent_channel_sequences(spark, feeds),
        "step_1",
        "step_2",
        "step_3",
        "step_4",
    )
    assert {
        steps: (row["conversions"], row["support"]) for steps, row in actual.items()
    } == {
        (*pattern, None, None)[:4]: (count, count / len(patterns_by_conversion))
        for pattern, count in support_counts.items()
        if count >= 2 and 100 * count >= len(patterns_by_conversion)
    }


def test_media_mix_matches_closed_form_ridge_regression(spark, feeds):
    def sum_by_day(
        rows: list[dict], timestamp_column: str, amount_column: str
    ) -> np.ndarray:
        day_offsets = [
            (row[timestamp_column].date() - DEFAULT_SETTINGS.cutoff).days
            for row in rows
        ]
        return np.bincount(
            day_offsets, [float(row[amount_column] or 0) for row in rows], 91
        )[:91]

    actual = index_by_key(media_mix_regression(spark, feeds), "ad_platform")
    impressions = collect_records(run_reference_sql("landing_ad_impressions", feeds))
    assert set(actual) == {row["ad_platform"] for row in impressions} - {None}
    impressions_by_platform = [
        [row for row in impressions if row["ad_platform"] == platform]
        for platform in actual
    ]
    spend = np.array(
        [
            sum_by_day(rows, "impression_timestamp", "impression_cost")
            for rows in impressions_by_platform
        ]
    )
    adstock = np.array(
        [np.convolve(series, 0.5 ** np.arange(91))[:91] for series in spend]
    ).T
    standardized = (adstock - adstock.mean(axis=0)) / adstock.std(axis=0)
    revenue = sum_by_day(
        collect_records(run_reference_sql("landing_conversions", feeds)),
        "conversion_timestamp",
        "conversion_value",
    )
    weights = np.linalg.solve(
        standardized.T @ standardized / 91 + 0.1 * np.eye(len(actual)),
        standardized.T @ revenue / 91,
    )
    revenue_per_unit = weights / adstock.std(axis=0)
    assert [float(row["spend"]) for row in actual.values()] == pytest.approx(
        spend.sum(axis=1)
    )
    assert [row["revenue_per_unit"] for row in actual.values()] == pytest.approx(
        revenue_per_unit, rel=1e-9
    )
    assert [row["contribution"] for row in actual.values()] == pytest.approx(
        revenue_per_unit * adstock.sum(axis=0), rel=1e-9
    )


@pytest.mark.parametrize(
    "plan",
    [
        channels.markov_removal_credit,
        channels.shapley_channel_credit,
        channels.learned_channel_weights,
        channels.frequent_channel_sequences,
        page_conversion_probability,
        media_mix_regression,
    ],
)
def test_empty_feeds_produce_no_rows(spark, empty_feeds, plan):
    assert collect_records(plan(spark, empty_feeds)) == []
