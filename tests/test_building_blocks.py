"""Test the skew-resistant operators against naive reference implementations."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparing import assert_frames_equal, index_by_key, collect_records
from touchtrail.operators import joins, skew, walks
from touchtrail.operators.components import connected_components
from touchtrail.operators.joins import (
    null_safe_semi_join,
    materialize_distinct_keys,
    null_safe_join,
)
from touchtrail.operators.ordered import (
    asof_join,
    exact_percentiles,
    scan,
    summarize_intervals,
)
from touchtrail.operators.skew import salted_join
from touchtrail.schemas import LONG, DOUBLE, STRING, make_schema

ROW_SCHEMA = make_schema(id=LONG, key=STRING, at=LONG, value=LONG)


def make_skewed_rows(
    n_rows: int, seed: int, non_null_fraction: float = 1.0
) -> list[dict]:
    """Generate rows with about half on one hot key, many tied timestamps, and the given fraction of non-null values."""
    rng = random.Random(seed)
    return [
        {
            "id": row_id,
            "key": (
                "hot" if rng.random() < 0.5 else rng.choice([None, None, "", "a", "z"])
            ),
            "at": rng.randrange(100),
            "value": (
                rng.randrange(-50, 50) if rng.random() < non_null_fraction else None
            ),
        }
        for row_id in range(n_rows)
    ]


@pytest.mark.parametrize("filled", [0.9, 0.01])
def test_scan_matches_window_partitioned_by_key(spark, many_chunks, filled):
    df = make_df(spark, ROW_SCHEMA, make_skewed_rows(1000, 1, filled))
    key_window = Window.partitionBy("key").orderBy("at", "id")
    expected_df = df.withColumns(
        {
            "sum": F.coalesce(F.sum("value").over(key_window), F.lit(0)),
            "before": F.lag("value").over(key_window),
            "after": F.first("value", ignorenulls=True).over(
                key_window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    ).withColumn("before", F.last("before", ignorenulls=True).over(key_window))
    actual_df = scan(
        df,
        ["key"],
        ["at", "id"],
        totals={"sum": "value"},
        previous={"before": "value"},
        following={"after": "value"},
    )
    assert_frames_equal(actual_df, expected_df)


@pytest.mark.parametrize(("direction", "sign"), [("backward", 1), ("forward", -1)])
def test_asof_join_finds_nearest_point(spark, many_chunks, direction, sign):
    probes = make_skewed_rows(300, 2)
    points = make_skewed_rows(200, 3)
    joined_df = asof_join(
        make_df(spark, ROW_SCHEMA, probes).drop("value"),
        make_df(spark, ROW_SCHEMA, points),
        ["key"],
        "at",
        ["value"],
        direction,
    )
    rows_by_id = index_by_key(joined_df, "id")
    assert len(rows_by_id) == len(probes)
    for probe in probes:
        candidates = [
            p
            for p in points
            if p["key"] == probe["key"] and sign * p["at"] <= sign * probe["at"]
        ]
        nearest = max(
            candidates,
            key=lambda p: (sign * p["at"], sign * p["value"]),
            default={"value": None},
        )
        assert rows_by_id[probe["id"]]["value"] == nearest["value"]


def test_summarize_intervals_matches_range_join(spark, many_chunks):
    start_rows = make_skewed_rows(200, 4)
    points = make_skewed_rows(400, 5)
    intervals_df = make_df(spark, ROW_SCHEMA, start_rows).select(
        "id",
        "key",
        F.col("at").alias("since"),
        (F.col("at") + F.col("id") % 40).alias("until"),
    )
    points_df = make_df(spark, ROW_SCHEMA, points).withColumnsRenamed(
        {"value": "weight", "id": "point"}
    )
    summaries = collect_records(summarize_intervals(intervals_df, points_df, ["key"]))
    assert len(summaries) == len(start_rows)
    for interval in summaries:
        matching_points = [
            p
            for p in points
            if p["key"] == interval["key"]
            and interval["since"] <= p["at"] <= interval["until"]
        ]
        point_ids = [
            p["id"] for p in sorted(matching_points, key=lambda p: (p["at"], p["id"]))
        ] or [None]
        assert interval["weight"] == sum(p["value"] for p in matching_points)
        assert (interval["first_point"], interval["last_point"]) == (
            point_ids[0],
            point_ids[-1],
        )


def test_exact_percentiles_use_nearest_rank(spark, many_chunks):
    rows = make_skewed_rows(500, 6)
    percentiles_by_key = index_by_key(
        exact_percentiles(
            make_df(spark, ROW_SCHEMA, rows), ["key"], "value", [1, 50, 90, 100]
        ),
        "key",
    )
    assert set(percentiles_by_key) == {row["key"] for row in rows}
    for key, percentiles in percentiles_by_key.items():
        values = sorted(row["value"] for row in rows if row["key"] == key)
        for percent in (1, 50, 90, 100):
            assert (
                percentiles[f"p{percent}"]
                == values[math.ceil(percent * len(values) / 100) - 1]
            )


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    facts_df = make_df(spark, ROW_SCHEMA, make_skewed_rows(600, 7)).select("key", "id")
    lookup_df = make_df(spark, ROW_SCHEMA, make_skewed_rows(20, 8)).select(
        "key", "value"
    )
    joined_df = salted_join(facts_df, lookup_df, "key", spread_by="id")
    assert_frames_equal(joined_df, facts_df.join(lookup_df, "key"))
    rows_with_partition_id = collect_records(
        joined_df.withColumn("task", F.spark_partition_id())
    )
    assert (
        len({row["task"] for row in rows_with_partition_id if row["key"] == "hot"}) > 4
    )


def test_null_safe_full_join_keeps_one_row_per_key(spark):
    left_df = make_df(
        spark,
        make_schema(key=STRING, a=LONG),
        [{"key": None, "a": 1}, {"key": "l", "a": 2}],
    )
    right_df = make_df(
        spark,
        make_schema(key=STRING, b=LONG),
        [{"key": None, "b": 3}, {"key": "", "b": 4}],
    )
    joined_rows = {
        tuple(row)
        for row in null_safe_join(left_df, right_df, ["key"], "full").collect()
    }
    assert joined_rows == {(None, 1, 3), ("l", 2, None), ("", None, 4)}


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_null_safe_semi_join_matches_filter_with_and_without_broadcast(
    spark, most_broadcast
):
    df = make_df(spark, ROW_SCHEMA, make_skewed_rows(100, 9))
    predicate = F.col("key").isNull() | (F.col("key") == "hot")
    assert_frames_equal(
        null_safe_semi_join(
            df,
            materialize_distinct_keys(
                df.filter(predicate).select("key"), most_broadcast
            ),
        ),
        df.filter(predicate),
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain_edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    star_edges = [(f"hub{n}", "hub") for n in range(300)]
    cycle_edges = [(f"ring{n}", f"ring{(n + 1) % 7}") for n in range(7)]
    edges = [
        {"a": a, "b": b}
        for a, b in [
            *chain_edges,
            *star_edges,
            *cycle_edges,
            *cycle_edges,
            ("hub", "hub"),
            ("", "pair"),
        ]
    ]
    components_df = connected_components(
        make_df(spark, make_schema(a=STRING, b=STRING), edges)
    )
    nodes_by_component: dict[str, set] = {}
    for node, row in index_by_key(components_df, "node").items():
        nodes_by_component.setdefault(row["component"], set()).add(node)
    expected = [
        {node for edge in subgraph for node in edge}
        for subgraph in (chain_edges, star_edges, cycle_edges, [("", "pair")])
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    """Spy on the Markov reward solver, recording one entry per pass."""
    calls = []
    original_extrapolate = walks._extrapolated
    monkeypatch.setattr(
        walks,
        "_extrapolated",
        lambda increments: calls.append(increments) or original_extrapolate(increments),
    )
    return calls


def test_reward_solver_converges_quickly_on_long_chain(spark, passes):
    """Solve a 30-state chain into "a", which either terminates or moves to "b", with a rare transition back to "a"."""
    chain_states = [f"step{i}" for i in range(30)]
    weighted_edges = [
        *((*edge, 1.0) for edge in pairwise([*chain_states, "a"])),
        ("a", "b", 0.5),
        ("a", "end", 0.5),
    ]
    transitions = [
        {"state": a, "next_state": b, "probability": p}
        for a, b, p in [*weighted_edges, ("b", "a", 0.002)]
    ]
    rewards = [
        {"state": state, "kind": "b" if state == "b" else "steps", "value": 1.0}
        for state in [*chain_states, "b"]
    ]
    solution_df = walks.solve_expected_rewards(
        make_df(
            spark,
            make_schema(state=STRING, next_state=STRING, probability=DOUBLE),
            transitions,
        ),
        make_df(spark, make_schema(state=STRING, kind=STRING, value=DOUBLE), rewards),
    )
    expected = {("b", "b"): 1 / 0.999} | {
        (state, "b"): 0.5 / 0.999 for state in [*chain_states, "a"]
    }
    expected |= {(state, "steps"): 30 - i for i, state in enumerate(chain_states)}
    actual = {
        key: row["value"]
        for key, row in index_by_key(solution_df, "state", "kind").items()
    }
    assert actual == pytest.approx(expected, abs=1e-12)
    assert len(passes) <= 2


def test_reward_solver_converges_quickly_with_low_absorption_probability(spark, passes):
    transition_matrix = np.random.default_rng(1).random((40, 40)) ** 4
    transition_matrix[:20, 20:] *= 0.001
    transition_matrix[20:, :20] *= 0.002
    transition_matrix *= 0.9999 / transition_matrix.sum(axis=1, keepdims=True)
    transitions = [
        {"state": str(a), "next_state": str(b), "probability": p}
        for (a, b), p in np.ndenumerate(transition_matrix)
    ]
    solution_df = walks.solve_expected_rewards(
        make_df(
            spark,
            make_schema(state=STRING, next_state=STRING, probability=DOUBLE),
            transitions,
        ),
        make_df(
            spark,
            make_schema(state=STRING, kind=STRING, value=DOUBLE),
            [{"state": "0", "kind": "visits", "value": 1.0}],
        ),
    )
    expected = dict(enumerate(np.linalg.inv(np.eye(40) - transition_matrix)[:, 0]))
    assert {
        int(row["state"]): row["value"] for row in collect_records(solution_df)
    } == pytest.approx(expected, rel=1e-9)
    assert len(passes) <= 12


@pytest.mark.parametrize("most_broadcast", [100, 100_000])
def test_all_skewed_keys_are_salted_regardless_of_broadcast_limit(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_WINDOW", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_broadcast)
    df = spark.range(38_000).withColumn("key", F.col("id") % 13_000)
    salted_df = skew.salt_skewed_keys(df, ["key"], spread_by="id")
    assert (
        salted_df.count(),
        salted_df.dropna(subset=skew.SALT_COLUMN).select("key").distinct().count(),
    ) == (38_000, 12_000)
