"""Test sketch-based estimates against exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import BASE_TIME
from tests.comparing import index_by_key, run_reference_sql, collect_records
from touchtrail.functions.times import timestamp_literal
from touchtrail.operators.sketches import (
    estimate_audience_overlap,
    find_heavy_hitters,
    estimate_weekly_reach,
)
from touchtrail.plans.ads import audience_overlap_approx, campaign_reach_approx
from touchtrail.plans.campaigns import rolling_visitors_approx
from touchtrail.plans.sessions import heavy_hitters_approx, session_quantiles_approx


@pytest.fixture(params=["sample_feeds", "odd_feeds", "empty_feeds"])
def feeds(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2) if exact_count else 0


def assert_estimates(
    estimated_df, exact_result, key_columns: list[str], exact_columns: list[str]
) -> None:
    """Assert that `key_columns` and `exact_columns` match exactly and all other columns are within tolerance."""
    expected = {
        key: {
            name: (
                value if name in key_columns + exact_columns else approx_estimate(value)
            )
            for name, value in row.items()
        }
        for key, row in index_by_key(exact_result, *key_columns).items()
    }
    assert index_by_key(estimated_df, *key_columns) == expected


def test_campaign_reach(spark, feeds):
    key_columns = ["report_level", "campaign_id", "week_start"]
    assert_estimates(
        campaign_reach_approx(spark, feeds),
        run_reference_sql("exact_campaign_reach", feeds),
        key_columns,
        ["impressions"],
    )


def test_rolling_visitors(spark, feeds):
    exact_result = run_reference_sql("exact_rolling_visitors", feeds)
    assert_estimates(
        rolling_visitors_approx(spark, feeds),
        exact_result,
        ["campaign", "report_day"],
        ["sessions"],
    )


def test_audience_overlap(spark, feeds):
    exact_result = run_reference_sql("exact_audience_overlap", feeds)
    assert_estimates(
        audience_overlap_approx(spark, feeds),
        exact_result,
        ["campaign_a", "campaign_b"],
        [],
    )


def test_session_quantiles(spark, feeds):
    groups = defaultdict(list)
    for session in collect_records(run_reference_sql("processed_sessions", feeds)):
        groups[session["first_touch_medium"], session["device_type"]].append(session)
    quantiles = index_by_key(
        session_quantiles_approx(spark, feeds), "medium", "device_type"
    )
    assert {key: row["sessions"] for key, row in quantiles.items()} == {
        key: len(group) for key, group in groups.items()
    }
    for key, group in groups.items():
        for metric, source_column in (
            ("seconds", "session_duration_seconds"),
            ("events", "event_count"),
        ):
            values = sorted(session[source_column] for session in group)
            for percentile in (50, 90, 99):
                min_rank, max_rank = (
                    (percentile + offset) / 100 * len(values) for offset in (-0.5, 0.5)
                )
                assert (
                    quantiles[key][f"p{percentile}_{metric}"]
                    in values[
                        max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank) + 1
                    ]
                )


def test_heavy_hitters(spark, feeds):
    events = collect_records(run_reference_sql("landing_web_events", feeds))
    columns = ("anonymous_id", "ip_address", "user_agent", "referrer_url")
    exact_counts = Counter(
        (name, row[name]) for row in events for name in columns if row[name] is not None
    )
    heavy_hitters = index_by_key(
        heavy_hitters_approx(spark, feeds), "column_name", "column_value"
    )
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(events)
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert exact_counts[key] >= 0.005 * len(events)
        assert row["estimated_events"] == pytest.approx(
            exact_counts[key], abs=0.002 * len(events)
        )
        assert row["total_events"] == len(events)


def test_sketches_remain_accurate_at_high_cardinality(spark):
    """Campaign "a" reaches cookie IDs in [0, 200,000) and campaign "b" reaches those in [150,000, 350,000)."""
    row_id = F.col("id")
    impressions_df = spark.range(400_000).select(
        F.when(row_id < 200_000, "a").otherwise("b").alias("campaign_id"),
        F.when(row_id < 200_000, row_id)
        .otherwise(row_id - 50_000)
        .cast("string")
        .alias("anonymous_id"),
        F.when(row_id % 100 == 0, "often")
        .when(row_id % 250 == 1, "seldom")
        .otherwise(F.hex(row_id))
        .alias("agent"),
        timestamp_literal(BASE_TIME).alias("impression_timestamp"),
        F.lit(False).alias("was_clicked"),
    )
    (overlap,) = collect_records(estimate_audience_overlap(impressions_df))
    assert (overlap["reach_a"], overlap["combined_reach"]) == (
        approx_estimate(200_000),
        approx_estimate(350_000),
    )
    assert overlap["shared_reach"] == pytest.approx(50_000, rel=0.1)
    (totals,) = collect_records(
        estimate_weekly_reach(impressions_df).filter(F.col("report_level") == "total")
    )
    assert (totals["reach"], totals["clicker_reach"]) == (approx_estimate(350_000), 0)
    (heavy_hitter,) = collect_records(
        find_heavy_hitters(impressions_df, ["agent"], 0.01)
    )
    assert (heavy_hitter["column_value"], heavy_hitter["estimated_events"]) == (
        "often",
        pytest.approx(4_000, abs=800),
    )
