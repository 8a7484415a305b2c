from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.builders import (
    MICROSECOND,
    time_at,
    make_conversion,
    make_conversions_df,
    make_event,
    make_events_df,
    make_impression,
    make_impressions_df,
)
from tests.comparing import index_by_key, collect_records
from touchtrail.functions.credit import MODELS
from touchtrail.operators.campaigns import build_report, format_report
from touchtrail.operators.journeys import (
    build_journeys,
    join_conversions_to_sessions,
    match_touchpoints,
)
from touchtrail.operators.outlines import find_unattributed_conversions
from touchtrail.operators.sessions import TOUCH_COLUMNS, sessionize_events
from touchtrail.settings import DEFAULT_SETTINGS


def make_sessions_df(spark, events):
    return sessionize_events(
        make_events_df(spark, events), DEFAULT_SETTINGS, TOUCH_COLUMNS
    )


def make_journeys_df(
    spark, events, conversions, impressions=(), settings=DEFAULT_SETTINGS
):
    sessions_df = make_sessions_df(spark, events)
    return build_journeys(
        make_conversions_df(spark, conversions),
        sessions_df,
        make_impressions_df(spark, impressions),
        settings,
    )


def collect_by_conversion(journeys_df) -> dict[str, dict[str, list]]:
    """Group rows by conversion ID, collecting each column into a list ordered by touchpoint position."""
    columns = defaultdict(lambda: defaultdict(list))
    for row in sorted(
        collect_records(journeys_df), key=lambda row: row["touchpoint_position"]
    ):
        for name, value in row.items():
            columns[row["conversion_id"]][name].append(value)
    return dict(columns)


def make_daily_visits(cookie: str, days: int) -> list[dict]:
    return [make_event(time_at(days=-n), cookie) for n in range(days)]


@pytest.fixture(scope="module")
def journeys(spark):
    journey_lengths = {"one": 1, "two": 2, "three": 3, "five": 5, "unpriced": 2}
    events = [
        visit
        for cookie, days in journey_lengths.items()
        for visit in make_daily_visits(cookie, days)
    ]
    events += [
        make_event(timestamp, "inside") for timestamp in (time_at(days=-90), time_at())
    ]
    events += [
        make_event(timestamp, "outside")
        for timestamp in (time_at(days=-90) - MICROSECOND, time_at() + MICROSECOND)
    ]
    events += [
        make_event(timestamp, "ads")
        for timestamp in (time_at(minutes=-10), time_at(minutes=10))
    ]
    impressions = [
        make_impression(time_at(minutes=-10) - MICROSECOND, "ads", "1"),
        make_impression(time_at(minutes=-10), "ads", "2"),
        make_impression(time_at(), "ads", None),
        make_impression(time_at(minutes=10), "ads", "4"),
        make_impression(time_at(minutes=10) + MICROSECOND, "ads", "8"),
    ]
    conversions = [
        make_conversion(
            time_at(),
            cookie,
            None if cookie == "unpriced" else "100",
            conversion_id=cookie,
        )
        for cookie in (*journey_lengths, "inside", "outside", "ads")
    ]
    return collect_by_conversion(
        make_journeys_df(spark, events, conversions, impressions)
    )


@pytest.mark.parametrize(
    ("journey", "credits"),
    [
        ("one", [100]),
        ("two", [40, 40]),
        ("three", [40, 20, 40]),
        ("five", [40, 20 / 3, 20 / 3, 20 / 3, 40]),
    ],
)
def test_position_based_credit(journeys, journey, credits):
    assert journeys[journey]["position_based_value"] == pytest.approx(credits)


def test_other_models_attribute_full_conversion_value(journeys):
    journey = journeys["three"]
    weights = [math.exp(-0.2), math.exp(-0.1), 1]
    assert journey["first_touch_value"] == [100, 0, 0]
    assert journey["last_touch_value"] == [0, 0, 100]
    assert journey["linear_attribution_value"] == pytest.approx([100 / 3] * 3)
    assert journey["time_decay_value"] == pytest.approx(
        [100 * weight / sum(weights) for weight in weights]
    )


def test_touchpoint_roles(journeys):
    assert journeys["one"]["touchpoint_role"] == ["acquisition"]
    assert journeys["three"]["touchpoint_role"] == [
        "acquisition",
        "nurture",
        "conversion",
    ]


def test_null_conversion_value_yields_null_credit(journeys):
    credits = [journeys["unpriced"][model.value] for model in MODELS]
    assert credits == [[None, 0], [0, None], [None, None], [None, None], [None, None]]


def test_lookback_window_bounds_are_inclusive(journeys):
    assert journeys["inside"]["days_before_conversion"] == [90, 0]
    assert "outside" not in journeys


def test_ad_cost_sums_impressions_within_inclusive_session_bounds(journeys):
    assert (
        journeys["ads"]["ad_impressions_count"],
        journeys["ads"]["ad_cost_at_touchpoint"],
    ) == ([3], [6])
    assert (
        journeys["one"]["ad_impressions_count"],
        journeys["one"]["ad_cost_at_touchpoint"],
    ) == ([0], [None])


def test_settings_override_lookback_decay_and_weights(spark):
    settings = replace(
        DEFAULT_SETTINGS,
        lookback_days=2,
        decay_rate=0,
        position_weights=(0.1, 0.3, 0.6),
    )
    (journey,) = collect_by_conversion(
        make_journeys_df(
            spark,
            make_daily_visits("c1", 5),
            [make_conversion(time_at())],
            settings=settings,
        )
    ).values()
    assert journey["position_based_value"] == pytest.approx([10, 30, 60])
    assert journey["time_decay_value"] == pytest.approx(
        journey["linear_attribution_value"]
    )


def test_touchpoints_match_once_per_identity(spark):
    events = [
        make_event(time_at(), "c1"),
        make_event(time_at(), "c2", user_id="u1"),
        make_event(time_at(), None),
    ]
    conversions = [
        make_conversion(time_at(), "c1", conversion_id="two ids", user_id="u1"),
        make_conversion(time_at(), "u1", conversion_id="same id twice", user_id="u1"),
        make_conversion(
            time_at(), None, conversion_id="cookie as account", user_id="c1"
        ),
        make_conversion(time_at(), None, conversion_id="no id"),
    ]
    pairs_df = match_touchpoints(
        make_conversions_df(spark, conversions),
        make_sessions_df(spark, events),
        DEFAULT_SETTINGS,
    )
    assert {
        key: pair["matched_on"]
        for key, pair in index_by_key(pairs_df, "conversion_id", "visitor_id").items()
    } == {
        ("two ids", "c1"): "cookie",
        ("two ids", "u1"): "user",
        ("same id twice", "u1"): "both",
    }


def test_conversion_joins_session_within_grace_period(spark):
    conversions = [
        make_conversion(time_at(minutes=5), conversion_id="just in"),
        make_conversion(time_at(minutes=5) + MICROSECOND, conversion_id="just out"),
        make_conversion(time_at(), conversion_id="other account", user_id="u1"),
    ]
    sessions_df = make_sessions_df(spark, [make_event(time_at())]).drop("user_id")
    joined_df = join_conversions_to_sessions(
        make_conversions_df(spark, conversions), sessions_df, DEFAULT_SETTINGS, "left"
    )
    assert {
        conversion_id: row["session_start"]
        for conversion_id, row in index_by_key(joined_df, "conversion_id").items()
    } == {
        "just in": time_at(),
        "just out": None,
        "other account": None,
    }


def test_unattributed_conversion_reasons(spark):
    events = [
        make_event(time_at(days=1), "later"),
        make_event(time_at(days=-91), "old"),
        make_event(time_at(days=1), "old"),
        make_event(time_at(), "fine"),
    ]
    conversions = [
        make_conversion(time_at(), cookie)
        for cookie in (None, "stranger", "later", "old", "fine")
    ]
    unattributed_df = find_unattributed_conversions(
        make_conversions_df(spark, conversions),
        make_sessions_df(spark, events),
        DEFAULT_SETTINGS,
    )
    assert {
        cookie: row["reason"]
        for cookie, row in index_by_key(unattributed_df, "anonymous_id").items()
    } == {
        None: "no_identity",
        "stranger": "no_sessions",
        "later": "only_later_sessions",
        "old": "outside_lookback",
    }


@pytest.fixture(scope="module")
def report(spark) -> list[dict]:
    """Build a report with a same-named visitor per campaign, each with one session costing 100 unless overridden."""
    conversion_values = {
        name: name for name in ("100", "100.01", "200", "200.01", "300", "300.01")
    }
    conversion_values |= {
        "unknown": None,
        "": "1",
        "free": "1",
        "unbilled": "1",
        "twice": "1",
    }
    cost_overrides = {"free": "0", "unbilled": None}
    events = [
        make_event(time_at(), name, utm_campaign=name) for name in conversion_values
    ]
    events += [
        make_event(time_at(), "browser", utm_campaign="twice", utm_source="elsewhere")
    ]
    conversions = [
        make_conversion(time_at(), name, value)
        for name, value in [*conversion_values.items(), ("twice", "1")]
    ]
    impressions = [
        make_impression(time_at(), name, cost_overrides.get(name, "100"))
        for name in conversion_values
    ]
    journeys_df = make_journeys_df(spark, events, conversions, impressions)
    return collect_records(
        format_report(
            build_report(journeys_df, make_sessions_df(spark, events), DEFAULT_SETTINGS)
        )
    )


def test_report_ranks_paid_campaigns_by_revenue_and_assigns_tiers(report):
    assert [(row["campaign_name"], row["performance_tier"]) for row in report] == [
        ("unknown", "needs_optimization"),
        ("300.01", "excellent"),
        ("300", "good"),
        ("200.01", "good"),
        ("200", "profitable"),
        ("100.01", "profitable"),
        ("100", "needs_optimization"),
        ("twice", "needs_optimization"),
    ]


def test_report_counts_spend_per_conversion_and_sessions_across_sources(report):
    row = report[-1]
    assert (row["total_ad_spend"], row["total_touchpoints"]) == (Decimal(200), 1)
    assert (
        row["total_sessions"],
        row["conversion_rate_pct"],
        row["cost_per_conversion"],
    ) == (2, 100, 100)
