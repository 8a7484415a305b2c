from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tests.builders import MICROSECOND, time_at, make_event, make_events_df
from tests.comparing import index_by_key, collect_records
from touchtrail.operators.session_variants import stitch_logins
from touchtrail.operators.sessions import (
    build_sessions,
    sessionize_events,
    label_events,
)
from touchtrail.settings import DEFAULT_SETTINGS


def make_session_events(
    cookie: str, event_count: int, duration_seconds: float
) -> list[dict]:
    return [
        *(make_event(time_at(), cookie) for _ in range(event_count - 1)),
        make_event(time_at(seconds=duration_seconds), cookie),
    ]


EVENTS = [
    *[make_event(timestamp, "exact") for timestamp in (time_at(), time_at(minutes=30))],
    *[
        make_event(timestamp, "over")
        for timestamp in (time_at(), time_at(minutes=30) + MICROSECOND)
    ],
    # In New York these timestamps are only ten minutes apart because daylight saving time starts between them.
    *[
        make_event(timestamp, "summer")
        for timestamp in (datetime(2024, 3, 10, 1, 55), datetime(2024, 3, 10, 3, 5))
    ],
    make_event(time_at(), "tie", event_id="b", utm_campaign="second"),
    make_event(time_at(), "tie", event_id="a", utm_campaign="first"),
    make_event(time_at(), "direct", page_url="/a"),
    make_event(time_at(minutes=20), "direct", page_url="/a", utm_campaign="late"),
    make_event(time_at(minutes=40), "direct", page_url="/A", utm_campaign="later"),
    make_event(time_at(), "guest"),
    make_event(time_at(minutes=1), "guest", user_id="member"),
    make_event(time_at(), "twin"),
    make_event(time_at(minutes=1), "other", user_id="twin"),
    *[make_event(time_at(minutes=n), None, page_url=f"/{n}") for n in range(2)],
    *make_session_events("10 in 300", 10, 300),
    *make_session_events("10 in 301", 10, 301),
    *make_session_events("9 in 301", 9, 301),
    *make_session_events("5 in 120", 5, 120),
    *make_session_events("5 in 121", 5, 121),
]


@pytest.fixture(scope="module")
def sessions(spark) -> dict:
    return index_by_key(
        build_sessions(make_events_df(spark, EVENTS), DEFAULT_SETTINGS),
        "visitor_id",
        "session_number",
    )


def test_new_session_starts_only_when_inactivity_exceeds_gap(sessions):
    assert sessions["exact", 1]["event_count"] == 2
    assert sessions["over", 2]["session_start"] == time_at(minutes=30) + MICROSECOND


def test_inactivity_uses_wall_clock_time_and_ignores_spark_time_zone(sessions):
    assert ("summer", 2) in sessions


def test_timestamp_ties_are_broken_by_event_id(sessions):
    assert sessions["tie", 1]["first_touch_campaign"] == "first"
    assert sessions["tie", 1]["last_touch_campaign"] == "second"


def test_first_touch_is_null_when_first_event_is_direct(sessions):
    assert sessions["direct", 1]["first_touch_campaign"] is None
    assert sessions["direct", 1]["last_touch_campaign"] == "later"


def test_pages_are_deduplicated_across_time_buckets(sessions):
    assert sessions["direct", 1]["unique_pages_viewed"] == 2
    assert sessions["exact", 1]["unique_pages_viewed"] == 0


def test_login_changes_visitor_id(sessions):
    assert sessions["guest", 1]["user_id"] is None
    assert sessions["member", 1]["user_id"] == "member"


def test_equal_anonymous_id_and_user_id_resolve_to_same_visitor(sessions):
    assert (sessions["twin", 1]["event_count"], sessions["twin", 1]["user_id"]) == (
        2,
        "twin",
    )


def test_session_id_is_md5_of_visitor_id_and_session_number(sessions):
    assert sessions["over", 2]["session_id"] == hashlib.md5(b"over-2").hexdigest()


def test_null_visitor_events_form_session_with_null_id(sessions):
    assert (
        sessions[None, 1]["session_id"],
        sessions[None, 1]["unique_pages_viewed"],
    ) == (None, 2)


@pytest.mark.parametrize(
    ("visitor", "level"),
    [
        ("10 in 300", "medium"),
        ("10 in 301", "high"),
        ("9 in 301", "medium"),
        ("5 in 120", "low"),
        ("5 in 121", "medium"),
    ],
)
def test_engagement_level_thresholds(sessions, visitor, level):
    assert sessions[visitor, 1]["engagement_level"] == level


def test_every_event_belongs_to_one_session(sessions):
    assert sum(session["event_count"] for session in sessions.values()) == len(EVENTS)


def test_settings_override_gap_engagement_thresholds_and_null_visitor_handling(spark):
    settings = replace(
        DEFAULT_SETTINGS,
        session_gap_minutes=7,
        high_engagement=(5, 100),
        drop_null_visitors=True,
    )
    sessions = index_by_key(
        sessionize_events(make_events_df(spark, EVENTS), settings),
        "visitor_id",
        "session_number",
    )
    assert ("direct", 3) in sessions
    assert sessions["5 in 120", 1]["engagement_level"] == "high"
    assert (None, 1) not in sessions


def test_long_session_events_are_numbered_consecutively_across_chunks(
    spark, many_chunks
):
    timestamps = [time_at() + n * timedelta(minutes=29) for n in range(600)]
    events_df = make_events_df(
        spark, [make_event(timestamp, "kiosk") for timestamp in timestamps]
    )
    labeled_events = collect_records(
        label_events(events_df, DEFAULT_SETTINGS).orderBy("event_id")
    )
    assert [event["event_position"] for event in labeled_events] == list(range(1, 601))
    assert [event["seconds_since_last_event"] for event in labeled_events] == [None] + [
        29 * 60
    ] * 599


def test_stitches_only_events_within_window_before_login(spark):
    events = [
        make_event(time_at(minutes=-30) - MICROSECOND),
        make_event(time_at(minutes=-30)),
        make_event(time_at(), user_id="member"),
        make_event(time_at(minutes=1)),
        make_event(time_at(minutes=-1), None),
        make_event(time_at(), None, user_id="cookieless"),
    ]
    sessions = index_by_key(
        stitch_logins(make_events_df(spark, events), DEFAULT_SETTINGS),
        "visitor_id",
        "session_number",
    )
    counts = {
        key: (session["event_count"], session["stitched_events"])
        for key, session in sessions.items()
    }
    assert counts == {
        ("member", 1): (2, 1),
        ("c1", 1): (1, 0),
        ("c1", 2): (1, 0),
        (None, 1): (1, 0),
        ("cookieless", 1): (1, 0),
    }
