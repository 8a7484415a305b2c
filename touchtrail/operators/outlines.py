"""Journey summaries without building full journeys: length, first and last touchpoint, and conversions per session.

A shared device can have many journeys with thousands of sessions each. Sessions and conversions are merged into one
timeline per visitor and counted with running totals, so the cost scales with their sum rather than their product.

A conversion's anonymous ID matches all sessions with that visitor ID, while its user ID matches only logged-in
sessions. Each visitor therefore has two timelines, distinguished by `logged_in`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.identity import visitor_id
from touchtrail.functions.metrics import coalesce_zero
from touchtrail.functions.times import shift_timestamp
from touchtrail.operators.journeys import explode_visitor_ids
from touchtrail.operators.ordered import summarize_intervals
from touchtrail.operators.sessions import drop_null_visitors
from touchtrail.operators.skew import salted_join
from touchtrail.settings import Settings

_TIMELINE_KEY = ["visitor_id", "logged_in"]


def summarize_journeys(
    conversions: DataFrame,
    sessions: DataFrame,
    settings: Settings,
    extra_cols: Sequence[str] = (),
    after: str | None = None,
) -> DataFrame:
    """Add each conversion's `total_touchpoints`, and its `first_touchpoint` and `last_touchpoint` if it has any.

    Args:
        extra_cols: Session columns to include in the touchpoint struct besides `session_start` and `session_id`.
        after: A touchpoint struct column in `conversions`. Where non-null, only later touchpoints are counted.
    """
    touchpoint = F.struct("session_start", "session_id", *extra_cols)
    points = _session_timelines(sessions).select(
        *_TIMELINE_KEY,
        F.col("session_start").alias("at"),
        F.lit(1).alias("weight"),
        touchpoint.alias("point"),
    )
    start = shift_timestamp("conversion_timestamp", -settings.lookback)
    end = F.col("conversion_timestamp")
    intervals = _conversion_timelines(conversions).select(
        "conversion_id", *_TIMELINE_KEY, start.alias("since"), end.alias("until")
    )
    touchpoint_count = F.sum("weight")
    if after:
        intervals = intervals.join(
            conversions.select("conversion_id", after), "conversion_id"
        )
        intervals = intervals.withColumn(
            "since", F.coalesce(f"{after}.session_start", "since")
        )
        touchpoint_count -= F.count_if(F.col("first_point") <= F.col(after))
    summaries = (
        summarize_intervals(intervals, points, _TIMELINE_KEY)
        .groupBy("conversion_id")
        .agg(
            touchpoint_count.alias("total_touchpoints"),
            F.min("first_point").alias("first_touchpoint"),
            F.max("last_point").alias("last_touchpoint"),
        )
    )
    joined = conversions.join(summaries, "conversion_id", "left")
    return joined.withColumn("total_touchpoints", coalesce_zero("total_touchpoints"))


def with_later_conversions(
    sessions: DataFrame, conversions: DataFrame, lookahead: timedelta
) -> DataFrame:
    """Add the count of matching `conversions` within `lookahead` of each session start, and `next_conversion_at`."""
    points = explode_visitor_ids(conversions).select(
        "visitor_id",
        _explode_timelines(True, both=F.col("claims_cookie")),
        F.col("conversion_timestamp").alias("at"),
        F.lit(1).alias("weight"),
        F.col("conversion_timestamp").alias("point"),
    )
    intervals = drop_null_visitors(sessions).select(
        "session_id",
        "visitor_id",
        F.col("user_id").isNotNull().alias("logged_in"),
        F.col("session_start").alias("since"),
        shift_timestamp("session_start", lookahead).alias("until"),
    )
    summaries = summarize_intervals(intervals, points, _TIMELINE_KEY).select(
        "session_id", "weight", "first_point"
    )
    joined = sessions.join(
        summaries.toDF("session_id", "conversions", "next_conversion_at"),
        "session_id",
        "left",
    )
    return joined.withColumn("conversions", coalesce_zero("conversions"))


def find_unattributed_conversions(
    conversions: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Return conversions that have no touchpoints, with a `reason` column. Reads `sessions` twice."""
    unattributed = summarize_journeys(conversions, sessions, settings).filter(
        F.col("total_touchpoints") == 0
    )
    timeline_key = F.struct(*_TIMELINE_KEY).alias("timeline")
    first_seen = (
        _session_timelines(sessions)
        .groupBy(timeline_key)
        .agg(F.min("session_start").alias("first_seen"))
    )
    conversion_keys = _conversion_timelines(conversions).select(
        "conversion_id", timeline_key
    )
    grouped = salted_join(
        conversion_keys, first_seen, "timeline", spread_by="conversion_id"
    ).groupBy("conversion_id")
    reason = (
        F.when(visitor_id().isNull(), "no_identity")
        .when(F.col("first_seen").isNull(), "no_sessions")
        .when(
            F.col("first_seen") > F.col("conversion_timestamp"), "only_later_sessions"
        )
        .otherwise("outside_lookback")
    )
    joined = unattributed.join(
        grouped.agg(F.min("first_seen").alias("first_seen")), "conversion_id", "left"
    )
    return joined.select(*conversions.columns, reason.alias("reason"))


def _conversion_timelines(conversions: DataFrame) -> DataFrame:
    return explode_visitor_ids(conversions).withColumn(
        "logged_in", ~F.col("claims_cookie")
    )


def _session_timelines(sessions: DataFrame) -> DataFrame:
    return (
        drop_null_visitors(sessions)
        .drop("logged_in")
        .select("*", _explode_timelines(False, both=F.col("user_id").isNotNull()))
    )


def _explode_timelines(logged_in: bool, both: Column) -> Column:
    """Emit one row for the given timeline, or one row per timeline where `both` is true."""
    return F.explode(
        F.when(both, F.lit([False, True])).otherwise(F.lit([logged_in]))
    ).alias("logged_in")
