"""Alternative sessionization strategies for comparison with the default."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchtrail.functions.text import is_non_empty
from touchtrail.functions.times import shift_timestamp
from touchtrail.operators.ordered import scan
from touchtrail.operators.sessions import (
    BASE_EVENT_COLUMNS,
    FIRST_TOUCH_COLUMNS,
    SESSION_INPUTS,
    Measure,
    build_partial_sessions,
    sessionize_events,
    with_derived_session_columns,
    merge_partial_sessions,
    join_to_active_session,
    session_measures,
    with_visitor_id,
)
from touchtrail.operators.skew import transform_with_skew_handling
from touchtrail.runtime import estimate_partition_count
from touchtrail.schemas import LONG, SESSIONS_SCHEMA
from touchtrail.settings import Settings


def group_sessions_by_timestamp(
    events: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Return session rows at a finer grain, additionally grouped by event timestamp and attributes.

    Each row covers a single timestamp, so it has zero duration and "low" engagement, while its touch columns
    come from the full session. This allows row-by-row comparison with tables built at that grain. Duplicate
    events are counted once.
    """
    attributes = [name for name in SESSION_INPUTS if name != "page_url"]
    timestamp_key = ["visitor_id", "user_id", "event_timestamp"]
    output_cols = [*timestamp_key, "event_count", "unique_pages_viewed"]

    def count_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*timestamp_key, *attributes).orderBy(
            "page_url", "event_id", "anonymous_id"
        )
        # Null URLs sort first, so they always equal the lagged value and never count as a new page.
        window_cols = {
            "event_count": F.dense_rank().over(window).cast(LONG),
            "_new_page": ~F.col("page_url").eqNullSafe(F.lag("page_url").over(window)),
            "_last": F.lead(F.lit(False), default=True).over(window),
        }
        page_count = F.count_if("_new_page").over(window)
        return (
            df.withColumns(window_cols)
            .withColumn("unique_pages_viewed", page_count)
            .filter("_last")
            .select(output_cols)
        )

    def count_with_group_by(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(*timestamp_key, *attributes)
            .agg(
                F.count("*").alias("event_count"),
                F.count_distinct("page_url").alias("unique_pages_viewed"),
            )
            .select(output_cols)
        )

    # Nearly every event forms its own group, so each aggregation would buffer all of its task's events again.
    # For visitors that fit in one task, a window computes both counts with a single shuffle and sort instead.
    events = with_visitor_id(
        events.select(*BASE_EVENT_COLUMNS, *SESSION_INPUTS), settings
    )
    num_partitions = estimate_partition_count(events)
    timestamp_counts = transform_with_skew_handling(
        events,
        ["visitor_id"],
        ordinary=lambda df: count_with_window(
            df.repartition(num_partitions, "visitor_id")
        ).distinct(),
        crowded=lambda df: count_with_group_by(df).distinct(),
    )
    session_overrides = {
        "session_start": F.col("event_timestamp"),
        "session_end": F.col("event_timestamp"),
        "session_duration_seconds": F.lit(0.0),
        "engagement_level": F.lit("low"),
    }
    joined = join_to_active_session(
        timestamp_counts, "event_timestamp", sessions.drop("user_id")
    )
    return joined.withColumns(session_overrides).select(SESSIONS_SCHEMA.names)


def compare_session_gaps(
    events: DataFrame, gap_minutes: Sequence[int], settings: Settings
) -> DataFrame:
    """Compute session statistics by inactivity timeout and engagement level.

    Events are read and aggregated once, since a longer timeout never splits the shortest timeout's partial sessions.
    """
    minute = timedelta(minutes=1)
    measures = session_measures(["first_touch_campaign"])
    partial_sessions = (
        build_partial_sessions(
            with_visitor_id(events, settings), min(gap_minutes) * minute, measures
        )
        .repartition("visitor_id")
        .withColumn(
            "gap_minutes",
            F.explode(F.lit(sorted(set(gap_minutes))).cast("array<bigint>")),
        )
    )
    sessions = merge_partial_sessions(
        partial_sessions,
        F.col("gap_minutes") * F.lit(minute),
        measures,
        ("visitor_id", "gap_minutes"),
    )
    return (
        with_derived_session_columns(sessions, settings)
        .groupBy("gap_minutes", "engagement_level")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("event_count").alias("events"),
            F.count_if(F.col("event_count") == 1).alias("single_event_sessions"),
            F.count_if(is_non_empty("first_touch_campaign")).alias("campaign_sessions"),
            F.avg("session_duration_seconds").alias("avg_duration_seconds"),
            F.max("session_duration_seconds").alias("max_duration_seconds"),
        )
    )


def backfill_user_ids(events: DataFrame, max_gap: timedelta) -> DataFrame:
    """Backfill null `user_id` values from the next logged-in event with the same `anonymous_id` within `max_gap`."""
    login = F.when(
        F.col("user_id").isNotNull() & F.col("anonymous_id").isNotNull(),
        F.struct("event_timestamp", "user_id"),
    )
    with_next_login = scan(
        events.withColumn("login", login),
        ["anonymous_id"],
        ["event_timestamp", "event_id"],
        following={"login": "login"},
    )
    is_within_gap = F.col("login.event_timestamp") <= shift_timestamp(
        "event_timestamp", max_gap
    )
    backfilled_id = F.when(
        F.col("user_id").isNull() & is_within_gap, F.col("login.user_id")
    )
    backfill_cols = {
        "borrowed_login": backfilled_id.isNotNull(),
        "user_id": F.coalesce("user_id", backfilled_id),
    }
    return with_next_login.withColumns(backfill_cols).drop("login")


def stitch_logins(events: DataFrame, settings: Settings) -> DataFrame:
    """Sessionize events, assigning anonymous pre-login events to the user who then logs in."""
    extra_measures = {
        "stitched_events": Measure(F.sum, F.col("borrowed_login").cast(LONG))
    }
    sessions = sessionize_events(
        backfill_user_ids(events, settings.session_gap),
        settings,
        FIRST_TOUCH_COLUMNS,
        extra_measures,
    )
    return sessions.select(
        "visitor_id",
        "session_number",
        "user_id",
        "session_start",
        "session_end",
        "event_count",
        "stitched_events",
        *FIRST_TOUCH_COLUMNS,
        "engagement_level",
    )
