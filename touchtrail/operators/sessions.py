"""Sessionization of web events.

Events in the same time bucket, sized to the inactivity gap, always belong to the same session. Events are
therefore pre-aggregated into one *partial session* per visitor and bucket, which benefits from map-side
aggregation, and only the partial sessions are sorted. With a 30-minute gap a visitor has at most 48 partial
sessions, and 48 sessions, per day, regardless of event volume. Every window over a visitor's sessions or a
conversion's journey relies on that bound.

Results that need deduplicated events, such as counts, would take several shuffles that way. For those, events
are read twice: first only the ids, to detect skewed visitors, and then in full to be sorted in a single shuffle.
A skewed visitor's events are salted and sorted per salt, and the partial results are persisted and merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchtrail.functions.identity import event_order, session_id, visitor_id
from touchtrail.functions.metrics import engagement_level, coalesce_zero
from touchtrail.functions.times import (
    HOUR,
    timestamp_literal,
    seconds_between,
    shift_timestamp,
    time_bucket,
)
from touchtrail.operators.joins import null_safe_join, union_by_name
from touchtrail.operators.ordered import scan
from touchtrail.operators.skew import SALT_COLUMN, salt_skewed_keys
from touchtrail.runtime import materialize, write_and_reread
from touchtrail.schemas import LONG, SESSIONS_SCHEMA
from touchtrail.settings import Settings

SESSION_KEY = ("visitor_id", "session_start")
SESSION_INTERVAL_COLUMNS = (*SESSION_KEY, "session_end")
_EVENT_ORDER = ["event_timestamp", "event_id"]

# Session columns taken from the first or last event, mapped to their source event columns.
FIRST_EVENT_COLUMNS = {
    "first_touch_source": "utm_source",
    "first_touch_medium": "utm_medium",
    "first_touch_campaign": "utm_campaign",
    "landing_page_referrer": "referrer_url",
    "device_type": "device_type",
    "geo_country": "geo_country",
    "entry_url": "page_url",
    "entry_keyword": "utm_term",
}
LAST_EVENT_COLUMNS = {
    "last_touch_source": "utm_source",
    "last_touch_medium": "utm_medium",
    "last_touch_campaign": "utm_campaign",
}
_BOUNDARY_EVENTS = {
    "first_event": (F.min, FIRST_EVENT_COLUMNS),
    "last_event": (F.max, LAST_EVENT_COLUMNS),
}

TOUCH_COLUMNS = tuple(
    name
    for name in SESSIONS_SCHEMA.names
    if name in FIRST_EVENT_COLUMNS | LAST_EVENT_COLUMNS
)
FIRST_TOUCH_COLUMNS = (
    "first_touch_source",
    "first_touch_medium",
    "first_touch_campaign",
)

# Event columns required for sessionization, and the additional ones needed to build the session table.
BASE_EVENT_COLUMNS = ("event_id", "user_id", "anonymous_id", "event_timestamp")
SESSION_INPUTS = (
    "page_url",
    "referrer_url",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "device_type",
    "geo_country",
)


class Measure(NamedTuple):
    """A per-event value and the aggregate (sum, min or max) that combines both events and partial sessions."""

    combine: Callable[[Column | str], Column]
    value: Column


def session_measures(columns: Iterable[str] = ()) -> dict[str, Measure]:
    """Return the base session measures, plus any first- and last-event measures that `columns` require."""
    measures = {
        "session_start": Measure(F.min, F.col("event_timestamp")),
        "session_end": Measure(F.max, F.col("event_timestamp")),
        "event_count": Measure(F.sum, F.lit(1)),
        "logged_in": Measure(F.max, F.col("user_id").isNotNull()),
    }
    for boundary, (agg_func, column_mapping) in _BOUNDARY_EVENTS.items():
        fields = [
            F.col(source).alias(name)
            for name, source in column_mapping.items()
            if name in columns
        ]
        if fields:
            measures[boundary] = Measure(
                agg_func, F.struct("event_timestamp", "event_id", *fields)
            )
    return measures


def with_visitor_id(events: DataFrame, settings: Settings) -> DataFrame:
    """Add `visitor_id`. Unidentified events share one null visitor, or are dropped if so configured."""
    events = events.withColumn("visitor_id", visitor_id())
    return (
        events.filter(F.col("visitor_id").isNotNull())
        if settings.drop_null_visitors
        else events
    )


def build_partial_sessions(
    events: DataFrame, gap: timedelta, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate to one row per visitor and time bucket. `events` must already have `visitor_id`."""
    buckets = events.groupBy(
        "visitor_id", time_bucket("event_timestamp", gap).alias("_slot")
    )
    return buckets.agg(
        *[m.combine(m.value).alias(name) for name, m in measures.items()]
    ).drop("_slot")


def merge_partial_sessions(
    partial_sessions: DataFrame,
    gap: Column,
    measures: Mapping[str, Measure],
    keys: Sequence[str] = ("visitor_id",),
) -> DataFrame:
    """Merge partial sessions that overlap or are at most `gap` apart, and number the resulting sessions."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.coalesce(
        F.col("session_start") <= max_previous_end + gap, F.lit(False)
    )
    return (
        partial_sessions.withColumn("_opens", ~continues_session)
        .withColumn("session_number", F.count_if("_opens").over(window))
        .groupBy(*keys, "session_number")
        .agg(*[measure.combine(name).alias(name) for name, measure in measures.items()])
    )


def with_derived_session_columns(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Add the session columns derived from the aggregated measures."""
    duration_seconds = seconds_between("session_start", "session_end")
    columns = {
        # Events with a user_id use it as their visitor_id, so a session cannot contain any other user_id.
        "user_id": F.when(F.col("logged_in"), F.col("visitor_id")),
        "session_duration_seconds": duration_seconds,
        "engagement_level": engagement_level("event_count", duration_seconds, settings),
    }
    for boundary, (_, column_mapping) in _BOUNDARY_EVENTS.items():
        field_names = (
            sessions.schema[boundary].dataType.names
            if boundary in sessions.columns
            else []
        )
        columns.update(
            {
                name: F.col(boundary)[name]
                for name in field_names
                if name in column_mapping
            }
        )
    return sessions.withColumns(columns)


def sessionize_events(
    events: DataFrame,
    settings: Settings,
    columns: Iterable[str] = (),
    extra_measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Return one row per visitor and session, with all session columns except the distinct page count.

    Duplicate events inflate `event_count`, and therefore `engagement_level`, but affect nothing else.

    Args:
        columns: The first- and last-event columns to include.
        extra_measures: Additional measures, keyed by output column name.
    """
    measures = {**session_measures(columns), **(extra_measures or {})}
    partial_sessions = build_partial_sessions(
        with_visitor_id(events, settings), settings.session_gap, measures
    )
    sessions = merge_partial_sessions(
        partial_sessions, F.lit(settings.session_gap), measures
    )
    return with_derived_session_columns(sessions, settings).withColumn(
        "session_id", session_id()
    )


def join_to_active_session(
    df: DataFrame,
    time_column: str,
    sessions: DataFrame,
    how: str = "inner",
    grace_period: timedelta = timedelta(0),
) -> DataFrame:
    """Range-join each row to the session of its `visitor_id` that was active at `time_column`, bounds inclusive.

    The hour is part of the join key: it distributes a skewed visitor across tasks and limits each row to a
    few candidate sessions. The join on `visitor_id` is null-safe; filter out null-visitor sessions if they
    should not match. `grace_period` extends every session and must not exceed the inactivity gap.
    """
    hours = F.sequence(time_bucket("session_start", HOUR), time_bucket("_until", HOUR))
    sessions_by_hour = (
        sessions.withColumnRenamed("visitor_id", "_visitor")
        .withColumn("_until", shift_timestamp("session_end", grace_period))
        .withColumn("_session_hour", F.explode(hours))
    )
    join_condition = (
        (F.col("_hour") == F.col("_session_hour"))
        & F.col("visitor_id").eqNullSafe(F.col("_visitor"))
        & F.col(time_column).between(F.col("session_start"), F.col("_until"))
    )
    joined = df.withColumn("_hour", time_bucket(time_column, HOUR)).join(
        sessions_by_hour, join_condition, how
    )
    return joined.drop("_visitor", "_until", "_hour", "_session_hour")


def drop_null_visitors(df: DataFrame) -> DataFrame:
    """Drop rows with a null `visitor_id`."""
    return df.filter(F.col("visitor_id").isNotNull())


def get_session_pages(views: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each session's distinct URLs. `views` must have `visitor_id`, `event_timestamp` and `page_url`."""
    views = views.filter(F.col("page_url").isNotNull()).select(
        "visitor_id", "event_timestamp", "page_url"
    )
    session_views = join_to_active_session(
        views, "event_timestamp", sessions.select(*SESSION_INTERVAL_COLUMNS)
    )
    return session_views.select(*SESSION_INTERVAL_COLUMNS, "page_url").distinct()


def with_page_counts(sessions: DataFrame, pages: DataFrame) -> DataFrame:
    """Add `unique_pages_viewed`. Counting rows avoids collecting an unbounded set for very long sessions."""
    page_counts = pages.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("unique_pages_viewed")
    )
    joined = null_safe_join(sessions, page_counts, SESSION_KEY, "left")
    return joined.withColumn(
        "unique_pages_viewed", coalesce_zero("unique_pages_viewed")
    )


def build_sessions(events: DataFrame, settings: Settings) -> DataFrame:
    """Build the session table. Events are deduplicated here, so `events` can be a raw feed."""
    measures = session_measures(TOUCH_COLUMNS)

    def sessionize_with_window(df: DataFrame, *keys: str) -> DataFrame:
        aggregates = [
            measure.combine(measure.value).alias(name)
            for name, measure in measures.items()
        ]
        grouped = _assign_session_numbers(df, settings, keys).groupBy(
            *keys, "session_number"
        )
        sessions = grouped.agg(*aggregates, F.collect_set("page_url").alias("pages"))
        return sessions.withColumn("unique_pages_viewed", F.size("pages").cast(LONG))

    def finalize_sessions(sessions: DataFrame) -> DataFrame:
        return (
            with_derived_session_columns(sessions, settings)
            .withColumn("session_id", session_id())
            .select(SESSIONS_SCHEMA.names)
        )

    events = with_visitor_id(
        events.select(*BASE_EVENT_COLUMNS, *SESSION_INPUTS), settings
    )
    salted = salt_skewed_keys(events, ["visitor_id"], spread_by="event_id")
    if salted is None:
        return finalize_sessions(sessionize_with_window(events, "visitor_id"))
    is_salted = F.col(SALT_COLUMN).isNotNull()
    salted_pages = F.when(is_salted, F.col("pages"))
    persisted = write_and_reread(
        sessionize_with_window(salted, "visitor_id", SALT_COLUMN).withColumn(
            "pages", salted_pages
        )
    )
    salted_sessions = persisted.filter(is_salted).withColumn(
        "event_timestamp", F.col("session_start")
    )
    # Like events, per-salt sessions that start in the same time bucket belong to the same session.
    merge_measures = {
        name: measure._replace(value=F.col(name)) for name, measure in measures.items()
    }
    partial_sessions = build_partial_sessions(
        salted_sessions, settings.session_gap, merge_measures
    )
    merged = materialize(
        merge_partial_sessions(partial_sessions, F.lit(settings.session_gap), measures)
    )
    pages = get_session_pages(
        salted_sessions.withColumn("page_url", F.explode("pages")), merged
    )
    return finalize_sessions(
        union_by_name(persisted.filter(~is_salted), with_page_counts(merged, pages))
    )


def update_session_intervals(
    sessions: DataFrame, new_events: DataFrame, settings: Settings
) -> DataFrame:
    """Return the intervals and numbers of the sessions that change when `new_events` are added.

    `absorbed` holds the rows of `sessions` merged into each result. `recut` is true if the session gains an event
    or started before the cutoff; the others are only renumbered. For each visitor it covers, `sessions` must
    include every session that ends within the retention period.
    """
    measures = {**session_measures(), "recut": Measure(F.max, F.lit(True))}
    source_sessions = Measure(F.collect_list, F.struct(sessions.columns))
    starts_before_cutoff = F.col("session_start") < timestamp_literal(settings.cutoff)
    partial_sessions = union_by_name(
        sessions.select(
            *SESSION_INTERVAL_COLUMNS,
            starts_before_cutoff.alias("recut"),
            source_sessions.value.alias("absorbed"),
        ),
        build_partial_sessions(new_events, settings.session_gap, measures),
    )
    merged = merge_partial_sessions(
        partial_sessions,
        F.lit(settings.session_gap),
        {**measures, "absorbed": source_sessions},
    )
    is_renumbered = F.get("absorbed", 0)["session_number"] != F.col("session_number")
    return merged.filter(F.col("recut") | is_renumbered).select(
        *SESSION_INTERVAL_COLUMNS, "session_number", "recut", "absorbed"
    )


def label_events(events: DataFrame, settings: Settings) -> DataFrame:
    """Return deduplicated events with their session, position in it, and seconds since the visitor's previous event."""
    session_keys = ["visitor_id", "session_number"]
    labelled_columns = [*session_keys, *_EVENT_ORDER, "previous_time", "event_position"]

    def label_with_window(df: DataFrame, *keys: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*keys, "session_number").orderBy(_EVENT_ORDER)
        )
        return _assign_session_numbers(df, settings, keys).withColumn(
            "event_position", position.cast(LONG)
        )

    def label_with_scan(df: DataFrame) -> DataFrame:
        previous_end = F.lag("session_end").over(
            Window.partitionBy("visitor_id").orderBy("session_number")
        )
        intervals = sessionize_events(df, settings).select(
            *SESSION_INTERVAL_COLUMNS,
            "session_number",
            previous_end.alias("previous_end"),
        )
        session_events = join_to_active_session(df, "event_timestamp", intervals)
        scanned = scan(
            session_events.select(
                *session_keys, *_EVENT_ORDER, "previous_end", F.lit(1).alias("one")
            ),
            session_keys,
            _EVENT_ORDER,
            totals={"event_position": "one"},
            previous={"previous_time": "event_timestamp"},
        )
        return scanned.withColumn(
            "previous_time", F.coalesce("previous_time", "previous_end")
        ).select(labelled_columns)

    events = with_visitor_id(events.select(*BASE_EVENT_COLUMNS), settings)
    salted = salt_skewed_keys(events, ["visitor_id"], spread_by="event_id")
    if salted is None:
        labelled = label_with_window(events, "visitor_id")
    else:
        # For skewed visitors, this pass only deduplicates; their labels are recomputed below.
        persisted = write_and_reread(
            label_with_window(salted, "visitor_id", SALT_COLUMN)
        )
        skewed_events = persisted.dropna(subset=SALT_COLUMN).select(events.columns)
        labelled = union_by_name(
            persisted.filter(F.isnull(SALT_COLUMN)).select(labelled_columns),
            label_with_scan(skewed_events),
        )
    return labelled.select(
        "event_id",
        "visitor_id",
        "event_timestamp",
        seconds_between("previous_time", "event_timestamp").alias(
            "seconds_since_last_event"
        ),
        "session_number",
        session_id().alias("session_id"),
        "event_position",
    )


def _assign_session_numbers(
    events: DataFrame, settings: Settings, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate events and add `previous_time` and `session_number`. Each key's rows must fit in one task."""
    window = Window.partitionBy(*keys).orderBy(_EVENT_ORDER)
    exceeds_gap = F.col("event_timestamp") > shift_timestamp(
        "previous_time", settings.session_gap
    )
    return (
        events.withColumn("previous", F.lag(event_order()).over(window))
        .filter(~F.col("previous.event_id").eqNullSafe(F.col("event_id")))
        .select(
            *events.columns, F.col("previous.event_timestamp").alias("previous_time")
        )
        .withColumn("session_number", 1 + F.count_if(exceeds_gap).over(window))
    )
