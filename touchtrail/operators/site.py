"""Site analytics: funnels, entry pages, page transitions, and UTM tag audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.credit import LINEAR
from touchtrail.functions.identity import event_order
from touchtrail.functions.metrics import total
from touchtrail.functions.text import (
    empty_as_null,
    normalize_text,
    strip_query_and_fragment,
    query_parameter,
    decode_url_or_original,
)
from touchtrail.functions.times import calendar_date
from touchtrail.operators.joins import union_by_name
from touchtrail.operators.journeys import with_journey_totals, with_last_conversion
from touchtrail.operators.ordered import scan
from touchtrail.operators.sessions import (
    SESSION_KEY,
    SESSION_INTERVAL_COLUMNS,
    Measure,
    sessionize_events,
    drop_null_visitors,
    join_to_active_session,
    with_visitor_id,
)
from touchtrail.runtime import materialize
from touchtrail.settings import Settings

# Event types used by the reports.
PAGE_VIEW = "page_view"
CLICK = "click"
ADD_TO_CART = "add_to_cart"
FORM_SUBMIT = "form_submit"

AUDITED_TAGS = ("utm_source", "utm_medium", "utm_campaign")


def count_funnel(
    events: DataFrame, conversions: DataFrame, settings: Settings
) -> DataFrame:
    """Count sessions per campaign at each ordered funnel step: view, click, form submission, conversion.

    A session reaches the submission step if its first click after its first view precedes its last submission.
    Min and max aggregates therefore replace a per-event scan, and duplicate events do not affect the result.
    """
    event_type = F.col("event_type")
    extra_measures = {
        "first_view": Measure(F.min, F.when(event_type == PAGE_VIEW, event_order()))
    }
    sessions = materialize(
        sessionize_events(
            events, settings, ["first_touch_campaign"], extra_measures
        ).select(
            "session_id",
            *SESSION_INTERVAL_COLUMNS,
            F.col("first_touch_campaign").alias("campaign"),
            "first_view",
        )
    )
    sessions_with_views = with_last_conversion(
        sessions.filter(F.col("first_view").isNotNull()), conversions, settings
    )
    actions = with_visitor_id(
        events.filter(event_type.isin(CLICK, FORM_SUBMIT)), settings
    ).select("visitor_id", "event_timestamp", "event_id", "event_type")
    before_conversion = F.col("event_timestamp") <= F.col("last_conversion_at")
    funnel_steps = (
        join_to_active_session(actions, "event_timestamp", sessions_with_views)
        .filter(event_order() > F.col("first_view"))
        .groupBy(*SESSION_KEY, "campaign")
        .agg(
            F.min(F.when(event_type == CLICK, event_order())).alias("first_click"),
            F.max(F.when(event_type == FORM_SUBMIT, event_order())).alias(
                "last_submit"
            ),
            F.max(
                F.when((event_type == FORM_SUBMIT) & before_conversion, event_order())
            ).alias("last_converting"),
        )
    )
    return (
        union_by_name(sessions, funnel_steps)
        .groupBy("campaign")
        .agg(
            F.count("session_end").alias("sessions"),
            F.count("first_view").alias("viewed"),
            F.count("first_click").alias("clicked"),
            F.count_if(F.col("first_click") < F.col("last_submit")).alias("submitted"),
            F.count_if(F.col("first_click") < F.col("last_converting")).alias(
                "converted"
            ),
        )
    )


def summarize_entry_pages(sessions: DataFrame, journeys: DataFrame) -> DataFrame:
    """Aggregate bounce rate, engagement and attributed revenue by entry page."""
    attributed_sessions = with_journey_totals(
        sessions, journeys, total(LINEAR.value).alias("revenue")
    )
    return attributed_sessions.groupBy(
        strip_query_and_fragment("entry_url").alias("entry_page")
    ).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("visitor_id").alias("visitors"),
        (F.count_if(F.col("event_count") == 1) / F.count("*")).alias("bounce_rate"),
        F.count_if(F.col("engagement_level") == "high").alias(
            "high_engagement_sessions"
        ),
        F.count("revenue").alias("converting_sessions"),
        total("revenue").alias("linear_revenue"),
    )


def count_page_transitions(
    events: DataFrame, sessions: DataFrame, conversions: DataFrame, settings: Settings
) -> DataFrame:
    """Count transitions from `page` to `next_page` between consecutive views in the same session.

    For the last view of a session, `next_page` is null and `converted` holds the session's outcome.
    """
    outcomes = with_last_conversion(
        drop_null_visitors(sessions), conversions, settings
    ).select(
        *SESSION_INTERVAL_COLUMNS,
        F.col("last_conversion_at").isNotNull().alias("converted"),
    )
    views = (
        with_visitor_id(events, settings)
        .filter((F.col("event_type") == PAGE_VIEW) & F.col("page_url").isNotNull())
        .select(
            "visitor_id",
            "event_timestamp",
            "event_id",
            strip_query_and_fragment("page_url").alias("page"),
        )
    )
    session_views = join_to_active_session(views, "event_timestamp", outcomes).drop(
        "session_end"
    )
    transitions = scan(
        session_views,
        SESSION_KEY,
        ["event_timestamp", "event_id"],
        following={"next_page": "page"},
    )
    exit_outcome = F.when(F.col("next_page").isNull(), F.col("converted")).alias(
        "converted"
    )
    return transitions.groupBy("page", "next_page", exit_outcome).agg(
        F.count("*").alias("moves")
    )


def audit_tags(events: DataFrame) -> DataFrame:
    """Compare each UTM column with its URL query parameter, and count events by day, tag and match status."""
    raw_url_tags = {
        f"url_{tag}": query_parameter("page_url", tag) for tag in AUDITED_TAGS
    }
    decoded_url_tags = {name: decode_url_or_original(name) for name in raw_url_tags}
    return (
        events.withColumns(raw_url_tags)
        .withColumns(decoded_url_tags)
        .groupBy(
            calendar_date("event_timestamp").alias("event_date"),
            *[
                _tag_match_status(
                    empty_as_null(tag), empty_as_null(f"url_{tag}")
                ).alias(tag)
                for tag in AUDITED_TAGS
            ],
        )
        .count()
        .unpivot(["event_date", "count"], list(AUDITED_TAGS), "tag", "status")
        .groupBy("event_date", "tag", "status")
        .agg(F.sum("count").alias("events"))
    )


def _tag_match_status(column_value: Column, url_value: Column) -> Column:
    return (
        F.when(column_value.isNull() & url_value.isNull(), "untagged")
        .when(url_value.isNull(), "column_only")
        .when(column_value.isNull(), "url_only")
        .when(column_value == url_value, "equal")
        .when(normalize_text(column_value) == normalize_text(url_value), "spelling")
        .otherwise("different")
    )
