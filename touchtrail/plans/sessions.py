"""Reports on events and sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchtrail.models.markov import compute_page_values
from touchtrail.operators import session_variants, site, sketches
from touchtrail.operators.journeys import with_ad_cost
from touchtrail.operators.sessions import TOUCH_COLUMNS, label_events
from touchtrail.schemas import WEB_EVENTS
from touchtrail.settings import Settings
from touchtrail.warehouse.layers import open_layers


def sessionized_events(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Label each event with its visitor, time since the previous event, session and position in the session."""
    layers = open_layers(spark, folder, settings)
    return label_events(layers.admitted(WEB_EVENTS), layers.settings)


def sessions_literal_grain(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return session rows per timestamp and set of event attributes, to validate a migration from that grain."""
    layers = open_layers(spark, folder, settings)
    sessions = layers.sessions(*TOUCH_COLUMNS)
    return session_variants.group_sessions_by_timestamp(
        layers.admitted(WEB_EVENTS), sessions, layers.settings
    )


def session_ad_cost(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the count and cost of ads served to the visitor during each session, converting or not."""
    layers = open_layers(spark, folder, settings)
    sessions_with_cost = with_ad_cost(
        layers.sessions("first_touch_campaign", reused=True), layers.impressions()
    )
    return sessions_with_cost.select(
        "visitor_id",
        "session_number",
        "session_id",
        "first_touch_campaign",
        "ad_impressions_count",
        "ad_cost",
    )


def session_gap_sensitivity(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    gap_minutes: Sequence[int] = (5, 15, 30, 60, 120),
) -> DataFrame:
    """Compare session counts and engagement across inactivity timeouts."""
    layers = open_layers(spark, folder, settings)
    events = layers.events("utm_campaign")
    return session_variants.compare_session_gaps(events, gap_minutes, layers.settings)


def sessions_login_stitched(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Stitch sessions across logins by assigning the anonymous events just before a login to the account."""
    layers = open_layers(spark, folder, settings)
    events = layers.events("utm_source", "utm_medium", "utm_campaign")
    return session_variants.stitch_logins(events, layers.settings)


def session_quantiles_approx(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate session duration and event count percentiles by medium and device, to tune engagement thresholds."""
    columns = (
        "first_touch_medium",
        "device_type",
        "session_duration_seconds",
        "event_count",
    )
    return sketches.estimate_session_quantiles(
        open_layers(spark, folder, settings).sessions(*columns), (50, 90, 99)
    )


def session_funnel(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Count sessions per campaign at each step of the ordered funnel: page view, click, form submit, conversion."""
    layers = open_layers(spark, folder, settings)
    return site.count_funnel(
        layers.admitted(WEB_EVENTS), layers.conversions(), layers.settings
    )


def entry_page_performance(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Aggregate bounces, engagement and linear-attribution revenue by entry page."""
    layers = open_layers(spark, folder, settings)
    sessions = layers.sessions(
        "entry_url", "event_count", "engagement_level", reused=True
    )
    return site.summarize_entry_pages(sessions, layers.journeys(sessions))


def page_conversion_probability(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Compute each page's probability of leading to a converting session over any number of page transitions."""
    layers = open_layers(spark, folder, settings)
    events = layers.events("event_type", "page_url")
    sessions = layers.sessions(reused=True)
    return compute_page_values(
        site.count_page_transitions(
            events, sessions, layers.conversions(), layers.settings
        )
    )


def utm_tag_audit(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return daily counts of UTM tags dropped or altered between the page URL and the event columns."""
    return site.audit_tags(
        open_layers(spark, folder, settings).events("page_url", *site.AUDITED_TAGS)
    )


def heavy_hitters_approx(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    share: float = 0.01,
) -> DataFrame:
    """Find the cookies, IP addresses, user agents and referrers with enough events to skew session metrics."""
    columns = ("anonymous_id", "ip_address", "user_agent", "referrer_url")
    return sketches.find_heavy_hitters(
        open_layers(spark, folder, settings).events(*columns), columns, share
    )
