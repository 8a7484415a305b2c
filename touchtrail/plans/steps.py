"""Individual warehouse transformations, each returning a table's key and one derived column.

Each plan computes only what its column needs and writes no table, which makes it a cheap way to preview a
settings change or to compare one rule with another system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchtrail.functions import credit
from touchtrail.operators.campaigns import REPORT_KEY
from touchtrail.operators.sessions import TOUCH_COLUMNS, with_visitor_id
from touchtrail.plans.sessions import sessionized_events
from touchtrail.settings import Settings
from touchtrail.warehouse.layers import open_layers


def visitor_key(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each event's visitor ID: the user ID, falling back to the anonymous ID."""
    layers = open_layers(spark, folder, settings)
    return with_visitor_id(layers.events(), layers.settings).select(
        "event_id", "visitor_id"
    )


def event_gap(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the seconds between each event and the same visitor's previous event."""
    return sessionized_events(spark, folder, settings).select(
        "event_id", "seconds_since_last_event"
    )


def sessionize(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each event's session number."""
    return sessionized_events(spark, folder, settings).select(
        "event_id", "visitor_id", "session_number"
    )


def session_rollup(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each session's start time, end time and event count."""
    return _select_session_columns(
        spark, folder, settings, "session_start", "session_end", "event_count"
    )


def session_touch(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each session's user ID and its first-touch and last-touch attributes."""
    return _select_session_columns(spark, folder, settings, "user_id", *TOUCH_COLUMNS)


def session_id(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each session's surrogate key."""
    return _select_session_columns(spark, folder, settings, "session_id")


def session_duration(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each session's duration in seconds."""
    return _select_session_columns(spark, folder, settings, "session_duration_seconds")


def engagement_level(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each session's engagement level: high, medium or low."""
    return _select_session_columns(spark, folder, settings, "engagement_level")


def touchpoint_position(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each touchpoint's position in its journey."""
    return _select_journey_column(spark, folder, settings, "touchpoint_position")


def journey_length(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the number of touchpoints in each touchpoint's journey."""
    return _select_journey_column(spark, folder, settings, "total_touchpoints")


def days_before_conversion(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the number of days from each touchpoint to its conversion."""
    return _select_journey_column(spark, folder, settings, "days_before_conversion")


def touchpoint_role(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each touchpoint's role: acquisition, nurture or conversion."""
    return _select_journey_column(spark, folder, settings, "touchpoint_role")


def credit_first_touch(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each touchpoint's credit under first-touch attribution."""
    return _select_journey_column(spark, folder, settings, credit.FIRST_TOUCH.value)


def credit_last_touch(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each touchpoint's credit under last-touch attribution."""
    return _select_journey_column(spark, folder, settings, credit.LAST_TOUCH.value)


def credit_linear(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each touchpoint's credit under linear (equal-weight) attribution."""
    return _select_journey_column(spark, folder, settings, credit.LINEAR.value)


def credit_time_decay(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each touchpoint's credit under time-decay attribution."""
    return _select_journey_column(spark, folder, settings, credit.TIME_DECAY.value)


def credit_position_based(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each touchpoint's credit under position-based (U-shaped) attribution."""
    return _select_journey_column(spark, folder, settings, credit.POSITION_BASED.value)


def conversion_rate(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each paid campaign's conversion rate as a percentage of sessions."""
    return _select_report_column(spark, folder, settings, "conversion_rate_pct")


def cost_per_conversion(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each paid campaign's cost per conversion."""
    return _select_report_column(spark, folder, settings, "cost_per_conversion")


def roi_linear(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each paid campaign's ROI percentage under linear attribution."""
    return _select_report_column(spark, folder, settings, "roi_pct_linear")


def roi_time_decay(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each paid campaign's ROI percentage under time-decay attribution."""
    return _select_report_column(spark, folder, settings, "roi_pct_time_decay")


def roas_linear(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each paid campaign's ROAS (return on ad spend) under linear attribution."""
    return _select_report_column(spark, folder, settings, "roas_linear")


def performance_tier(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each paid campaign's performance tier, based on its return on spend."""
    return _select_report_column(spark, folder, settings, "performance_tier")


def _select_session_columns(
    spark: SparkSession, folder: str, settings: Settings | None, *columns: str
) -> DataFrame:
    return (
        open_layers(spark, folder, settings)
        .sessions(*columns)
        .select("visitor_id", "session_number", *columns)
    )


def _select_journey_column(
    spark: SparkSession, folder: str, settings: Settings | None, column: str
) -> DataFrame:
    layers = open_layers(spark, folder, settings)
    return layers.journeys(layers.sessions()).select(
        "conversion_id", "session_id", column
    )


def _select_report_column(
    spark: SparkSession, folder: str, settings: Settings | None, column: str
) -> DataFrame:
    return (
        open_layers(spark, folder, settings)
        .report()
        .select(*REPORT_KEY.values(), column)
    )
