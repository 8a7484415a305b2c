"""Visitor analytics: profiles, cohort retention, and time to conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchtrail.functions.credit import LINEAR
from touchtrail.functions.metrics import coalesce_zero, total
from touchtrail.functions.text import is_non_empty
from touchtrail.functions.times import days_between, timestamp_literal, start_of_week
from touchtrail.operators.journeys import with_journey_totals
from touchtrail.operators.outlines import with_later_conversions
from touchtrail.operators.sessions import drop_null_visitors
from touchtrail.schemas import LONG
from touchtrail.settings import Settings


def profile_visitors(sessions: DataFrame, journeys: DataFrame) -> DataFrame:
    """Return one row per visitor with activity, campaigns, device, attributed revenue and event count percentile."""
    sessions = drop_null_visitors(sessions)
    campaign_session_number = F.when(
        is_non_empty("first_touch_campaign"), F.col("session_number")
    )
    activity = sessions.groupBy("visitor_id").agg(
        F.min("session_start").alias("first_seen"),
        F.max("session_end").alias("last_seen"),
        F.count("*").alias("sessions"),
        F.sum("event_count").alias("events"),
        F.min_by("first_touch_campaign", campaign_session_number).alias(
            "first_campaign"
        ),
        F.max_by("first_touch_campaign", campaign_session_number).alias(
            "last_campaign"
        ),
        F.mode("device_type", deterministic=True).alias("main_device"),
    )
    attribution = journeys.groupBy("visitor_id").agg(
        F.count_distinct("conversion_id").alias("conversions"),
        F.sum(LINEAR.value).alias("linear_revenue"),
    )
    return (
        activity.join(attribution, "visitor_id", "left")
        .join(_activity_percentiles(sessions), "events")
        .select(
            *activity.columns,
            coalesce_zero("conversions").alias("conversions"),
            coalesce_zero("linear_revenue").alias("linear_revenue"),
            "activity_percentile",
        )
    )


def compute_cohort_retention(sessions: DataFrame, journeys: DataFrame) -> DataFrame:
    """Compute retention and revenue of weekly cohorts by acquisition medium and weeks since the first visit."""
    cohort_keys = ["cohort_week", "medium"]
    visitor_window = Window.partitionBy("visitor_id").orderBy("session_number")
    cohort_window = Window.partitionBy(cohort_keys).orderBy("week_offset")
    week = start_of_week("session_start")
    weekly_activity = (
        with_journey_totals(
            drop_null_visitors(sessions), journeys, F.sum(LINEAR.value).alias("revenue")
        )
        .withColumns(
            {
                "cohort_week": F.first(week).over(visitor_window),
                "medium": F.first("first_touch_medium").over(visitor_window),
            }
        )
        .groupBy(
            *cohort_keys,
            (F.date_diff(week, "cohort_week") / 7).cast(LONG).alias("week_offset"),
        )
        .agg(
            F.count_distinct("visitor_id").alias("active_visitors"),
            F.count("*").alias("sessions"),
            total("revenue").alias("linear_revenue"),
        )
    )
    cohort_size = F.first("active_visitors").over(cohort_window)
    return weekly_activity.select(
        *cohort_keys,
        "week_offset",
        cohort_size.alias("cohort_visitors"),
        "active_visitors",
        "sessions",
        (F.col("active_visitors") / cohort_size).alias("retention"),
        "linear_revenue",
        (F.sum("linear_revenue").over(cohort_window) / cohort_size).alias(
            "cumulative_revenue_per_visitor"
        ),
    )


def compute_survival_curves(
    sessions: DataFrame, conversions: DataFrame, settings: Settings
) -> DataFrame:
    """Compute Kaplan-Meier curves of whole days from first visit to first conversion, by acquisition medium.

    Visitors who have not converted by the end of the reporting period are right-censored at that point.
    """
    session_outcomes = with_later_conversions(sessions, conversions, settings.lookback)
    first_conversions = session_outcomes.groupBy("visitor_id").agg(
        F.min("next_conversion_at").alias("converted_at")
    )
    exit_time = F.coalesce("converted_at", timestamp_literal(settings.next_day))
    elapsed_days = F.greatest(
        F.floor(days_between("session_start", exit_time)), F.lit(0)
    )
    medium_window = Window.partitionBy("medium")
    at_risk = F.sum(F.col("converted") + F.col("censored")).over(
        medium_window.orderBy(F.desc("elapsed_days"))
    )
    survival = F.product(1 - F.col("converted") / F.col("at_risk")).over(
        medium_window.orderBy("elapsed_days")
    )
    return (
        drop_null_visitors(sessions)
        .filter(F.col("session_number") == 1)
        .join(first_conversions, "visitor_id", "left")
        .groupBy(
            F.col("first_touch_medium").alias("medium"),
            elapsed_days.alias("elapsed_days"),
        )
        .agg(
            F.count("converted_at").alias("converted"),
            F.count_if(F.isnull("converted_at")).alias("censored"),
        )
        .select(
            "medium", "elapsed_days", at_risk.alias("at_risk"), "converted", "censored"
        )
        .withColumn("survival", survival)
    )


def _activity_percentiles(sessions: DataFrame) -> DataFrame:
    """Return, for each event count, the fraction of visitors with at most that many events.

    Ranking uses a histogram to avoid a global sort of visitors. N events yield at most sqrt(2N) distinct
    counts: under two million rows for a trillion events, few enough to sort in a single partition.
    """
    cumulative_window = Window.orderBy("events")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percentile = F.sum("count").over(cumulative_window) / F.sum("count").over(
        total_window
    )
    histogram = (
        sessions.groupBy("visitor_id")
        .agg(F.sum("event_count").alias("events"))
        .groupBy("events")
        .count()
    )
    return histogram.select("events", percentile.alias("activity_percentile"))
