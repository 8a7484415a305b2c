"""Campaign performance: traffic, attributed revenue, spend and ROI."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchtrail.functions.credit import LINEAR, MODELS, ROLES, TIME_DECAY
from touchtrail.functions.metrics import (
    sum_cost,
    coalesce_zero,
    performance_tier,
    safe_divide,
    return_on_spend,
    roi_percent,
    total,
)
from touchtrail.functions.text import empty_as_null, is_non_empty
from touchtrail.functions.times import calendar_date
from touchtrail.operators.joins import null_safe_join, union_by_name
from touchtrail.operators.sessions import FIRST_TOUCH_COLUMNS
from touchtrail.schemas import CAMPAIGN_REPORT_SCHEMA, COST_TOTAL
from touchtrail.settings import Settings

# The report's key columns, mapped from their journey names to their report names.
REPORT_KEY = {
    "touchpoint_campaign": "campaign_name",
    "touchpoint_source": "source",
    "touchpoint_medium": "medium",
}

# Session columns required by the report, in addition to ids and timestamps.
REPORT_INPUTS = (*FIRST_TOUCH_COLUMNS, "session_duration_seconds", "engagement_level")

TREND_DAYS = 7


def total_touchpoints(journeys: DataFrame) -> DataFrame:
    """Aggregate credit, spend and roles by campaign, source and medium, excluding touchpoints with no campaign.

    A session's cost is counted once for every conversion it precedes. Averages are computed over
    touchpoints, so long journeys carry more weight.
    """
    return (
        journeys.filter(is_non_empty("touchpoint_campaign"))
        .groupBy(*REPORT_KEY)
        .agg(
            F.count_distinct("conversion_id").alias("total_conversions"),
            F.count_distinct("session_id").alias("total_touchpoints"),
            F.sum("ad_cost_at_touchpoint").alias("total_ad_spend"),
            *[F.sum(model.value).alias(model.revenue) for model in MODELS],
            F.avg("total_touchpoints").alias("avg_touchpoints_per_conversion"),
            F.avg("days_before_conversion").alias("avg_days_to_conversion"),
            *[
                F.count_if(F.col("touchpoint_role") == role).alias(
                    f"{role}_touchpoints"
                )
                for role in ROLES
            ],
        )
    )


def aggregate_traffic(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by first-touch campaign, whether or not they converted."""
    return (
        sessions.filter(F.col("first_touch_campaign").isNotNull())
        .groupBy(F.col("first_touch_campaign").alias("campaign"))
        .agg(
            F.count("*").alias("total_sessions"),
            F.count_distinct("visitor_id").alias("unique_visitors"),
            F.avg("session_duration_seconds").alias("avg_session_duration"),
            F.count_if(F.col("engagement_level") == "high").alias(
                "high_engagement_sessions"
            ),
        )
    )


def build_report(
    journeys: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Build the campaign report: one row per campaign, source and medium with positive spend.

    Traffic is counted per campaign and repeats on each of its rows, so it must not be summed.
    """
    paid_campaigns = (
        total_touchpoints(journeys)
        .withColumnsRenamed(REPORT_KEY)
        .filter(F.col("total_ad_spend") > 0)
    )
    traffic = aggregate_traffic(sessions).withColumnRenamed("campaign", "campaign_name")
    linear_roi = roi_percent(LINEAR.revenue, "total_ad_spend")
    derived_cols = {
        "conversion_rate_pct": coalesce_zero(
            safe_divide(100 * F.col("total_conversions"), "total_sessions")
        ),
        "cost_per_conversion": safe_divide("total_ad_spend", "total_conversions"),
        "roi_pct_linear": linear_roi,
        "roi_pct_time_decay": roi_percent(TIME_DECAY.revenue, "total_ad_spend"),
        "roas_linear": return_on_spend(LINEAR.revenue, "total_ad_spend"),
        "performance_tier": performance_tier(linear_roi, settings),
        "report_generated_at": F.localtimestamp(),
    }
    return (
        paid_campaigns.join(traffic, "campaign_name", "left")
        .withColumns(derived_cols)
        .select(CAMPAIGN_REPORT_SCHEMA.names)
    )


def format_report(report: DataFrame) -> DataFrame:
    """Format the report for display, sorted by linear revenue descending with nulls first."""
    return report.drop("report_generated_at").orderBy(
        F.desc_nulls_first(LINEAR.revenue), *REPORT_KEY.values()
    )


def drill_down_by_conversion(
    report: DataFrame, journeys: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Break down each report row by conversion, with its touchpoints, spend and attributed revenue."""
    report_keys = list(REPORT_KEY.values())
    conversion_cols = [
        "conversion_timestamp",
        "conversion_type",
        "conversion_value",
        "order_id",
    ]
    aggregations = {
        "touchpoints": F.count("*"),
        "first_position": F.min("touchpoint_position"),
        "last_position": F.max("touchpoint_position"),
        "ad_spend": F.sum("ad_cost_at_touchpoint").cast(COST_TOTAL),
        "linear_revenue": F.sum(LINEAR.value),
        "time_decay_revenue": F.sum(TIME_DECAY.value),
    }
    return (
        null_safe_join(
            journeys.withColumnsRenamed(REPORT_KEY),
            report.select(*report_keys, "performance_tier"),
            report_keys,
        )
        .groupBy(*report_keys, "conversion_id", "performance_tier")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .join(conversions.select("conversion_id", *conversion_cols), "conversion_id")
        .select(
            *report_keys,
            "conversion_id",
            "performance_tier",
            *conversion_cols,
            *aggregations,
        )
    )


def compute_billed_roi(
    journeys: DataFrame, impressions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compare linear revenue with total billed spend per campaign tag; untagged rows are grouped under null."""
    billed_spend = (
        impressions.groupBy("campaign_id")
        .agg(F.count("*").alias("impressions"), F.sum("impression_cost").alias("spend"))
        .join(campaigns, "campaign_id", "left")
        .select(F.col("utm_campaign").alias("campaign"), "impressions", "spend")
    )
    attributed_revenue = journeys.select(
        F.col("touchpoint_campaign").alias("campaign"), LINEAR.share, LINEAR.value
    )
    return (
        union_by_name(billed_spend, attributed_revenue)
        .groupBy(empty_as_null("campaign").alias("campaign_name"))
        .agg(
            total("impressions").alias("impressions"),
            sum_cost("spend").alias("billed_spend"),
            total(LINEAR.share).alias("credited_conversions"),
            total(LINEAR.value).alias("linear_revenue"),
        )
        .withColumns(
            {
                "roi_pct": roi_percent("linear_revenue", "billed_spend"),
                "roas": return_on_spend("linear_revenue", "billed_spend"),
                "cost_per_conversion": safe_divide(
                    "billed_spend", "credited_conversions"
                ),
            }
        )
    )


def compute_daily_trend(
    journeys: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Compute campaign traffic, spend and revenue for every day in retention, with rolling seven-day totals."""
    traffic = sessions.select(
        F.col("first_touch_campaign").alias("campaign_name"),
        calendar_date("session_start").alias("report_day"),
        F.lit(1).alias("sessions"),
    )
    attributions = journeys.select(
        F.col("touchpoint_campaign").alias("campaign_name"),
        calendar_date("conversion_timestamp").alias("report_day"),
        "ad_cost_at_touchpoint",
        LINEAR.value,
    )
    days = F.sequence(F.lit(settings.cutoff), F.lit(settings.as_of))
    date_spine = (
        traffic.select("campaign_name")
        .distinct()
        .withColumn("report_day", F.explode(days))
    )
    rolling_window = (
        Window.partitionBy("campaign_name")
        .orderBy("report_day")
        .rowsBetween(1 - TREND_DAYS, 0)
    )
    return (
        union_by_name(date_spine, traffic, attributions)
        .filter(
            is_non_empty("campaign_name")
            & F.col("report_day").between(settings.cutoff, settings.as_of)
        )
        .groupBy("campaign_name", "report_day")
        .agg(
            total("sessions").alias("sessions"),
            sum_cost("ad_cost_at_touchpoint").alias("ad_spend"),
            total(LINEAR.value).alias("linear_revenue"),
        )
        .withColumns(
            {
                f"{name}_7d": F.sum(name).over(rolling_window)
                for name in ("ad_spend", "linear_revenue")
            }
        )
        .withColumn("roas_7d", return_on_spend("linear_revenue_7d", "ad_spend_7d"))
    )
