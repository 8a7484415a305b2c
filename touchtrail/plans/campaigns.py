"""Campaign reports that supplement the stored campaign report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchtrail.models import automation
from touchtrail.operators import campaigns, revenue, sketches
from touchtrail.operators.journeys import build_journeys
from touchtrail.operators.sessions import FIRST_TOUCH_COLUMNS
from touchtrail.runtime import materialize
from touchtrail.settings import Settings
from touchtrail.warehouse.layers import open_layers


def campaign_touchpoints(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Aggregate credit, spend and touchpoint roles by campaign, including unpaid campaigns the report omits."""
    layers = open_layers(spark, folder, settings)
    return campaigns.total_touchpoints(
        layers.priced_journeys(layers.sessions(*FIRST_TOUCH_COLUMNS, reused=True))
    )


def campaign_sessions(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Aggregate sessions, visitors, session duration and engagement by campaign."""
    columns = ("first_touch_campaign", "session_duration_seconds", "engagement_level")
    return campaigns.aggregate_traffic(
        open_layers(spark, folder, settings).sessions(*columns)
    )


def campaign_roi_billed_spend(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Compute each campaign's ROI on the spend billed by ad platforms, counting each impression once."""
    layers = open_layers(spark, folder, settings)
    journeys = layers.journeys(layers.sessions("first_touch_campaign"))
    return campaigns.compute_billed_roi(
        journeys, layers.impressions(), layers.campaigns()
    )


def campaign_roi_human_traffic(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Build the campaign report, excluding bot and shared-device sessions and their ad costs."""
    layers = open_layers(spark, folder, settings)
    scores = automation.score_visitors(
        layers.events(*automation.EVENT_INPUTS), layers.impressions()
    )
    sessions = materialize(
        automation.filter_human_traffic(
            layers.sessions(*campaigns.REPORT_INPUTS, "device_type"), scores
        )
    )
    journeys = build_journeys(
        layers.conversions(), sessions, layers.impressions(), layers.settings
    )
    return campaigns.format_report(
        campaigns.build_report(journeys, sessions, layers.settings)
    )


def campaign_daily_trend(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Compute each campaign's daily traffic, spend and revenue, with its rolling seven-day return on spend."""
    layers = open_layers(spark, folder, settings)
    sessions = layers.sessions("first_touch_campaign", reused=True)
    return campaigns.compute_daily_trend(
        layers.priced_journeys(sessions), sessions, layers.settings
    )


def product_campaign_revenue(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Attribute revenue by campaign and product, allocating each order's credit across its line items."""
    layers = open_layers(spark, folder, settings)
    journeys = layers.journeys(layers.sessions("first_touch_campaign"))
    return revenue.attribute_revenue_by_product(layers.conversions(), journeys)


def top_keywords_by_revenue(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    per_campaign: int = 5,
) -> DataFrame:
    """Return each campaign's top search keywords by revenue from the conversions they close."""
    layers = open_layers(spark, folder, settings)
    sessions = layers.sessions("first_touch_campaign", "entry_keyword", reused=True)
    return revenue.get_top_keywords(
        sessions, layers.conversions(), per_campaign, layers.settings
    )


def rolling_visitors_approx(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate distinct visitors per campaign and day over rolling 1-, 7- and 28-day windows."""
    sessions = open_layers(spark, folder, settings).sessions("first_touch_campaign")
    return sketches.estimate_rolling_visitors(sessions, (1, 7, 28))
