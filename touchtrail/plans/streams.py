"""Replay historical feeds through the streaming jobs. To process live files, use `StreamJob.start`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchtrail.runtime import make_unique_path
from touchtrail.settings import DEFAULT_SETTINGS, Settings
from touchtrail.streaming.budgets import BudgetPacing
from touchtrail.streaming.carts import AbandonedCarts
from touchtrail.streaming.conversions import ConversionCredit, ConversionExposure
from touchtrail.streaming.events import CampaignTraffic, EventLanding, LateEvents
from touchtrail.streaming.replay import replay_feeds
from touchtrail.streaming.sessions import LiveSessions
from touchtrail.warehouse.layers import open_layers


def stream_landing_web_events(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Ingest web events as they arrive, with exactly-once semantics across redeliveries and restarts."""
    return replay_feeds(
        EventLanding(spark, target or make_unique_path(spark, "stream"), settings),
        folder,
    )


def stream_sessions(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Update sessions incrementally; late events can extend or merge sessions or change their touch attributes."""
    return replay_feeds(
        LiveSessions(spark, target or make_unique_path(spark, "stream"), settings),
        folder,
    )


def stream_late_events(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Route late events to a repair table and maintain daily arrival latency metrics."""
    return replay_feeds(
        LateEvents(spark, target or make_unique_path(spark, "stream"), settings), folder
    )


def stream_campaign_traffic(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Aggregate each campaign's traffic over one-hour sliding windows with a 15-minute slide."""
    return replay_feeds(
        CampaignTraffic(spark, target or make_unique_path(spark, "stream"), settings),
        folder,
    )


def stream_conversion_credit(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Attribute incoming conversions to the stored sessions, recomputing credit when a conversion is restated."""
    sessions = open_layers(spark, folder, settings).session_table()
    return replay_feeds(
        ConversionCredit(
            spark, target or make_unique_path(spark, "stream"), settings, sessions
        ),
        folder,
    )


def stream_conversion_exposure(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Join the conversion and impression streams to find the ads each visitor saw in the day before converting."""
    return replay_feeds(
        ConversionExposure(
            spark, target or make_unique_path(spark, "stream"), settings
        ),
        folder,
    )


def stream_budget_pacing(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Track each campaign's daily spend against its budget as impressions arrive and are restated."""
    return replay_feeds(
        BudgetPacing(
            spark, target or make_unique_path(spark, "stream"), settings, folder
        ),
        folder,
    )


def stream_abandoned_carts(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Emit abandoned carts (no subsequent form submission or purchase) as each session closes, for reminders."""
    return replay_feeds(
        AbandonedCarts(spark, target or make_unique_path(spark, "stream"), settings),
        folder,
    )
