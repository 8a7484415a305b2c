"""Reports on conversions and the journeys that lead to them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from touchtrail.operators import paths, revenue
from touchtrail.operators.journeys import (
    join_conversions_to_sessions,
    match_touchpoints,
)
from touchtrail.operators.outlines import find_unattributed_conversions
from touchtrail.operators.sessions import FIRST_TOUCH_COLUMNS
from touchtrail.settings import Settings
from touchtrail.warehouse.layers import open_layers

_CONVERSION_COLUMNS = (
    "conversion_id",
    "user_id",
    "anonymous_id",
    "conversion_timestamp",
    "conversion_type",
    "conversion_value",
)


def conversion_sessions(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Left join each conversion to the session it occurred in or followed within minutes."""
    layers = open_layers(spark, folder, settings)
    sessions = layers.sessions(*FIRST_TOUCH_COLUMNS).drop("user_id")
    joined = join_conversions_to_sessions(
        layers.conversions(), sessions, layers.settings, "left"
    )
    return joined.select(
        *_CONVERSION_COLUMNS,
        "order_id",
        "session_id",
        "session_start",
        *FIRST_TOUCH_COLUMNS,
    )


def touchpoint_pairs(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Pair each conversion with every session in its lookback window, with the match type (account or cookie)."""
    layers = open_layers(spark, folder, settings)
    return layers.touchpoints(layers.sessions()).select(
        "conversion_id",
        "session_id",
        "visitor_id",
        "conversion_timestamp",
        "session_start",
        "matched_on",
    )


def unattributed_conversions(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return conversions with no journey, which the campaign report omits, and the reason for each."""
    layers = open_layers(spark, folder, settings)
    return find_unattributed_conversions(
        layers.conversions().select(*_CONVERSION_COLUMNS),
        layers.sessions(reused=True),
        layers.settings,
    )


def last_campaign_touch(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Attribute each conversion to its last session with a campaign, ignoring later direct visits."""
    layers = open_layers(spark, folder, settings)
    sessions = layers.sessions(*FIRST_TOUCH_COLUMNS, reused=True)
    return revenue.get_last_campaign_touchpoints(
        layers.conversions(), sessions, layers.settings
    )


def credit_model_comparison(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Compare revenue by source and medium across the five attribution models."""
    layers = open_layers(spark, folder, settings)
    journeys = layers.journeys(
        layers.sessions("first_touch_source", "first_touch_medium")
    )
    return revenue.compare_models(journeys, layers.settings)


def lookback_sensitivity(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    lookback_days: Sequence[int] = (1, 7, 30, 90),
) -> DataFrame:
    """Compare each medium's attribution credit across lookback windows."""
    layers = open_layers(spark, folder, settings)
    max_lookback_settings = replace(layers.settings, lookback_days=max(lookback_days))
    touchpoints = match_touchpoints(
        layers.conversions(),
        layers.sessions("first_touch_medium"),
        max_lookback_settings,
    )
    return revenue.compare_lookbacks(touchpoints, lookback_days, layers.settings)


def revenue_cube(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Build a cube of attributed revenue and exact distinct counts over week, medium and device."""
    layers = open_layers(spark, folder, settings)
    return revenue.cube_revenue(
        layers.journeys(
            layers.sessions("first_touch_medium", "device_type", reused=True)
        )
    )


def revenue_reconciliation(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Reconcile daily booked revenue against the attribution models and the campaign report."""
    layers = open_layers(spark, folder, settings)
    journeys = layers.priced_journeys(
        layers.sessions(*FIRST_TOUCH_COLUMNS, reused=True)
    )
    return revenue.reconcile_revenue(layers.conversions(), journeys, layers.settings)


def conversion_lag_percentiles(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Compute exact percentiles of days and touchpoints to convert, by conversion type and acquisition medium."""
    layers = open_layers(spark, folder, settings)
    return paths.compute_lag_percentiles(
        layers.conversions(),
        layers.sessions("first_touch_medium"),
        (50, 90),
        layers.settings,
    )
