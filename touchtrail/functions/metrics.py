"""Aggregates, ratios and the labels that reports derive from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchtrail.functions.credit import MODELS
from touchtrail.functions.times import column
from touchtrail.schemas import COST_TOTAL, VALUE_TOTAL
from touchtrail.settings import Settings

# Performance tiers from best to worst: one per threshold in `Settings.roi_cuts`, plus a fallback.
TIERS = ("excellent", "good", "profitable", "needs_optimization")


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(column(value), F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no non-null values."""
    return coalesce_zero(F.sum(value))


def sum_cost(cost: Column | str) -> Column:
    """Return the exact sum of ad costs, defaulting to 0."""
    return total(cost).cast(COST_TOTAL)


def sum_conversion_value(value: Column | str) -> Column:
    """Return the exact sum of conversion values, defaulting to 0."""
    return total(value).cast(VALUE_TOTAL)


def sum_attributed_revenue() -> list[Column]:
    """Sum the attributed value of journey rows for each model, defaulting to 0."""
    return [total(model.value).alias(model.revenue) for model in MODELS]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def return_on_spend(revenue: Column | str, spend: Column | str) -> Column:
    """Return revenue per unit of spend (ROAS), or null if spend is not positive."""
    return F.when(column(spend) > 0, safe_divide(revenue, spend))


def roi_percent(revenue: Column | str, spend: Column | str) -> Column:
    """Return profit as a percentage of spend, or null if spend is not positive."""
    return return_on_spend(
        100 * (column(revenue) - column(spend).cast("double")), spend
    )


def performance_tier(roi: Column | str, settings: Settings) -> Column:
    """Return the highest tier whose threshold the ROI exceeds. A null ROI gets the lowest tier."""
    # Round so that floating-point error from summation order cannot push a boundary value over its threshold.
    rounded_roi = F.round(roi, 9)
    tier_cases = [
        F.when(rounded_roi > threshold, tier)
        for threshold, tier in zip(settings.roi_cuts, TIERS)
    ]
    return F.coalesce(*tier_cases, F.lit(TIERS[-1]))


def engagement_level(
    event_count: Column | str, duration_seconds: Column | str, settings: Settings
) -> Column:
    """Return the highest engagement level whose event count and duration thresholds the session passes."""
    thresholds = {
        "high": settings.high_engagement,
        "medium": settings.medium_engagement,
    }
    level_cases = [
        F.when(
            (column(event_count) >= min_events)
            & (column(duration_seconds) > duration_threshold),
            level,
        )
        for level, (min_events, duration_threshold) in thresholds.items()
    ]
    return F.coalesce(*level_cases, F.lit("low"))
