"""Detect bots and shared devices among visitors.

Both distort journeys: every conversion on an in-store tablet inherits the sessions and ad costs of
all previous users. There is no labelled data, so each signal is scored against fixed thresholds for
single-person behaviour, and a visitor's score is independent of the other visitors in the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchtrail.functions.identity import visitor_id
from touchtrail.functions.metrics import sum_cost, coalesce_zero, total
from touchtrail.functions.times import (
    HOUR,
    MINUTE,
    calendar_date,
    seconds_between,
    time_bucket,
)
from touchtrail.operators.joins import union_by_name
from touchtrail.operators.ordered import scan
from touchtrail.operators.sessions import drop_null_visitors

EVENT_INPUTS = ("ip_address", "geo_city", "user_agent")

# (lower, upper) thresholds per signal: normal at or below the lower one, conclusive at or above the upper one.
BOT_SIGNALS = {
    "peak_events_per_minute": (20, 60),
    "peak_active_hours_per_day": (10, 20),
    "unbroken_hours": (16, 22),
    "excess_steady_pauses": (8, 20),
    "crawler_agents": (0, 1),
    "excess_clicks": (10, 50),
}
SHARED_DEVICE_SIGNALS = {
    "accounts": (2, 6),
    "cities": (4, 12),
    "peak_addresses_per_day": (4, 12),
}
FLAG_THRESHOLD = 0.5

# Upper bound on a human click-through rate; clicks above it count as excess.
_HUMAN_CLICK_RATE = 0.5
# Consecutive inter-event intervals are regular if they differ by less than this fraction. Most human ones are not.
_REGULAR_INTERVAL_TOLERANCE = 0.1
_CRAWLER_USER_AGENT_PATTERN = r"(?i)bot\b|crawl|spider|headless"


def score_visitors(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return each visitor's signals, bot and shared-device scores, `verdict` and ad cost.

    The verdict is "bot", "shared_device" or "person". `reasons` lists the signals above their lower threshold.
    """
    signals = {**BOT_SIGNALS, **SHARED_DEVICE_SIGNALS}
    visitor_events = drop_null_visitors(events.withColumn("visitor_id", visitor_id()))
    cookie = F.col("anonymous_id").alias("visitor_id")
    account_counts = (
        events.dropna(subset=["anonymous_id", "user_id"])
        .groupBy(cookie)
        .agg(F.count_distinct("user_id").alias("accounts"))
    )
    ad_metrics = impressions.groupBy(cookie).agg(
        F.count("*").alias("impressions"),
        F.sum("impression_cost").alias("ad_cost"),
        (F.count_if("was_clicked") - F.ceil(_HUMAN_CLICK_RATE * F.count("*"))).alias(
            "excess_clicks"
        ),
    )
    visitor_metrics = (
        union_by_name(
            _compute_activity_signals(visitor_events),
            _compute_regularity_signals(visitor_events),
            _compute_diversity_signals(visitor_events),
            account_counts,
            ad_metrics,
        )
        .groupBy("visitor_id")
        .agg(
            F.sum("events").alias("events"),
            total("impressions").alias("impressions"),
            sum_cost("ad_cost").alias("ad_cost"),
            *[
                F.greatest(coalesce_zero(F.max(name)), F.lit(0)).alias(name)
                for name in signals
            ],
        )
        .filter(F.col("events") > 0)
    )
    bot_score = _noisy_or(BOT_SIGNALS)
    shared_score = _noisy_or(SHARED_DEVICE_SIGNALS)
    verdict = (
        F.when(F.greatest(bot_score, shared_score) < FLAG_THRESHOLD, "person")
        .when(shared_score >= bot_score, "shared_device")
        .otherwise("bot")
    )
    reasons = F.concat_ws(
        ",",
        *[F.when(F.col(name) > lower, name) for name, (lower, _) in signals.items()],
    )
    score_columns = {
        "bot_score": bot_score,
        "shared_device_score": shared_score,
        "verdict": verdict,
        "reasons": reasons,
    }
    return visitor_metrics.withColumns(score_columns)


def filter_human_traffic(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Remove bot and shared-device rows from sessions or any other DataFrame with a `visitor_id`."""
    return df.join(
        scores.filter(F.col("verdict") != "person").select("visitor_id"),
        "visitor_id",
        "left_anti",
    )


def _compute_activity_signals(events: DataFrame) -> DataFrame:
    """Roll up per-minute counts into each visitor's peak event rate, daily active hours and consecutive hours."""
    minute_counts = events.groupBy(
        "visitor_id", time_bucket("event_timestamp", MINUTE).alias("minute")
    ).count()
    hour = F.floor(F.col("minute") / (HOUR / MINUTE))
    daily_activity = minute_counts.groupBy(
        "visitor_id", F.floor(hour / 24).alias("day")
    ).agg(
        F.sum("count").alias("events"),
        F.max("count").alias("peak_events_per_minute"),
        F.bit_count(F.bit_or(F.pow(2, hour % 24).cast("int")))
        .cast("long")
        .alias("peak_active_hours_per_day"),
    )
    streak_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("visitor_id").orderBy("hour")
    )
    active_hours = (
        minute_counts.select("visitor_id", hour.alias("hour"))
        .distinct()
        .withColumn("stretch", streak_id)
    )
    return union_by_name(
        daily_activity,
        active_hours.groupBy("visitor_id", "stretch").agg(
            F.count("*").alias("unbroken_hours")
        ),
    )


def _compute_regularity_signals(events: DataFrame) -> DataFrame:
    """Count each visitor's events with near-equal intervals before and after, minus half of all their events."""
    time_col = "event_timestamp"
    neighbours = {"previous": {"before": time_col}, "following": {"after": time_col}}
    timeline = scan(
        events.select("visitor_id", time_col, "event_id"),
        ["visitor_id"],
        [time_col, "event_id"],
        **neighbours,
    )
    previous_gap = seconds_between("before", time_col)
    next_gap = seconds_between(time_col, "after")
    regular_count = F.count_if(
        F.abs(next_gap - previous_gap) < _REGULAR_INTERVAL_TOLERANCE * previous_gap
    )
    return timeline.groupBy("visitor_id").agg(
        (regular_count - F.ceil(F.count("*") / 2)).alias("excess_steady_pauses")
    )


def _compute_diversity_signals(events: DataFrame) -> DataFrame:
    """Count each visitor's distinct cities, crawler user agents and daily IP addresses."""
    crawler_agent = F.when(
        F.col("user_agent").rlike(_CRAWLER_USER_AGENT_PATTERN), F.col("user_agent")
    )
    city_and_agent_counts = (
        events.select("visitor_id", "geo_city", "user_agent")
        .distinct()
        .groupBy("visitor_id")
        .agg(
            F.count_distinct("geo_city").alias("cities"),
            F.count_distinct(crawler_agent).alias("crawler_agents"),
        )
    )
    daily_ip_counts = events.groupBy(
        "visitor_id", calendar_date("event_timestamp").alias("date")
    ).agg(F.count_distinct("ip_address").alias("peak_addresses_per_day"))
    return union_by_name(city_and_agent_counts, daily_ip_counts)


def _noisy_or(signals: dict[str, tuple[int, int]]) -> Column:
    """Combine signals with a noisy-OR, scaling each linearly from 0 to 1 between its two thresholds."""
    complements = [
        F.least(
            F.greatest((upper - F.col(name)) / (upper - lower), F.lit(0.0)), F.lit(1.0)
        )
        for name, (lower, upper) in signals.items()
    ]
    return 1 - math.prod(complements)
