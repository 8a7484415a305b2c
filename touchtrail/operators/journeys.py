"""Match conversions to the sessions that led to them and attribute their value across those sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchtrail.functions.credit import (
    MODELS,
    attributed_value,
    attribution_weights,
    touchpoint_role,
)
from touchtrail.functions.identity import visitor_id
from touchtrail.functions.metrics import coalesce_zero
from touchtrail.functions.times import days_between, shift_timestamp
from touchtrail.operators.sessions import (
    FIRST_TOUCH_COLUMNS,
    SESSION_INTERVAL_COLUMNS,
    drop_null_visitors,
    join_to_active_session,
)
from touchtrail.operators.skew import salted_join
from touchtrail.schemas import COST_TOTAL, JOURNEYS_SCHEMA
from touchtrail.settings import Settings

CONVERSION_FACT_COLUMNS = ("conversion_id", "conversion_timestamp", "conversion_value")

# A session's first-touch columns become its touchpoint columns in a journey.
TOUCHPOINT_RENAMES = {
    name: name.replace("first_touch", "touchpoint") for name in FIRST_TOUCH_COLUMNS
}


def explode_visitor_ids(conversions: DataFrame) -> DataFrame:
    """Return one row per conversion and distinct user or anonymous id, with that id as `visitor_id`.

    A session's `user_id` is either null or equal to its visitor id. Matching by account or by cookie is
    therefore a single equi-join on `visitor_id`, with no nested loop join or second pass over sessions.
    """
    visitor_ids = F.array_distinct(F.array_compact(F.array("user_id", "anonymous_id")))
    return conversions.withColumn("visitor_id", F.explode(visitor_ids)).select(
        *CONVERSION_FACT_COLUMNS,
        "visitor_id",
        F.col("visitor_id").eqNullSafe(F.col("user_id")).alias("claims_account"),
        F.col("visitor_id").eqNullSafe(F.col("anonymous_id")).alias("claims_cookie"),
    )


def match_touchpoints(
    conversions: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per conversion and session in its journey, with all session columns and `matched_on`."""
    is_account_match = F.col("claims_account") & F.col("user_id").isNotNull()
    is_cookie_match = F.col("claims_cookie")
    matched_on = (
        F.when(is_account_match & is_cookie_match, "both")
        .when(is_account_match, "user")
        .otherwise("cookie")
    )
    lookback_start = shift_timestamp("conversion_timestamp", -settings.lookback)
    return (
        salted_join(
            explode_visitor_ids(conversions),
            sessions,
            "visitor_id",
            spread_by="conversion_id",
        )
        .filter(
            (is_account_match | is_cookie_match)
            & F.col("session_start").between(
                lookback_start, F.col("conversion_timestamp")
            )
        )
        .withColumn("matched_on", matched_on)
        .drop("claims_account", "claims_cookie")
    )


def credit_touchpoints(
    touchpoints: DataFrame,
    settings: Settings,
    journey_key: Sequence[str] = ("conversion_id",),
) -> DataFrame:
    """Order each journey's touchpoints and add their role, attribution weights and attributed value.

    All windows share one shuffle and one sort, and a journey contains sessions from at most two visitors.
    """
    ordered_window = Window.partitionBy(*journey_key).orderBy(
        "session_start", "session_id"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = touchpoints.withColumnsRenamed(TOUCHPOINT_RENAMES).withColumns(
        {
            "touchpoint_position": F.row_number().over(ordered_window).cast("long"),
            "total_touchpoints": F.count("*").over(full_window),
            "days_before_conversion": days_between(
                "session_start", "conversion_timestamp"
            ),
        }
    )
    attribution_cols = {model.value: attributed_value(model) for model in MODELS}
    return ranked_df.withColumns(
        attribution_weights(full_window, settings)
    ).withColumns({**attribution_cols, "touchpoint_role": touchpoint_role()})


def join_impressions_to_sessions(
    impressions: DataFrame, sessions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each impression to the session in which it was served.

    Impressions carry only the cookie, while logged-in sessions are keyed by account, so a logged-in
    session does not match the ads served to its own browser.
    """
    keyed_impressions = impressions.withColumnRenamed("anonymous_id", "visitor_id")
    return join_to_active_session(
        keyed_impressions, "impression_timestamp", drop_null_visitors(sessions), how
    )


def with_ad_cost(sessions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Add `ad_impressions_count` and `ad_cost` (null if no cost was recorded). Reads `sessions` twice."""
    impression_costs = impressions.select(
        "anonymous_id", "impression_timestamp", "impression_cost"
    )
    session_costs = (
        join_impressions_to_sessions(
            impression_costs, sessions.select("session_id", *SESSION_INTERVAL_COLUMNS)
        )
        .groupBy("session_id")
        .agg(
            F.count("*").alias("ad_impressions_count"),
            F.sum("impression_cost").cast(COST_TOTAL).alias("ad_cost"),
        )
    )
    sessions_with_cost = sessions.join(session_costs, "session_id", "left")
    return sessions_with_cost.withColumn(
        "ad_impressions_count", coalesce_zero("ad_impressions_count")
    )


def build_journeys(
    conversions: DataFrame,
    sessions: DataFrame,
    impressions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the journey table. Ad cost is computed once per session, before the conversion join fans out."""
    sessions_with_cost = with_ad_cost(sessions, impressions).withColumnRenamed(
        "ad_cost", "ad_cost_at_touchpoint"
    )
    touchpoints = match_touchpoints(conversions, sessions_with_cost, settings)
    return credit_touchpoints(touchpoints, settings).select(JOURNEYS_SCHEMA.names)


def join_conversions_to_sessions(
    conversions: DataFrame, sessions: DataFrame, settings: Settings, how: str = "inner"
) -> DataFrame:
    """Join each conversion to the session it occurred in, allowing a grace period after the session ends.

    A conversion with an account matches only that account's sessions, not its cookie's.
    """
    keyed_conversions = conversions.withColumn("visitor_id", visitor_id())
    return join_to_active_session(
        keyed_conversions,
        "conversion_timestamp",
        drop_null_visitors(sessions),
        how,
        settings.conversion_grace,
    )


def with_last_conversion(
    sessions: DataFrame, conversions: DataFrame, settings: Settings
) -> DataFrame:
    """Add `last_conversion_at`, the time of the session's latest conversion, if any. Reads `sessions` twice."""
    conversion_times = conversions.select(
        "user_id", "anonymous_id", "conversion_timestamp"
    )
    latest_conversions = (
        join_conversions_to_sessions(
            conversion_times,
            sessions.select("session_id", *SESSION_INTERVAL_COLUMNS),
            settings,
        )
        .groupBy("session_id")
        .agg(F.max("conversion_timestamp").alias("last_conversion_at"))
    )
    return sessions.join(latest_conversions, "session_id", "left")


def with_journey_totals(
    sessions: DataFrame, journeys: DataFrame, *aggregations: Column
) -> DataFrame:
    """Add aggregates over each session's journey rows; they are null for sessions not in any journey."""
    return sessions.join(
        journeys.groupBy("session_id").agg(*aggregations), "session_id", "left"
    )
