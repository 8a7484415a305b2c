"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.text import is_non_empty
from touchtrail.functions.times import calendar_date, start_of_week
from touchtrail.runtime import materialize

# 2^14 registers or entries per sketch give a standard error of about 0.8%.
HLL_PRECISION = 14
# The rank error of a quantile is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2_000
# Frequent-item counts are accurate to about 1/2000 of the total row count.
MAX_TRACKED_ITEMS = 5_000

_NUM_MERGE_GROUPS = 256
_NUM_PAIR_BLOCKS = 8


def estimate_weekly_reach(impressions: DataFrame) -> DataFrame:
    """Estimate distinct cookies reached, and those that clicked, by campaign and week, with subtotals and a total."""
    sketches = impressions.groupBy(
        "campaign_id", start_of_week("impression_timestamp").alias("week_start")
    ).agg(
        F.count("*").alias("impressions"),
        F.hll_sketch_agg(_to_sketch_item("anonymous_id"), HLL_PRECISION).alias("reach"),
        F.hll_sketch_agg(
            F.when(F.col("was_clicked"), _to_sketch_item("anonymous_id")), HLL_PRECISION
        ).alias("clicker_reach"),
    )
    report_level = F.lit(["campaign_week", "campaign", "week", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        sketches.cube("campaign_id", "week_start")
        .agg(
            report_level.alias("report_level"),
            F.sum("impressions").alias("impressions"),
            *[
                _estimate_distinct_count(F.col(name)).alias(name)
                for name in ("reach", "clicker_reach")
            ],
        )
        .select("report_level", *sketches.columns)
    )


def estimate_rolling_visitors(
    sessions: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Estimate distinct visitors over each trailing window, for every campaign and day with a session."""
    daily_sketches = (
        sessions.filter(is_non_empty("first_touch_campaign"))
        .groupBy(
            F.col("first_touch_campaign").alias("campaign"),
            calendar_date("session_start").alias("day"),
        )
        .agg(
            F.count("*").alias("sessions"),
            F.hll_sketch_agg(_to_sketch_item("visitor_id"), HLL_PRECISION).alias(
                "visitors"
            ),
        )
    )
    age = F.col("age")
    return (
        daily_sketches.repartition("campaign")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1))))
        .groupBy("campaign", F.date_add("day", age).alias("report_day"))
        .agg(
            F.sum(F.when(age == 0, F.col("sessions"))).alias("sessions"),
            *[
                _estimate_distinct_count(F.when(age < days, F.col("visitors"))).alias(
                    f"visitors_{days}d"
                )
                for days in window_days
            ],
        )
        .filter(F.col("sessions").isNotNull())
    )


def estimate_session_quantiles(
    sessions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of session duration and event count by medium and device."""
    measures = {"seconds": "session_duration_seconds", "events": "event_count"}
    quantiles = [pct / 100 for pct in percentiles]
    aggregated = sessions.groupBy(
        F.col("first_touch_medium").alias("medium"), "device_type"
    ).agg(
        F.count("*").alias("sessions"),
        *[
            F.percentile_approx(source, quantiles, QUANTILE_ACCURACY).alias(name)
            for name, source in measures.items()
        ],
    )
    quantile_columns = [
        F.col(name)[i].alias(f"p{pct}_{name}")
        for name in measures
        for i, pct in enumerate(percentiles)
    ]
    return aggregated.select("medium", "device_type", "sessions", *quantile_columns)


def estimate_audience_overlap(impressions: DataFrame) -> DataFrame:
    """Estimate the individual, combined and shared cookie reach of every pair of campaigns.

    Each campaign is aggregated into one Theta sketch, which avoids a self-join on cookies. The sketches are
    paired with a block join, so each is shuffled once per block rather than once per paired campaign.
    """
    audiences = materialize(
        impressions.filter(F.col("anonymous_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.theta_sketch_agg(_to_sketch_item("anonymous_id"), HLL_PRECISION).alias(
                "audience"
            )
        )
    )

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return audiences.select(
            F.col("campaign_id").alias(f"campaign_{side}"),
            F.col("audience").alias(side),
            F.theta_sketch_estimate("audience").alias(f"reach_{side}"),
            F.pmod(F.hash("campaign_id"), _NUM_PAIR_BLOCKS).alias(f"block_{side}"),
            F.explode(F.sequence(F.lit(0), F.lit(_NUM_PAIR_BLOCKS - 1))).alias(
                f"block_{other_side}"
            ),
        )

    shared_reach = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["block_a", "block_b"])
        .filter(F.col("campaign_a") < F.col("campaign_b"))
        .select(
            "campaign_a",
            "campaign_b",
            "reach_a",
            "reach_b",
            F.theta_sketch_estimate(F.theta_union("a", "b", HLL_PRECISION)).alias(
                "combined_reach"
            ),
            F.least(shared_reach, "reach_a", "reach_b").alias("shared_reach"),
        )
    )


def find_heavy_hitters(
    events: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each column's values that occur in at least `min_share` of events; some just below it may be included.

    Sketches are merged in two stages so that no single task receives a sketch from every partition.
    """
    report_threshold = 0.75 * min_share
    # Upper bound on the number of values that can reach the threshold, plus one for null.
    top_k = math.ceil(1 / report_threshold) + 1
    if top_k > MAX_TRACKED_ITEMS // 10:
        raise ValueError(
            f"a share of {min_share} is too small to be told apart from counting errors"
        )
    max_tracked = F.lit(MAX_TRACKED_ITEMS)
    partial_sketches = events.groupBy(
        F.pmod(F.spark_partition_id(), _NUM_MERGE_GROUPS)
    ).agg(
        F.count("*").alias("events"),
        *[
            F.call_function("approx_top_k_accumulate", name, max_tracked).alias(name)
            for name in columns
        ],
    )
    return (
        partial_sketches.unpivot("events", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("events").alias("total_events"),
            F.call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
        )
        .withColumn(
            "top",
            F.explode(F.call_function("approx_top_k_estimate", "sketch", F.lit(top_k))),
        )
        .select(
            "column_name",
            F.col("top.item").alias("column_value"),
            F.col("top.count").alias("estimated_events"),
            "total_events",
        )
        .filter(F.col("column_value").isNotNull())
        .filter(F.col("estimated_events") >= report_threshold * F.col("total_events"))
    )


def _to_sketch_item(id_column: str) -> Column:
    """Hash a non-null id for use in a sketch, because sketches ignore the empty string, which is a valid id here."""
    return F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column))


def _estimate_distinct_count(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
