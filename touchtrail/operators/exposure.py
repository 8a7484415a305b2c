"""Ad exposure shortly before each conversion, across all delivered versions of impressions and conversions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchtrail.functions.metrics import total
from touchtrail.functions.times import shift_timestamp, time_bucket
from touchtrail.operators.joins import (
    null_safe_semi_join,
    materialize_distinct_keys,
    union_by_name,
)
from touchtrail.operators.ordered import summarize_intervals
from touchtrail.operators.skew import salted_join
from touchtrail.runtime import materialize


def explode_conversion_viewers(conversions: DataFrame) -> DataFrame:
    """Return one row per conversion, reported timestamp and `viewer` (its anonymous id or user id).

    A conversion with neither id is kept with a null viewer.
    """
    viewer = F.explode_outer(F.array_compact(F.array("anonymous_id", "user_id")))
    return conversions.select(
        "conversion_id", viewer.alias("viewer"), "conversion_timestamp"
    ).distinct()


def explode_impression_viewers(impressions: DataFrame) -> DataFrame:
    """Return the distinct combinations of viewer, timestamp and campaign reported for each impression."""
    viewer = F.col("anonymous_id").alias("viewer")
    return (
        impressions.select(
            "impression_id", viewer, "campaign_id", "impression_timestamp"
        )
        .dropna()
        .distinct()
    )


def summarize_exposure(
    conversion_viewers: DataFrame, impression_viewers: DataFrame, lookback: timedelta
) -> DataFrame:
    """Count distinct impressions and campaigns per conversion, within `lookback` before any of its timestamps.

    Joining conversions to impressions would be quadratic on a shared device. Instead, an impression with
    a single timestamp and viewer is counted along that viewer's timeline, and campaigns come from per-bucket
    aggregates. Only impressions restated with another timestamp or viewer are joined, to deduplicate them.
    """
    bucket = time_bucket("impression_timestamp", lookback).alias("slot")
    intervals = materialize(_merge_lookback_intervals(conversion_viewers, lookback))
    interval_buckets = intervals.withColumn(
        "slot",
        F.explode(
            F.sequence(time_bucket("since", lookback), time_bucket("until", lookback))
        ),
    )
    bucket_keys = materialize_distinct_keys(interval_buckets.select("viewer", "slot"))
    candidate_impressions = materialize(
        null_safe_semi_join(
            impression_viewers.select("*", bucket), bucket_keys
        ).distinct()
    )
    versions = candidate_impressions.drop("campaign_id").distinct()
    restated_ids = (
        versions.groupBy("impression_id")
        .agg((F.count("*") > 1).alias("moved"))
        .filter("moved")
    )
    flagged_versions = versions.join(
        materialize_distinct_keys(restated_ids), "impression_id", "left"
    )
    timeline = flagged_versions.select(
        "viewer",
        F.col("impression_timestamp").alias("at"),
        F.col("moved").isNull().cast("int").alias("weight"),
        F.struct("impression_timestamp", "impression_id").alias("point"),
    )
    restated_matches = (
        _join_on_viewer_and_slot(interval_buckets, flagged_versions.filter("moved"))
        .filter(F.col("impression_timestamp").between(F.col("since"), F.col("until")))
        .select("conversion_id", "impression_id")
    )
    # Intervals are at least one bucket long, so an interval that overlaps a bucket covers its start or its end.
    campaign_buckets = candidate_impressions.groupBy(
        "viewer", "slot", "campaign_id"
    ).agg(
        F.min("impression_timestamp").alias("earliest"),
        F.max("impression_timestamp").alias("latest"),
    )
    campaign_matches = (
        _join_on_viewer_and_slot(interval_buckets, campaign_buckets)
        .filter(
            (F.col("earliest") <= F.col("until")) & (F.col("latest") >= F.col("since"))
        )
        .select("conversion_id", "campaign_id")
    )
    return (
        union_by_name(
            summarize_intervals(intervals, timeline, ["viewer"]),
            restated_matches,
            campaign_matches,
        )
        .groupBy("conversion_id")
        .agg(
            (total("weight") + F.count_distinct("impression_id")).alias("impressions"),
            F.count_distinct("campaign_id").alias("campaigns"),
            F.min("first_point.impression_timestamp").alias("first_impression_at"),
            F.max("last_point.impression_timestamp").alias("last_impression_at"),
            F.max("until").alias("conversion_timestamp"),
        )
    )


def _join_on_viewer_and_slot(interval_buckets: DataFrame, df: DataFrame) -> DataFrame:
    """Join on viewer and time bucket, salting to spread a shared device's conversions across tasks."""
    left, right = (
        side.withColumn("slot", F.struct("viewer", "slot")).drop("viewer")
        for side in (interval_buckets, df)
    )
    return salted_join(left, right, "slot", spread_by="conversion_id")


def _merge_lookback_intervals(
    conversion_viewers: DataFrame, lookback: timedelta
) -> DataFrame:
    """Build the lookback intervals for each conversion and viewer, merging those that overlap."""
    timestamp = F.col("conversion_timestamp")
    interval_window = Window.partitionBy("conversion_id", "viewer").orderBy("until")
    return (
        conversion_viewers.groupBy(
            "conversion_id", "viewer", time_bucket(timestamp, lookback)
        )
        .agg(
            shift_timestamp(F.min(timestamp), -lookback).alias("since"),
            F.max(timestamp).alias("until"),
        )
        .withColumn("apart", F.col("since") > F.lag("until").over(interval_window))
        .withColumn("span", F.count_if("apart").over(interval_window))
        .groupBy("conversion_id", "viewer", "span")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .drop("span")
    )
