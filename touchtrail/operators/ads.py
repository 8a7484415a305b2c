"""Platform-reported ad delivery metrics and the resulting clicks, visits and conversions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.metrics import sum_cost, safe_divide
from touchtrail.functions.times import seconds_between, shift_timestamp, time_bucket
from touchtrail.operators.joins import null_safe_semi_join, materialize_distinct_keys
from touchtrail.operators.ordered import asof_join, scan
from touchtrail.runtime import materialize

# Ad account hierarchy from the top down, mapped to each level's key column.
ACCOUNT_LEVELS = {
    "platform": "ad_platform",
    "campaign": "campaign_id",
    "ad_group": "ad_group_id",
    "ad": "ad_id",
}


def roll_up_delivery(impressions: DataFrame) -> DataFrame:
    """Roll up impressions, exact reach, clicks and cost to every account level and a grand total."""
    keys = list(ACCOUNT_LEVELS.values())
    level_labels = [
        F.when(F.grouping(key) == 0, level)
        for level, key in reversed(ACCOUNT_LEVELS.items())
    ]
    # A rollup replicates its input for every level, so pre-aggregate to one row per ad and cookie.
    viewer_totals = impressions.groupBy(*keys, "anonymous_id").agg(
        F.count("*").alias("served"),
        F.count_if("was_clicked").alias("clicks"),
        F.sum("impression_cost").alias("cost"),
    )
    totals = viewer_totals.rollup(keys).agg(
        F.coalesce(*level_labels, F.lit("total")).alias("report_level"),
        F.sum("served").alias("impressions"),
        F.count_distinct("anonymous_id").alias("reach"),
        F.sum("clicks").alias("click_count"),
        sum_cost("cost").alias("spend"),
    )
    return totals.select(
        "report_level",
        *keys,
        "impressions",
        "reach",
        "click_count",
        "spend",
        safe_divide("click_count", "impressions").alias("click_rate"),
        safe_divide("spend", "click_count").alias("cost_per_click"),
        (1000 * safe_divide("spend", "impressions")).alias("cost_per_thousand"),
    )


def aggregate_response_by_frequency(
    impressions: DataFrame, lookback: timedelta
) -> DataFrame:
    """Aggregate clicks and cost by how often the cookie saw the campaign in the preceding `lookback`.

    Impressions are added to a running count at their timestamp and subtracted `lookback` later, so the
    work is linear even for a cookie that sees a campaign a million times a week.
    """
    exposure_keys = ["anonymous_id", "campaign_id"]
    timestamp_totals = (
        impressions.filter(F.col("anonymous_id").isNotNull())
        .groupBy(*exposure_keys, "impression_timestamp")
        .agg(
            F.count("*").alias("served"),
            F.count_if("was_clicked").alias("clicks"),
            F.sum("impression_cost").alias("cost"),
        )
    )

    def build_delta(timestamp: Column, is_expiry: bool, delta: Column) -> Column:
        return F.struct(
            timestamp.alias("at"),
            F.lit(is_expiry).alias("lapses"),
            delta.alias("change"),
        )

    deltas = F.array(
        build_delta(F.col("impression_timestamp"), False, F.col("served")),
        build_delta(
            shift_timestamp("impression_timestamp", lookback), True, -F.col("served")
        ),
    )
    timeline = timestamp_totals.select(
        *exposure_keys, "clicks", "cost", F.inline(deltas)
    )
    return (
        scan(timeline, exposure_keys, ["at", "lapses"], totals={"frequency": "change"})
        .filter(~F.col("lapses"))
        .groupBy("campaign_id", "frequency")
        .agg(
            F.sum("change").alias("impressions"),
            F.count_distinct("anonymous_id").alias("cookies"),
            F.sum("clicks").alias("click_count"),
            safe_divide(F.sum("clicks"), F.sum("change")).alias("click_rate"),
            sum_cost("cost").alias("spend"),
        )
    )


def attribute_to_last_ad(
    conversions: DataFrame,
    impressions: DataFrame,
    click_window: timedelta,
    view_window: timedelta,
) -> DataFrame:
    """Attribute each conversion to its cookie's last clicked ad, falling back to the last viewed ad."""

    def build_touch(timestamp: Column) -> Column:
        return F.struct(
            timestamp.alias("touch_timestamp"),
            "impression_id",
            "campaign_id",
            "ad_platform",
        )

    served_at = F.col("impression_timestamp")
    clicked_at = F.when(F.col("was_clicked"), F.col("click_timestamp"))
    touch_structs = F.array(
        F.struct(
            served_at.alias("at"),
            F.lit(None).alias("click"),
            build_touch(served_at).alias("view"),
        ),
        F.struct(
            clicked_at.alias("at"),
            build_touch(clicked_at).alias("click"),
            F.lit(None).alias("view"),
        ),
    )
    touches = (
        null_safe_semi_join(
            impressions,
            materialize_distinct_keys(conversions.select("anonymous_id").dropna()),
        )
        .select("anonymous_id", F.inline(touch_structs))
        .filter(F.col("at").isNotNull())
    )
    conversion_events = conversions.select(
        "conversion_id",
        "conversion_value",
        "anonymous_id",
        F.col("conversion_timestamp").alias("at"),
    )
    latest_touches = asof_join(
        conversion_events, touches, ["anonymous_id"], "at", ["click", "view"]
    )
    eligible_touches = [
        F.when(
            F.col(basis)["touch_timestamp"] >= shift_timestamp("at", -window),
            F.col(basis).withField("basis", F.lit(basis)),
        )
        for basis, window in (("click", click_window), ("view", view_window))
    ]
    return latest_touches.withColumn("chosen", F.coalesce(*eligible_touches)).select(
        "conversion_id",
        "conversion_value",
        F.coalesce("chosen.basis", F.lit("none")).alias("basis"),
        "chosen.impression_id",
        "chosen.campaign_id",
        "chosen.ad_platform",
        "chosen.touch_timestamp",
    )


def match_clicks_to_events(
    impressions: DataFrame,
    events: DataFrame,
    campaigns: DataFrame,
    max_delay: timedelta,
) -> DataFrame:
    """Match each paid click to its cookie's first event within `max_delay`; `events` may contain duplicates."""
    billing_cols = ["impression_id", "campaign_id", "impression_cost"]
    clicks = materialize(
        impressions.filter("was_clicked").select(
            *billing_cols, "anonymous_id", F.col("click_timestamp").alias("at")
        )
    )
    # Few events occur shortly after a click, so filter out the rest before sorting.
    bucket = time_bucket("at", max_delay)
    click_buckets = materialize_distinct_keys(
        clicks.select(
            "anonymous_id", F.explode(F.array(bucket, bucket + 1)).alias("slot")
        ).dropna()
    )
    site_events = events.select(
        "anonymous_id",
        F.col("event_timestamp").alias("at"),
        F.struct("event_timestamp", "event_id", "utm_campaign").alias("arrival"),
    )
    candidate_events = null_safe_semi_join(
        site_events.withColumn("slot", bucket), click_buckets
    ).distinct()
    within_max_delay = F.col("arrival.event_timestamp") <= shift_timestamp(
        "at", max_delay
    )
    status = (
        F.when(F.col("anonymous_id").isNull() | F.col("at").isNull(), "untraceable")
        .when(F.col("arrival").isNull(), "lost")
        .when(F.col("arrival.utm_campaign") == F.col("utm_campaign"), "tagged")
        .otherwise("unconfirmed")
    )
    return (
        asof_join(
            clicks, candidate_events, ["anonymous_id"], "at", ["arrival"], "forward"
        )
        .withColumn("arrival", F.when(within_max_delay, F.col("arrival")))
        .join(campaigns.select("campaign_id", "utm_campaign"), "campaign_id", "left")
        .select(
            *billing_cols,
            status.alias("status"),
            "arrival.event_id",
            seconds_between("at", "arrival.event_timestamp").alias(
                "seconds_to_arrival"
            ),
        )
    )
