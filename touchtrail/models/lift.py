"""Estimate incremental conversions from ads using coarsened exact matching.

A cookie's impressions in one week form an *episode*; the first impression after a conversion starts a new one. Every
impression with a cookie therefore belongs to exactly one episode. *Controls* are times at which an episode could have
started but did not: a cookie's visits, plus one pseudo-random timestamp per week. Episodes and controls are matched on
covariates known at the time, including prior ad exposure, and compared on conversion within the horizon. Visit
recency is the most important covariate: ads are served to people who are already shopping, so a naive comparison
would attribute their purchases to the ad.

An episode's weight is split equally among its campaigns, and prorated if the next episode starts during its follow-up
window. Controls may see ads later, since conditioning on future exposure would select visitors who never return.

This is an observational estimate and cannot adjust for purchase intent that the feeds do not capture. Where a platform
has withheld a campaign from a control group, that holdout experiment provides a second estimate without this bias.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.metrics import safe_divide, total
from touchtrail.functions.times import (
    DAY,
    HOUR,
    WEEK,
    timestamp_literal,
    seconds_between,
    shift_timestamp,
    time_bucket,
    start_of_week,
)
from touchtrail.operators.joins import union_by_name
from touchtrail.operators.ordered import asof_join, scan
from touchtrail.runtime import materialize
from touchtrail.settings import Settings

EPISODE_KEY = ["cookie", "slot", "sales_before"]
STRATUM_COLUMNS = ["recency", "frequency", "customer", "advertised", "device"]
MIN_CONTROLS = 5
Z_95 = 1.96

# An ad served within this window of a visit's start belongs to that visit, which excludes the visit as a control.
_SAME_VISIT_WINDOW = HOUR


def estimate_lift(
    events: DataFrame,
    impressions: DataFrame,
    conversions: DataFrame,
    horizon: timedelta,
    settings: Settings,
    holdouts: DataFrame | None = None,
) -> DataFrame:
    """Return each campaign's observed, baseline and incremental conversions, with a 95% confidence interval.

    `covered_share` is the fraction of a campaign's impressions used in the estimate. Impressions are excluded if they
    have no cookie, fall in the first `horizon` (lookback only) or the last (incomplete follow-up), or belong to
    episodes with too few matching controls. Events may contain duplicates.

    Args:
        holdouts: Withheld ads. If provided, the same metrics are computed against the holdout groups and added as
            columns prefixed with `holdout_`, which are null for campaigns without a holdout group.
    """
    cookie_conversions = materialize(
        _assign_conversions_to_cookies(conversions, events)
    )
    ads = _to_timeline(
        impressions, "impression_timestamp", "device_type", "campaign_id"
    )
    exposures = materialize(_aggregate_exposures(ads, cookie_conversions, horizon))
    episodes = materialize(
        exposures.dropna(subset="cookie")
        .groupBy(EPISODE_KEY)
        .agg(
            F.min("first").alias("first"),
            F.max("last_ad").alias("last_ad"),
            F.count("*").alias("campaigns"),
        )
        .select(*EPISODE_KEY, "first.*", "last_ad", "campaigns")
    )
    visits = materialize(
        _to_timeline(events, "event_timestamp", "device_type")
        .dropna(subset="cookie")
        .groupBy("cookie", time_bucket("at", HOUR).alias("hour"))
        .agg(F.min("at").alias("at"), F.max("device_type").alias("device_type"))
        .drop("hour")
    )
    observations = materialize(
        _build_observations(visits, episodes, cookie_conversions, horizon, settings)
    )

    # Weight cookies equally within each stratum so that a highly active one cannot dominate the baseline.
    controls = (
        observations.filter(F.isnull("share"))
        .groupBy(*STRATUM_COLUMNS, "cookie")
        .agg(F.avg("converted").alias("rate"))
        .groupBy(STRATUM_COLUMNS)
        .agg(F.count("*").alias("controls"), F.avg("rate").alias("base_rate"))
        .filter(F.col("controls") >= MIN_CONTROLS)
    )
    treated = (
        exposures.join(observations.dropna(subset="share"), EPISODE_KEY, "left")
        .groupBy("campaign_id", *STRATUM_COLUMNS)
        .agg(
            F.sum("served").alias("served"),
            F.sum("share").alias("exposed"),
            F.sum(F.col("share") * F.col("converted")).alias("observed"),
        )
    )
    matched_lift = _aggregate_lift_by_campaign(
        treated.join(controls, STRATUM_COLUMNS, "left")
    )
    if holdouts is None:
        return matched_lift
    holdout_lift = _aggregate_lift_by_campaign(
        _aggregate_holdout_experiments(
            ads, holdouts, cookie_conversions, horizon, settings
        )
    ).filter(F.col("matched_episodes") > 0)
    holdout_columns = [
        F.col(name).alias(f"holdout_{name}")
        for name in holdout_lift.drop("campaign_id", "impressions").columns
    ]
    return matched_lift.join(
        holdout_lift.select("campaign_id", *holdout_columns), "campaign_id", "left"
    )


def _aggregate_holdout_experiments(
    ads: DataFrame,
    holdouts: DataFrame,
    conversions: DataFrame,
    horizon: timedelta,
    settings: Settings,
) -> DataFrame:
    """Aggregate treatment and control conversions per campaign and week, from the first served or withheld ad.

    A held-out cookie that was served an ad anyway stays in the control group (intention to treat).
    """
    held_out = F.col("held_out")
    group_keys = ["campaign_id", "week"]
    withheld_ads = _to_timeline(holdouts, "withheld_at", "campaign_id").withColumn(
        "held_out", F.lit(True)
    )
    assignments = (
        union_by_name(
            ads.drop("device_type").withColumn("held_out", F.lit(False)), withheld_ads
        )
        .dropna()
        .filter(
            F.col("at").between(
                timestamp_literal(settings.cutoff),
                shift_timestamp(timestamp_literal(settings.next_day), -horizon),
            )
        )
        .withColumn("week", start_of_week("at"))
        .groupBy(*group_keys, "cookie")
        .agg(
            F.min("at").alias("at"),
            F.max(held_out).alias("held_out"),
            F.count_if(~held_out).alias("served"),
        )
    )
    with_next_conversion = asof_join(
        assignments,
        conversions.withColumn("sale", F.col("at")),
        ["cookie"],
        "at",
        ["sale"],
        "forward",
    )
    converted = _null_as_false(F.col("sale") <= shift_timestamp("at", horizon)).cast(
        "int"
    )
    return (
        with_next_conversion.groupBy(group_keys)
        .agg(
            F.sum("served").alias("served"),
            F.count_if(~held_out).alias("exposed"),
            total(F.when(~held_out, converted)).alias("observed"),
            F.sum(F.when(held_out, 1)).alias("controls"),
            F.avg(F.when(held_out, converted)).alias("base_rate"),
        )
        .filter(F.col("exposed") > 0)
    )


def _aggregate_lift_by_campaign(strata: DataFrame) -> DataFrame:
    exposed = F.col("exposed")
    is_matched = F.col("controls").isNotNull()
    variance = exposed**2 * (
        _rate_variance(F.col("observed"), exposed)
        + _rate_variance(F.col("base_rate") * F.col("controls"), F.col("controls"))
    )
    incremental = F.col("observed_conversions") - F.col("expected_conversions")
    return (
        strata.groupBy("campaign_id")
        .agg(
            F.sum("served").alias("impressions"),
            (total(F.when(is_matched, F.col("served"))) / F.sum("served")).alias(
                "covered_share"
            ),
            total(exposed).alias("episodes"),
            total(F.when(is_matched, exposed)).alias("matched_episodes"),
            total(F.when(is_matched, F.col("observed"))).alias("observed_conversions"),
            total(exposed * F.col("base_rate")).alias("expected_conversions"),
            (Z_95 * F.sqrt(total(variance))).alias("margin"),
        )
        .withColumns(
            {
                "incremental_conversions": incremental,
                "incremental_low": incremental - F.col("margin"),
                "incremental_high": incremental + F.col("margin"),
                "relative_lift": safe_divide(incremental, "expected_conversions"),
            }
        )
        .drop("margin")
    )


def _to_timeline(df: DataFrame, time_col: str, *columns: str) -> DataFrame:
    return df.select(
        F.col("anonymous_id").alias("cookie"), F.col(time_col).alias("at"), *columns
    )


def _assign_conversions_to_cookies(
    conversions: DataFrame, events: DataFrame
) -> DataFrame:
    """Key conversions by cookie, filling a missing cookie from the account's previous login, or else its next."""
    conversion_timeline = _to_timeline(conversions, "conversion_timestamp", "user_id")
    logins = (
        union_by_name(
            _to_timeline(events, "event_timestamp", "user_id"), conversion_timeline
        )
        .dropna()
        .groupBy("user_id", "cookie", time_bucket("at", HOUR).alias("hour"))
        .agg(F.min("at").alias("at"))
    )
    cookieless = (
        conversion_timeline.filter(F.isnull("cookie"))
        .dropna(subset="user_id")
        .withColumn("sale", F.lit(True))
    )
    neighbours = {"previous": {"before": "cookie"}, "following": {"after": "cookie"}}
    with_logins = scan(
        union_by_name(logins, cookieless),
        ["user_id"],
        ["at", "sale", "cookie"],
        **neighbours,
    ).filter("sale")
    cookie = F.coalesce("before", "after", "user_id").alias("cookie")
    return union_by_name(
        conversion_timeline.select("cookie", "at").dropna(),
        with_logins.select(cookie, "at"),
    )


def _aggregate_exposures(
    ads: DataFrame, conversions: DataFrame, horizon: timedelta
) -> DataFrame:
    """Return the impression count (`served`) and the first and last impression per episode and campaign."""
    # Conversions have a null campaign, so they sort before ads with the same timestamp.
    timeline = union_by_name(ads, conversions.withColumn("sale", F.lit(1)))
    with_conversion_counts = scan(
        timeline, ["cookie"], ["at", "campaign_id"], totals={"sales_before": "sale"}
    ).filter(F.isnull("sale"))
    return (
        with_conversion_counts.withColumn("slot", time_bucket("at", horizon))
        .groupBy(*EPISODE_KEY, "campaign_id")
        .agg(
            F.count("*").alias("served"),
            F.min(F.struct("at", "device_type")).alias("first"),
            F.max("at").alias("last_ad"),
        )
    )


def _build_observations(
    visits: DataFrame,
    episodes: DataFrame,
    conversions: DataFrame,
    horizon: timedelta,
    settings: Settings,
) -> DataFrame:
    """Return episodes and controls with their stratum and outcome. Only episodes have a per-campaign `share`."""
    timestamp = F.col("at")
    control_candidates = union_by_name(
        visits.select("cookie", "at"),
        _sample_weekly_timestamps(union_by_name(visits, episodes), settings),
    )
    in_analysis_window = timestamp.between(
        shift_timestamp(timestamp_literal(settings.cutoff), horizon),
        shift_timestamp(timestamp_literal(settings.next_day), -horizon),
    )
    # Break timestamp ties in this order: history rows, observations, episode ends.
    timeline = union_by_name(
        visits.withColumns({"visit": timestamp, "one": F.lit(1)}),
        episodes.select("cookie", "at", "device_type", timestamp.alias("opening")),
        conversions.withColumn("sale", timestamp),
        union_by_name(
            episodes.select(*EPISODE_KEY, "at", "campaigns"), control_candidates
        )
        .filter(in_analysis_window)
        .withColumn("turn", F.lit(1)),
        episodes.select(
            "cookie", F.col("last_ad").alias("at"), "last_ad", F.lit(2).alias("turn")
        ),
    )
    enriched = scan(
        timeline,
        ["cookie"],
        ["at", "turn", "device_type"],
        totals={"visits": "one"},
        previous={
            "last_visit": "visit",
            "last_opening": "opening",
            "last_ad": "last_ad",
            "last_sale": "sale",
            "device": "device_type",
        },
        following={"next_opening": "opening", "next_sale": "sale"},
    )
    same_bucket = time_bucket("last_opening", horizon).eqNullSafe(
        time_bucket(timestamp, horizon)
    )
    in_episode = same_bucket & ~_null_as_false(
        F.col("last_sale") > F.col("last_opening")
    )
    is_control = ~in_episode & ~_null_as_false(
        F.col("next_opening") <= shift_timestamp(timestamp, _SAME_VISIT_WINDOW)
    )
    converts_before_next_episode = _null_as_false(
        F.col("next_sale") <= F.col("next_opening")
    )
    follow_up_fraction = F.when(
        ~converts_before_next_episode,
        seconds_between(timestamp, "next_opening") / horizon.total_seconds(),
    )
    return enriched.filter(
        (F.col("turn") == 1) & (F.col("campaigns").isNotNull() | is_control)
    ).select(
        *EPISODE_KEY,
        (F.least(follow_up_fraction, F.lit(1.0)) / F.col("campaigns")).alias("share"),
        _null_as_false(F.col("next_sale") <= shift_timestamp(timestamp, horizon))
        .cast("int")
        .alias("converted"),
        sum(
            _is_null_or_older_than(F.col("last_visit"), age).cast("int")
            for age in (HOUR, DAY, WEEK)
        ).alias("recency"),
        F.least(F.ceil(F.log2(F.col("visits") + 1)), F.lit(3)).alias("frequency"),
        F.col("last_sale").isNotNull().alias("customer"),
        (~_is_null_or_older_than(F.col("last_ad"), horizon)).alias("advertised"),
        F.coalesce("device", F.lit("")).alias("device"),
    )


def _sample_weekly_timestamps(activity: DataFrame, settings: Settings) -> DataFrame:
    """Sample one deterministic, hash-based timestamp per cookie for each week since it was first seen."""
    weeks = F.explode(F.sequence(F.lit(0), F.lit(settings.retention_days // 7)))
    week_fraction = F.pmod(F.xxhash64("cookie", "week"), 10_000) / 10_000
    return (
        activity.groupBy("cookie")
        .agg(F.min("at").alias("first_seen"))
        .withColumn("week", weeks)
        .select(
            "cookie",
            (F.col("first_seen") + (F.col("week") + week_fraction) * F.lit(WEEK)).alias(
                "at"
            ),
        )
    )


def _null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def _is_null_or_older_than(timestamp: Column, age: timedelta) -> Column:
    """Return whether `timestamp` is null or more than `age` before the row's `at` timestamp."""
    return ~_null_as_false(timestamp >= shift_timestamp("at", -age))


def _rate_variance(successes: Column, trials: Column) -> Column:
    """Return the variance of an observed rate, smoothed to avoid zero variance at a rate of 0 or 1."""
    rate = (successes + 0.5) / (trials + 1)
    return rate * (1 - rate) / trials
