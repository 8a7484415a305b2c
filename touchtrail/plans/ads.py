"""Reports on ad delivery, cost and effectiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchtrail.functions.times import DAY, MINUTE, WEEK, timestamp_literal
from touchtrail.models.lift import estimate_lift
from touchtrail.models.media_mix import fit_media_mix
from touchtrail.models.scoring import CLICK_SCORER, build_impression_examples
from touchtrail.operators import ads, sketches
from touchtrail.operators.revenue import reconcile_spend
from touchtrail.runtime import materialize, make_unique_path
from touchtrail.schemas import WEB_EVENTS
from touchtrail.settings import Settings
from touchtrail.warehouse.layers import open_layers


def ad_delivery_rollup(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Roll up impressions, reach, clicks and cost by ad, ad group, campaign and platform, with a grand total."""
    return ads.roll_up_delivery(open_layers(spark, folder, settings).impressions())


def ad_frequency_response(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Aggregate clicks and cost by a cookie's campaign exposure count within a week, to inform frequency caps."""
    return ads.aggregate_response_by_frequency(
        open_layers(spark, folder, settings).impressions(), WEEK
    )


def ad_click_view_credit(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Attribute each conversion to the last ad clicked within 30 days, or else the last viewed within one day."""
    layers = open_layers(spark, folder, settings)
    return ads.attribute_to_last_ad(
        layers.conversions(),
        layers.impressions(),
        click_window=30 * DAY,
        view_window=DAY,
    )


def ad_click_arrivals(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report whether each paid click reached the site within five minutes, and whether its campaign tag matched."""
    layers = open_layers(spark, folder, settings)
    return ads.match_clicks_to_events(
        layers.impressions(),
        layers.admitted(WEB_EVENTS),
        layers.campaigns(),
        5 * MINUTE,
    )


def spend_reconciliation(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Reconcile platform-billed spend with journey-attributed spend, which omits some ads and double-counts others."""
    layers = open_layers(spark, folder, settings)
    sessions = layers.sessions(reused=True)
    return reconcile_spend(
        layers.impressions(), sessions, layers.conversions(), layers.settings
    )


def campaign_reach_approx(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate distinct cookies reached per campaign and week, with deduplicated totals."""
    return sketches.estimate_weekly_reach(
        open_layers(spark, folder, settings).impressions()
    )


def audience_overlap_approx(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate the cookie overlap of each pair of campaigns, to find those that pay for the same audience."""
    return sketches.estimate_audience_overlap(
        open_layers(spark, folder, settings).impressions()
    )


def ad_click_prediction(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    target: str | None = None,
) -> DataFrame:
    """Predict the click probability of each impression in the last three weeks, training on earlier impressions."""
    layers = open_layers(spark, folder, settings)
    examples = materialize(build_impression_examples(layers.impressions()))
    is_recent = F.col("impression_timestamp") >= timestamp_literal(
        layers.settings.next_day - 3 * WEEK
    )
    model_path = make_unique_path(spark, "click-model", target)
    scored = CLICK_SCORER.train_and_score(
        examples.filter(~is_recent), examples.filter(is_recent), model_path
    )
    return scored.select("impression_id", "campaign_id", "was_clicked", "score")


def media_mix_regression(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate each platform's revenue per unit of spend from daily totals, with an adstock carryover of 0.5."""
    layers = open_layers(spark, folder, settings)
    return fit_media_mix(
        layers.impressions(),
        layers.conversions(),
        layers.settings,
        carry_over=0.5,
        penalty=0.1,
    )


def ad_incremental_lift(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate each campaign's incremental conversions within a week, against similar cookies and any holdout group."""
    layers = open_layers(spark, folder, settings)
    feeds = layers.admitted(WEB_EVENTS), layers.impressions(), layers.conversions()
    return estimate_lift(*feeds, WEEK, layers.settings, layers.holdouts())
