"""Visitor-level reports and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchtrail.functions.times import WEEK, timestamp_literal
from touchtrail.models.audiences import cluster_visitors
from touchtrail.models.automation import EVENT_INPUTS, score_visitors
from touchtrail.models.device_links import link_devices
from touchtrail.models.scoring import PROPENSITY_SCORER, build_session_examples
from touchtrail.operators import visitors
from touchtrail.operators.persons import (
    summarize_cross_device_journeys,
    resolve_identities,
)
from touchtrail.runtime import materialize, make_unique_path
from touchtrail.schemas import WEB_EVENTS
from touchtrail.settings import Settings
from touchtrail.sources.tables import TableLayout, Table
from touchtrail.warehouse.layers import open_layers


def visitor_profiles(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Build one profile per visitor for audience segmentation: activity, campaigns, device, credit and rank."""
    layers = open_layers(spark, folder, settings)
    sessions = layers.sessions(
        "first_touch_campaign", "device_type", "event_count", reused=True
    )
    return visitors.profile_visitors(sessions, layers.journeys(sessions))


def acquisition_cohorts(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Compute cohort retention and revenue by acquisition week and medium."""
    layers = open_layers(spark, folder, settings)
    sessions = layers.sessions("first_touch_medium", reused=True)
    return visitors.compute_cohort_retention(sessions, layers.journeys(sessions))


def conversion_survival(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Compute daily time-to-conversion survival curves by medium, accounting for right-censored visitors."""
    layers = open_layers(spark, folder, settings)
    sessions = layers.sessions("first_touch_medium", reused=True)
    return visitors.compute_survival_curves(
        sessions, layers.conversions(), layers.settings
    )


def visitor_clusters(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    clusters: int = 5,
) -> DataFrame:
    """Cluster visitors by visit frequency, session depth and number of campaigns."""
    columns = ("first_touch_campaign", "event_count", "session_duration_seconds")
    return cluster_visitors(
        open_layers(spark, folder, settings).sessions(*columns), clusters
    )


def conversion_propensity(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    target: str | None = None,
) -> DataFrame:
    """Predict the probability of a conversion within a week of each recent session, for retargeting.

    Scoring covers the last three weeks with fully observed labels. Training ends a week before that period,
    so its conversions cannot leak into the model.
    """
    layers = open_layers(spark, folder, settings)
    events = layers.events("event_type", "utm_medium", "device_type")
    examples = materialize(
        build_session_examples(events, layers.conversions(), WEEK, layers.settings)
    )
    session_start = F.col("session_start")
    scoring_end = layers.settings.next_day - WEEK
    predictions = PROPENSITY_SCORER.train_and_score(
        examples.filter(session_start < timestamp_literal(scoring_end - 4 * WEEK)),
        examples.filter(
            (session_start >= timestamp_literal(scoring_end - 3 * WEEK))
            & (session_start < timestamp_literal(scoring_end))
        ),
        make_unique_path(spark, "propensity-model", target),
    )
    return predictions.select(
        "session_id", "visitor_id", "session_start", "converted", "score"
    )


def identity_graph(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    target: str | None = None,
) -> DataFrame:
    """Resolve each cookie and account to a person using logins and conversions, and write the identity map."""
    layers = open_layers(spark, folder, settings)
    identity_map = resolve_identities(layers.admitted(WEB_EVENTS), layers.conversions())
    layout = TableLayout(identity_map.schema, sort_by=("identifier",))
    return (
        Table(
            spark,
            f"{target or make_unique_path(spark, 'identities')}/identity_map",
            layout,
        )
        .overwrite(identity_map)
        .rows
    )


def cross_device_journeys(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Compare each conversion's cross-device journey with the journey found by direct ID matching."""
    layers = open_layers(spark, folder, settings)
    conversions = layers.conversions()
    sessions = layers.sessions("first_touch_campaign", reused=True)
    identity_map = resolve_identities(layers.admitted(WEB_EVENTS), conversions)
    return summarize_cross_device_journeys(
        conversions, sessions, identity_map, layers.settings
    )


def probabilistic_device_links(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Link cookie pairs that share no login but likely belong to one person, by IP address, location and behavior."""
    layers = open_layers(spark, folder, settings)
    return link_devices(layers.admitted(WEB_EVENTS), layers.conversions())


def automated_traffic_detection(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Score each visitor for bot or shared-device behavior, with the underlying signals and ad cost."""
    layers = open_layers(spark, folder, settings)
    return score_visitors(layers.events(*EVENT_INPUTS), layers.impressions())
