"""Identity resolution for anonymous and user IDs, and cross-device journey summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.identity import visitor_id
from touchtrail.functions.times import shift_timestamp
from touchtrail.operators.components import connected_components
from touchtrail.operators.joins import union_by_name
from touchtrail.operators.ordered import summarize_intervals
from touchtrail.operators.outlines import summarize_journeys
from touchtrail.runtime import materialize
from touchtrail.settings import Settings

ID_COLUMNS = ("anonymous_id", "user_id")


def get_distinct_id_pairs(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the distinct (`anonymous_id`, `user_id`) pairs in both inputs; either ID may be null."""
    return union_by_name(
        events.select(*ID_COLUMNS), conversions.select(*ID_COLUMNS)
    ).distinct()


def resolve_identities(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return one row per identifier, mapped to a person by the connected components of the login graph.

    Anonymous and user IDs share one namespace. `person_id` is the smallest identifier in the component.
    """
    id_pairs = materialize(get_distinct_id_pairs(events, conversions))
    identifiers = (
        id_pairs.unpivot([], list(ID_COLUMNS), "kind", "identifier")
        .dropna()
        .groupBy("identifier")
        .agg(F.bool_or(F.col("kind") == "user_id").alias("is_user"))
    )
    components = connected_components(id_pairs.dropna()).withColumnRenamed(
        "node", "identifier"
    )
    members = materialize(
        identifiers.join(components, "identifier", "left").withColumn(
            "component", F.coalesce("component", "identifier")
        )
    )
    persons = members.groupBy("component").agg(
        F.min("identifier").alias("person_id"),
        F.count("*").alias("person_identifiers"),
        F.count_if("is_user").alias("person_users"),
    )
    # Materialize first: AQE cannot split a large component's skewed partition when joining directly to an aggregate.
    return members.join(materialize(persons), "component").drop("component")


def summarize_cross_device_journeys(
    conversions: DataFrame, sessions: DataFrame, persons: DataFrame, settings: Settings
) -> DataFrame:
    """Return the person's session count and first and last session in each conversion's lookback window.

    A shared device can merge many users into one person, so sessions are counted along the person's
    timeline instead of being joined to conversions.
    """
    person_lookup = persons.select(F.col("identifier").alias("visitor_id"), "person_id")
    lookback_intervals = (
        conversions.withColumn("visitor_id", visitor_id())
        .join(person_lookup, "visitor_id", "left")
        .select(
            "conversion_id",
            "person_id",
            shift_timestamp("conversion_timestamp", -settings.lookback).alias("since"),
            F.col("conversion_timestamp").alias("until"),
        )
    )
    session_points = sessions.join(person_lookup, "visitor_id").select(
        "person_id",
        F.col("session_start").alias("at"),
        F.lit(1).alias("weight"),
        F.struct("session_id", F.col("first_touch_campaign").alias("campaign")).alias(
            "point"
        ),
    )
    direct_counts = summarize_journeys(conversions, sessions, settings).select(
        "conversion_id", "total_touchpoints"
    )
    first_last_cols = [
        F.col(f"{position}_point.{name}").alias(f"{position}_{name}")
        for position in ("first", "last")
        for name in ("session_id", "campaign")
    ]
    return (
        summarize_intervals(lookback_intervals, session_points, ["person_id"])
        .join(direct_counts, "conversion_id")
        .select(
            "conversion_id",
            "person_id",
            F.col("weight").alias("touchpoints"),
            F.col("total_touchpoints").alias("direct_touchpoints"),
            *first_last_cols,
        )
    )
