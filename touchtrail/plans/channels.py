"""Cross-channel reports and data-driven attribution. A channel is a session's first-touch medium."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchtrail.functions.metrics import total
from touchtrail.models import channels
from touchtrail.models.markov import compute_removal_effects
from touchtrail.operators import paths
from touchtrail.runtime import materialize
from touchtrail.settings import Settings
from touchtrail.warehouse.layers import open_layers


def conversion_paths(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Aggregate conversions by channel path, with conversion value and time to convert."""
    return paths.count_paths(_load_journeys(spark, folder, settings))


def assisted_conversions(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Count assisted conversions by assisting channel and closing channel."""
    return paths.count_assists(_load_journeys(spark, folder, settings))


def frequent_channel_sequences(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Mine sequential patterns of two to four channels, gaps allowed, that occur in at least 1% of journeys."""
    return channels.mine_frequent_sequences(
        _load_journeys(spark, folder, settings), least_percent=1, longest=4
    )


def channel_transitions(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Count visitor transitions between channels, and from channels to conversion or drop-off."""
    return paths.count_transitions(
        paths.build_path_steps(*_load_sessions_and_touchpoints(spark, folder, settings))
    )


def markov_removal_credit(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Attribute revenue to each channel by its removal effect: the drop in conversion probability without it."""
    sessions, touchpoints = _load_sessions_and_touchpoints(spark, folder, settings)
    revenue = (
        touchpoints.select("conversion_id", "conversion_value")
        .distinct()
        .agg(total("conversion_value"))
    )
    return compute_removal_effects(
        paths.count_transitions(paths.build_path_steps(sessions, touchpoints)), revenue
    )


def shapley_channel_credit(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Compute conversion-rate Shapley values for the eight most common channels and the rest as one group."""
    return channels.compute_shapley_values(
        _load_state_sets(spark, folder, settings), named_players=8
    )


def learned_channel_weights(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate the conversion odds ratio for each channel's presence in a path."""
    return channels.estimate_channel_odds_ratios(
        _load_state_sets(spark, folder, settings), penalty=0.0005
    )


def _load_journeys(
    spark: SparkSession, folder: str, settings: Settings | None
) -> DataFrame:
    layers = open_layers(spark, folder, settings)
    return layers.journeys(layers.sessions("first_touch_medium"))


def _load_sessions_and_touchpoints(
    spark: SparkSession, folder: str, settings: Settings | None
) -> tuple[DataFrame, DataFrame]:
    layers = open_layers(spark, folder, settings)
    sessions = layers.sessions("first_touch_medium", reused=True)
    columns = (
        "conversion_id",
        "conversion_value",
        "session_id",
        "session_start",
        "first_touch_medium",
    )
    return sessions, materialize(layers.touchpoints(sessions).select(*columns))


def _load_state_sets(
    spark: SparkSession, folder: str, settings: Settings | None
) -> DataFrame:
    return paths.count_state_sets(
        paths.build_path_steps(*_load_sessions_and_touchpoints(spark, folder, settings))
    )
