"""Path analysis of medium sequences in converting and non-converting journeys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchtrail.functions.credit import is_last_touch
from touchtrail.functions.metrics import sum_conversion_value
from touchtrail.functions.text import empty_as_null
from touchtrail.functions.times import days_between
from touchtrail.operators.joins import null_safe_join, union_by_name
from touchtrail.operators.ordered import exact_percentiles
from touchtrail.operators.outlines import summarize_journeys
from touchtrail.operators.sessions import drop_null_visitors
from touchtrail.runtime import materialize
from touchtrail.schemas import LONG
from touchtrail.settings import Settings

START_STATE = "start"
CONVERSION_STATE = "conversion"
LOST_STATE = "lost"
MEDIUM_PREFIX = "medium:"

_PATH_KEY = ("converted", "path_id")


def build_medium_sequences(
    journeys: DataFrame, max_run_length: int, *extra_aggs: Column
) -> DataFrame:
    """Build an ordered `media` array per conversion, truncating runs of the same medium to `max_run_length`."""
    medium = F.coalesce(empty_as_null("touchpoint_medium"), F.lit("(none)"))
    run_start = F.max(F.when(F.col("changes"), F.col("touchpoint_position"))).over(
        _journey_window()
    )
    step = F.when(
        F.col("touchpoint_position") < run_start + max_run_length,
        F.struct("touchpoint_position", "medium"),
    )
    return (
        journeys.withColumn("medium", medium)
        .withColumn(
            "changes",
            ~F.col("medium").eqNullSafe(F.lag("medium").over(_journey_window())),
        )
        .withColumn("step", step)
        .groupBy("conversion_id")
        .agg(F.sort_array(F.collect_list("step"))["medium"].alias("media"), *extra_aggs)
    )


def count_paths(journeys: DataFrame) -> DataFrame:
    """Aggregate conversions and value by medium sequence, collapsing consecutive duplicates."""
    sequences = build_medium_sequences(
        journeys,
        1,
        F.max("conversion_value").alias("value"),
        F.count("*").alias("touchpoints"),
        F.max("days_before_conversion").alias("days"),
    )
    return sequences.groupBy(F.array_join("media", " > ").alias("path")).agg(
        F.count("*").alias("conversions"),
        sum_conversion_value("value").alias("total_value"),
        F.avg("touchpoints").alias("avg_touchpoints"),
        F.avg("days").alias("avg_days_to_convert"),
    )


def build_path_steps(sessions: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Return one row per path and session, with the session's medium as its `state`.

    Each journey is a converting path. A visitor's sessions outside any journey form one non-converting path.
    """
    step_cols = [
        "session_start",
        "session_id",
        F.concat(
            F.lit(MEDIUM_PREFIX), F.coalesce("first_touch_medium", F.lit(""))
        ).alias("state"),
    ]
    unmatched = drop_null_visitors(sessions).join(
        touchpoints.select("session_id").distinct(), "session_id", "left_anti"
    )
    return union_by_name(
        touchpoints.select(
            F.lit(True).alias("converted"),
            F.col("conversion_id").alias("path_id"),
            *step_cols,
        ),
        unmatched.select(
            F.lit(False).alias("converted"),
            F.col("visitor_id").alias("path_id"),
            *step_cols,
        ),
    )


def count_transitions(steps: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between states."""
    path_window = Window.partitionBy(*_PATH_KEY).orderBy("session_start", "session_id")
    terminal_state = F.when(F.col("converted"), CONVERSION_STATE).otherwise(LOST_STATE)
    state_pairs = steps.select(
        "state",
        (F.row_number().over(path_window) == 1).alias("first"),
        F.coalesce(F.lead("state").over(path_window), terminal_state).alias(
            "next_state"
        ),
    )
    edge = F.struct(
        F.col("state").alias("from_state"), F.col("next_state").alias("to_state")
    )
    start_edge = F.struct(
        F.lit(START_STATE).alias("from_state"), F.col("state").alias("to_state")
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_state"))
    return (
        state_pairs.select(
            F.inline(
                F.when(F.col("first"), F.array(start_edge, edge)).otherwise(
                    F.array(edge)
                )
            )
        )
        .groupBy("from_state", "to_state")
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / total_outgoing)
    )


def count_state_sets(steps: DataFrame) -> DataFrame:
    """Count `paths` and `converting_paths` by the exact set of `states` they visit."""
    return (
        steps.groupBy(*_PATH_KEY)
        .agg(F.sort_array(F.collect_set("state")).alias("states"))
        .groupBy("states")
        .agg(
            F.count("*").alias("paths"),
            F.count_if("converted").alias("converting_paths"),
        )
    )


def path_count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the counts from `count_state_sets`."""
    return [F.sum(name).alias(name) for name in ("paths", "converting_paths")]


def count_assists(journeys: DataFrame) -> DataFrame:
    """Aggregate assisted conversions by assisting medium and closing (last-touch) medium."""
    full_window = _journey_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_assist = F.col("earlier") > 0
    last_touch_conversions = F.sum("closed").over(Window.partitionBy("closing_medium"))
    return (
        journeys.withColumn(
            "closing_medium", F.last("touchpoint_medium").over(full_window)
        )
        .withColumnRenamed("touchpoint_medium", "assisting_medium")
        .groupBy(
            "conversion_id", "conversion_value", "assisting_medium", "closing_medium"
        )
        .agg(
            F.count_if(~is_last_touch()).alias("earlier"),
            F.count_if(is_last_touch()).alias("closed"),
        )
        .groupBy("assisting_medium", "closing_medium")
        .agg(
            F.count_if(is_assist).alias("conversions"),
            sum_conversion_value(F.when(is_assist, F.col("conversion_value"))).alias(
                "assisted_value"
            ),
            F.sum("earlier").alias("assisting_touchpoints"),
            F.sum("closed").alias("closed"),
        )
        .withColumn("share_of_closed", F.col("conversions") / last_touch_conversions)
        .filter(F.col("conversions") > 0)
        .drop("closed")
    )


def compute_lag_percentiles(
    conversions: DataFrame,
    sessions: DataFrame,
    percentiles: Sequence[int],
    settings: Settings,
) -> DataFrame:
    """Compute means and exact percentiles of days and touchpoints to convert, by type and first-touch medium."""
    group_cols = ["conversion_type", "first_medium"]
    lags = materialize(
        summarize_journeys(conversions, sessions, settings, ["first_touch_medium"])
        .filter(F.col("total_touchpoints") > 0)
        .select(
            "conversion_type",
            F.col("first_touchpoint.first_touch_medium").alias("first_medium"),
            days_between(
                "first_touchpoint.session_start", "conversion_timestamp"
            ).alias("days"),
            F.col("total_touchpoints").cast("double").alias("touchpoints"),
        )
        .unpivot(group_cols, ["days", "touchpoints"], "measure", "value")
    )
    keys = [*group_cols, "measure"]
    means = lags.groupBy(keys).agg(
        F.count("*").alias("conversions"), F.avg("value").alias("mean")
    )
    statistics = null_safe_join(
        means, exact_percentiles(lags, keys, "value", percentiles), keys
    )

    def pivot_statistic(measure: str, statistic: str, data_type="double") -> Column:
        value = F.max(F.when(F.col("measure") == measure, F.col(statistic)))
        return value.cast(data_type).alias(f"{statistic}_{measure}")

    return statistics.groupBy(group_cols).agg(
        F.max("conversions").alias("conversions"),
        pivot_statistic("days", "mean"),
        *[pivot_statistic("days", f"p{p}") for p in percentiles],
        pivot_statistic("touchpoints", "mean"),
        *[pivot_statistic("touchpoints", f"p{p}", LONG) for p in percentiles],
    )


def _journey_window() -> WindowSpec:
    """Return a per-journey window that reuses the attribution ordering to avoid another sort."""
    return Window.partitionBy("conversion_id").orderBy("session_start", "session_id")
