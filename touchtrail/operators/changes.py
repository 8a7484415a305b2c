"""Change reports that compare snapshots of a table before and after an update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.credit import MODELS
from touchtrail.functions.times import calendar_date
from touchtrail.operators.joins import null_safe_join, union_by_name
from touchtrail.schemas import JOURNEYS_SCHEMA


def count_daily_events(**event_dfs: DataFrame) -> DataFrame:
    """Count events per `event_date`, with one column per DataFrame, named after its keyword argument."""
    event_dates = [
        df.select(
            calendar_date("event_timestamp").alias("event_date"), F.lit(1).alias(name)
        )
        for name, df in event_dfs.items()
    ]
    return (
        union_by_name(*event_dates)
        .groupBy("event_date")
        .agg(*[F.count(name).alias(name) for name in event_dfs])
    )


def diff_conversions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each current conversion with its change type and previous value."""
    is_restated = ~F.col("new.loaded_at").eqNullSafe(F.col("old.loaded_at"))
    return _join_snapshots(before, after, ["conversion_id"], "left").select(
        "new.*",
        _inserted_or_deleted()
        .when(is_restated, "updated")
        .otherwise("unchanged")
        .alias("change"),
        F.col("old.conversion_value").alias("previous_value"),
    )


def diff_sessions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each session in either snapshot with its change type, keyed by visitor and start time."""
    change_type = (
        _inserted_or_deleted()
        .when(F.col("new.event_count") != F.col("old.event_count"), "updated")
        .when(F.col("new.session_number") != F.col("old.session_number"), "renumbered")
        .otherwise("unchanged")
    )
    joined_df = _join_snapshots(before, after, ["visitor_id", "session_start"], "full")
    return joined_df.withColumn("session", F.coalesce("new", "old")).select(
        "session.*", change_type.alias("change")
    )


def diff_journeys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare journey length, cost and value for each conversion with a journey in either snapshot.

    Attributed values and elapsed days are not compared, as they are floats derived from the other columns.
    """
    derived_cols = {"days_before_conversion", *(model.value for model in MODELS)}
    snapshots = ("before", "after")
    touchpoints = (
        union_by_name(
            before.withColumn("before", F.lit(True)),
            after.withColumn("after", F.lit(True)),
        )
        .groupBy([name for name in JOURNEYS_SCHEMA.names if name not in derived_cols])
        .agg(*[(F.count(snapshot) > 0).alias(snapshot) for snapshot in snapshots])
    )
    change_type = (
        F.when(~F.bool_or("before"), "inserted")
        .when(~F.bool_or("after"), "deleted")
        .when(F.bool_or(F.col("before") != F.col("after")), "updated")
        .otherwise("unchanged")
    )
    return touchpoints.groupBy("conversion_id").agg(
        change_type.alias("change"),
        *[
            F.count_if(snapshot).alias(f"touchpoints_{snapshot}")
            for snapshot in snapshots
        ],
        *[
            F.sum(_value_in_snapshot(snapshot, "ad_cost_at_touchpoint")).alias(
                f"ad_cost_{snapshot}"
            )
            for snapshot in snapshots
        ],
        *[
            F.max(_value_in_snapshot(snapshot, "conversion_value")).alias(
                f"value_{snapshot}"
            )
            for snapshot in snapshots
        ],
    )


def _join_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    old_df = before.select(*keys, F.struct(before.columns).alias("old"))
    new_df = after.select(*keys, F.struct(after.columns).alias("new"))
    return null_safe_join(new_df, old_df, keys, how)


def _inserted_or_deleted() -> Column:
    return F.when(F.col("old").isNull(), "inserted").when(
        F.col("new").isNull(), "deleted"
    )


def _value_in_snapshot(snapshot: str, col_name: str) -> Column:
    return F.when(F.col(snapshot), F.col(col_name))
