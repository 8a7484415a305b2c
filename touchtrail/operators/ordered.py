"""Skew-tolerant running totals, previous/next value lookups and as-of joins.

A window function sends all rows of a key to one task, and a range join produces a cross product per key.
Neither scales when a single cookie accounts for a third of the data. Instead, rows with skewed keys are
range-partitioned into evenly sized chunks, windows run within each chunk, and one summary row per chunk
propagates state between chunks. This works even if all of a key's rows share one timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchtrail.functions.metrics import coalesce_zero
from touchtrail.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from touchtrail.operators.skew import transform_with_skew_handling
from touchtrail.runtime import materialize

_CHUNK = "_chunk"


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns, partitioned by `keys` and sorted ascending by `order`.

    Each mapping is from output column name to source column name. Null keys form their own group.

    Args:
        totals: Running sums up to and including the current row; 0 if there are no non-null values.
        previous: The last non-null value before the current row.
        following: The first non-null value after the current row.
    """
    window_ops = [
        *[_RunningTotal(name, source) for name, source in (totals or {}).items()],
        *[
            _NearestValue(name, source, later=False)
            for name, source in (previous or {}).items()
        ],
        *[
            _NearestValue(name, source, later=True)
            for name, source in (following or {}).items()
        ],
    ]
    return transform_with_skew_handling(
        materialize(rows),
        keys,
        ordinary=lambda df: df.withColumns(
            {op.name: op.within(keys, order) for op in window_ops}
        ),
        crowded=lambda df: _scan_in_chunks(df, keys, order, window_ops),
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """For each row of `left`, add the nearest non-null value of each `values` column in `right`.

    Both DataFrames must contain `keys` and `time`. Exact timestamp matches are included. Timestamp ties
    resolve to the largest value in a backward join and to the smallest in a forward join.
    """
    is_backward = direction == "backward"
    left_marker = 1 if is_backward else -1
    combined = union_by_name(
        left.withColumn("_side", F.lit(left_marker)),
        right.select(*keys, time, *values, F.lit(0).alias("_side")),
    )
    scan_kwargs = {
        "previous" if is_backward else "following": {name: name for name in values}
    }
    scanned = scan(combined, keys, [time, "_side", *values], **scan_kwargs)
    return scanned.filter(F.col("_side") == left_marker).drop("_side")


def summarize_intervals(
    intervals: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate the points in each time interval without a range join.

    Args:
        intervals: Distinct rows with `keys` and the inclusive bounds `since` and `until`.
        points: Rows with `keys`, a timestamp `at`, a `weight`, and a `point` value that also breaks ties.

    Returns:
        The intervals with the total `weight` of their points, plus `first_point` and `last_point`,
        which are null for empty intervals.
    """
    interval = F.struct(*intervals.columns).alias("_span")
    bounds = F.array(
        F.struct(F.col("since").alias("at"), F.lit(-1).alias("_side")),
        F.struct(F.col("until").alias("at"), F.lit(1).alias("_side")),
    )
    combined = union_by_name(
        intervals.select(*keys, interval, F.inline(bounds)),
        points.select(
            *keys,
            "at",
            "weight",
            "point",
            F.lit(1).alias("_one"),
            F.lit(0).alias("_side"),
        ),
    )
    scanned = scan(
        combined,
        keys,
        ["at", "_side", "point"],
        totals={"_weight_so_far": "weight", "_points_so_far": "_one"},
        previous={"_previous": "point"},
        following={"_following": "point"},
    )
    side = F.col("_side")
    has_points = F.sum(side * F.col("_points_so_far")) > 0
    return (
        scanned.filter(side != 0)
        .groupBy("_span")
        .agg(
            F.sum(side * F.col("_weight_so_far")).alias("weight"),
            F.when(has_points, F.min_by("_following", side)).alias("first_point"),
            F.when(has_points, F.max_by("_previous", side)).alias("last_point"),
        )
        .select("_span.*", "weight", "first_point", "last_point")
    )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key, at rank ceil(p * n / 100), as columns `p50`, `p90`, ...

    Avoids Spark's built-in exact percentile, which buffers all values of a group in one task's memory.
    """
    value_counts = rows.groupBy(*keys, value).agg(F.count("*").alias("_repeats"))
    ranked = scan(value_counts, keys, [value], totals={"_place": "_repeats"})
    group_sizes = ranked.groupBy(*keys).agg(F.sum("_repeats").alias("_size"))
    percentile_aggs = [
        F.min(F.when(F.col("_place") * 100 >= F.col("_size") * p, F.col(value))).alias(
            f"p{p}"
        )
        for p in percentiles
    ]
    return (
        null_safe_join(ranked, group_sizes, keys).groupBy(*keys).agg(*percentile_aggs)
    )


@dataclass(frozen=True)
class _RunningTotal:
    name: str
    source: str

    def within(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        return coalesce_zero(
            F.sum(self.source).over(_cumulative_window(keys, order, Window.currentRow))
        )

    def summary(self, order: Sequence[str]) -> Column:
        return F.sum(self.source)

    def carried(self, summary_col: str, keys: Sequence[str]) -> Column:
        return F.sum(summary_col).over(_cumulative_window(keys, [_CHUNK], -1))

    def completed(self, chunk_result: Column, carry_col: str) -> Column:
        return chunk_result + coalesce_zero(carry_col)


@dataclass(frozen=True)
class _NearestValue:
    name: str
    source: str
    later: bool

    def within(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        # Reverse the sort to look ahead: Spark evaluates an unbounded following frame in quadratic time.
        sort_cols = [F.desc(name) for name in order] if self.later else order
        return F.last(self.source, ignorenulls=True).over(
            _cumulative_window(keys, sort_cols, -1)
        )

    def summary(self, order: Sequence[str]) -> Column:
        agg_func = F.min_by if self.later else F.max_by
        return agg_func(
            self.source, F.when(F.col(self.source).isNotNull(), F.struct(*order))
        )

    def carried(self, summary_col: str, keys: Sequence[str]) -> Column:
        return _NearestValue(self.name, summary_col, self.later).within(keys, [_CHUNK])

    def completed(self, chunk_result: Column, carry_col: str) -> Column:
        return F.coalesce(chunk_result, carry_col)


def _scan_in_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_ops: Sequence[_RunningTotal | _NearestValue],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both downstream branches the same chunks.
    chunked = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            _CHUNK, F.spark_partition_id()
        )
    )
    chunk_key = [*keys, _CHUNK]
    carry_ops = {f"_carried_{op.name}": op for op in window_ops}
    # Chunks are contiguous, so the row count is less than the number of chunks plus the number of skewed keys.
    carryover = materialize(
        chunked.groupBy(chunk_key)
        .agg(
            *[op.summary(order).alias(carry_col) for carry_col, op in carry_ops.items()]
        )
        .withColumns(
            {
                carry_col: op.carried(carry_col, keys)
                for carry_col, op in carry_ops.items()
            }
        )
    )
    results = {
        op.name: op.completed(op.within(chunk_key, order), carry_col)
        for carry_col, op in carry_ops.items()
    }
    return (
        null_safe_join(chunked, broadcast_if_small(carryover), chunk_key)
        .withColumns(results)
        .drop(_CHUNK, *carry_ops)
    )


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str | Column], frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
