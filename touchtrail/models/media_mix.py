"""Estimate return on ad spend per platform from daily aggregates, without cookie-level tracking."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.metrics import sum_cost, coalesce_zero, total
from touchtrail.functions.times import calendar_date
from touchtrail.runtime import materialize
from touchtrail.settings import Settings


def fit_media_mix(
    impressions: DataFrame,
    conversions: DataFrame,
    settings: Settings,
    carry_over: float,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression of daily revenue on each platform's standardised adstock (carried-over spend).

    The dual form has one equation per day, so the Gram matrix collected to the driver does not grow with the platforms.

    Args:
        carry_over: The fraction of each day's adstock retained on the next day.
        penalty: Regularisation strength. The objective is mean squared error + penalty * sum of squared weights.
    """
    num_days = settings.retention_days + 1

    def sum_by_day(
        df: DataFrame, time_col: str, amount_col: str, *keys: str
    ) -> DataFrame:
        with_day_index = df.withColumn(
            "day", F.date_diff(calendar_date(time_col), F.lit(settings.cutoff))
        )
        in_window = with_day_index.filter(F.col("day").between(0, num_days - 1))
        return in_window.groupBy("day", *keys).agg(total(amount_col).alias("amount"))

    daily_spend = sum_by_day(
        impressions.dropna(subset="ad_platform"),
        "impression_timestamp",
        "impression_cost",
        "ad_platform",
    )
    platforms = materialize(
        _compute_standardised_adstock(daily_spend, num_days, carry_over)
    )
    gram_entries = (
        platforms.select("scaled", F.posexplode("scaled").alias("day", "own"))
        .select("day", "own", F.posexplode("scaled").alias("other_day", "other"))
        .groupBy("day", "other_day")
        .agg(F.sum(F.col("own") * F.col("other")))
    )
    revenue = _to_dense_array(
        sum_by_day(conversions, "conversion_timestamp", "conversion_value"), num_days
    )
    dual_coefficients = np.linalg.solve(
        _to_dense_array(gram_entries, num_days, num_days)
        + penalty * num_days * np.eye(num_days),
        revenue - revenue.mean(),
    )
    revenue_per_unit = F.col("unit") * _array_sum(
        F.zip_with("scaled", F.lit(dual_coefficients.tolist()), lambda a, b: a * b)
    )
    contribution = (revenue_per_unit * num_days * F.col("mean")).alias("contribution")
    return platforms.select(
        "ad_platform", "spend", revenue_per_unit.alias("revenue_per_unit"), contribution
    )


def _compute_standardised_adstock(
    daily_spend: DataFrame, num_days: int, carry_over: float
) -> DataFrame:
    """Return each platform's total `spend` and standardised daily adstock: `scaled` = (adstock - `mean`) * `unit`."""

    def append_adstock(series: Column, day: Column) -> Column:
        return F.array_append(
            series,
            coalesce_zero(F.col("amounts")[day])
            + carry_over * coalesce_zero(F.get(series, day - 1)),
        )

    spend_by_day = F.map_from_entries(
        F.collect_list(F.struct("day", F.col("amount").cast("double")))
    )
    adstock = F.aggregate(
        F.sequence(F.lit(0), F.lit(num_days - 1)),
        F.array().cast("array<double>"),
        append_adstock,
    )
    mean, stddev = F.col("mean"), F.col("spread")
    has_variance = stddev > 1e-12 * F.array_max(
        F.transform("carried", lambda value: F.abs(value))
    )
    return (
        daily_spend.groupBy("ad_platform")
        .agg(sum_cost("amount").alias("spend"), spend_by_day.alias("amounts"))
        .withColumn("carried", adstock)
        .withColumn("mean", _array_sum(F.col("carried")) / num_days)
        .withColumn(
            "spread",
            F.sqrt(
                _array_sum(F.transform("carried", lambda value: (value - mean) ** 2))
                / num_days
            ),
        )
        .withColumn("unit", F.when(has_variance, 1 / stddev).otherwise(0.0))
        .withColumn(
            "scaled",
            F.transform("carried", lambda value: (value - mean) * F.col("unit")),
        )
        .drop("amounts", "carried", "spread")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _to_dense_array(entries: DataFrame, *shape: int) -> np.ndarray:
    """Collect rows of (*indices, value) into a dense NumPy array."""
    array = np.zeros(shape)
    for *indices, value in entries.collect():
        array[tuple(indices)] = value
    return array
