"""Batch lookups that use partition pruning and predicate pushdown to minimize the data scanned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.times import DAY, timestamp_literal
from touchtrail.operators.joins import null_safe_semi_join, materialize_distinct_keys
from touchtrail.sources.tables import TableVersion

MAX_PUSHDOWN_KEYS = 1_000


def lookup_keys(
    version: TableVersion,
    column: str,
    keys: DataFrame,
    most_pushed: int = MAX_PUSHDOWN_KEYS,
) -> DataFrame:
    """Return rows whose `column` value appears in the single-column DataFrame `keys`. Nulls never match.

    Only the buckets for these keys are scanned. Up to `most_pushed` keys are also pushed down to Parquet, which
    skips row groups using min/max statistics and Bloom filters. A longer list would match nearly every row group,
    so it is semi-joined instead. The keys are broadcast to avoid shuffling the table, unless their count is too high.
    """
    layout = version.table.layout
    distinct_keys = materialize_distinct_keys(keys.toDF(column).dropna())
    if column in (layout.bucket_by, *layout.bucket_twins):
        version = version.holding(distinct_keys.toDF(layout.bucket_by))
    pushdown_keys = [
        value for (value,) in distinct_keys.limit(most_pushed + 1).collect()
    ]
    if len(pushdown_keys) <= most_pushed:
        return version.rows.filter(F.col(column).isin(pushdown_keys))
    return null_safe_semi_join(version.rows, distinct_keys)


def lookup_key_set(version: TableVersion, keys: DataFrame) -> DataFrame:
    """Semi-join the table to `keys` from `materialize_distinct_keys`, scanning only partitions that can match."""
    return null_safe_semi_join(version.holding(keys).rows, keys)


def lookup_date_range(
    version: TableVersion, first: date, last: date | None = None
) -> DataFrame:
    """Return rows dated from `first` through `last` inclusive, pruning partitions outside that range."""
    time_col = F.col(version.table.layout.time)
    df = version.between(first, last or date.max).rows.filter(
        time_col >= timestamp_literal(first)
    )
    return df.filter(time_col < timestamp_literal(last + DAY)) if last else df
