"""Helpers for unions, null-safe joins and broadcast hints based on actual row counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.runtime import materialize

MAX_BROADCAST_KEYS = 1_000_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping one copy of each key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def with_broadcast_hint(
    keys: DataFrame, size: int, max_rows: int | None = None
) -> DataFrame:
    """Add a broadcast hint to `keys` if `size`, an upper bound on its row count, is within the threshold."""
    return (
        F.broadcast(keys)
        if size <= (MAX_BROADCAST_KEYS if max_rows is None else max_rows)
        else keys
    )


def broadcast_if_small(keys: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Count a materialized DataFrame of keys and broadcast it if small, to avoid shuffling the other side.

    An empty input is returned with `limit(0)`, so the optimizer may skip scanning the other side entirely.
    """
    row_count = keys.count()
    return (
        with_broadcast_hint(keys, row_count, max_rows) if row_count else keys.limit(0)
    )


def materialize_distinct_keys(
    keys: DataFrame, most_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Deduplicate and materialize a DataFrame of keys for use in `null_safe_semi_join`.

    Keys are materialized even when there are too many to broadcast: AQE only splits skewed keys in
    a join of two fresh shuffles, not in a join against the output of an aggregate.
    """
    return broadcast_if_small(materialize(keys.distinct()), most_broadcast)


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys` on all of its columns, using null-safe equality."""
    return null_safe_join(df, keys, keys.columns, "left_semi")
