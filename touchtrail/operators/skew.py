"""Data skew handling: detect keys with too many rows for one task, and special-case only those keys."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.operators.joins import null_safe_join, with_broadcast_hint
from touchtrail.runtime import materialize, get_shuffle_partitions

log = logging.getLogger(__name__)

MAX_ROWS_PER_WINDOW = 20_000
ROWS_PER_SALT = 250
SALTS_PER_TASK = 8
SALT_COLUMN = "_salt"

Transformation = Callable[[DataFrame], DataFrame]


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys with more than `threshold` rows and their `_rows` counts, or None if there are none.

    The result is materialized and counted, and gets a broadcast hint only if it is small enough.
    """
    skewed_keys = materialize(
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > threshold)
    )
    num_skewed = skewed_keys.count()
    log.info("%d values of %s have more than %d rows", num_skewed, keys, threshold)
    return with_broadcast_hint(skewed_keys, num_skewed) if num_skewed else None


def salt_skewed_keys(
    df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame | None:
    """Add a SALT_COLUMN that splits skewed keys into groups small enough for a window, and is null for other keys.

    Rows with the same key and `spread_by` value get the same salt. Returns None if no key is skewed.
    """
    skewed_keys = find_skewed_keys(df, keys, MAX_ROWS_PER_WINDOW)
    if skewed_keys is None:
        return None
    salt = F.pmod(F.xxhash64(spread_by), F.ceil(F.col("_rows") / MAX_ROWS_PER_WINDOW))
    return (
        null_safe_join(df, skewed_keys, keys, "left")
        .withColumn(SALT_COLUMN, salt)
        .drop("_rows")
    )


def transform_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Transformation,
    crowded: Transformation,
) -> DataFrame:
    """Apply `ordinary` to non-skewed keys and its skew-safe equivalent `crowded` to the rest, and union the results."""
    skewed_keys = find_skewed_keys(df, keys, MAX_ROWS_PER_WINDOW)
    if skewed_keys is None:
        return ordinary(df)
    non_skewed_rows, skewed_rows = (
        null_safe_join(df, skewed_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return ordinary(non_skewed_rows).unionByName(crowded(materialize(skewed_rows)))


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Inner-join `facts`, which may be skewed on `key`, to a `dimension` with a bounded number of rows per key.

    Adaptive query execution (AQE) detects skew from a join's input size, not its output fan-out. The facts of
    each skewed key are therefore salted by their `spread_by` column, and the matching dimension rows are
    replicated to every salt. The salt count is capped, since more salts do not help once a key spans every task.
    """
    rows_per_salt = rows_per_salt or ROWS_PER_SALT
    skewed_keys = find_skewed_keys(facts, [key], rows_per_salt)
    if skewed_keys is None:
        return facts.join(dimension, key)
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    num_salts = F.least(
        F.coalesce(F.ceil(F.col("_rows") / rows_per_salt), F.lit(1)),
        F.lit(SALTS_PER_TASK * num_partitions),
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys, key, "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_rows")
        )

    # Without an explicit partition count, AQE would coalesce the small partitions and undo the salting.
    salted_facts = with_salt(
        facts, F.pmod(F.xxhash64(spread_by), num_salts)
    ).repartition(num_partitions, key, SALT_COLUMN)
    replicated_dimension = with_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(
        replicated_dimension.hint("merge"), [key, SALT_COLUMN]
    ).drop(SALT_COLUMN)
