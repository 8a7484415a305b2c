"""Build landing tables from raw feeds: validate required columns, apply retention and deduplicate by key."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from touchtrail.functions.times import timestamp_literal
from touchtrail.schemas import Feed


def is_complete(feed: Feed) -> Column:
    return reduce(and_, [F.col(name).isNotNull() for name in feed.required])


def admitted(df: DataFrame, feed: Feed, cutoff: date) -> DataFrame:
    """Return complete rows dated on or after `cutoff`, including duplicates and older versions."""
    return df.filter(
        is_complete(feed) & (F.col(feed.time) >= timestamp_literal(cutoff))
    )


def get_rejected_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in `missing_columns`."""
    missing_cols = F.concat_ws(
        ",", *[F.when(F.col(name).isNull(), name) for name in feed.required]
    )
    return df.filter(~is_complete(feed)).withColumn("missing_columns", missing_cols)


def get_latest_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the most recently loaded row for each key, treating a null load time as the oldest.

    In both branches each task keeps one row per key before the shuffle (Spark plans a filter on the first
    row number as a partial group limit), so heavily duplicated keys do not cause skew.
    """
    if not feed.restated:
        return df.distinct()
    recency_window = Window.partitionBy(feed.key).orderBy(
        F.desc_nulls_last("loaded_at")
    )
    return (
        df.withColumn("_age", F.row_number().over(recency_window))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def build_landing_table(df: DataFrame, feed: Feed, cutoff: date) -> DataFrame:
    """Build a feed's landing table. If a newer version of a record is rejected, the older one is kept."""
    return get_latest_records(admitted(df, feed, cutoff), feed)


def audit_constraints(df: DataFrame, feed: Feed, cutoff: date) -> DataFrame:
    """Count the raw rows that violate each landing table constraint, in one pass over the feed.

    Only counters and 64-bit row hashes are shuffled per key, not full rows. Hashes are compared only within
    a key, so each conflict has a 2^-64 chance of being missed, regardless of feed size.
    """
    row_rules = {
        **{("missing", name): F.col(name).isNull() for name in feed.required},
        ("expired", feed.time): F.col(feed.time) < timestamp_literal(cutoff),
        **{
            ("too_long", name): F.length(name) > max_length
            for name, max_length in feed.widths.items()
        },
    }
    # xxhash64 skips nulls, so hash a null flag per column too; arrays are serialized to JSON to keep null elements.
    hash_cols = [
        (
            F.to_json(field.name)
            if isinstance(field.dataType, ArrayType)
            else F.col(field.name)
        )
        for field in feed.schema
    ]
    row_hash = F.xxhash64(*hash_cols, *[col.isNull() for col in hash_cols])
    violation_flags = {
        f"rule_{index}": condition for index, condition in enumerate(row_rules.values())
    }
    key_stats = (
        df.withColumns({"digest": row_hash, **violation_flags})
        .groupBy(feed.key)
        .agg(
            F.count("*").alias("rows"),
            (F.min("digest") != F.max("digest")).alias("conflicting"),
            *[F.count_if(flag).alias(flag) for flag in violation_flags],
        )
    )
    violation_counts = {
        **{rule: F.sum(flag) for rule, flag in zip(row_rules, violation_flags)},
        ("repeated_key", feed.key): F.sum("rows") - F.count("*"),
        ("conflicting_key", feed.key): F.count_if("conflicting"),
    }
    findings = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(name).alias("column_name"),
            count.alias("violations"),
        )
        for (rule, name), count in violation_counts.items()
    ]
    return (
        key_stats.agg(
            F.array(*findings).alias("findings"), F.sum("rows").alias("feed_rows")
        )
        .select(F.lit(feed.name).alias("feed"), F.inline("findings"), "feed_rows")
        .filter(F.col("violations") > 0)
    )
