"""Read raw feeds and conform them to their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NullType, StructType, TimestampType

from touchtrail.functions.times import DAY, timestamp_literal
from touchtrail.runtime import create_empty_df
from touchtrail.schemas import (
    AD_CAMPAIGNS_SCHEMA,
    AD_HOLDOUTS_SCHEMA,
    RAW_LINES_SCHEMA,
    TIMESTAMP,
    Feed,
)
from touchtrail.sources.files import Folder


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the input or has an incompatible type."""


def feed_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_feed(
    spark: SparkSession, folder: str, feed: Feed, load_time: date
) -> DataFrame:
    """Read all rows of a feed and conform them to its declared schema."""
    return conform_feed(
        spark.read.parquet(feed_path(folder, feed.name)), feed, load_time
    )


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    load_time: Column,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a feed's files as a stream. Defaults apply to columns missing from every file at stream startup."""
    path = feed_path(folder, feed.name)
    reader = spark.readStream.schema(feed.schema).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    source_columns = feed.schema.names
    if (
        spark.read.schema(feed.schema)
        .parquet(path, recursiveFileLookup=True)
        .inputFiles()
    ):
        source_columns = spark.read.parquet(
            path, recursiveFileLookup=True, mergeSchema=True
        ).columns
    defaults = {
        name: value
        for name, value in _column_defaults(load_time).items()
        if name not in source_columns
    }
    return reader.parquet(path).withColumns(defaults).select(feed.schema.names)


def read_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the campaign list provided by the ad platforms."""
    return conform_to_schema(
        spark.read.parquet(feed_path(folder, "ad_campaigns")),
        AD_CAMPAIGNS_SCHEMA,
        "ad_campaigns",
        {},
    )


def read_holdouts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ads withheld from control groups, or return an empty DataFrame if the table does not exist."""
    if not Folder(spark, folder).has("ad_holdouts.parquet"):
        return create_empty_df(spark, AD_HOLDOUTS_SCHEMA)
    return conform_to_schema(
        spark.read.parquet(feed_path(folder, "ad_holdouts")),
        AD_HOLDOUTS_SCHEMA,
        "ad_holdouts",
        {},
    )


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read unparsed text lines with their line IDs."""
    return conform_to_schema(
        spark.read.parquet(feed_path(folder, name)), RAW_LINES_SCHEMA, name, {}
    )


def conform_feed(df: DataFrame, feed: Feed, load_time: date) -> DataFrame:
    """Conform a DataFrame from any source to a feed's schema.

    Defaults apply only to columns missing from the source. Nulls in existing columns are preserved.
    """
    return conform_to_schema(
        df, feed.schema, feed.name, _column_defaults(timestamp_literal(load_time))
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, name: str, defaults: Mapping[str, Column]
) -> DataFrame:
    """Select the schema's columns by name, reporting all missing columns and type mismatches in one error."""
    actual_types = {c.name: c.dataType for c in df.schema}
    column_exprs, errors = {}, []
    for field in schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None and field.name in defaults:
            column_exprs[field.name] = defaults[field.name]
        elif actual_type is None:
            errors.append(f"{field.name} is absent")
        elif actual_type.simpleString() == field.dataType.simpleString():
            continue
        elif _is_compatible_type(actual_type, field.dataType):
            column_exprs[field.name] = F.col(field.name).cast(field.dataType)
        else:
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"{name}: {'; '.join(errors)}")
    return df.withColumns(column_exprs).select(schema.names)


def delivered_by(day: date) -> Column:
    """Return a predicate for rows loaded by the end of `day`. Rows with a null `loaded_at` always match."""
    return F.col("loaded_at").isNull() | (
        F.col("loaded_at") < timestamp_literal(day + DAY)
    )


def _column_defaults(load_time: Column) -> dict[str, Column]:
    return {"loaded_at": load_time, "was_clicked": F.lit(False)}


def _is_compatible_type(actual_type: DataType, expected_type: DataType) -> bool:
    """Return whether a type mismatch is a common variation between Parquet writers."""
    return (
        isinstance(actual_type, NullType)
        or (isinstance(actual_type, TimestampType) and expected_type == TIMESTAMP)
        or (
            isinstance(actual_type, DecimalType)
            and isinstance(expected_type, DecimalType)
        )
    )
