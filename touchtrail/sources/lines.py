"""Parse event collector JSON lines and ad platform CSV exports into typed rows.

Both parsers take `line_id`, `received_at` and `body`, and return them with a `status` and the feed's columns.
The status is "accepted" or a rejection reason; feed columns are null for rejected lines. No line is dropped.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchtrail.runtime import map_concurrently, materialize
from touchtrail.schemas import (
    AD_IMPRESSIONS,
    COST,
    BOOLEAN,
    RAW_LINES_SCHEMA,
    STRING,
    TIMESTAMP,
    WEB_EVENTS,
    Feed,
    make_schema,
)
from touchtrail.sources.tables import TableLayout, Table

ACCEPTED = "accepted"
RAW_LINE_COLUMNS = tuple(RAW_LINES_SCHEMA.names)
QUARANTINE_SCHEMA = StructType([*RAW_LINES_SCHEMA, *make_schema(reason=STRING)])

# Spark casts accept whitespace, time zones, partial timestamps and "yes", so validate the exact format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_JSON_PATTERNS = {TIMESTAMP: f"{_DATE_PATTERN}T{_TIME_PATTERN}"}
_CSV_PATTERNS = {
    TIMESTAMP: f"{_DATE_PATTERN} {_TIME_PATTERN}",
    COST: r"-?\d{1,6}(\.\d{1,4})?",
    BOOLEAN: "(?i)true|false",
}

_CORRUPT_RECORD_COLUMN = "_unreadable"


def parse_collector_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON objects into web events, matching fields by name.

    A missing `loaded_at` defaults to `received_at`; an explicit null is preserved.
    """
    options = {
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parsed_df = lines.select(
        *RAW_LINE_COLUMNS,
        F.from_json("body", _string_schema(WEB_EVENTS.schema.names), options).alias(
            "fields"
        ),
    )
    is_malformed = (
        F.col("fields").isNull() | F.col("fields")[_CORRUPT_RECORD_COLUMN].isNotNull()
    )
    # Only lines with no `loaded_at` value are reparsed, to distinguish a missing field from an explicit null.
    is_loaded_at_missing = ~F.array_contains(F.json_object_keys("body"), "loaded_at")
    defaults = {"loaded_at": F.when(is_loaded_at_missing, F.col("received_at"))}
    return _validate(
        parsed_df,
        WEB_EVENTS,
        F.when(is_malformed, "malformed"),
        _JSON_PATTERNS,
        defaults,
    )


def parse_ad_export_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV records into ad impressions, matching fields by position.

    Empty fields become null, except `was_clicked`, which defaults to false. `loaded_at` is set to `received_at`.
    """
    csv_columns = [name for name in AD_IMPRESSIONS.schema.names if name != "loaded_at"]
    options = {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    fields = F.from_csv("body", _string_schema(csv_columns).simpleString(), options)
    parsed_df = lines.select(*RAW_LINE_COLUMNS, fields.alias("fields"))
    is_malformed = (
        F.col("body").isNull()
        | (F.col("body") == "")
        | F.col("fields")[_CORRUPT_RECORD_COLUMN].isNotNull()
    )
    rejection_reason = F.when(is_malformed, "malformed").when(
        F.col("fields")[csv_columns[0]] == csv_columns[0], "header"
    )
    defaults = {"was_clicked": F.lit(False), "loaded_at": F.col("received_at")}
    return _validate(
        parsed_df, AD_IMPRESSIONS, rejection_reason, _CSV_PATTERNS, defaults
    )


class IngestTables:
    """Output tables for parsed lines: typed accepted rows, and quarantined lines with their body and reason."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        self.spark = spark
        self.feed = feed
        accepted_schema = StructType([RAW_LINES_SCHEMA["line_id"], *feed.schema])
        self.accepted = Table(spark, f"{folder}/accepted", TableLayout(accepted_schema))
        self.quarantine = Table(
            spark, f"{folder}/quarantine", TableLayout(QUARANTINE_SCHEMA)
        )

    def store(self, parsed_df: DataFrame) -> None:
        """Overwrite both tables without a shuffle, parsing each line only once."""
        is_accepted = F.col("status") == ACCEPTED
        parsed_df = materialize(
            parsed_df.withColumn("body", F.when(~is_accepted, F.col("body")))
        )
        dfs_by_table = {
            self.accepted: parsed_df.filter(is_accepted),
            self.quarantine: parsed_df.filter(~is_accepted).withColumnRenamed(
                "status", "reason"
            ),
        }
        map_concurrently(
            self.spark, lambda table: table.overwrite(dfs_by_table[table]), dfs_by_table
        )

    def outcomes(self) -> DataFrame:
        """Return the status of every stored line, with parsed values for accepted lines."""
        accepted_df = self.accepted.read().withColumn("status", F.lit(ACCEPTED))
        rejected_df = self.quarantine.read().select(
            "line_id", F.col("reason").alias("status")
        )
        combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        return combined_df.select("line_id", "status", *self.feed.schema.names)


def _string_schema(names: list[str]) -> StructType:
    return make_schema(**dict.fromkeys([*names, _CORRUPT_RECORD_COLUMN], STRING))


def _validate(
    parsed_df: DataFrame,
    feed: Feed,
    rejection_reason: Column,
    patterns: Mapping,
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Cast the strings in `fields` to the feed's types and assign each line the first matching status."""
    values, bad_value_checks = {}, []
    for name in parsed_df.schema["fields"].dataType.names:
        if name == _CORRUPT_RECORD_COLUMN:
            continue
        raw_value = F.col("fields")[name]
        data_type = feed.schema[name].dataType
        values[name] = raw_value
        if data_type != STRING:
            values[name] = F.when(
                raw_value.rlike(rf"\A(?:{patterns[data_type]})\z"),
                raw_value.try_cast(data_type),
            )
            bad_value_checks.append(raw_value.isNotNull() & values[name].isNull())
    for name, default in defaults.items():
        values[name] = F.coalesce(values[name], default) if name in values else default
    status = (
        rejection_reason.when(reduce(or_, bad_value_checks), "bad_value")
        .when(
            reduce(or_, [values[name].isNull() for name in feed.required]),
            "missing_required",
        )
        .otherwise(ACCEPTED)
    )
    feed_columns = [
        F.when(F.col("status") == ACCEPTED, values[name]).alias(name)
        for name in feed.schema.names
    ]
    return parsed_df.withColumn("status", status).select(
        *RAW_LINE_COLUMNS, "status", *feed_columns
    )
