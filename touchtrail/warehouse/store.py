"""The six warehouse tables and their storage layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from touchtrail.functions.metrics import total
from touchtrail.operators.joins import union_by_name
from touchtrail.schemas import (
    AD_IMPRESSIONS,
    CAMPAIGN_REPORT_SCHEMA,
    CONVERSIONS,
    COST_TOTAL,
    LONG,
    FEEDS,
    JOURNEYS_SCHEMA,
    SESSIONS_SCHEMA,
    STRING,
    TIMESTAMP,
    WEB_EVENTS,
    Feed,
)
from touchtrail.settings import Settings
from touchtrail.sources.tables import TableLayout, Table


def get_landing_table_name(feed: Feed) -> str:
    return f"landing_{feed.name}"


def build_landing_layout(
    feed: Feed, columns: Sequence[str] | None = None
) -> TableLayout:
    """Build the layout of a feed's landing table, optionally with a subset of its columns.

    Daily partitions let retention drop whole directories; conversions are small enough to partition by week.
    Sorting by time keeps a visit's events in one file, so they are partially aggregated before any shuffle.
    A restatement can affect any date, so feeds with restatements are also bucketed by key.
    """
    schema = StructType([feed.schema[name] for name in columns or feed.schema.names])
    period = "week" if feed is CONVERSIONS else "day"
    return TableLayout(
        schema,
        feed.time,
        period,
        (feed.time, feed.key),
        bucket_by=feed.key if feed.restated else None,
    )


EVENT_TABLE = get_landing_table_name(WEB_EVENTS)
IMPRESSION_TABLE = get_landing_table_name(AD_IMPRESSIONS)
CONVERSION_TABLE = get_landing_table_name(CONVERSIONS)
SESSION_TABLE = "processed_sessions"
JOURNEY_TABLE = "customer_journeys"
REPORT_TABLE = "campaign_roi"

# Data skipping replaces indexes: time columns and bucket keys prune partitions, sort columns prune row groups
# and pages by min/max statistics, and ID columns prune row groups by Bloom filter.
LAYOUTS = {
    **{get_landing_table_name(feed): build_landing_layout(feed) for feed in FEEDS},
    SESSION_TABLE: TableLayout(
        SESSIONS_SCHEMA,
        time="session_start",
        period="week",
        sort_by=("first_touch_campaign", "visitor_id"),
        bloom_filters=("visitor_id", "user_id"),
        bucket_by="visitor_id",
        bucket_twins=("user_id",),
    ),
    JOURNEY_TABLE: TableLayout(
        JOURNEYS_SCHEMA,
        time="conversion_timestamp",
        period="week",
        sort_by=(
            "touchpoint_source",
            "touchpoint_campaign",
            "touchpoint_position",
            "conversion_id",
        ),
        bloom_filters=("conversion_id",),
        bucket_by="conversion_id",
    ),
    REPORT_TABLE: TableLayout(
        CAMPAIGN_REPORT_SCHEMA, sort_by=("performance_tier", "source", "campaign_name")
    ),
}


class Warehouse:
    """Access to the warehouse tables stored under a base path."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.folder = str(base_path).rstrip("/")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", LAYOUTS[name])

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def settings_of(self, name: str) -> Settings | None:
        """Return the settings a table was last built or updated with, or None if they were not recorded."""
        settings_json = self.table(name).current().notes.get("settings")
        return settings_json and Settings.from_json(settings_json)

    def rejects(self, feed: Feed) -> Table:
        """Return the quarantine table for feed rows that are missing a required value."""
        schema = StructType([*feed.schema, StructField("missing_columns", STRING)])
        return Table(
            self.spark, f"{self.folder}/rejected_{feed.name}", TableLayout(schema)
        )

    def control_totals(self) -> DataFrame:
        """Return each table's row count, control total, time range and run number for load reconciliation."""
        control_exprs = {
            EVENT_TABLE: F.count_distinct("anonymous_id"),
            IMPRESSION_TABLE: total("impression_cost"),
            CONVERSION_TABLE: total("conversion_value"),
            SESSION_TABLE: total("event_count"),
            JOURNEY_TABLE: total("ad_cost_at_touchpoint"),
            REPORT_TABLE: total("total_ad_spend"),
        }
        summaries = []
        for name, control_expr in control_exprs.items():
            version = self.table(name).current()
            time_col = LAYOUTS[name].time or F.lit(None).cast(TIMESTAMP)
            summaries.append(
                version.rows.agg(
                    F.lit(name).alias("table_name"),
                    F.lit(version.notes.get("run")).cast(LONG).alias("built_in_run"),
                    F.count("*").alias("row_count"),
                    control_expr.cast(COST_TOTAL).alias("control_total"),
                    F.min(time_col).alias("earliest"),
                    F.max(time_col).alias("latest"),
                )
            )
        return union_by_name(*summaries)
