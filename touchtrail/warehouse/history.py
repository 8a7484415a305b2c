"""Point-in-time campaign reports, each built from the data available at the end of its report date."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from touchtrail.operators.joins import union_by_name
from touchtrail.runtime import map_concurrently, materialize
from touchtrail.schemas import CAMPAIGN_REPORT_SCHEMA, DATE
from touchtrail.settings import Settings
from touchtrail.sources.tables import TableLayout, Table
from touchtrail.warehouse.layers import FeedLayers

HISTORY_LAYOUT = TableLayout(
    StructType([StructField("report_date", DATE), *CAMPAIGN_REPORT_SCHEMA]),
    time="report_date",
    sort_by=("campaign_name",),
)


def get_history_table(spark: SparkSession, base_path: str) -> Table:
    return Table(spark, f"{base_path}/campaign_roi_history", HISTORY_LAYOUT)


def backfill(
    table: Table, source: str, report_dates: Collection[date], settings: Settings
) -> None:
    """Rebuild the reports for `report_dates` from the raw feeds, leaving other dates in `table` unchanged."""
    days = sorted(set(report_dates))
    if not days:
        return

    def build_report_as_of(day: date) -> DataFrame:
        layers = FeedLayers(
            table.spark, source, replace(settings, as_of=day), known_on=day
        )
        return materialize(layers.report().withColumn("report_date", F.lit(day)))

    reports = map_concurrently(table.spark, build_report_as_of, days)
    table.current().without(days).adding(union_by_name(*reports)).publish(
        rebuilt=[str(day) for day in days]
    )
