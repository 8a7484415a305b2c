"""Daily spend against budget, updated incrementally from the impression stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchtrail.functions.metrics import sum_cost, total
from touchtrail.functions.times import calendar_date
from touchtrail.operators.joins import union_by_name
from touchtrail.schemas import (
    AD_IMPRESSIONS,
    COST_TOTAL,
    LONG,
    DATE,
    BOOLEAN,
    STRING,
    VALUE,
    make_schema,
)
from touchtrail.settings import Settings
from touchtrail.sources.feeds import read_campaigns
from touchtrail.sources.tables import TableLayout, TableVersion
from touchtrail.streaming.job import MicroBatch, StreamJob
from touchtrail.warehouse.store import build_landing_layout
from touchtrail.warehouse.updates import upsert

BILLED_IMPRESSIONS_LAYOUT = build_landing_layout(
    AD_IMPRESSIONS,
    (
        "impression_id",
        "campaign_id",
        "impression_timestamp",
        "impression_cost",
        "was_clicked",
        "loaded_at",
    ),
)
PACING_LAYOUT = TableLayout(
    make_schema(
        campaign_id=STRING,
        spend_date=DATE,
        impressions=LONG,
        click_count=LONG,
        spend=COST_TOTAL,
        daily_budget=VALUE,
        over_budget=BOOLEAN,
    )
)


class BudgetPacing(StreamJob):
    """Adds the latest version of each impression to daily campaign totals, and retracts the version it replaces.

    Budgets are reloaded from the campaign list in `campaign_folder` for every batch.
    """

    feeds = {AD_IMPRESSIONS: BILLED_IMPRESSIONS_LAYOUT.schema.names}

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings, campaign_folder: str
    ) -> None:
        super().__init__(spark, folder, settings)
        self.campaign_folder = campaign_folder
        self.billed = self.table("billed_impressions", BILLED_IMPRESSIONS_LAYOUT)
        self.pacing = self.table("budget_pacing", PACING_LAYOUT)

    def process(self, batch: MicroBatch) -> list[TableVersion]:
        changes = upsert(
            batch.base(self.billed), batch.rows, AD_IMPRESSIONS, batch.settings.cutoff
        )
        pacing = batch.base(self.pacing)
        budgets = read_campaigns(self.spark, self.campaign_folder).select(
            "campaign_id", "daily_budget"
        )
        totals = (
            union_by_name(
                pacing.rows,
                _to_pacing_deltas(changes.added, 1),
                _to_pacing_deltas(changes.removed, -1),
            )
            .groupBy("campaign_id", "spend_date")
            .agg(
                F.sum("impressions").alias("impressions"),
                total("click_count").alias("click_count"),
                sum_cost("spend").alias("spend"),
            )
            .filter(
                (F.col("impressions") > 0)
                & (F.col("spend_date") >= batch.settings.cutoff)
            )
            .join(budgets, "campaign_id", "left")
            .withColumn("over_budget", F.col("spend") > F.col("daily_budget"))
        )
        return [pacing.emptied().adding(totals), changes.draft]

    def result(self) -> DataFrame:
        return self.pacing.read()


def _to_pacing_deltas(impressions: DataFrame, sign: int) -> DataFrame:
    return impressions.select(
        "campaign_id",
        calendar_date("impression_timestamp").alias("spend_date"),
        F.lit(sign).alias("impressions"),
        F.when(F.col("was_clicked"), sign).alias("click_count"),
        (F.col("impression_cost") * sign).alias("spend"),
    )
