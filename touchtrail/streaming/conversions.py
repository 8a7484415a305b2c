"""Streaming jobs that attribute conversions to sessions and match them with prior ad impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchtrail.functions.credit import MODELS
from touchtrail.functions.times import DAY, calendar_date, shift_timestamp
from touchtrail.operators.exposure import (
    explode_impression_viewers,
    explode_conversion_viewers,
    summarize_exposure,
)
from touchtrail.operators.joins import (
    null_safe_semi_join,
    materialize_distinct_keys,
    union_by_name,
)
from touchtrail.operators.journeys import (
    CONVERSION_FACT_COLUMNS,
    explode_visitor_ids,
    credit_touchpoints,
    match_touchpoints,
)
from touchtrail.operators.landing import admitted
from touchtrail.runtime import map_concurrently, materialize
from touchtrail.schemas import (
    AD_IMPRESSIONS,
    CONVERSIONS,
    LONG,
    JOURNEYS_SCHEMA,
    STRING,
    TIMESTAMP,
    make_schema,
)
from touchtrail.settings import Settings
from touchtrail.sources.tables import TableLayout, Table, TableVersion
from touchtrail.streaming.job import MicroBatch, StreamJob
from touchtrail.warehouse.lookups import lookup_key_set
from touchtrail.warehouse.updates import upsert

CREDIT_COLUMNS = [
    "conversion_id",
    "session_id",
    "conversion_value",
    "touchpoint_campaign",
    "touchpoint_position",
    "total_touchpoints",
    *(model.value for model in MODELS),
    "touchpoint_role",
]


def _conversion_layout(schema: StructType) -> TableLayout:
    return TableLayout(
        schema,
        "conversion_timestamp",
        "week",
        sort_by=("conversion_id",),
        bucket_by="conversion_id",
    )


CURRENT_CONVERSIONS_LAYOUT = _conversion_layout(
    StructType(
        [
            CONVERSIONS.schema[name]
            for name in (
                *CONVERSION_FACT_COLUMNS,
                "user_id",
                "anonymous_id",
                "loaded_at",
            )
        ]
    )
)
CREDITS_LAYOUT = _conversion_layout(
    StructType(
        [JOURNEYS_SCHEMA[name] for name in (*CREDIT_COLUMNS, "conversion_timestamp")]
    )
)
CONVERSION_VIEWERS_LAYOUT = _conversion_layout(
    make_schema(conversion_id=STRING, viewer=STRING, conversion_timestamp=TIMESTAMP)
)
EXPOSURE_LAYOUT = _conversion_layout(
    make_schema(
        conversion_id=STRING,
        impressions=LONG,
        campaigns=LONG,
        first_impression_at=TIMESTAMP,
        last_impression_at=TIMESTAMP,
        conversion_timestamp=TIMESTAMP,
    )
)
IMPRESSION_VIEWERS_LAYOUT = TableLayout(
    make_schema(
        impression_id=STRING,
        viewer=STRING,
        campaign_id=STRING,
        impression_timestamp=TIMESTAMP,
    ),
    time="impression_timestamp",
    sort_by=("viewer", "impression_id"),
    bucket_by="viewer",
)


class ConversionCredit(StreamJob):
    """Attributes each conversion to the stored sessions, and replaces its journey when it is restated."""

    feeds = {CONVERSIONS: CURRENT_CONVERSIONS_LAYOUT.schema.names}

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings, sessions: Table
    ) -> None:
        super().__init__(spark, folder, settings)
        self.sessions = sessions
        self.current = self.table("credited_conversions", CURRENT_CONVERSIONS_LAYOUT)
        self.credits = self.table("conversion_credit", CREDITS_LAYOUT)

    def process(self, batch: MicroBatch) -> list[TableVersion]:
        settings = batch.settings
        changes = upsert(
            batch.base(self.current), batch.rows, CONVERSIONS, settings.cutoff
        )
        visitor_ids = materialize_distinct_keys(
            explode_visitor_ids(changes.added).select("visitor_id")
        )
        touchpoints = match_touchpoints(
            changes.added,
            lookup_key_set(self.sessions.current(), visitor_ids),
            settings,
        )
        journeys = credit_touchpoints(touchpoints, settings)
        return [
            batch.base(self.credits).replacing(
                changes.removed, journeys, ["conversion_id"]
            ),
            changes.draft,
        ]

    def result(self) -> DataFrame:
        return self.credits.read().select(CREDIT_COLUMNS)


class ConversionExposure(StreamJob):
    """Joins conversions to the impressions of the preceding 24 hours, regardless of arrival order.

    Both streams are appended to narrow state tables. Each batch computes exposure for its own conversions, and
    recomputes it for earlier ones whose viewer has new impressions on the same or the previous day.
    """

    feeds = {
        CONVERSIONS: (*CONVERSIONS.required, "anonymous_id", "user_id"),
        AD_IMPRESSIONS: (*AD_IMPRESSIONS.required, "anonymous_id"),
    }

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        super().__init__(spark, folder, settings)
        self.claims = self.table("conversion_claims", CONVERSION_VIEWERS_LAYOUT)
        self.sightings = self.table("ad_sightings", IMPRESSION_VIEWERS_LAYOUT)
        self.exposure = self.table("conversion_exposure", EXPOSURE_LAYOUT)

    def process(self, batch: MicroBatch) -> list[TableVersion]:
        cutoff = batch.settings.cutoff
        new_rows = {
            self.claims: explode_conversion_viewers(
                admitted(batch.rows, CONVERSIONS, cutoff)
            ),
            self.sightings: explode_impression_viewers(
                admitted(batch.rows, AD_IMPRESSIONS, cutoff)
            ),
        }
        conversions, impressions = map_concurrently(
            self.spark,
            lambda table: batch.base(table).between(cutoff).adding(new_rows[table]),
            new_rows,
        )

        impression_date = calendar_date("impression_timestamp")
        conversion_date = calendar_date("conversion_timestamp")
        viewer_days = materialize_distinct_keys(
            new_rows[self.sightings].select(
                "viewer",
                F.explode(F.array(impression_date, impression_date + 1)).alias("day"),
            )
        )
        candidate_conversions = conversions.holding(
            viewer_days.select(F.col("day").alias(CONVERSION_VIEWERS_LAYOUT.time))
        ).rows
        matched_conversions = null_safe_semi_join(
            candidate_conversions.withColumn("day", conversion_date), viewer_days
        )
        affected_ids = materialize_distinct_keys(
            union_by_name(new_rows[self.claims], matched_conversions).select(
                "conversion_id"
            )
        )
        affected_conversions = materialize(lookup_key_set(conversions, affected_ids))

        lookback_bounds = F.array(
            shift_timestamp("conversion_timestamp", -DAY), "conversion_timestamp"
        )
        candidate_impressions = impressions.holding(
            affected_conversions.select(
                "viewer",
                F.explode(lookback_bounds).alias(IMPRESSION_VIEWERS_LAYOUT.time),
            )
        )
        updated_exposure = summarize_exposure(
            affected_conversions, candidate_impressions.rows, DAY
        )
        prev_exposure = batch.base(self.exposure).between(cutoff)
        # Each exposure row is partitioned by the timestamp of one of its conversion-viewer rows.
        stale_exposure = materialize(
            null_safe_semi_join(
                prev_exposure.holding(affected_conversions).rows, affected_ids
            )
        )
        return [
            prev_exposure.replacing(
                stale_exposure, updated_exposure, ["conversion_id"]
            ),
            conversions,
            impressions,
        ]

    def result(self) -> DataFrame:
        return self.exposure.read().drop(EXPOSURE_LAYOUT.time)
