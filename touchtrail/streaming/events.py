"""Streaming jobs that ingest web events, monitor their arrival delay and aggregate campaign traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchtrail.functions.identity import visitor_id
from touchtrail.functions.text import is_non_empty
from touchtrail.functions.times import (
    HOUR,
    calendar_date,
    seconds_between,
    shift_timestamp,
)
from touchtrail.operators.joins import (
    null_safe_semi_join,
    materialize_distinct_keys,
    union_by_name,
)
from touchtrail.operators.landing import get_rejected_rows
from touchtrail.operators.sessions import BASE_EVENT_COLUMNS
from touchtrail.operators.site import FORM_SUBMIT
from touchtrail.runtime import run_concurrently
from touchtrail.schemas import (
    LONG,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    WEB_EVENTS,
    make_schema,
)
from touchtrail.settings import Settings
from touchtrail.sources.tables import TableLayout, TableVersion
from touchtrail.streaming.job import MicroBatch, StreamJob
from touchtrail.warehouse.store import EVENT_TABLE, Warehouse, build_landing_layout
from touchtrail.warehouse.updates import append_new_events

DELAYS_LAYOUT = TableLayout(
    make_schema(
        event_date=DATE,
        arrival=STRING,
        events=LONG,
        visitors=LONG,
        max_delay_seconds=DOUBLE,
    )
)
TRAFFIC_LAYOUT = TableLayout(
    make_schema(
        window_start=TIMESTAMP,
        utm_campaign=STRING,
        events=LONG,
        form_submits=LONG,
        visitors=LONG,
    ),
    time="window_start",
    period="week",
    sort_by=("window_start", "utm_campaign"),
)


class EventLanding(StreamJob):
    """Appends deduplicated events to the landing table of the warehouse in `folder`.

    Events are deduplicated against the table itself, so duplicates are dropped however late they arrive,
    even if the checkpoint is lost or a batch load wrote the original.
    """

    feeds = {WEB_EVENTS: WEB_EVENTS.schema.names}

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        super().__init__(spark, folder, settings)
        warehouse = Warehouse(spark, folder)
        self.events = warehouse.table(EVENT_TABLE)
        self.rejects = warehouse.rejects(WEB_EVENTS)

    def process(self, batch: MicroBatch) -> list[TableVersion]:
        return [
            batch.base(self.rejects).adding(get_rejected_rows(batch.rows, WEB_EVENTS)),
            append_new_events(
                batch.base(self.events), batch.rows, batch.settings.cutoff
            ),
        ]

    def result(self) -> DataFrame:
        return self.events.read()


class LateEvents(StreamJob):
    """Routes events that arrive more than one session gap late to a separate table, and aggregates delays per day."""

    feeds = {WEB_EVENTS: WEB_EVENTS.schema.names}

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        super().__init__(spark, folder, settings)
        self.seen = self.table(
            "event_arrivals",
            build_landing_layout(WEB_EVENTS, (*BASE_EVENT_COLUMNS, "loaded_at")),
        )
        self.repairs = self.table("late_events", build_landing_layout(WEB_EVENTS))
        self.delays = self.table("daily_delays", DELAYS_LAYOUT)

    def process(self, batch: MicroBatch) -> list[TableVersion]:
        delay = seconds_between("event_timestamp", "loaded_at")
        arrival_status = (
            F.when(delay.isNull(), "unknown")
            .when(delay < 0, "ahead")
            .when(delay <= batch.settings.session_gap.total_seconds(), "on_time")
            .otherwise("late")
        )
        prev_seen = batch.base(self.seen)
        seen, late_events = run_concurrently(
            self.spark,
            lambda: append_new_events(prev_seen, batch.rows, batch.settings.cutoff),
            lambda: append_new_events(
                batch.base(self.repairs),
                batch.rows.filter(arrival_status == "late"),
                batch.settings.cutoff,
            ),
        )
        affected_dates = seen.not_in(prev_seen).periods
        updated_delays = (
            seen.only(affected_dates)
            .rows.groupBy(
                calendar_date("event_timestamp").alias("event_date"),
                arrival_status.alias("arrival"),
            )
            .agg(
                F.count("*").alias("events"),
                F.count_distinct(visitor_id()).alias("visitors"),
                F.max(delay).alias("max_delay_seconds"),
            )
        )
        delays = batch.base(self.delays)
        unchanged_delays = delays.rows.filter(~F.col("event_date").isin(affected_dates))
        return [
            delays.emptied().adding(
                union_by_name(unchanged_delays, updated_delays).repartition(1)
            ),
            late_events,
            seen,
        ]

    def result(self) -> DataFrame:
        return self.delays.read()


class CampaignTraffic(StreamJob):
    """Counts events, form submissions and exact distinct visitors per campaign in sliding one-hour windows.

    Only the windows that receive new events are recomputed, regardless of their age.
    """

    feeds = {WEB_EVENTS: (*BASE_EVENT_COLUMNS, "event_type", "utm_campaign")}

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        super().__init__(spark, folder, settings)
        self.seen = self.table(
            "campaign_events", build_landing_layout(WEB_EVENTS, self.feeds[WEB_EVENTS])
        )
        self.traffic = self.table("campaign_traffic", TRAFFIC_LAYOUT)

    def process(self, batch: MicroBatch) -> list[TableVersion]:
        prev_seen = batch.base(self.seen)
        seen = append_new_events(
            prev_seen,
            batch.rows.filter(is_non_empty("utm_campaign")),
            batch.settings.cutoff,
        )
        key_cols = list(TRAFFIC_LAYOUT.sort_by)
        affected_windows = materialize_distinct_keys(
            _assign_sliding_windows(seen.not_in(prev_seen).rows).select(key_cols)
        )
        window_bounds = F.array("window_start", shift_timestamp("window_start", HOUR))
        candidate_events = seen.holding(
            affected_windows.select(F.explode(window_bounds).alias(WEB_EVENTS.time))
        ).rows
        updated_traffic = (
            null_safe_semi_join(
                _assign_sliding_windows(candidate_events), affected_windows
            )
            .groupBy(key_cols)
            .agg(
                F.count("*").alias("events"),
                F.count_if(F.col("event_type") == FORM_SUBMIT).alias("form_submits"),
                F.count_distinct(visitor_id()).alias("visitors"),
            )
        )
        return [
            batch.base(self.traffic).replacing(
                affected_windows, updated_traffic, key_cols
            ),
            seen,
        ]

    def result(self) -> DataFrame:
        return self.traffic.read()


def _assign_sliding_windows(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "window_start", F.window("event_timestamp", "1 hour", "15 minutes")["start"]
    )
