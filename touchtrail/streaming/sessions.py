"""Incremental sessionization of the event stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchtrail.functions.times import DAY, timestamp_literal, shift_timestamp
from touchtrail.operators.joins import (
    materialize_distinct_keys,
    null_safe_join,
    union_by_name,
)
from touchtrail.operators.sessions import (
    BASE_EVENT_COLUMNS,
    SESSION_INPUTS,
    SESSION_KEY,
    SESSION_INTERVAL_COLUMNS,
    Measure,
    build_partial_sessions,
    with_derived_session_columns,
    merge_partial_sessions,
    session_measures,
    get_session_pages,
    with_page_counts,
    with_visitor_id,
)
from touchtrail.runtime import create_empty_df, materialize, run_concurrently
from touchtrail.schemas import (
    SESSIONS_SCHEMA,
    STRING,
    TIMESTAMP,
    WEB_EVENTS,
    make_schema,
)
from touchtrail.settings import Settings
from touchtrail.sources.tables import TableLayout, TableVersion
from touchtrail.streaming.job import MicroBatch, StreamJob
from touchtrail.warehouse.lookups import lookup_key_set
from touchtrail.warehouse.store import build_landing_layout
from touchtrail.warehouse.updates import append_new_events

# A late session would renumber all subsequent ones, so live sessions are keyed by visitor and start time instead.
LIVE_SESSION_COLUMNS = [
    name
    for name in SESSIONS_SCHEMA.names
    if name not in ("session_id", "session_number")
]

SESSION_PAGES_LAYOUT = TableLayout(
    make_schema(
        visitor_id=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        page_url=STRING,
    ),
    time="session_end",
    period="week",
    sort_by=(*SESSION_KEY, "page_url"),
    bucket_by="visitor_id",
)


class LiveSessions(StreamJob):
    """Merges new events into stored sessions within the session gap; open sessions are stored like closed ones.

    Each stored session keeps its partial aggregates, and its distinct pages are stored in a separate table.
    Old events are therefore never reaggregated, even for a kiosk whose session never ends. Both tables are
    partitioned by session end, which keeps open sessions in the latest partitions, and bucketed by visitor.
    A batch reads and rewrites only its visitors' buckets, and shuffles only those visitors' sessions.
    """

    feeds = {WEB_EVENTS: (*BASE_EVENT_COLUMNS, *SESSION_INPUTS)}

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        super().__init__(spark, folder, settings)
        self.measures = session_measures(LIVE_SESSION_COLUMNS)
        self.seen = self.table(
            "session_events", build_landing_layout(WEB_EVENTS, self.feeds[WEB_EVENTS])
        )
        self.pages = self.table("session_pages", SESSION_PAGES_LAYOUT)
        partial_schema = self._pieces(
            with_visitor_id(create_empty_df(spark, WEB_EVENTS.schema), settings)
        ).schema
        state_fields = [
            field for field in partial_schema if field.name not in LIVE_SESSION_COLUMNS
        ]
        schema = StructType(
            [SESSIONS_SCHEMA[name] for name in LIVE_SESSION_COLUMNS] + state_fields
        )
        self.sessions = self.table(
            "live_sessions",
            replace(SESSION_PAGES_LAYOUT, schema=schema, sort_by=SESSION_KEY),
        )

    def process(self, batch: MicroBatch) -> list[TableVersion]:
        settings = batch.settings
        prev_seen = batch.base(self.seen)
        seen = append_new_events(prev_seen, batch.rows, settings.cutoff)
        new_events = seen.not_in(prev_seen)
        if not new_events.folders:
            return [seen]
        events = with_visitor_id(new_events.rows, settings)
        state_cutoff = settings.cutoff - settings.session_gap - DAY
        sessions, pages = (
            batch.base(table).between(state_cutoff)
            for table in (self.sessions, self.pages)
        )
        visitor_ids = materialize_distinct_keys(events.select("visitor_id"))
        candidate_sessions, candidate_pages = (
            self._within_reach(version, new_events, visitor_ids)
            for version in (sessions, pages)
        )

        merged_sessions = materialize(
            self._fuse(candidate_sessions, self._pieces(events))
        )
        session_mapping = merged_sessions.select(
            "visitor_id",
            F.struct(*SESSION_INTERVAL_COLUMNS).alias("successor"),
            F.inline("absorbed"),
        )
        stale_sessions = session_mapping.select(*SESSION_INTERVAL_COLUMNS)
        remapped_pages = null_safe_join(
            candidate_pages, session_mapping.drop("session_end"), SESSION_KEY
        )
        merged_pages = materialize(
            union_by_name(
                get_session_pages(events, merged_sessions),
                remapped_pages.select("successor.*", "page_url"),
            ).distinct()
        )
        updated_sessions = with_page_counts(
            with_derived_session_columns(merged_sessions, settings), merged_pages
        )
        drafts = run_concurrently(
            self.spark,
            lambda: sessions.replacing(stale_sessions, updated_sessions, SESSION_KEY),
            lambda: pages.replacing(stale_sessions, merged_pages, SESSION_KEY),
        )
        return [*drafts, seen]

    def result(self) -> DataFrame:
        return self.sessions.read().select(LIVE_SESSION_COLUMNS)

    def _pieces(self, events: DataFrame) -> DataFrame:
        return build_partial_sessions(events, self.settings.session_gap, self.measures)

    def _within_reach(
        self, version: TableVersion, new_events: TableVersion, visitor_ids: DataFrame
    ) -> DataFrame:
        """Return the stored rows for `visitor_ids` whose session is within one gap of the new events' date range."""
        gap = self.settings.session_gap
        min_date = min(new_events.periods)
        max_date = max(new_events.periods)
        return lookup_key_set(
            version.between(min_date - gap - DAY), visitor_ids
        ).filter(
            (F.col("session_end") >= shift_timestamp(timestamp_literal(min_date), -gap))
            & (
                F.col("session_start")
                <= shift_timestamp(timestamp_literal(max_date), DAY + gap)
            )
        )

    def _fuse(
        self, stored_sessions: DataFrame, partial_sessions: DataFrame
    ) -> DataFrame:
        """Return the merged sessions that contain new events, with the stored intervals they replace in `absorbed`."""
        absorbed_intervals = Measure(
            F.collect_list, F.struct("session_start", "session_end")
        )
        has_new_events = Measure(F.max, F.lit(True))
        combined_sessions = union_by_name(
            stored_sessions.withColumn("absorbed", absorbed_intervals.value),
            partial_sessions.withColumn("grew", has_new_events.value),
        )
        measures = {
            **self.measures,
            "absorbed": absorbed_intervals,
            "grew": has_new_events,
        }
        return merge_partial_sessions(
            combined_sessions, F.lit(self.settings.session_gap), measures
        ).filter("grew")
