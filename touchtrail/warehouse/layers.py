"""Read access to landing data, sessions and journeys, backed by warehouse tables or raw feeds."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window

from touchtrail.functions.credit import attribution_weights
from touchtrail.operators.campaigns import REPORT_INPUTS, build_report
from touchtrail.operators.journeys import (
    TOUCHPOINT_RENAMES,
    credit_touchpoints,
    match_touchpoints,
    with_ad_cost,
)
from touchtrail.operators.landing import admitted, get_latest_records
from touchtrail.operators.sessions import (
    BASE_EVENT_COLUMNS,
    FIRST_EVENT_COLUMNS,
    LAST_EVENT_COLUMNS,
    build_sessions,
    sessionize_events,
)
from touchtrail.runtime import materialize, make_unique_path
from touchtrail.schemas import (
    AD_IMPRESSIONS,
    CONVERSIONS,
    SESSIONS_SCHEMA,
    WEB_EVENTS,
    Feed,
)
from touchtrail.settings import DEFAULT_SETTINGS, Settings
from touchtrail.sources.feeds import (
    delivered_by,
    read_campaigns,
    read_feed,
    read_holdouts,
)
from touchtrail.sources.files import Journal
from touchtrail.sources.tables import Table
from touchtrail.warehouse.store import (
    JOURNEY_TABLE,
    REPORT_TABLE,
    SESSION_TABLE,
    Warehouse,
    get_landing_table_name,
)

BASE_SESSION_COLUMNS = (
    "session_id",
    "visitor_id",
    "user_id",
    "session_number",
    "session_start",
    "session_end",
)

# Session columns that are only correct if events are deduplicated first.
_EVENT_COUNT_COLUMNS = {"event_count", "engagement_level"}


class Layers(ABC):
    """Base class for reading data layers. Beyond IDs and timestamps, only requested columns are computed."""

    def __init__(self, spark: SparkSession, source: str, settings: Settings) -> None:
        self.spark = spark
        self.source = source
        self.settings = settings

    @abstractmethod
    def admitted(self, feed: Feed) -> DataFrame:
        """Return valid rows in the retention window. Callers must tolerate duplicates and superseded versions."""

    @abstractmethod
    def _once_each(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Deduplicate the output of `admitted` to one row per key."""

    def landed(self, feed: Feed) -> DataFrame:
        return self._once_each(self.admitted(feed), feed)

    def events(self, *columns: str) -> DataFrame:
        """Return landing events, pruning columns before deduplication."""
        projected_df = self.admitted(WEB_EVENTS).select(
            _deduplicate_columns(*BASE_EVENT_COLUMNS, *columns)
        )
        return self._once_each(projected_df, WEB_EVENTS)

    def impressions(self) -> DataFrame:
        return self.landed(AD_IMPRESSIONS)

    def conversions(self) -> DataFrame:
        return self.landed(CONVERSIONS)

    def campaigns(self) -> DataFrame:
        return read_campaigns(self.spark, self.source)

    def holdouts(self) -> DataFrame:
        return read_holdouts(self.spark, self.source)

    def sessions(self, *columns: str, reused: bool = False) -> DataFrame:
        """Return sessions. Set `reused` to materialize them if a plan reads them more than once.

        Events are only deduplicated when a requested column depends on event counts, to avoid shuffling every event.
        """
        column_mapping = FIRST_EVENT_COLUMNS | LAST_EVENT_COLUMNS
        input_columns = [
            column_mapping[name] for name in columns if name in column_mapping
        ]
        events = (
            self.events(*input_columns)
            if _EVENT_COUNT_COLUMNS & set(columns)
            else self.admitted(WEB_EVENTS)
        )
        sessions = sessionize_events(events, self.settings, columns).select(
            _deduplicate_columns(*BASE_SESSION_COLUMNS, *columns)
        )
        return materialize(sessions) if reused else sessions

    def session_table(self) -> Table:
        """Return a stored session table, writing one to the shared directory if none exists."""
        table = Warehouse(self.spark, make_unique_path(self.spark, "sessions")).table(
            SESSION_TABLE
        )
        table.overwrite(build_sessions(self.admitted(WEB_EVENTS), self.settings))
        return table

    def touchpoints(self, sessions: DataFrame) -> DataFrame:
        """Return the conversion-session pairs that make up journeys, in no particular order."""
        return match_touchpoints(self.conversions(), sessions, self.settings)

    def journeys(self, sessions: DataFrame) -> DataFrame:
        """Return journeys with attribution weights, credits and all columns of `sessions`, which must be unfiltered."""
        return credit_touchpoints(self.touchpoints(sessions), self.settings)

    def priced_journeys(self, sessions: DataFrame) -> DataFrame:
        """Return journeys with ad costs. `sessions` must be safe to read more than once."""
        sessions_with_cost = with_ad_cost(sessions, self.impressions())
        return self.journeys(
            sessions_with_cost.withColumnRenamed("ad_cost", "ad_cost_at_touchpoint")
        )

    def report(self) -> DataFrame:
        """Build the campaign report without writing its upstream tables."""
        sessions = self.sessions(*REPORT_INPUTS, reused=True)
        return build_report(self.priced_journeys(sessions), sessions, self.settings)


class FeedLayers(Layers):
    """Layers computed from raw feeds, optionally limited to rows delivered by the end of `known_on`."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        settings: Settings,
        known_on: date | None = None,
    ):
        super().__init__(spark, source, settings)
        self.known_on = known_on
        self._feeds: dict[Feed, DataFrame] = {}

    def delivered(self, feed: Feed) -> DataFrame:
        """Return the raw feed rows, before validation, retention filtering or deduplication."""
        if feed not in self._feeds:
            raw_df = read_feed(self.spark, self.source, feed, self.settings.as_of)
            self._feeds[feed] = (
                raw_df.filter(delivered_by(self.known_on)) if self.known_on else raw_df
            )
        return self._feeds[feed]

    def admitted(self, feed: Feed) -> DataFrame:
        return admitted(self.delivered(feed), feed, self.settings.cutoff)

    def _once_each(self, df: DataFrame, feed: Feed) -> DataFrame:
        return get_latest_records(df, feed)


class DataNotStoredError(ValueError):
    """Raised when a warehouse lacks the requested date range or a table built with the requested settings."""


class WarehouseLayers(Layers):
    """Layers read from a warehouse. A table is used if it and its upstream tables match the requested settings."""

    def __init__(self, warehouse: Warehouse, source: str, settings: Settings) -> None:
        super().__init__(warehouse.spark, source, settings)
        self.warehouse = warehouse
        sessions, journeys, report = map(
            warehouse.settings_of, (SESSION_TABLE, JOURNEY_TABLE, REPORT_TABLE)
        )
        self._sessions_fit = (
            sessions is not None and sessions.session_rules == settings.session_rules
        )
        self._journeys_fit = (
            self._sessions_fit
            and journeys
            and journeys.journey_rules == settings.journey_rules
        )
        self._report_fits = (
            self._journeys_fit
            and report
            and report.report_rules == settings.report_rules
        )

    def admitted(self, feed: Feed) -> DataFrame:
        name = get_landing_table_name(feed)
        requested = self.settings
        version = self.warehouse.table(name).current()
        stored = self.warehouse.settings_of(name)
        if stored is None:
            raise DataNotStoredError(f"{version.table.path} has not been built")
        if requested.cutoff < stored.cutoff or requested.as_of > stored.as_of:
            raise DataNotStoredError(
                f"{name} holds {stored.cutoff} to {stored.as_of}, not {requested.cutoff} to {requested.as_of}"
            )
        return admitted(version.between(requested.cutoff).rows, feed, requested.cutoff)

    def _once_each(self, df: DataFrame, feed: Feed) -> DataFrame:
        return df

    def session_table(self) -> Table:
        return (
            self.warehouse.table(SESSION_TABLE)
            if self._sessions_fit
            else super().session_table()
        )

    def sessions(self, *columns: str, reused: bool = False) -> DataFrame:
        if self._sessions_fit and set(columns) <= set(SESSIONS_SCHEMA.names):
            return self.warehouse.read(SESSION_TABLE).select(
                _deduplicate_columns(*BASE_SESSION_COLUMNS, *columns)
            )
        return super().sessions(*columns, reused=reused)

    def journeys(self, sessions: DataFrame) -> DataFrame:
        return (
            self._stored_journeys(sessions)
            if self._journeys_fit
            else super().journeys(sessions)
        )

    def priced_journeys(self, sessions: DataFrame) -> DataFrame:
        return (
            self._stored_journeys(sessions)
            if self._journeys_fit
            else super().priced_journeys(sessions)
        )

    def report(self) -> DataFrame:
        return self.stored_report() if self._report_fits else super().report()

    def stored_report(self) -> DataFrame:
        """Read the published report, without falling back to a rebuild."""
        if not self._report_fits:
            raise DataNotStoredError(
                f"{self.warehouse.folder} holds no report for {self.settings}"
            )
        return self.warehouse.read(REPORT_TABLE)

    def _stored_journeys(self, sessions: DataFrame) -> DataFrame:
        """Read the journey table and add attribution weights and any missing session columns.

        Spark optimizes away the window and the join if their columns are unused.
        """
        journeys = self.warehouse.read(JOURNEY_TABLE)
        missing_columns = [
            name
            for name in sessions.columns
            if TOUCHPOINT_RENAMES.get(name, name) not in journeys.columns
        ]
        session_details = sessions.select(
            "session_id", *missing_columns
        ).dropDuplicates(["session_id"])
        weighted_df = journeys.withColumns(
            attribution_weights(Window.partitionBy("conversion_id"), self.settings)
        )
        return weighted_df.join(session_details, "session_id", "left")


def open_layers(
    spark: SparkSession, base_path: str, settings: Settings | None = None
) -> Layers:
    """Open the layers at `base_path`, which contains either a warehouse or raw feeds.

    `settings` defaults to the stored settings for a warehouse and to `DEFAULT_SETTINGS` for raw feeds.
    """
    run_journal = Journal(spark, f"{base_path}/runs")
    last_run_number = run_journal.last_number()
    if not last_run_number:
        return FeedLayers(spark, base_path, settings or DEFAULT_SETTINGS)
    warehouse = Warehouse(spark, base_path)
    run_metadata = run_journal.read(last_run_number)
    settings = (
        settings
        or warehouse.settings_of(SESSION_TABLE)
        or Settings.from_json(run_metadata["settings"])
    )
    return WarehouseLayers(warehouse, run_metadata["source"], settings)


def _deduplicate_columns(*columns: str) -> list[str]:
    return list(dict.fromkeys(columns))
