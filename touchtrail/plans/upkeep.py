"""Incremental updates, backfills and lookups for warehouse tables.

The update plans replay the past week: they write a snapshot of a table as of a week ago, apply all rows
loaded since then using the same steps as `apply_batch`, and report the resulting changes.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchtrail.functions.credit import LINEAR, TIME_DECAY
from touchtrail.functions.times import WEEK
from touchtrail.operators.campaigns import REPORT_KEY
from touchtrail.operators.changes import (
    diff_conversions,
    count_daily_events,
    diff_journeys,
    diff_sessions,
)
from touchtrail.operators.joins import union_by_name
from touchtrail.operators.journeys import CONVERSION_FACT_COLUMNS, build_journeys
from touchtrail.operators.landing import build_landing_table
from touchtrail.operators.sessions import (
    BASE_EVENT_COLUMNS,
    SESSION_INPUTS,
    build_sessions,
)
from touchtrail.runtime import map_concurrently, make_unique_path, run_concurrently
from touchtrail.schemas import AD_IMPRESSIONS, CONVERSIONS, FEEDS, WEB_EVENTS, Feed
from touchtrail.settings import DEFAULT_SETTINGS, Settings
from touchtrail.sources.feeds import delivered_by, read_feed
from touchtrail.sources.tables import Table, TableVersion
from touchtrail.warehouse.history import backfill, get_history_table
from touchtrail.warehouse.layers import open_layers
from touchtrail.warehouse.lookups import lookup_date_range, lookup_keys
from touchtrail.warehouse.store import (
    JOURNEY_TABLE,
    SESSION_TABLE,
    Warehouse,
    build_landing_layout,
    get_landing_table_name,
)
from touchtrail.warehouse.updates import (
    TableUpdate,
    apply_batch,
    update_journeys,
    update_landing,
    update_sessions,
)

# Feed columns needed to build sessions and journeys; a replay does not need to store the rest.
_INPUT_COLUMNS_BY_FEED = {
    WEB_EVENTS: (*BASE_EVENT_COLUMNS, *SESSION_INPUTS),
    AD_IMPRESSIONS: (
        *AD_IMPRESSIONS.required,
        "anonymous_id",
        "impression_cost",
        "loaded_at",
    ),
    CONVERSIONS: (*CONVERSION_FACT_COLUMNS, "anonymous_id", "user_id", "loaded_at"),
}


def landing_window_roll(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Advance the event retention window by a week and count added and expired events per day."""
    before, update = _stage_weekly_landing_update(
        spark, folder, WEB_EVENTS, settings, last_cutoff=settings.cutoff - WEEK
    )
    return count_daily_events(
        rows_before=before.rows,
        rows_added=update.added,
        rows_expired=update.removed,
        rows_after=update.draft.publish().rows,
    )


def conversions_upsert(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert a week of new conversions, refunds and corrections by key and return the diff."""
    before, update = _stage_weekly_landing_update(spark, folder, CONVERSIONS, settings)
    return diff_conversions(before.rows, update.draft.publish().rows)


def sessions_incremental_merge(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge a week of new and late-arriving events into the session table and return the diff."""
    old_events, events_update = _stage_weekly_landing_update(
        spark, folder, WEB_EVENTS, settings, _INPUT_COLUMNS_BY_FEED[WEB_EVENTS]
    )
    before = (
        _create_temp_warehouse(spark)
        .table(SESSION_TABLE)
        .overwrite(build_sessions(old_events.rows, settings))
    )
    after = update_sessions(
        before, events_update.draft, events_update.added, settings
    ).draft.publish()
    events_update.draft.publish()
    return diff_sessions(before.rows, after.rows)


def journeys_incremental_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute the journeys affected by a week of data from all three feeds and return the diff."""
    (
        (old_events, events_update),
        (old_ads, ads_update),
        (old_conversions, conversions_update),
    ) = map_concurrently(
        spark,
        lambda feed: _stage_weekly_landing_update(
            spark, folder, feed, settings, _INPUT_COLUMNS_BY_FEED[feed]
        ),
        FEEDS,
    )
    warehouse = _create_temp_warehouse(spark)
    old_sessions = warehouse.table(SESSION_TABLE).overwrite(
        build_sessions(old_events.rows, settings)
    )
    old_journeys_df = build_journeys(
        old_conversions.rows, old_sessions.rows, old_ads.rows, settings
    )
    before, sessions_update = run_concurrently(
        spark,
        lambda: warehouse.table(JOURNEY_TABLE).overwrite(old_journeys_df),
        lambda: update_sessions(
            old_sessions, events_update.draft, events_update.added, settings
        ),
    )
    after = update_journeys(
        before, conversions_update, sessions_update, ads_update, settings
    ).draft.publish()
    for update in (sessions_update, conversions_update, ads_update, events_update):
        update.draft.publish()
    return diff_journeys(before.rows, after.rows)


def warehouse_incremental_update(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Advance all six tables a week, applying retention, and return control totals to reconcile with a full refresh."""
    warehouse = _create_temp_warehouse(spark)
    last_week_settings = settings.days_earlier(WEEK.days)
    already_loaded = delivered_by(last_week_settings.as_of)
    history = {feed: read_feed(spark, folder, feed, settings.as_of) for feed in FEEDS}
    apply_batch(
        warehouse,
        {feed: df.filter(already_loaded) for feed, df in history.items()},
        last_week_settings,
    )
    apply_batch(
        warehouse,
        {feed: df.filter(~already_loaded) for feed, df in history.items()},
        settings,
        history,
    )
    return warehouse.control_totals().drop("built_in_run")


def campaign_roi_backfill(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
    report_dates: Collection[date] | None = None,
) -> DataFrame:
    """Backfill point-in-time campaign reports for each report date, by default weekly for four weeks."""
    history_table = get_history_table(
        spark, target or make_unique_path(spark, "history")
    )
    backfill(
        history_table,
        folder,
        report_dates or [settings.as_of - weeks * WEEK for weeks in range(4)],
        settings,
    )
    return history_table.read().select(
        "report_date",
        *REPORT_KEY.values(),
        "total_sessions",
        "total_conversions",
        "total_ad_spend",
        LINEAR.revenue,
        TIME_DECAY.revenue,
        "roi_pct_linear",
        "performance_tier",
    )


def sessions_keyed_lookup(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Look up stored sessions by the visitor and user IDs that converted this week, by start date, and by campaign.

    The start date lookup covers the same week, and the campaign lookup covers video ad campaigns.
    """
    layers = open_layers(spark, folder, settings)
    sessions = layers.session_table().current()
    week_start = layers.settings.next_day - WEEK
    recent_conversions_df = layers.conversions().filter(
        F.to_date("conversion_timestamp") >= week_start
    )
    video_campaigns_df = layers.campaigns().filter(F.col("ad_format") == "video")
    lookups = {
        "visitor": lookup_keys(
            sessions, "visitor_id", recent_conversions_df.select("anonymous_id")
        ),
        "user": lookup_keys(
            sessions, "user_id", recent_conversions_df.select("user_id")
        ),
        "start": lookup_date_range(sessions, week_start),
        "campaign": lookup_keys(
            sessions, "first_touch_campaign", video_campaigns_df.select("utm_campaign")
        ),
    }
    id_columns = ["visitor_id", "session_number", "session_id", "user_id"]
    output_columns = [
        *id_columns,
        "session_start",
        "first_touch_campaign",
        "event_count",
    ]
    return union_by_name(
        *[
            df.select(F.lit(name).alias("lookup"), *output_columns)
            for name, df in lookups.items()
        ]
    )


def _create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, make_unique_path(spark, "rehearsal"))


def _stage_weekly_landing_update(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    settings: Settings,
    columns: Sequence[str] | None = None,
    last_cutoff: date | None = None,
) -> tuple[TableVersion, TableUpdate]:
    """Write a feed's landing table as of a week ago and stage an update with the rows loaded since then.

    Unless `last_cutoff` is given, the initial table uses the current retention cutoff, so no rows expire.
    """
    table = Table(
        spark,
        make_unique_path(spark, get_landing_table_name(feed)),
        build_landing_layout(feed, columns),
    )
    feed_df = read_feed(spark, folder, feed, settings.as_of)
    already_loaded = delivered_by(settings.as_of - WEEK)
    initial_df = feed_df.filter(already_loaded).select(table.layout.schema.names)
    before = table.overwrite(
        build_landing_table(initial_df, feed, last_cutoff or settings.cutoff)
    )
    return before, update_landing(
        before, feed_df.filter(~already_loaded), feed, settings.cutoff
    )
