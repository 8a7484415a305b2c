"""Incremental updates that merge a batch into stored tables, rewriting only the affected data.

Every step is idempotent, takes a table version and returns an unpublished draft.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.identity import session_id
from touchtrail.functions.times import (
    DAY,
    calendar_date,
    timestamp_literal,
    shift_timestamp,
)
from touchtrail.operators.campaigns import build_report
from touchtrail.operators.joins import (
    broadcast_if_small,
    null_safe_semi_join,
    materialize_distinct_keys,
    null_safe_join,
    union_by_name,
)
from touchtrail.operators.journeys import (
    build_journeys,
    explode_visitor_ids,
    join_impressions_to_sessions,
)
from touchtrail.operators.landing import (
    admitted,
    get_latest_records,
    build_landing_table,
    get_rejected_rows,
)
from touchtrail.operators.sessions import (
    BASE_EVENT_COLUMNS,
    SESSION_INPUTS,
    SESSION_KEY,
    SESSION_INTERVAL_COLUMNS,
    build_sessions,
    update_session_intervals,
    with_visitor_id,
)
from touchtrail.operators.skew import transform_with_skew_handling
from touchtrail.runtime import (
    map_concurrently,
    create_empty_df,
    materialize,
    estimate_partition_count,
)
from touchtrail.schemas import FEEDS, SESSIONS_SCHEMA, WEB_EVENTS, Feed
from touchtrail.settings import Settings
from touchtrail.sources.tables import Table, TableVersion
from touchtrail.warehouse.lookups import lookup_key_set
from touchtrail.warehouse.store import (
    EVENT_TABLE,
    JOURNEY_TABLE,
    REPORT_TABLE,
    SESSION_TABLE,
    Warehouse,
    get_landing_table_name,
)


@dataclass(frozen=True)
class TableUpdate:
    """An unpublished table version, with the rows removed and added by the update."""

    draft: TableVersion
    removed: DataFrame
    added: DataFrame

    @property
    def changed(self) -> DataFrame:
        return self.removed.unionByName(self.added)


def _apply_initial_load(target: TableVersion, df: DataFrame) -> TableUpdate:
    """Load an empty table. All rows are inserts, so no matching or separate materialization is needed."""
    draft = target.adding(df)
    return TableUpdate(draft, target.rows, draft.rows)


def append_new_events(
    target: TableVersion, batch_df: DataFrame, cutoff: date
) -> TableVersion:
    """Append events that are not already in the table, and drop partitions before `cutoff`.

    Duplicates share a timestamp, so existing IDs are read only for the dates in the batch, and are not shuffled
    if the batch is small. For the same reason, a single range repartition by time both colocates duplicates and
    determines the output file layout. No existing file is rewritten.
    """
    key_col = WEB_EVENTS.key
    time_col = WEB_EVENTS.time
    events = admitted(batch_df, WEB_EVENTS, cutoff).select(
        target.table.layout.schema.names
    )
    num_partitions = estimate_partition_count(events)
    # Heavily duplicated events would skew one range partition, so deduplicate hot keys first.
    events = transform_with_skew_handling(
        events, [time_col], ordinary=lambda df: df, crowded=lambda df: df.distinct()
    )
    if target.folders:
        batch_keys = materialize_distinct_keys(events.select(key_col, time_col))
        existing_keys = materialize_distinct_keys(
            null_safe_semi_join(target.holding(batch_keys).rows, batch_keys).select(
                key_col
            )
        )
        events = events.join(existing_keys, key_col, "left_anti")
    new_events = get_latest_records(
        events.repartitionByRange(num_partitions, time_col, key_col), WEB_EVENTS
    )
    return target.between(cutoff).adding(new_events, in_time_ranges=True)


def upsert(
    target: TableVersion, batch_df: DataFrame, feed: Feed, cutoff: date
) -> TableUpdate:
    """Insert new keys, replace rows restated by a later load, and drop rows before `cutoff`.

    A restatement can change a row's timestamp, so the lookup for its old version scans the key's bucket in every
    time partition, reading three columns. Only buckets with removed rows are read in full and rewritten.
    """
    landing_df = build_landing_table(batch_df, feed, cutoff).select(
        target.table.layout.schema.names
    )
    if not target.folders:
        return _apply_initial_load(target, landing_df)
    retained = target.between(cutoff)
    incoming_df = materialize(landing_df)
    existing_df = (
        lookup_key_set(retained, broadcast_if_small(incoming_df.select(feed.key)))
        .filter(F.col(feed.time) >= timestamp_literal(cutoff))
        .select(feed.key, F.struct(feed.time, "loaded_at").alias("old"))
    )
    # Compare as structs so that a null load time sorts first.
    is_newer = F.col("old").isNull() | (
        F.struct("loaded_at") > F.struct("old.loaded_at")
    )
    upserts_df = materialize(
        incoming_df.join(existing_df, feed.key, "left").filter(is_newer)
    )
    restated_df = upserts_df.filter(F.col("old").isNotNull()).select(feed.key, "old.*")
    draft = retained.replacing(
        union_by_name(restated_df, expired(retained, cutoff)), upserts_df, [feed.key]
    )
    replaced_df = null_safe_semi_join(
        retained.not_in(draft).rows, restated_df.select(feed.key)
    )
    return TableUpdate(
        draft,
        union_by_name(replaced_df, expired(target, cutoff)),
        upserts_df.drop("old"),
    )


def expired(version: TableVersion, cutoff: date) -> DataFrame:
    """Return rows with a timestamp before `cutoff`."""
    return version.between(last=cutoff - DAY).rows.filter(
        F.col(version.table.layout.time) < timestamp_literal(cutoff)
    )


def update_landing(
    target: TableVersion, batch_df: DataFrame, feed: Feed, cutoff: date
) -> TableUpdate:
    """Apply a batch to a feed's landing table: upsert if the feed has restatements, otherwise append."""
    if feed.restated:
        return upsert(target, batch_df, feed, cutoff)
    draft = append_new_events(target, batch_df, cutoff)
    return TableUpdate(draft, expired(target, cutoff), draft.not_in(target).rows)


def update_sessions(
    target: TableVersion,
    events: TableVersion,
    new_events: DataFrame,
    settings: Settings,
) -> TableUpdate:
    """Update the sessions of visitors with new or expired events.

    Only sessions that gain or lose an event are rebuilt from events. Those visitors' other sessions are
    at most renumbered, which only requires the stored session rows.

    Args:
        events: The event landing table, including the new events.
        new_events: The events that have not been sessionized yet.
    """
    if not target.folders:
        return _apply_initial_load(target, build_sessions(events.rows, settings))
    new_events = with_visitor_id(new_events, settings)
    expiring_df = expired(target, settings.cutoff)
    visitor_ids = materialize_distinct_keys(
        union_by_name(new_events.select("visitor_id"), expiring_df.select("visitor_id"))
    )
    is_fully_expired = F.col("session_end") < timestamp_literal(settings.cutoff)
    intervals = materialize(
        update_session_intervals(
            lookup_key_set(target, visitor_ids).filter(~is_fully_expired),
            new_events,
            settings,
        )
    )

    # Expiry can change a session's start but never its end, so rebuilt sessions are joined on session_end.
    join_keys = ["visitor_id", "session_end"]
    intervals_to_rebuild = intervals.filter("recut")
    candidates_df = build_sessions(
        _read_events_for_spans(intervals_to_rebuild, events, settings), settings
    ).drop("session_number")
    rebuilt_df = null_safe_join(
        candidates_df,
        intervals_to_rebuild.select(*join_keys, "session_number"),
        join_keys,
    )
    renumbered = F.col("absorbed")[0].withField(
        "session_number", F.col("session_number")
    )
    updated_df = (
        union_by_name(
            rebuilt_df,
            intervals.filter(~F.col("recut"))
            .select(renumbered.alias("session"))
            .select("session.*"),
        )
        .withColumn("session_id", session_id())
        .select(SESSIONS_SCHEMA.names)
    )
    stale_df = union_by_name(
        intervals.select(F.inline("absorbed")), expiring_df.filter(is_fully_expired)
    )
    updated_df = materialize(updated_df)
    return TableUpdate(
        target.replacing(stale_df, updated_df, SESSION_KEY), stale_df, updated_df
    )


def _read_events_for_spans(
    spans: DataFrame, events: TableVersion, settings: Settings
) -> DataFrame:
    """Read the events for each span's visitor on the dates it covers. The result may contain duplicates.

    Short spans are numerous but fall within the few dates of a batch, while long spans are rare but can cover
    every date. Reading them separately avoids scanning old partitions for short spans and shuffling them for
    long spans.
    """
    is_long = F.col("session_end") > shift_timestamp("session_start", DAY)
    day_col = F.explode(
        F.sequence(calendar_date("session_start"), calendar_date("session_end"))
    ).alias("day")

    def read_events(span_subset: DataFrame) -> DataFrame:
        visitor_days = materialize_distinct_keys(
            span_subset.select("visitor_id", day_col)
        )
        df = events.holding(visitor_days.withColumnRenamed("day", WEB_EVENTS.time)).rows
        return null_safe_semi_join(
            with_visitor_id(df, settings).withColumn(
                "day", calendar_date(WEB_EVENTS.time)
            ),
            visitor_days,
        )

    event_dfs = map_concurrently(
        spans.sparkSession, read_events, [spans.filter(is_long), spans.filter(~is_long)]
    )
    return materialize(
        union_by_name(*event_dfs).select(*BASE_EVENT_COLUMNS, *SESSION_INPUTS)
    )


def find_affected_conversions(
    conversions: TableUpdate, sessions: TableUpdate, impressions: TableUpdate
) -> DataFrame:
    """Return the IDs of conversions that changed, or that follow a session whose data or ad cost changed."""
    changed_impressions = impressions.changed.select(
        "anonymous_id", "impression_timestamp"
    )
    repriced_df = join_impressions_to_sessions(
        changed_impressions, sessions.draft.rows.select(*SESSION_INTERVAL_COLUMNS)
    )
    earliest_changes = materialize(
        union_by_name(
            sessions.changed.select(*SESSION_KEY), repriced_df.select(*SESSION_KEY)
        )
        .groupBy("visitor_id")
        .agg(F.min("session_start").alias("changed_since"))
    )
    subsequent_conversions = (
        explode_visitor_ids(conversions.draft.rows)
        .join(earliest_changes, "visitor_id")
        .filter(F.col("conversion_timestamp") >= F.col("changed_since"))
    )
    return union_by_name(
        subsequent_conversions.select("conversion_id"),
        conversions.changed.select("conversion_id"),
    )


def update_journeys(
    target: TableVersion,
    conversions: TableUpdate,
    sessions: TableUpdate,
    impressions: TableUpdate,
    settings: Settings,
) -> TableUpdate:
    """Replace the whole journey of every affected conversion."""

    def build_journeys_for(conversions_df: DataFrame) -> DataFrame:
        visitor_ids = materialize_distinct_keys(
            explode_visitor_ids(conversions_df).select("visitor_id")
        )
        visitor_impressions = null_safe_semi_join(
            impressions.draft.rows, visitor_ids.toDF("anonymous_id")
        )
        return build_journeys(
            conversions_df,
            lookup_key_set(sessions.draft, visitor_ids),
            visitor_impressions,
            settings,
        )

    if not target.folders:
        return _apply_initial_load(target, build_journeys_for(conversions.draft.rows))
    affected_ids = materialize_distinct_keys(
        find_affected_conversions(conversions, sessions, impressions)
    )
    updated_df = build_journeys_for(
        materialize(lookup_key_set(conversions.draft, affected_ids))
    )
    stale_df = lookup_key_set(target, affected_ids)
    first_touchpoints = stale_df.filter(F.col("touchpoint_position") == 1)
    return TableUpdate(
        target.replacing(first_touchpoints, updated_df, ["conversion_id"]),
        stale_df,
        updated_df,
    )


def _quarantine_rows(quarantine_table: Table, rejected_df: DataFrame) -> None:
    """Append rejected rows that are not already quarantined, so that replaying a batch is idempotent."""
    target = quarantine_table.current()
    target.adding(
        rejected_df.select(target.rows.columns).exceptAll(target.rows)
    ).publish()


def apply_batch(
    warehouse: Warehouse,
    batch: Mapping[Feed, DataFrame],
    settings: Settings,
    history: Mapping[Feed, DataFrame] | None = None,
) -> None:
    """Incrementally update all six tables to `settings.as_of` with a batch of rows from any of the feeds.

    Rows missing a required value are quarantined. Apart from `as_of`, the settings must match those the
    warehouse was built with. Changes are detected by comparing against the landing tables, so these are
    published last: a run that fails partway can be recovered by replaying the same batch.

    The result matches a full refresh, with one exception. When a row that was restated to an earlier date
    expires, a full refresh falls back to its older version. Pass the earlier batches as `history` to get
    the same behavior from the incremental update.
    """
    for stored_settings in filter(
        None, map(warehouse.settings_of, (SESSION_TABLE, JOURNEY_TABLE))
    ):
        if (
            replace(stored_settings, as_of=settings.as_of) != settings
            or settings.as_of < stored_settings.as_of
        ):
            raise ValueError(
                f"an update can only move as_of forward; the warehouse was built with {stored_settings}"
            )

    def ingest_feed(feed: Feed) -> TableUpdate:
        target = warehouse.table(get_landing_table_name(feed)).current()
        batch_df = (
            batch[feed]
            if feed in batch
            else create_empty_df(warehouse.spark, feed.schema)
        )
        if feed in batch:
            _quarantine_rows(warehouse.rejects(feed), get_rejected_rows(batch_df, feed))
        if history and feed in history and feed.restated:
            expiring_keys = materialize_distinct_keys(
                expired(target, settings.cutoff).select(feed.key)
            )
            batch_df = union_by_name(
                batch_df, null_safe_semi_join(history[feed], expiring_keys)
            )
        return update_landing(target, batch_df, feed, settings.cutoff)

    events, impressions, conversions = map_concurrently(
        warehouse.spark, ingest_feed, FEEDS
    )
    targets = {
        name: warehouse.table(name).current()
        for name in (SESSION_TABLE, JOURNEY_TABLE, REPORT_TABLE)
    }
    # Includes this batch's events and any ingested by a stream since the last sessionization.
    new_events = events.draft.beyond(
        targets[SESSION_TABLE].notes.get("inputs", {}).get(EVENT_TABLE, ())
    ).rows
    sessions = update_sessions(
        targets[SESSION_TABLE], events.draft, new_events, settings
    )
    journeys = update_journeys(
        targets[JOURNEY_TABLE], conversions, sessions, impressions, settings
    )
    report = build_report(journeys.draft.rows, sessions.draft.rows, settings)

    metadata = {"settings": settings.to_json()}
    targets[REPORT_TABLE].emptied().adding(report).publish(**metadata)
    journeys.draft.publish(**metadata)
    sessions.draft.publish(**metadata, inputs={EVENT_TABLE: events.draft.loads})
    for landing_update in (conversions, impressions, events):
        landing_update.draft.publish(**metadata)
