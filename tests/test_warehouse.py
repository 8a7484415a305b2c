from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    time_at,
    make_conversion,
    make_conversions_df,
    make_event,
    make_events_df,
    write_feeds,
)
from tests.comparing import assert_frames_equal, run_reference_sql, collect_records
from touchtrail import runtime
from touchtrail.operators.landing import build_landing_table
from touchtrail.operators.sessions import build_sessions
from touchtrail.plans.catalog import discover_plans
from touchtrail.schemas import CONVERSIONS, FEEDS, WEB_EVENTS
from touchtrail.settings import DEFAULT_SETTINGS
from touchtrail.sources.feeds import delivered_by, read_feed
from touchtrail.sources.tables import TableVersion
from touchtrail.warehouse import updates
from touchtrail.warehouse.history import backfill, get_history_table
from touchtrail.warehouse.layers import DataNotStoredError
from touchtrail.warehouse.lookups import lookup_date_range, lookup_keys
from touchtrail.warehouse.refresh import RefreshRun
from touchtrail.warehouse.store import (
    CONVERSION_TABLE,
    EVENT_TABLE,
    JOURNEY_TABLE,
    LAYOUTS,
    REPORT_TABLE,
    SESSION_TABLE,
    Warehouse,
)
from touchtrail.warehouse.updates import (
    append_new_events,
    apply_batch,
    update_sessions,
    upsert,
)

pytestmark = pytest.mark.usefixtures("many_buckets")


class SimulatedFailure(Exception):
    """Raised to simulate a job failure."""


def fail_before_publish(monkeypatch: pytest.MonkeyPatch, table_name: str) -> None:
    original_publish = TableVersion.publish

    def publish_or_fail(version: TableVersion, **metadata) -> TableVersion:
        if version.table.path.endswith(table_name):
            raise SimulatedFailure
        return original_publish(version, **metadata)

    monkeypatch.setattr(TableVersion, "publish", publish_or_fail)


def assert_warehouse_up_to_date(warehouse: Warehouse, feeds_path: str) -> None:
    for name in LAYOUTS:
        assert_frames_equal(
            warehouse.read(name).drop("report_generated_at"),
            run_reference_sql(name, feeds_path),
        )


@pytest.fixture(scope="module")
def resumed(spark, sample_feeds, tmp_path_factory) -> Warehouse:
    """A warehouse whose refresh was resumed after failing between writing and publishing the sessions."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedFailure):
        fail_before_publish(monkeypatch, SESSION_TABLE)
        RefreshRun(warehouse, sample_feeds, DEFAULT_SETTINGS).run()
    assert warehouse.read(SESSION_TABLE).isEmpty()
    RefreshRun(warehouse, sample_feeds, DEFAULT_SETTINGS).run(resume=True)
    return warehouse


def test_resumed_run_builds_only_missing_tables(resumed, sample_feeds):
    assert [resumed.table(name).current().notes["run"] for name in LAYOUTS] == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    assert_warehouse_up_to_date(resumed, sample_feeds)


def test_tables_are_complete_only_when_settings_match(resumed, sample_feeds):
    matching_run = RefreshRun(resumed, sample_feeds, DEFAULT_SETTINGS)
    mismatched_run = RefreshRun(
        resumed, sample_feeds, replace(DEFAULT_SETTINGS, retention_days=30)
    )
    assert all(matching_run.is_complete(name) for name in LAYOUTS)
    assert not any(mismatched_run.is_complete(name) for name in LAYOUTS)


def test_incomplete_rows_are_quarantined(resumed, sample_feeds):
    raw_events = pq.read_table(f"{sample_feeds}/web_events.parquet")
    reasons = [
        row["missing_columns"]
        for row in collect_records(resumed.rejects(WEB_EVENTS).read())
    ]
    assert reasons == ["event_timestamp"] * raw_events["event_timestamp"].null_count


@pytest.mark.parametrize(
    "name",
    [
        "campaign_daily_trend",
        "entry_page_performance",
        "sessions_keyed_lookup",
        "credit_model_comparison",
        "visitor_profiles",
        "conversion_paths",
        "warehouse_report_drilldown",
    ],
)
def test_reports_from_warehouse_match_reference_on_raw_feeds(
    spark, resumed, sample_feeds, name
):
    assert_frames_equal(
        discover_plans()[name](spark, resumed.folder),
        run_reference_sql(name, sample_feeds),
    )


@pytest.mark.parametrize("name", ["campaign_touchpoints", "assisted_conversions"])
def test_journey_reports_scan_only_journey_table(spark, resumed, name):
    assert set(discover_plans()[name](spark, resumed.folder).inputFiles()) == set(
        resumed.read(JOURNEY_TABLE).inputFiles()
    )


def test_stored_journeys_are_not_reused_when_settings_differ(
    spark, resumed, sample_feeds
):
    short_lookback = replace(DEFAULT_SETTINGS, lookback_days=7)
    rebuilt_df = discover_plans()["campaign_touchpoints"](
        spark, resumed.folder, short_lookback
    )
    assert_frames_equal(
        rebuilt_df,
        run_reference_sql("campaign_touchpoints", sample_feeds, lookback_days=7),
    )
    with pytest.raises(DataNotStoredError, match="holds no report"):
        discover_plans()["warehouse_report_drilldown"](
            spark, resumed.folder, short_lookback
        )


def test_warehouse_preserves_settings_and_rejects_out_of_range_dates(spark, tmp_path):
    stored_settings = replace(
        DEFAULT_SETTINGS, retention_days=30, session_gap_minutes=5
    )
    feeds_path = write_feeds(
        tmp_path / "feeds",
        web_events=[
            make_event(time_at()),
            make_event(time_at(minutes=10)),
            make_event(time_at(days=-40)),
        ],
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    RefreshRun(warehouse, feeds_path, stored_settings).run([SESSION_TABLE])
    for out_of_range_settings in (DEFAULT_SETTINGS, stored_settings.days_earlier(-1)):
        with pytest.raises(DataNotStoredError, match="holds 2024-04-26 to 2024-05-26"):
            discover_plans()["campaign_sessions"](
                spark, warehouse.folder, out_of_range_settings
            )
    assert (
        discover_plans()["processed_sessions"](
            spark, warehouse.folder, target=warehouse.folder
        ).count()
        == 2
    )
    assert warehouse.settings_of(SESSION_TABLE) == stored_settings


def test_repeated_update_quarantines_incomplete_rows_once(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    batch_df = make_events_df(spark, [make_event(None)])
    for _ in range(2):
        apply_batch(warehouse, {WEB_EVENTS: batch_df}, DEFAULT_SETTINGS)
    assert_frames_equal(
        warehouse.rejects(WEB_EVENTS).read().drop("missing_columns"), batch_df
    )


@pytest.mark.parametrize("column", ["visitor_id", "user_id"])
def test_small_key_lookup_prunes_buckets(resumed, column):
    version = resumed.table(SESSION_TABLE).current()
    keys_df = version.rows.agg(F.max(column))
    result_df = lookup_keys(version, column, keys_df)
    assert len({Path(file).parent.name for file in result_df.inputFiles()}) == 1
    assert_frames_equal(
        result_df, version.rows.filter(F.col(column) == keys_df.first()[0])
    )


def test_large_key_lookup_uses_broadcast_join_without_shuffle(resumed, capsys):
    version = resumed.table(SESSION_TABLE).current()
    lookup_keys(
        version, "visitor_id", version.rows.select("visitor_id"), most_pushed=10
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_stored_sessions_are_not_reused_when_settings_differ(
    spark, resumed, sample_feeds
):
    rebuilt_df = discover_plans()["session_rollup"](
        spark, resumed.folder, replace(DEFAULT_SETTINGS, session_gap_minutes=5)
    )
    assert_frames_equal(
        rebuilt_df, run_reference_sql("session_rollup", sample_feeds, gap_minutes=5)
    )


@pytest.mark.parametrize(
    "settings",
    [replace(DEFAULT_SETTINGS, lookback_days=7), DEFAULT_SETTINGS.days_earlier(1)],
)
def test_update_rejects_changed_settings_and_earlier_as_of(resumed, settings):
    with pytest.raises(ValueError, match="only move as_of forward"):
        apply_batch(resumed, {}, settings)


@pytest.mark.parametrize("most_pushed", [0, 1000])
def test_key_lookup_returns_same_rows_with_pushdown_or_join(resumed, most_pushed):
    version = resumed.table(SESSION_TABLE).current()
    user_ids_df = resumed.read(CONVERSION_TABLE).select("user_id")
    expected_df = version.rows.filter(
        F.col("user_id").isin([row.user_id for row in user_ids_df.collect()])
    )
    assert_frames_equal(
        lookup_keys(version, "user_id", user_ids_df, most_pushed), expected_df
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        (JOURNEY_TABLE, "conversion_id"),
        (JOURNEY_TABLE, "touchpoint_position"),
        (JOURNEY_TABLE, "touchpoint_source"),
        (REPORT_TABLE, "performance_tier"),
    ],
)
def test_key_lookup_supports_journey_and_report_tables(resumed, table, column):
    version = resumed.table(table).current()
    keys_df = version.rows.agg(F.max(column))
    assert_frames_equal(
        lookup_keys(version, column, keys_df),
        version.rows.filter(F.col(column) == keys_df.first()[0]),
    )


def test_date_range_lookup_prunes_week_partitions(resumed):
    version = resumed.table(SESSION_TABLE).current()
    result_df = lookup_date_range(version, date(2024, 5, 1), date(2024, 5, 2))
    assert {Path(file).parents[1].name for file in result_df.inputFiles()} == {
        "week=2024-04-29"
    }
    assert_frames_equal(
        result_df,
        version.rows.filter(
            F.to_date("session_start").between("2024-05-01", "2024-05-02")
        ),
    )


def test_changed_feeds_are_reloaded_and_overwrite_old_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for cookies in (["old"], ["new", "newer"]):
        feeds_path = write_feeds(
            tmp_path / "feeds",
            web_events=[make_event(time_at(), cookie) for cookie in cookies],
        )
        RefreshRun(warehouse, feeds_path, DEFAULT_SETTINGS).run(
            [SESSION_TABLE], resume=True
        )
        assert (
            sorted(
                row["visitor_id"]
                for row in collect_records(warehouse.read(SESSION_TABLE))
            )
            == cookies
        )


def test_update_retried_after_failure_matches_full_refresh(
    spark, odd_feeds, tmp_path, monkeypatch
):
    last_week_settings = DEFAULT_SETTINGS.days_earlier(7)
    already_loaded = delivered_by(last_week_settings.as_of)
    feed_dfs = {
        feed: read_feed(spark, odd_feeds, feed, DEFAULT_SETTINGS.as_of)
        for feed in FEEDS
    }
    old_feeds_path = write_feeds(
        tmp_path / "old",
        **{
            f.name: collect_records(df.filter(already_loaded))
            for f, df in feed_dfs.items()
        },
    )
    batch = {feed: df.filter(~already_loaded) for feed, df in feed_dfs.items()}
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    RefreshRun(warehouse, old_feeds_path, last_week_settings).run()

    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        fail_before_publish(patched, EVENT_TABLE)
        apply_batch(warehouse, batch, DEFAULT_SETTINGS, history=feed_dfs)
    apply_batch(warehouse, batch, DEFAULT_SETTINGS, history=feed_dfs)
    assert_warehouse_up_to_date(warehouse, odd_feeds)


def test_append_events_is_idempotent_and_rewrites_no_files(spark, tmp_path):
    expiring_event = make_event(time_at(days=-10))
    retained_event = make_event(time_at())
    late_event = make_event(time_at(hours=1))
    before = (
        Warehouse(spark, tmp_path)
        .table(EVENT_TABLE)
        .overwrite(make_events_df(spark, [expiring_event, retained_event]))
    )
    batch_df = make_events_df(
        spark,
        [expiring_event, retained_event, late_event, late_event, make_event(None)],
    )
    after = append_new_events(before, batch_df, cutoff=date(2024, 4, 25))
    assert_frames_equal(after.rows, make_events_df(spark, [retained_event, late_event]))
    assert set(before.between(date(2024, 4, 25)).folders) < set(after.folders)
    assert (
        append_new_events(after, batch_df, cutoff=date(2024, 4, 25)).folders
        == after.folders
    )


@pytest.fixture
def explain_writes(spark, monkeypatch):
    """Return a function that patches `DataFrame.write` to print the query plan on every write."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    return lambda: monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or get_writer(df))
    )


@pytest.mark.parametrize("held", [0, 10])
def test_append_events_shuffles_once(
    spark, tmp_path, monkeypatch, capsys, explain_writes, held
):
    monkeypatch.setattr(runtime, "MAX_ROWS_PER_TASK", 10)
    events = [make_event(time_at(hours=5 * (n // 3))) for n in range(30)]
    before = (
        Warehouse(spark, tmp_path)
        .table(EVENT_TABLE)
        .overwrite(make_events_df(spark, events[:held]))
    )
    explain_writes()
    after = append_new_events(
        before, make_events_df(spark, events * 2), DEFAULT_SETTINGS.cutoff
    )
    assert len(re.findall(r"\bExchange", capsys.readouterr().out)) == 1
    assert_frames_equal(after.rows, make_events_df(spark, events))


def test_append_events_deduplicates_heavily_repeated_event(
    spark, tmp_path, many_chunks
):
    repeated_event = make_event(time_at())
    other_events = [make_event(time_at()), make_event(time_at(days=1))]
    before = Warehouse(spark, tmp_path).table(EVENT_TABLE).current()
    after = append_new_events(
        before,
        make_events_df(spark, [repeated_event] * 200 + other_events * 2),
        DEFAULT_SETTINGS.cutoff,
    )
    assert_frames_equal(
        after.rows, make_events_df(spark, [repeated_event, *other_events])
    )


def test_initial_batch_matches_full_refresh_without_materializing(
    spark, odd_feeds, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        updates, "materialize", lambda df: pytest.fail(f"copied {df.columns}")
    )
    warehouse = Warehouse(spark, tmp_path)
    apply_batch(
        warehouse,
        {
            feed: read_feed(spark, odd_feeds, feed, DEFAULT_SETTINGS.as_of)
            for feed in FEEDS
        },
        DEFAULT_SETTINGS,
    )
    assert_warehouse_up_to_date(warehouse, odd_feeds)


def test_sessions_are_trimmed_merged_and_renumbered_to_match_rebuild(spark, tmp_path):
    old_settings, new_settings = (
        replace(DEFAULT_SETTINGS, as_of=date(2024, 5, day), retention_days=5)
        for day in (5, 7)
    )
    long_session_events = [
        make_event(time_at(minutes=25 * n), None, page_url=f"/{n // 10}")
        for n in range(200)
    ]
    regular_events = [
        make_event(time_at(days=day, hours=hour)) for day in range(5) for hour in (0, 1)
    ]
    batch_df = make_events_df(
        spark,
        [
            make_event(time_at(minutes=25 * 200), None),
            make_event(time_at(days=2, minutes=30)),
        ],
    )
    warehouse = Warehouse(spark, tmp_path)
    old_events = warehouse.table(EVENT_TABLE).overwrite(
        make_events_df(spark, long_session_events + regular_events)
    )
    sessions = warehouse.table(SESSION_TABLE).overwrite(
        build_sessions(old_events.rows, old_settings)
    )
    events = append_new_events(old_events, batch_df, new_settings.cutoff)
    for _ in range(2):
        sessions = update_sessions(sessions, events, batch_df, new_settings).draft
        assert_frames_equal(sessions.rows, build_sessions(events.rows, new_settings))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 2, 0)])
def test_upsert_result_is_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        [
            make_conversion(time_at(), conversion_id="moved"),
            make_conversion(time_at(), conversion_id="spoilt", loaded_at=time_at()),
        ],
        [
            make_conversion(
                time_at(days=3),
                conversion_id="moved",
                loaded_at=time_at(days=4),
                user_id="u1",
            )
        ],
        [
            make_conversion(
                time_at(days=-3),
                value=None,
                conversion_id="moved",
                loaded_at=time_at(days=5),
            ),
            make_conversion(None, conversion_id="spoilt", loaded_at=time_at(days=5)),
        ],
    ]
    version = Warehouse(spark, tmp_path).table(CONVERSION_TABLE).current()
    for batch_index in order:
        version = upsert(
            version,
            make_conversions_df(spark, batches[batch_index]),
            CONVERSIONS,
            DEFAULT_SETTINGS.cutoff,
        ).draft
    assert_frames_equal(
        version.rows,
        build_landing_table(
            make_conversions_df(spark, sum(batches, [])),
            CONVERSIONS,
            DEFAULT_SETTINGS.cutoff,
        ),
    )


def test_backfilling_one_date_leaves_other_partitions_unchanged(
    spark, odd_feeds, tmp_path
):
    history = get_history_table(spark, tmp_path)
    earlier = date(2024, 5, 12)
    later = date(2024, 5, 19)
    backfill(history, odd_feeds, [earlier, later], DEFAULT_SETTINGS)
    before = history.current()
    backfill(history, odd_feeds, [later], DEFAULT_SETTINGS)
    assert history.current().not_in(before).periods == {later}
    assert_frames_equal(
        history.read().drop("report_generated_at"),
        before.rows.drop("report_generated_at"),
    )
