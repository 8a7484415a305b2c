from __future__ import annotations

import json
from dataclasses import replace

import pytest

from tests.builders import (
    time_at,
    make_conversion,
    make_event,
    make_impression,
    write_feeds,
    write_parquet,
)
from tests.comparing import collect_records
from touchtrail.cli import main
from touchtrail.schemas import WEB_EVENTS
from touchtrail.settings import DEFAULT_SETTINGS, Settings
from touchtrail.warehouse.store import EVENT_TABLE, REPORT_TABLE, Warehouse


def test_cli_builds_updates_and_queries_warehouse(spark, tmp_path):
    feeds = write_feeds(
        tmp_path / "feeds",
        web_events=[make_event(time_at(), utm_campaign="spring")],
        ad_impressions=[make_impression(time_at(), cost="10")],
        conversions=[make_conversion(time_at(hours=1), value="15")],
    )
    batch_dir = tmp_path / "delivery"
    write_parquet(
        batch_dir / "web_events.parquet",
        WEB_EVENTS.schema,
        [make_event(time_at(minutes=45))],
    )
    write_parquet(
        tmp_path / "inbox/web_events.parquet/new.parquet",
        WEB_EVENTS.schema,
        [make_event(time_at(), "streamed")],
    )
    settings_path = tmp_path / "rules.json"
    settings_path.write_text(
        json.dumps({"session_gap_minutes": 60, "roi_cuts": [40, 20, 0]})
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    def run_cli(*args: object) -> None:
        main(list(map(str, args)), spark)

    run_cli(
        "refresh",
        feeds,
        warehouse.folder,
        "--as-of",
        "2024-05-02",
        "--settings",
        settings_path,
    )
    run_cli(
        "stream",
        tmp_path / "inbox",
        warehouse.folder,
        "landing",
        "--as-of",
        "2024-05-02",
    )
    run_cli("update", batch_dir, warehouse.folder, "--as-of", "2024-05-03")
    run_cli("run", warehouse.folder, "session_rollup", "--output", tmp_path / "result")
    sessions = collect_records(spark.read.parquet(str(tmp_path / "result")))
    assert {row["visitor_id"]: row["event_count"] for row in sessions} == {
        "c1": 2,
        "streamed": 1,
    }
    assert [
        row["performance_tier"] for row in collect_records(warehouse.read(REPORT_TABLE))
    ] == ["excellent"]

    run_cli("compact", warehouse.folder)
    events_snapshot = warehouse.table(EVENT_TABLE).current()
    assert (events_snapshot.rows.count(), len(events_snapshot.folders)) == (3, 1)


def test_plans_are_listed_without_starting_spark(capsys):
    main(["list"])
    assert "campaign_roi " in capsys.readouterr().out


def test_settings_round_trip_through_json():
    assert Settings.from_json(DEFAULT_SETTINGS.to_json()) == DEFAULT_SETTINGS


@pytest.mark.parametrize(
    "change",
    [
        {"retention_days": -1},
        {"session_gap_minutes": 0},
        {"conversion_grace_minutes": 31},
        {"decay_rate": 10},
        {"position_weights": (0.5, 0.5, 0.5)},
        {"roi_cuts": (0, 100, 200)},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(DEFAULT_SETTINGS, **change)
