"""Feed ingestion and full loads of the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchtrail.operators.campaigns import (
    build_report,
    drill_down_by_conversion,
    format_report,
)
from touchtrail.operators.joins import union_by_name
from touchtrail.operators.journeys import build_journeys
from touchtrail.operators.landing import audit_constraints
from touchtrail.operators.sessions import build_sessions
from touchtrail.runtime import make_unique_path
from touchtrail.schemas import AD_IMPRESSIONS, FEEDS, WEB_EVENTS, Feed
from touchtrail.settings import DEFAULT_SETTINGS, Settings
from touchtrail.sources.feeds import read_feed, read_lines
from touchtrail.sources.lines import (
    IngestTables,
    parse_ad_export_lines,
    parse_collector_lines,
)
from touchtrail.warehouse.layers import Layers, WarehouseLayers, open_layers
from touchtrail.warehouse.refresh import RefreshRun
from touchtrail.warehouse.store import (
    CONVERSION_TABLE,
    EVENT_TABLE,
    IMPRESSION_TABLE,
    JOURNEY_TABLE,
    REPORT_TABLE,
    SESSION_TABLE,
    Warehouse,
)


def landing_web_events(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Load deduplicated web events within the retention window as is; quarantine rows without a timestamp."""
    return _build_warehouse(EVENT_TABLE, spark, folder, settings, target).read(
        EVENT_TABLE
    )


def landing_ad_impressions(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Load the latest valid version of each ad impression within the retention window."""
    return _build_warehouse(IMPRESSION_TABLE, spark, folder, settings, target).read(
        IMPRESSION_TABLE
    )


def landing_conversions(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Load the latest valid version of each purchase, signup, lead and trial within the retention window."""
    return _build_warehouse(CONVERSION_TABLE, spark, folder, settings, target).read(
        CONVERSION_TABLE
    )


def processed_sessions(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    target: str | None = None,
) -> DataFrame:
    """Sessionize the landed events and write the sessions with first touch, last touch and engagement."""
    return _write_sessions(
        open_layers(spark, folder, settings), _open_warehouse(spark, target)
    )


def customer_journeys(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the sessions that precede each conversion, with ad cost and credit under five attribution models."""
    return _write_journeys(
        open_layers(spark, folder, settings), _open_warehouse(spark, target)
    )


def campaign_roi(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write sessions, journeys and the campaign report; return campaign traffic, spend, revenue, ROI and tier."""
    layers = open_layers(spark, folder, settings)
    warehouse = _open_warehouse(spark, target)
    journeys = _write_journeys(layers, warehouse)
    report = build_report(journeys, warehouse.read(SESSION_TABLE), layers.settings)
    return format_report(
        warehouse.table(REPORT_TABLE)
        .overwrite(report, settings=layers.settings.to_json())
        .rows
    )


def warehouse_full_refresh(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild all six tables, overwriting any existing data, and return their control totals."""
    return (
        _build_warehouse(REPORT_TABLE, spark, folder, settings, target)
        .control_totals()
        .drop("built_in_run")
    )


def warehouse_resume(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate failure recovery: stop a refresh before it publishes the journeys, then resume in a second run.

    The control totals show which run built each table.
    """
    warehouse = Warehouse(spark, make_unique_path(spark, "recovery-drill"))
    interrupted_run = RefreshRun(warehouse, folder, settings)
    interrupted_run.run([IMPRESSION_TABLE, CONVERSION_TABLE, SESSION_TABLE])
    interrupted_run.draft(JOURNEY_TABLE)
    RefreshRun(warehouse, folder, settings).run(resume=True)
    return warehouse.control_totals().drop("earliest", "latest")


def warehouse_report_drilldown(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    target: str | None = None,
) -> DataFrame:
    """Drill down from each row of the stored report to its conversions and orders.

    If `folder` holds raw feeds, a warehouse is built first. An existing warehouse is only read, and rejects
    a date range or rules that its tables weren't built for.
    """
    layers = open_layers(spark, folder, settings)
    if not isinstance(layers, WarehouseLayers):
        layers = open_layers(
            spark,
            _build_warehouse(
                REPORT_TABLE, spark, folder, layers.settings, target
            ).folder,
        )
    return drill_down_by_conversion(
        layers.stored_report(),
        layers.warehouse.read(JOURNEY_TABLE),
        layers.conversions(),
    )


def landing_constraint_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the raw rows that violate key, not-null, column width or retention constraints."""
    feed_dfs = {feed: read_feed(spark, folder, feed, settings.as_of) for feed in FEEDS}
    return union_by_name(
        *[audit_constraints(df, feed, settings.cutoff) for feed, df in feed_dfs.items()]
    )


def collector_json_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest collector JSON lines as typed events, quarantine invalid lines, and return each line's status."""
    return _ingest(
        spark, folder, "collector_lines", parse_collector_lines, WEB_EVENTS, target
    )


def ad_export_csv_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest ad platform CSV lines as typed impressions, quarantine invalid lines, and return each line's status."""
    return _ingest(
        spark, folder, "ad_export_lines", parse_ad_export_lines, AD_IMPRESSIONS, target
    )


def _open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, target or make_unique_path(spark, "warehouse"))


def _build_warehouse(
    table: str, spark: SparkSession, folder: str, settings: Settings, target: str | None
) -> Warehouse:
    warehouse = _open_warehouse(spark, target)
    RefreshRun(warehouse, folder, settings).run([table])
    return warehouse


def _write_sessions(layers: Layers, warehouse: Warehouse) -> DataFrame:
    sessions = build_sessions(layers.admitted(WEB_EVENTS), layers.settings)
    # Incremental updates treat any event load not recorded in `inputs` as new.
    is_same_warehouse = (
        isinstance(layers, WarehouseLayers)
        and layers.warehouse.folder == warehouse.folder
    )
    inputs = {
        EVENT_TABLE: (
            warehouse.table(EVENT_TABLE).current().loads if is_same_warehouse else []
        )
    }
    return (
        warehouse.table(SESSION_TABLE)
        .overwrite(sessions, settings=layers.settings.to_json(), inputs=inputs)
        .rows
    )


def _write_journeys(layers: Layers, warehouse: Warehouse) -> DataFrame:
    sessions = _write_sessions(layers, warehouse)
    journeys = build_journeys(
        layers.conversions(), sessions, layers.impressions(), layers.settings
    )
    return (
        warehouse.table(JOURNEY_TABLE)
        .overwrite(journeys, settings=layers.settings.to_json())
        .rows
    )


def _ingest(
    spark: SparkSession,
    folder: str,
    name: str,
    parse: Callable[[DataFrame], DataFrame],
    feed: Feed,
    target: str | None,
) -> DataFrame:
    tables = IngestTables(
        spark, f"{target or make_unique_path(spark, 'ingest')}/{name}", feed
    )
    tables.store(parse(read_lines(spark, folder, name)))
    return tables.outcomes()
