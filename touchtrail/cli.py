"""The command line: `python -m touchtrail COMMAND`, or this package's `__main__.py` under spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from touchtrail.plans.catalog import discover_plans
from touchtrail.runtime import start_spark
from touchtrail.schemas import FEEDS, Feed
from touchtrail.settings import Settings
from touchtrail.sources.feeds import read_feed
from touchtrail.sources.files import Folder
from touchtrail.sources.tables import find_unreferenced_folders
from touchtrail.streaming.budgets import BudgetPacing
from touchtrail.streaming.carts import AbandonedCarts
from touchtrail.streaming.conversions import ConversionCredit, ConversionExposure
from touchtrail.streaming.events import CampaignTraffic, EventLanding, LateEvents
from touchtrail.streaming.sessions import LiveSessions
from touchtrail.warehouse.history import backfill, get_history_table
from touchtrail.warehouse.refresh import RefreshRun
from touchtrail.warehouse.store import LAYOUTS, SESSION_TABLE, Warehouse
from touchtrail.warehouse.updates import apply_batch

STREAMS = {
    "landing": EventLanding,
    "sessions": LiveSessions,
    "late-events": LateEvents,
    "traffic": CampaignTraffic,
    "credit": ConversionCredit,
    "exposure": ConversionExposure,
    "budgets": BudgetPacing,
    "carts": AbandonedCarts,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _parser().parse_args(arguments)
    if options.command == "list":
        for name, plan in discover_plans().items():
            print(f"{name:30} {plan.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or start_spark(options.master)
    options.action(spark, _resolve_settings(spark, options), options)


def _resolve_settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    """The rules that the warehouse was built with, if there is one, overridden by what was asked for.

    Reports keep the warehouse's day as well. Commands that load data move on to today.
    """
    reporting = options.command == "run"
    built_with = Warehouse(
        spark, options.folder if reporting else options.warehouse
    ).settings_of(SESSION_TABLE)
    values = built_with.to_json() if built_with else {}
    if not reporting:
        values.pop("as_of", None)
    if options.settings:
        values |= json.loads(options.settings.read_text())
    if options.as_of:
        values["as_of"] = options.as_of.isoformat()
    return Settings.from_json(values)


def _refresh(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Build the six warehouse tables from the raw feeds."""
    warehouse = Warehouse(spark, options.warehouse)
    RefreshRun(warehouse, options.feeds, settings).run(resume=options.resume)
    _show(warehouse.control_totals())


def _update(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Fold a delivery of one or more feeds into a warehouse, and expire old days."""
    warehouse = Warehouse(spark, options.warehouse)
    history = options.history and _read_available_feeds(
        spark, options.history, settings
    )
    apply_batch(
        warehouse,
        _read_available_feeds(spark, options.delivery, settings),
        settings,
        history,
    )
    _show(warehouse.control_totals())


def _backfill(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Rebuild the campaign reports of past dates into the history table."""
    backfill(
        get_history_table(spark, options.warehouse),
        options.feeds,
        options.dates,
        settings,
    )


def _stream(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Run a streaming job on the files that appear in an inbox."""
    kind = STREAMS[options.job]
    inputs = {
        ConversionCredit: {
            "sessions": Warehouse(spark, options.warehouse).table(SESSION_TABLE)
        },
        BudgetPacing: {"campaign_folder": options.inbox},
    }
    job = kind(spark, options.warehouse, settings, **inputs.get(kind, {}))
    job.start(options.inbox, options.every, options.bytes_per_batch).awaitTermination()


def _compact(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Merge the small files that updates leave, and print the folders that are no longer needed."""
    for name in LAYOUTS:
        Warehouse(spark, options.warehouse).table(name).compact()
    for name in Folder(spark, options.warehouse).names():
        for folder in find_unreferenced_folders(spark, f"{options.warehouse}/{name}"):
            print(folder)


def _run(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Run one plan, and show or write its result."""
    plan = discover_plans()[options.plan]
    offered = {"settings": settings, "target": options.target}
    accepted = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(plan).parameters
    }
    result = plan(spark, options.folder, **accepted)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _read_available_feeds(
    spark: SparkSession, folder: str, settings: Settings
) -> dict[Feed, DataFrame]:
    present = [
        feed for feed in FEEDS if Folder(spark, folder).has(f"{feed.name}.parquet")
    ]
    if not present:
        raise FileNotFoundError(f"{folder} holds none of the feeds")
    return {feed: read_feed(spark, folder, feed, settings.as_of) for feed in present}


def _show(result: DataFrame) -> None:
    result.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--as-of", type=date.fromisoformat, help="the last day of the retention window"
    )
    common.add_argument(
        "--settings", type=Path, help="a JSON file with fields of touchtrail.Settings"
    )
    common.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )

    parser = argparse.ArgumentParser(prog="touchtrail")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the plans.")

    def command(action, *folders: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), parents=[common], help=action.__doc__
        )
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(folder)
        return subparser

    refresh = command(_refresh, "feeds", "warehouse")
    refresh.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that are already complete",
    )
    update = command(_update, "delivery", "warehouse")
    update.add_argument(
        "--history",
        help="the earlier deliveries, for older versions of rows that expire",
    )
    command(_backfill, "feeds", "warehouse").add_argument(
        "dates", nargs="+", type=date.fromisoformat
    )
    command(_compact, "warehouse")

    stream = command(_stream, "inbox", "warehouse")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help='keep running with this interval, such as "15 minutes"'
    )
    stream.add_argument(
        "--bytes-per-batch", type=int, help="work off a backlog in batches of this size"
    )

    run = command(_run, "folder")
    run.add_argument("plan", choices=discover_plans(), metavar="plan")
    run.add_argument(
        "--target", help="where a plan that stores tables or models puts them"
    )
    run.add_argument("--output", help="a new folder to write the result to as Parquet")
    return parser
