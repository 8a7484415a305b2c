"""Resumable full refresh of the warehouse from the raw feeds."""

from __future__ import annotations

import logging
from collections.abc import Collection

from touchtrail.operators.campaigns import build_report
from touchtrail.operators.journeys import build_journeys
from touchtrail.operators.landing import build_landing_table, get_rejected_rows
from touchtrail.operators.sessions import build_sessions
from touchtrail.runtime import map_concurrently, run_concurrently
from touchtrail.schemas import FEEDS
from touchtrail.settings import Settings
from touchtrail.sources.feeds import feed_path, read_feed
from touchtrail.sources.files import Folder, Journal
from touchtrail.sources.tables import TableVersion
from touchtrail.warehouse.store import (
    CONVERSION_TABLE,
    EVENT_TABLE,
    IMPRESSION_TABLE,
    JOURNEY_TABLE,
    LAYOUTS,
    REPORT_TABLE,
    SESSION_TABLE,
    Warehouse,
    get_landing_table_name,
)

log = logging.getLogger(__name__)

FEEDS_BY_LANDING_TABLE = {get_landing_table_name(feed): feed for feed in FEEDS}

# Tables downstream of the landing layer, in dependency order, mapped to (build function, input tables).
DERIVED_TABLES = {
    SESSION_TABLE: (build_sessions, (EVENT_TABLE,)),
    JOURNEY_TABLE: (
        build_journeys,
        (CONVERSION_TABLE, SESSION_TABLE, IMPRESSION_TABLE),
    ),
    REPORT_TABLE: (build_report, (JOURNEY_TABLE, SESSION_TABLE)),
}


class RefreshRun:
    """A numbered run that rebuilds tables from the feeds in `source`.

    Each table is published with lineage metadata: the settings, and the feed files or upstream table loads it
    was built from. A table is complete if and only if its published lineage matches what this run would record.
    """

    def __init__(self, warehouse: Warehouse, source: str, settings: Settings) -> None:
        self.warehouse = warehouse
        self.source = str(source)
        self.settings = settings
        run_journal = Journal(warehouse.spark, f"{warehouse.folder}/runs")
        self.number = run_journal.last_number() + 1
        run_journal.add(
            self.number, {"source": self.source, "settings": settings.to_json()}
        )

    def run(
        self, tables: Collection[str] = tuple(LAYOUTS), resume: bool = False
    ) -> None:
        """Build `tables` and their upstream dependencies. With `resume`, skip tables that are already complete."""
        required_tables = _with_upstream_tables(tables)

        def build_table(name: str) -> None:
            if resume and self.is_complete(name):
                log.info("%s is complete already", name)
            else:
                lineage = self._origin(name)
                self.draft(name).publish(run=self.number, **lineage)

        map_concurrently(
            self.warehouse.spark,
            build_table,
            [name for name in FEEDS_BY_LANDING_TABLE if name in required_tables],
        )
        for name in DERIVED_TABLES:
            if name in required_tables:
                build_table(name)

    def is_complete(self, name: str) -> bool:
        return (
            self.warehouse.table(name).current().notes.items()
            >= self._origin(name).items()
        )

    def draft(self, name: str) -> TableVersion:
        """Write a table's new contents without publishing them."""
        empty_version = self.warehouse.table(name).current().emptied()
        if name in DERIVED_TABLES:
            build_fn, input_tables = DERIVED_TABLES[name]
            return empty_version.adding(
                build_fn(*map(self.warehouse.read, input_tables), self.settings)
            )
        spark = self.warehouse.spark
        feed = FEEDS_BY_LANDING_TABLE[name]
        raw_df = read_feed(spark, self.source, feed, self.settings.as_of)
        draft, _ = run_concurrently(
            spark,
            lambda: empty_version.adding(
                build_landing_table(raw_df, feed, self.settings.cutoff)
            ),
            lambda: self.warehouse.rejects(feed).overwrite(
                get_rejected_rows(raw_df, feed), run=self.number
            ),
        )
        return draft

    def _origin(self, name: str) -> dict:
        if name in DERIVED_TABLES:
            inputs = {
                table: self.warehouse.table(table).current().loads
                for table in DERIVED_TABLES[name][1]
            }
        else:
            inputs = Folder(
                self.warehouse.spark,
                feed_path(self.source, FEEDS_BY_LANDING_TABLE[name].name),
            ).fingerprint()
        return {
            "source": self.source,
            "settings": self.settings.to_json(),
            "inputs": inputs,
        }


def _with_upstream_tables(tables: Collection[str]) -> set[str]:
    required_tables = set(tables)
    if unknown_tables := required_tables - set(LAYOUTS):
        raise ValueError(f"no such tables: {sorted(unknown_tables)}")
    for name, (_, input_tables) in reversed(DERIVED_TABLES.items()):
        if name in required_tables:
            required_tables.update(input_tables)
    return required_tables
