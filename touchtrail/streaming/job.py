"""Shared streaming job logic: sources, checkpointing and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchtrail.functions.times import timestamp_literal
from touchtrail.operators.joins import union_by_name
from touchtrail.schemas import Feed
from touchtrail.settings import Settings
from touchtrail.sources.feeds import read_feed_stream
from touchtrail.sources.files import Folder
from touchtrail.sources.tables import TableLayout, Table, TableVersion

# Every batch adds a folder to each partition it writes to; above this limit, the small folders are compacted.
MAX_FOLDERS_PER_PERIOD = 32


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows and settings, with a label that is stable across retries."""

    rows: DataFrame
    settings: Settings
    label: str

    def base(self, table: Table) -> TableVersion:
        """Return the table version from before this batch, even if an earlier attempt already published."""
        current = table.current()
        return (
            table.version(current.notes["before_batch"])
            if self._wrote(current)
            else current
        )

    def publish(self, draft: TableVersion) -> None:
        if not self._wrote(draft.table.current()):
            draft.publish(
                batch=self.label,
                before_batch=draft.number,
                settings=self.settings.to_json(),
            )

    def _wrote(self, version: TableVersion) -> bool:
        return version.notes.get("batch") == self.label


class StreamJob(ABC):
    """Streams one or more feeds into tables under `folder`, which also holds the checkpoint.

    Attributes:
        feeds: The input feeds and the columns to read from each.
    """

    feeds: Mapping[Feed, Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.settings = settings

    @abstractmethod
    def process(self, batch: MicroBatch) -> list[TableVersion]:
        """Draft the next version of each table from `batch.base`. Multiple feeds are unioned in `batch.rows`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def table(self, name: str, layout: TableLayout) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", layout)

    def apply(self, batch: MicroBatch) -> None:
        for draft in self.process(batch):
            batch.publish(draft.compacted(MAX_FOLDERS_PER_PERIOD))

    def start(
        self,
        input_path: str,
        every: str | None = None,
        bytes_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream the Parquet files that arrive under `input_path`, resuming from the checkpoint.

        Args:
            input_path: Contains a `FEED.parquet` folder for each feed.
            every: A trigger interval such as "15 minutes"; the retention window then follows the current date.
                If omitted, the query stops after processing all available data.
            bytes_per_batch: The approximate batch size for processing a backlog.
        """
        checkpoint = f"{self.folder}/checkpoints/{type(self).__name__}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with a new checkpoint, so the label also includes the checkpoint's query ID.
            query_id = Folder(self.spark, checkpoint).read_json("metadata")["id"]
            settings = (
                replace(self.settings, as_of=date.today()) if every else self.settings
            )
            self.apply(MicroBatch(batch_df, settings, f"{query_id}/{batch_id}"))

        load_time = (
            F.localtimestamp() if every else timestamp_literal(self.settings.as_of)
        )
        streams = {
            feed: read_feed_stream(
                self.spark, input_path, feed, load_time, bytes_per_batch
            )
            for feed in self.feeds
        }
        stream = union_by_name(
            *[df.select(*self.feeds[feed]) for feed, df in streams.items()]
        )
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()
