"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial writes to readers and loses the old data if the
job fails. Instead, every write goes to a new folder, and a small manifest then lists the folders that
make up the table:

    TABLE/data/load=1f0c.../day=2024-05-20/part-....parquet
    TABLE/data/load=9b42.../day=2024-05-21/bucket=3of16/part-....parquet
    TABLE/versions/0000000007.json

Data is never deleted. `find_unreferenced_folders` lists the folders that a cleanup job can remove.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchtrail.functions.times import calendar_date, start_of_week
from touchtrail.operators.joins import broadcast_if_small, null_safe_join
from touchtrail.runtime import create_empty_df, get_shuffle_partitions
from touchtrail.sources.files import Folder, Journal

log = logging.getLogger(__name__)

# Keys are hashed to this many slots, and each write maps the slots to a power-of-two number of buckets. This lets
# writes with different bucket counts coexist in one table.
NUM_HASH_SLOTS = 1_024
TASKS_PER_BUCKET = 64


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table, which determines the lookups that benefit from data skipping.

    Attributes:
        schema: The stored columns.
        time: The time column to partition by; None for a small, unpartitioned table.
        period: The partition granularity, day or week.
        sort_by: Each file is sorted by these columns.
        bloom_filters: ID columns outside the sort order that get Parquet Bloom filters.
        bucket_by: The column to hash-bucket by within each time partition. There is one bucket per
            TASKS_PER_BUCKET shuffle partitions of the writing session, since that setting scales with data size.
        bucket_twins: Columns that are either null or equal to `bucket_by`, and so map to the same buckets.
    """

    schema: StructType
    time: str | None = None
    period: Literal["day", "week"] = "day"
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    bucket_by: str | None = None
    bucket_twins: tuple[str, ...] = ()

    def period_start(self) -> Column:
        """Return the start date of a row's partition, clamping far-future dates to Python's `date.max`."""
        day = F.least(calendar_date(self.time), F.lit(date.max))
        return day if self.period == "day" else start_of_week(day)


class Table:
    """A versioned table that supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self.versions = Journal(spark, f"{self.path}/versions")

    def version(self, number: int) -> TableVersion:
        """Return a published version. Version 0 is the empty table before the first commit."""
        if number == 0:
            return TableVersion(self, 0)
        manifest = self.versions.read(number)
        return TableVersion(self, number, tuple(manifest["folders"]), manifest["notes"])

    def current(self) -> TableVersion:
        return self.version(self.versions.last_number())

    def read(self) -> DataFrame:
        return self.current().rows

    def overwrite(self, df: DataFrame, **notes) -> TableVersion:
        """Replace the table's contents with `df`."""
        return self.current().emptied().adding(df).publish(**notes)

    def compact(self) -> None:
        """Compact the partitions that repeated appends have spread over several folders."""
        current = self.current()
        compacted = current.compacted(most_folders=1)
        if compacted is not current:
            compacted.publish(**current.notes)

    def write_folders(
        self, df: DataFrame, in_time_ranges: bool = False
    ) -> tuple[str, ...]:
        """Stage `df` in new data folders, invisible to readers until a published version references them.

        Set `in_time_ranges` if `df` is already range-partitioned by time, to avoid another shuffle.
        """
        layout = self.layout
        load_folder = f"data/load={uuid.uuid4().hex}"
        df = df.select(layout.schema.names)
        partition_exprs = {layout.period: layout.period_start()} if layout.time else {}
        num_buckets = min(
            1
            << (
                get_shuffle_partitions(self.spark) // (2 * TASKS_PER_BUCKET)
            ).bit_length(),
            NUM_HASH_SLOTS,
        )
        if partition_exprs and layout.bucket_by and num_buckets > 1:
            partition_exprs["bucket"] = F.format_string(
                f"%dof{num_buckets}", _hash_slot(layout.bucket_by) % num_buckets
            )
        partition_cols = list(partition_exprs)
        df = df.withColumns(partition_exprs)
        if partition_cols and not in_time_ranges:
            # Rebalancing splits a skewed day across tasks without computing the input twice to sample it.
            df = df.hint("rebalance", *partition_cols)
        if layout.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *layout.sort_by)
        writer = df.write.options(**_bloom_filter_options(layout))
        writer.parquet(
            f"{self.path}/{load_folder}", partitionBy=partition_cols, compression="zstd"
        )
        return _list_partition_folders(self.spark, self.path, load_folder)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Changes return a draft, which becomes visible to readers once it is published.

    Attributes:
        table: The table it belongs to.
        number: The published version number or, for a draft, the number of its base version.
        folders: Its data folders, relative to the table path.
        notes: Commit metadata from the writer, such as settings or a batch ID.
    """

    table: Table
    number: int
    folders: tuple[str, ...] = ()
    notes: dict = field(default_factory=dict)

    @cached_property
    def rows(self) -> DataFrame:
        spark = self.table.spark
        schema = self.table.layout.schema
        if not self.folders:
            return create_empty_df(spark, schema)
        paths = [f"{self.table.path}/{folder}" for folder in self.folders]
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    @property
    def periods(self) -> set[date]:
        return {_parse_period(folder) for folder in self.folders}

    @property
    def loads(self) -> list[str]:
        """The load IDs in this version, a compact way to track which rows a downstream table has processed."""
        return sorted({_parse_load_id(folder) for folder in self.folders})

    def beyond(self, load_ids: Collection[str]) -> TableVersion:
        """Exclude the folders written by the given loads."""
        return replace(
            self,
            folders=tuple(f for f in self.folders if _parse_load_id(f) not in load_ids),
        )

    def only(self, periods: Collection[date]) -> TableVersion:
        """Prune to the given time partitions, which avoids listing files in the others."""
        return replace(
            self, folders=tuple(f for f in self.folders if _parse_period(f) in periods)
        )

    def without(self, periods: Collection[date]) -> TableVersion:
        return self.only(self.periods - set(periods))

    def between(self, first: date = date.min, last: date = date.max) -> TableVersion:
        """Prune to the partitions that overlap the dates from `first` to `last`, inclusive."""
        period_days = 1 if self.table.layout.period == "day" else 7
        return self.only(
            {
                start
                for start in self.periods
                if (first - start).days < period_days and start <= last
            }
        )

    def holding(self, df: DataFrame) -> TableVersion:
        """Prune to the folders that the rows of `df` map to, by the layout's time column, bucket column, or both.

        Collects at most one row per period and hash slot to the driver, regardless of the size of `df`.
        """
        layout = self.table.layout
        bucket_counts = {_parse_bucket(folder)[1] for folder in self.folders}
        by_time = layout.time in df.columns
        by_key = layout.bucket_by in df.columns and bucket_counts != {1}
        if not self.folders or not (by_time or by_key):
            return self
        period = layout.period_start() if by_time else F.lit(None)
        if not by_key:
            return self.only(
                {start for (start,) in df.select(period).distinct().collect()}
            )
        period_slots = (
            df.select(period, _hash_slot(layout.bucket_by)).distinct().collect()
        )
        target_buckets = {
            (start, slot % count, count)
            for start, slot in period_slots
            for count in bucket_counts
        }
        matched = [
            f
            for f in self.folders
            if (_parse_period(f) if by_time else None, *_parse_bucket(f))
            in target_buckets
        ]
        return replace(self, folders=tuple(matched))

    def not_in(self, other: TableVersion) -> TableVersion:
        """Exclude the folders in `other`. After append-only changes, this leaves exactly the new rows."""
        other_folders = set(other.folders)
        return replace(
            self, folders=tuple(f for f in self.folders if f not in other_folders)
        )

    def emptied(self) -> TableVersion:
        return replace(self, folders=())

    def adding(self, df: DataFrame, in_time_ranges: bool = False) -> TableVersion:
        return replace(
            self, folders=self.folders + self.table.write_folders(df, in_time_ranges)
        )

    def replacing(
        self, stale: DataFrame, fresh: DataFrame, keys: Sequence[str]
    ) -> TableVersion:
        """Delete the `stale` rows and insert `fresh`, rewriting only the buckets with deletes.

        `stale` must contain the keys and the layout's time column, and is evaluated up to three times.
        """
        affected = self.holding(stale)
        retained_df = affected.rows
        if affected.folders:
            retained_df = null_safe_join(
                retained_df, broadcast_if_small(stale.select(*keys)), keys, "left_anti"
            )
        return self.not_in(affected).adding(
            retained_df.unionByName(fresh.select(retained_df.columns))
        )

    def compacted(self, most_folders: int) -> TableVersion:
        """In each bucket exceeding `most_folders` folders, keep the largest `most_folders // 2` and merge the rest."""
        folders_by_partition = defaultdict(list)
        for folder in self.folders:
            folders_by_partition[folder.partition(_parse_load_id(folder))[2]].append(
                folder
            )

        def get_size(folder: str) -> int:
            return Folder(
                self.table.spark, f"{self.table.path}/{folder}"
            ).fingerprint()["bytes"]

        fragmented = [
            folders
            for folders in folders_by_partition.values()
            if len(folders) > most_folders
        ]
        small_folders = [
            f
            for folders in fragmented
            for f in sorted(folders, key=get_size, reverse=True)[most_folders // 2 :]
        ]
        to_compact = replace(self, folders=tuple(small_folders))
        return (
            self.not_in(to_compact).adding(to_compact.rows) if small_folders else self
        )

    def publish(self, **notes) -> TableVersion:
        """Commit this draft as the table's current version.

        Fails if the draft is found to be stale. The check is not a lock: concurrent writers may both pass it.
        """
        next_version = self.number + 1
        self.table.versions.add(next_version, {"folders": self.folders, "notes": notes})
        log.info(
            "published version %d of %s with %d folders",
            next_version,
            self.table.path,
            len(self.folders),
        )
        return replace(self, number=next_version, notes=notes)


def find_unreferenced_folders(
    spark: SparkSession, path: str, keep_versions: int = 2
) -> list[str]:
    """Return the data folders of the table at `path` that its latest `keep_versions` versions don't reference.

    Call this only while no job is writing to the table, since a draft's folders are also unreferenced.
    """
    versions = Journal(spark, f"{path}/versions")
    retained_versions = range(1, versions.last_number() + 1)[-keep_versions:]
    if not retained_versions:
        return []
    referenced = {
        folder
        for number in retained_versions
        for folder in versions.read(number)["folders"]
    }
    load_ids = [
        name
        for name in Folder(spark, f"{path}/data").names()
        if name.startswith("load=")
    ]
    all_folders = [
        folder
        for load_id in load_ids
        for folder in _list_partition_folders(spark, path, f"data/{load_id}")
    ]
    return [f"{path}/{folder}" for folder in all_folders if folder not in referenced]


def _list_partition_folders(
    spark: SparkSession, path: str, folder: str
) -> tuple[str, ...]:
    """List the leaf folders of one write: one per period or bucket, or the load folder if unpartitioned."""
    names = Folder(spark, f"{path}/{folder}").names()
    if not names or "=" not in names[0]:
        return (folder,) if names else ()
    if names[0].startswith("bucket="):
        return tuple(f"{folder}/{name}" for name in names)
    return tuple(
        leaf
        for name in names
        for leaf in _list_partition_folders(spark, path, f"{folder}/{name}")
    )


def _parse_load_id(folder: str) -> str:
    return folder.split("/")[1]


def _parse_period(folder: str) -> date:
    return date.fromisoformat(folder.split("/")[2].partition("=")[2])


def _parse_bucket(folder: str) -> tuple[int, int]:
    """Return a folder's bucket ID and the bucket count it was written with."""
    bucket_id, num_buckets = (folder.partition("/bucket=")[2] or "0of1").split("of")
    return int(bucket_id), int(num_buckets)


def _hash_slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(NUM_HASH_SLOTS))


def _bloom_filter_options(layout: TableLayout) -> dict[str, str]:
    """Return Parquet writer options for Bloom filters sized adaptively to the values in each row group."""
    return {
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.candidates.number": "10",
        **{
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in layout.bloom_filters
        },
    }
