"""Helpers for running NumPy and Arrow code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

_RECORD_BATCH_SIZE = 16
_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])

# One Arrow array, NumPy array or list per output column.
Columns = Sequence[Any]
Record = dict[str, Any]


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Wrap `mapInArrow` for a function that yields column arrays instead of record batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    # Extend PYTHONPATH so that workers in a single-machine session can import the library from an uninstalled checkout.
    environment = df.sparkSession.sparkContext.environment
    python_paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), _LIBRARY_ROOT]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys(filter(None, python_paths))
    )
    return df.mapInArrow(process_partition, schema)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about SLICE_BYTES of `text`. A single text is never split, even if it is larger."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // SLICE_BYTES
            )
            boundaries = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, batch.num_rows]
            for start, stop in zip(boundaries, boundaries[1:]):
                yield batch[start:stop]
                # Otherwise each worker's Arrow memory pool retains the memory freed while processing a slice.
                pa.default_memory_pool().release_unused()


def map_texts(
    texts: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `function` to slices of `texts`. The `text` column must not contain nulls."""
    return map_partitions(
        texts, lambda batches: map(function, slice_text_batches(batches)), schema
    )


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    function: Callable[[tuple, Iterator[Record]], Iterable[Columns]],
    schema: str,
    placement: tuple[int, Column] | None = None,
) -> DataFrame:
    """Call `function` with each key and an iterator of its rows sorted by `order_by`, without materializing the group.

    Args:
        placement: Partition count and partition id column, for a few large groups that hash partitioning would skew.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key, records in iter_record_groups(batches, keys):
            yield from function(key, records)

    partitioned = df.repartitionById(*placement) if placement else df.repartition(*keys)
    return map_partitions(
        partitioned.sortWithinPartitions(*keys, *order_by), process_partition, schema
    )


def iter_record_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[Record]]]:
    """Iterate over groups of consecutive rows with equal `keys`."""
    records = (
        record
        for batch in batches
        for start in range(0, batch.num_rows, _RECORD_BATCH_SIZE)
        for record in batch.slice(start, _RECORD_BATCH_SIZE).to_pylist()
    )
    return groupby(records, lambda record: tuple(record[key] for key in keys))


def batch_rows_by_size(
    rows: Iterable[tuple], size: Callable[[tuple], int]
) -> Iterator[Columns]:
    """Buffer rows into columnar batches, flushing whenever their total `size` reaches SLICE_BYTES."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size(row)
        if buffered_bytes >= SLICE_BYTES:
            yield list(zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def single_row_batch(*values: Any) -> Columns:
    return [[value] for value in values]
