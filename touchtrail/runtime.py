"""Spark session setup, shared scratch storage, and helpers to truncate lineage and run jobs concurrently."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 4
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 200_000

# Performance and cleanup options. None of them affect results.
SPARK_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def start_spark(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults; resource sizing is left to `config` or spark-submit."""
    options = SPARK_OPTIONS | dict(config or {})
    builder = SparkSession.builder.appName("touchtrail").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Count the rows in `df` and return a partition count that uses the available cores and limits rows per task.

    AQE sizes partitions by compressed bytes and never exceeds the configured shuffle partition count, so with
    AQE alone the number of rows per task grows with the data.
    """
    row_count = df.count()
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="touchtrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under `parent`, which defaults to the shared directory."""
    return f"{parent or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_and_reread(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Use this instead of `materialize` for iterative self-joins.

    A checkpoint inherits the optimizer's size estimate, and joins multiply estimates. The estimate's digit
    count doubles on every iteration until query planning hangs. Reading from files resets it to the actual size.
    """
    path = make_unique_path(df.sparkSession, "pass")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `job` to each item concurrently."""
    return run_concurrently(spark, *[partial(job, item) for item in items])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select([F.lit(None).cast(c.dataType).alias(c.name) for c in schema])
        .limit(0)
    )


def create_df_from_columns(
    spark: SparkSession, schema: StructType, *columns: Sequence
) -> DataFrame:
    """Create a DataFrame via Arrow from local sequences, one per field of `schema`."""
    return spark.createDataFrame(
        pa.table(list(columns), schema=to_arrow_schema(schema)), schema
    )
