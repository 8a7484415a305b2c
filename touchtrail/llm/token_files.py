"""Parquet storage for a tokenized corpus, supporting reads by document, by token position, or of metadata only.

    PATH/documents   doc_id, shard, offset, n_tokens, ids   one file per shard; shards and rows are sorted by doc_id
    PATH/shards      shard, start, n_tokens, n_documents    written last, so it also serves as a completion marker

`offset` is a document's token offset within its shard, and `start` is the shard's global token offset. This way no
task has to wait for another task's token counts, and texts are tokenized only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchtrail.llm.arrays import unflatten_lists, flatten_lists
from touchtrail.llm.corpus import select_keyed_texts
from touchtrail.llm.tasks import Columns, map_partitions, slice_text_batches
from touchtrail.llm.tokenizer import load_tokenizer
from touchtrail.operators.joins import broadcast_if_small

DOCUMENTS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
SHARDS_SCHEMA = "shard int, start long, n_tokens long, n_documents long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet sizing and encoding options. Readers skip row groups using statistics and pages using the page index.

    Attributes:
        dictionary: Dictionary-encode token ids, which works well for text. If false they are delta-encoded,
            as the other columns always are.
    """

    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    dictionary: bool = True

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize every row, append `eos_id` to it, and write the corpus to `path`, which must not exist.

    Null or empty text is encoded as just `eos_id`. Null ids sort first, and rows that share an id are ordered by a
    checksum of their text. Other columns are ignored. Empty input produces a corpus with no documents.

    Args:
        tokenizer_path: Path to a local `tokenizers` JSON file. Its contents are sent to the executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for batch in slice_text_batches(batches):
            ids, offsets = flatten_lists(
                load_tokenizer(definition).encode(batch["text"])
            )
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield [
                batch["doc_id"],
                batch["shard"],
                tokens_written + offsets[:-1],
                np.diff(offsets),
                unflatten_lists(ids, offsets),
            ]
            tokens_written += len(ids)

    sorted_texts = (
        select_keyed_texts(docs)
        .repartitionByRange("doc_id", "version")
        .sortWithinPartitions("doc_id", "version")
    )
    documents = map_partitions(
        sorted_texts.withColumn("shard", F.spark_partition_id()),
        tokenize_partition,
        DOCUMENTS_SCHEMA,
    )
    documents.write.options(**layout.writer_options()).parquet(f"{path}/documents")

    shard_sizes = (
        _read_documents(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens"), F.count("*"))
    )
    shards = shard_sizes.toDF("shard", "n_tokens", "n_documents")
    # There is only one row per write task, so an unpartitioned window is safe.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the Parquet scan, and tokens are not read unless `ids` is selected.
    """
    return _with_global_offsets(_read_documents(spark, path), _read_shards(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in [`start`, `stop`), returning `doc_id`, `start` and `ids` for each document's slice."""
    overlaps = (
        (F.col("start") < stop)
        & (F.col("start") + F.col("n_tokens") > start)
        & F.lit(start < stop)
    )
    shards = _read_shards(spark, path).filter(overlaps)
    first_shard, last_shard, first_start = shards.agg(
        F.min("shard"), F.max("shard"), F.min("start")
    ).first()
    pushdown_filter = F.col("shard").between(first_shard, last_shard) & (
        F.col("offset") < stop - F.lit(first_start)
    )
    slice_start = F.greatest("start", F.lit(start))
    sliced_ids = F.slice(
        "ids",
        (slice_start - F.col("start") + 1).cast("int"),
        F.least(stop - slice_start, "n_tokens").cast("int"),
    )
    documents = _with_global_offsets(
        _read_documents(spark, path).filter(pushdown_filter), shards
    ).filter(overlaps)
    return documents.select(
        "doc_id", slice_start.alias("start"), sliced_ids.alias("ids")
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{path}/documents")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    joined = documents.join(
        broadcast_if_small(shards.select("shard", "start")), "shard"
    )
    return joined.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )
