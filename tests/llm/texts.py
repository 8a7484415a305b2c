"""Helpers for building small synthetic test corpora, including edge-case texts."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import make_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ter",
    "un",
    "é",
    "sch",
    "ba",
    "ño",
    "ri",
    "ve",
    "to",
    "ad",
    "is",
    "por",
    "ü",
]

# Names that collide with the operators' intermediate and output columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "version",
    "words",
    "line",
    "position",
    "digest",
    "start",
    "size",
    "group",
    "mask",
    "kind",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "Two WORDS",
    "ÀB İx \u212a non\u00a0breaking\u2003space \x1c\x85 \x00",
    "\U0001f600 \U0001f600\U0001f600 e\u0301 漢字 it's we'll 12,345.6",
    "a  b\n\n c \n\nd\t\te   ",
    "<|endoftext|> x\n\n<|endoftext|>",
    "x" * 5_000,
]


def make_text(seed: int, n_words: int = 60) -> str:
    """Generate a deterministic sequence of synthetic words that varies with `seed`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case and very long texts, a duplicate row, an ID with two texts, and a null ID."""
    duplicate_row = (100, make_text(100))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-1, make_text(99, 30_000)),
        duplicate_row,
        duplicate_row,
        (100, make_text(101)),
        (None, make_text(102)),
    ]


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema)
    return make_df(
        spark, parsed_schema, [dict(zip(parsed_schema.names, row)) for row in rows]
    ).coalesce(3)


def make_corpus_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a document DataFrame with the extra `CONFLICTING_COLUMNS`, each populated with its own name."""
    return table(spark, "doc_id long, text string", rows).select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as row tuples in a deterministic order."""
    return sort_rows(zip(*df.select(*columns).toArrow().to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def assert_extra_columns_preserved(df: DataFrame) -> None:
    extra_columns_df = df.select(
        [f"`{name}`" for name in CONFLICTING_COLUMNS]
    ).distinct()
    assert [list(row) for row in extra_columns_df.collect()] == [CONFLICTING_COLUMNS]
