"""Format conversations for fine-tuning, with a loss mask over the tokens to train on.

A turn is rendered as `<|im_start|>role<|im_sep|>text<|im_end|>`. The three markers are special tokens, so no token
crosses a text boundary. Within roles and texts, `<|` is escaped as `<\\|`, and a sequence that already contains
backslashes gets one more. This prevents marker injection and is fully reversible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from itertools import pairwise, starmap
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.llm.arrays import unflatten_lists, flatten_lists, sizes_to_offsets
from touchtrail.llm.corpus import text_or_empty
from touchtrail.llm.tasks import (
    Columns,
    Record,
    batch_rows_by_size,
    iter_record_groups,
    map_partitions,
    map_texts,
)
from touchtrail.llm.tokenizer import ArrayTokenizer, load_tokenizer
from touchtrail.operators.joins import materialize_distinct_keys, null_safe_join

MARKERS = START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURNS_PER_SECTION = 4_096
CHARS_PER_EXAMPLE = 500_000

_SECTION_KEY = ["conv_id", "section"]
_EXAMPLE_KEY_SCHEMA = "conv_id long, section long, part int, whole boolean"
_AUDIT_ROW_BYTES = 160
_MARKER_PREFIX_RE = re.compile(r"<(\\*)\|")
_ESCAPED_MARKER_PREFIX_RE = re.compile(r"<\\(\\*)\|")
_TURN_RE = re.compile(
    f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL
)

# (role, text)
Turn = tuple[str, str]


class _RenderedExample(NamedTuple):
    conv_id: int | None
    section: int
    part: int
    whole: bool
    formatted: str
    learned_spans: list[tuple[int, int]]


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    loss_roles: Collection[str] = ("assistant",),
    learn_end: bool = False,
    chars_per_example: int = CHARS_PER_EXAMPLE,
) -> DataFrame:
    """Render and tokenize the conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    Each conversation normally becomes one example, rendered in full and tokenized once. Conversations far longer
    than a model's context are split at turn boundaries: into a new `section`, processed by a separate task, every
    TURNS_PER_SECTION turn numbers, and into a new `part` after `chars_per_example` characters. Nothing is dropped.

    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation. Null turn numbers
    sort last in the first section. Ties are broken by role and text, and duplicate rows are kept as repeated turns.
    Other columns are ignored, and empty input returns no examples.

    Args:
        tokenizer_path: Local `tokenizers` JSON file. The markers are added to the loaded tokenizer.
        learn_end: Whether the loss mask also covers the end marker of turns whose role is in `loss_roles`.

    Returns:
        `conv_id`, `section`, `part`, whether the example is the `whole` conversation, the `formatted` text, its
        token `ids`, and a `loss_mask` with one flag per token.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rendered = (
            _RenderedExample(
                *key, part, is_whole, *render(part_turns, loss_roles, learn_end)
            )
            for key, records in iter_record_groups(batches, _SECTION_KEY)
            for part, (part_turns, is_whole) in enumerate(
                _split_section(records, chars_per_example)
            )
        )
        for *keys, texts, span_lists in batch_rows_by_size(
            rendered, lambda example: len(example.formatted)
        ):
            formatted, offsets = (
                pa.array(texts),
                sizes_to_offsets(list(map(len, texts))).tolist(),
            )
            ids, token_spans = load_tokenizer(
                tokenizer_json, MARKERS
            ).encode_with_spans(formatted)
            loss_spans = [
                (offset + start, offset + end)
                for offset, spans in zip(offsets, span_lists)
                for start, end in spans
            ]
            yield [
                *keys,
                formatted,
                ids,
                unflatten_lists(
                    loss_mask(token_spans, loss_spans), flatten_lists(ids)[1]
                ),
            ]

    turns_df = turns.select(
        F.col("conv_id").cast("long"),
        F.floor(F.greatest("turn", F.lit(0)) / TURNS_PER_SECTION).alias("section"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    continued_ids = materialize_distinct_keys(
        turns_df.filter(F.col("section") > 0).select("conv_id")
    ).withColumn("continued", F.lit(True))
    turns_df = null_safe_join(turns_df, continued_ids, ["conv_id"], "left").repartition(
        *_SECTION_KEY
    )
    return map_partitions(
        turns_df.sortWithinPartitions(
            *_SECTION_KEY, F.asc_nulls_last("turn"), "role", "text"
        ).drop("turn"),
        build_examples,
        f"{_EXAMPLE_KEY_SCHEMA}, formatted string, ids array<int>, loss_mask array<boolean>",
    )


def audit_examples(examples: DataFrame, tokenizer_path: str) -> DataFrame:
    """Parse and decode formatted conversations into checksums that can be compared with the source data.

    Examples are parsed and decoded before the shuffle, and unsplit conversations are hashed there too. Hashing is
    sequential, so the texts of a conversation with several examples are shuffled to one task and hashed in order.

    Returns:
        Per `conv_id`: `n_turns` and `turns_sha256`, over role, \\n, text, \\n of each turn parsed from the formatted
        text; `loss_chars` and `loss_sha256`, over the decoded tokens selected by the loss mask; `formatted_chars`.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        parsed = list(map(parse, batch["text"].to_pylist()))
        transcripts = [
            "".join(f"{role}\n{text}\n" for role, text in turns) for turns in parsed
        ]
        loss_texts = decode_loss_tokens(
            batch["ids"], batch["loss_mask"], load_tokenizer(tokenizer_json, MARKERS)
        )
        keys = batch.select([*_SECTION_KEY, "part", "whole"]).columns
        return [
            *keys,
            list(map(len, parsed)),
            transcripts,
            loss_texts,
            pc.utf8_length(batch["text"]),
        ]

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return batch_rows_by_size(
            starmap(_digest, iter_record_groups(batches, ["conv_id"])),
            lambda _: _AUDIT_ROW_BYTES,
        )

    contents = map_texts(
        examples.select(
            *_SECTION_KEY,
            "part",
            "whole",
            F.col("formatted").alias("text"),
            "ids",
            "loss_mask",
        ),
        decode_batch,
        f"{_EXAMPLE_KEY_SCHEMA}, n_turns int, said string, learned string, formatted_chars int",
    ).withColumn("loss_chars", F.length("learned"))
    hashed = {
        name: F.when(F.col("whole"), F.sha2(name, 256)).otherwise(F.col(name))
        for name in ("said", "learned")
    }
    return map_partitions(
        contents.withColumns(hashed)
        .repartition("conv_id")
        .sortWithinPartitions(*_SECTION_KEY, "part"),
        compute_digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def escape(text: str) -> str:
    return _MARKER_PREFIX_RE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARKER_PREFIX_RE.sub(r"<\1|", text)


def render(
    turns: Iterable[Turn], loss_roles: Collection[str], learn_end: bool
) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted text and the sorted character spans that contribute to the loss."""
    pieces, spans, length = [], [], 0
    for role, text in turns:
        header = f"{START}{escape(role)}{SEPARATOR}"
        body = escape(text)
        pieces += [header, body, END]
        start = length + len(header)
        length = start + len(body) + len(END)
        if role in loss_roles:
            spans.append((start, length if learn_end else length - len(END)))
    return "".join(pieces), spans


def parse(formatted: str) -> list[Turn]:
    """Parse text produced by `render` back into turns."""
    return [
        (unescape(role), unescape(text)) for role, text in _TURN_RE.findall(formatted)
    ]


def loss_mask(token_spans: ArrayLike, loss_spans: ArrayLike) -> np.ndarray:
    """Flag tokens that overlap a loss span, using two binary searches per span. Both inputs must be sorted."""
    token_starts, token_ends = np.reshape(token_spans, (-1, 2)).T
    starts, ends = np.reshape(loss_spans, (-1, 2)).T
    mask = np.zeros(len(token_starts), bool)
    for first, stop in zip(
        np.searchsorted(token_ends, starts, side="right"),
        np.searchsorted(token_starts, ends),
    ):
        mask[first:stop] = True
    return mask


def decode_loss_tokens(
    ids: pa.ListArray, masks: pa.ListArray, tokenizer: ArrayTokenizer
) -> list[str]:
    """Decode and unescape the tokens selected by each example's loss mask."""
    (tokens, offsets), (mask, _) = flatten_lists(ids), flatten_lists(masks)
    # Each example starts with a marker excluded from the loss, so no run crosses an example boundary.
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    runs = tokenizer.decode(
        unflatten_lists(tokens[mask], sizes_to_offsets(ends - starts))
    )
    return [
        "".join(map(unescape, runs[first:stop]))
        for first, stop in pairwise(np.searchsorted(starts, offsets))
    ]


def _digest(key: tuple, contents: Iterator[Record]) -> tuple:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for example in contents:
        n_turns += example["n_turns"]
        loss_chars += example["loss_chars"]
        formatted_chars += example["formatted_chars"]
        if example["whole"]:
            turns_sha256 = example["said"]
            loss_sha256 = example["learned"]
        else:
            turns_hasher.update(example["said"].encode())
            loss_hasher.update(example["learned"].encode())
            turns_sha256 = turns_hasher.hexdigest()
            loss_sha256 = loss_hasher.hexdigest()
    return *key, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars


def _split_section(
    rows: Iterator[Record], max_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Split a section into parts, yielding each part's turns and whether it is the whole conversation."""
    turns, n_chars, is_first_part = [], 0, True
    for row in rows:
        if n_chars >= max_chars:
            yield turns, False
            turns, n_chars, is_first_part = [], 0, False
        turns.append((row["role"], row["text"]))
        n_chars += (
            len(START) + len(row["role"]) + len(SEPARATOR) + len(row["text"]) + len(END)
        )
    yield turns, is_first_part and not row["continued"]
