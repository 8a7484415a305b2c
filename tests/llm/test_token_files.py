from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import collect_records
from tests.llm.texts import (
    collect_sorted,
    make_corpus_df,
    make_edge_case_rows,
    sort_rows,
    make_text,
)
from touchtrail.llm.plans import vocabulary_path
from touchtrail.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)

ROWS = [*make_edge_case_rows(), *[(2_000 - 3 * n, make_text(n)) for n in range(600)]]


def expected_ids(tokenizer_path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return sort_rows(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])
        for doc_id, text in ROWS
    )


def open_document_files(path: str) -> list[pq.ParquetFile]:
    return [
        pq.ParquetFile(file) for file in sorted(Path(path).glob("documents/*.parquet"))
    ]


@pytest.fixture(scope="module")
def written(spark, tokenizer_path, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        make_corpus_df(session, ROWS),
        path,
        tokenizer_path,
        7,
        TokenFileLayout(row_group_bytes=8_000, page_documents=8),
    )
    return path


def test_documents_round_trip_in_order_with_contiguous_offsets(
    spark, written, tokenizer_path
):
    rows = sorted(
        collect_records(read_token_files(spark, written)), key=lambda row: row["start"]
    )
    assert sort_rows((row["doc_id"], row["ids"]) for row in rows) == expected_ids(
        tokenizer_path
    )
    assert [row["start"] for row in rows] == list(
        accumulate((len(row["ids"]) for row in rows[:-1]), initial=0)
    )
    stored_doc_ids = [
        doc_id
        for file in open_document_files(written)
        for doc_id in file.read()["doc_id"].to_pylist()
    ]
    assert (
        stored_doc_ids
        == [row["doc_id"] for row in rows]
        == [None, *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)]
    )


def test_files_have_small_row_groups_page_indexes_and_expected_encodings(written):
    row_groups = [
        file.metadata.row_group(i)
        for file in open_document_files(written)
        for i in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(open_document_files(written)) > 1
    for row_group in row_groups:
        doc_id_column = row_group.column(0)
        ids_column = row_group.column(4)
        assert (
            "DELTA_BINARY_PACKED" in doc_id_column.encodings
            and doc_id_column.has_column_index
            and ids_column.has_offset_index
        )
    assert "RLE_DICTIONARY" in row_groups[-2].column(4).encodings


def test_metadata_query_uses_predicate_pushdown_and_column_pruning(
    spark, written, capsys
):
    read_token_files(spark, written).filter("doc_id = 500").drop("ids").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,500)" in plan and "ids:array" not in plan


@pytest.mark.parametrize(
    ("start", "stop"),
    [(0, 1), (5, 5), (100, 150_000), (190_000, 190_007), (10**9, 10**12)],
)
def test_read_token_range_returns_requested_slice(spark, written, start, stop):
    all_tokens = [
        token
        for file in open_document_files(written)
        for ids in file.read()["ids"].to_pylist()
        for token in ids
    ]
    rows = sorted(
        collect_records(read_token_range(spark, written, start, stop)),
        key=lambda row: row["start"],
    )
    assert [token for row in rows for token in row["ids"]] == all_tokens[start:stop]


def test_round_trip_with_word_bpe_tokenizer_and_delta_encoded_ids(spark, tmp_path):
    path = str(tmp_path / "corpus")
    tokenizer_path = vocabulary_path("word_bpe_49k.json")
    write_token_files(
        make_corpus_df(spark, ROWS),
        path,
        tokenizer_path,
        7,
        TokenFileLayout(dictionary=False),
    )
    assert collect_sorted(
        read_token_files(spark, path), "doc_id", "ids"
    ) == expected_ids(tokenizer_path)
    assert (
        "DELTA_BINARY_PACKED"
        in open_document_files(path)[0].metadata.row_group(0).column(4).encodings
    )
