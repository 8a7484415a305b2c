"""End-to-end tests for the predefined jobs and the corpus pipeline, run on directories of Parquet tables."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from tests.comparing import assert_frames_equal, index_by_key, collect_records
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted, make_text, table
from touchtrail.llm import plans

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(
    spark, output_dir: Path, texts: dict[int, str | None], items: list[str]
) -> str:
    rows = [
        (doc_id, text, "xx", None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, "item_id long, text string", list(enumerate(items))).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    table(spark, "doc_id long, quality int", []).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_shared_line_report_matches_reference_sql(spark, sample_feeds):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_feeds}/documents.parquet").create_view("documents")
        expected = conn.sql(plans.SHARED_LINE_REPORT_SQL).to_arrow_table()
    assert_frames_equal(plans.shared_line_report(spark, sample_feeds), expected)


def test_token_reports_contain_token_id_checksums(spark, tmp_path, ranks_path):
    texts = {
        doc_id: text
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        if "<|" not in (text or "")
    }
    data_dir = write_tables(spark, tmp_path, texts, [])
    offset = 0
    round_trip_report = index_by_key(
        plans.token_round_trip_report(spark, data_dir), "doc_id"
    )
    file_report = index_by_key(plans.token_file_report(spark, data_dir), "doc_id")
    for doc_id, text in texts.items():
        ids = plain.tiktoken_encoding(ranks_path).encode_ordinary(text or "")
        digests = plain.sha256(" ".join(map(str, ids))), plain.sha256(text or "")
        assert tuple(round_trip_report[doc_id].values()) == (doc_id, len(ids), *digests)
        assert tuple(file_report[doc_id].values()) == (
            doc_id,
            offset,
            len(ids) + 1,
            zlib.crc32(np.array([*ids, 0], "<u4")),
        )
        offset += len(ids) + 1


def test_holdout_split_uses_crc32_of_doc_id(spark):
    held_out_df = spark.range(-50, 50).toDF("doc_id").filter(plans.is_held_out(10))
    assert set(index_by_key(held_out_df, "doc_id")) == {
        n for n in range(-50, 50) if zlib.crc32(str(n).encode()) % 10 == 0
    }


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, ranks_path):
    footer = make_text(50, 30)
    benchmark_item = make_text(51, 25)
    texts = {
        1: None,
        2: f"{make_text(2)}\n{footer}",
        3: make_text(2),
        4: f"{footer}\n{make_text(4)} {benchmark_item}",
        5: f"{make_text(5)}\n{footer}",
        6: f"{'spam ' * 100}\n{footer}",
        7: make_text(7, 20_000),
    }
    data_dir = write_tables(spark, tmp_path, texts, [benchmark_item])
    result_df = corpus_pipeline.run(spark, data_dir, target=f"{data_dir}/stages")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [sorted(index_by_key(docs, "doc_id")) for docs in stage_dfs] == [
        [2, 3, 4, 5, 7]
    ] * 2 + [[2, 4, 5, 7], [2, 5, 7]]
    assert all(
        docs.dtypes == plans.read_table(spark, data_dir, "documents").dtypes
        for docs in stage_dfs
    )
    expected_texts = {2: make_text(2), 5: texts[5], 7: texts[7]}
    reference = plain.tiktoken_encoding(ranks_path)
    assert collect_sorted(stage_dfs[-1], "doc_id", "n_chars") == [
        (n, len(text)) for n, text in expected_texts.items()
    ]
    assert collect_sorted(result_df, "doc_id", "ids") == [
        (n, reference.encode_ordinary(text)) for n, text in expected_texts.items()
    ]


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_all_jobs_handle_empty_corpus_and_null_text(spark, tmp_path, texts):
    data_dir = write_tables(spark, tmp_path, texts, [])
    jobs = [
        corpus_pipeline.run,
        plans.language_model_scores,
        plans.shared_line_report,
        plans.quality_rule_report,
        plans.near_duplicate_groups,
        plans.texts_without_repeats,
        plans.learned_quality_scores,
        plans.benchmark_leak_report,
        plans.token_round_trip_report,
        plans.token_file_report,
    ]
    with ThreadPoolExecutor(6) as pool:
        row_counts = list(
            pool.map(
                lambda job: len(collect_records(job(spark.newSession(), data_dir))),
                jobs,
            )
        )
    assert row_counts == [0] + [len(texts)] * 9
