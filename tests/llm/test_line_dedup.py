from __future__ import annotations

from tests.llm import plain
from tests.llm.texts import (
    assert_extra_columns_preserved,
    collect_sorted,
    make_corpus_df,
    make_edge_case_rows,
    sort_rows,
    make_text,
)
from touchtrail.llm.line_dedup import drop_shared_lines, strip_shared_lines

FOOTER = "All rights reserved by nobody"


def test_keeps_shared_line_only_in_document_with_highest_id(spark):
    rows = [
        (1, f"a\n{FOOTER}\nb"),
        (2, f"\t{FOOTER.upper()} \r"),
        (3, f"{FOOTER}\n{FOOTER}\n"),
    ]
    cleaned_df = drop_shared_lines(make_corpus_df(spark, rows))
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (1, "a\nb", 3, 1),
        (2, "", 1, 1),
        (3, f"{FOOTER}\n{FOOTER}\n", 3, 0),
    ]
    assert_extra_columns_preserved(cleaned_df)


def test_line_dedup_matches_reference_with_edge_cases_and_skew(spark, many_salts):
    rows = [
        *make_edge_case_rows(),
        *[(200 + n, f"{make_text(n, 5)}\n{FOOTER}\n" * 2) for n in range(40)],
        *[(300 + n, "é" * 19 + "\n" + "\U0001f600" * 20) for n in range(3)],
        *[(400 + n, letter * 20) for n, letter in enumerate("ééÉ")],
        *[(500, f"only two ids hold this line\n{n}") for n in (1, 1, 2)],
        (501, "only two ids hold this line\n" * 3),
        (None, FOOTER),
        (200, f"{FOOTER}\nanother text under the same id"),
        (150, f"{FOOTER}\nkept\n" * 20_000),
    ]
    cleaned_df = strip_shared_lines(make_corpus_df(spark, rows))
    expected = [
        (doc_id, "\n".join(lines))
        for (doc_id, _), lines in zip(rows, plain.deduplicate_lines(rows))
    ]
    assert collect_sorted(cleaned_df, "doc_id", "text") == sort_rows(expected)
    assert cleaned_df.columns == make_corpus_df(spark, []).columns
