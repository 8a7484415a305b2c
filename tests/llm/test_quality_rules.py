from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.texts import (
    assert_extra_columns_preserved,
    collect_sorted,
    make_corpus_df,
    make_edge_case_rows,
    sort_rows,
    make_text,
)
from touchtrail.llm import quality_rules
from touchtrail.llm.quality_rules import (
    REPEATED_PASSAGES,
    TOO_SHORT,
    Rule,
    assess_quality,
    rank_rules_by_efficiency,
    drop_low_quality,
    order_rules,
)

# Synthetic low-quality texts, each constructed to fail exactly one rule.
REJECTED_TEXT_BY_RULE = {
    "too_short": make_text(1, 19),
    "repeated_passages": f"{make_text(2, 16)} {make_text(3, 68)} {make_text(2, 16)}",
    "odd_word_length": " ".join(word * 4 for word in make_text(4).split()),
    "symbols": make_text(5).replace(" ", "# ", 7),
    "shouting": make_text(6).upper(),
    "few_letters": " ".join(str(1_000 + i) for i in range(40)),
    "repeated_lines": make_text(7, 100)
    + "\nread more\nsee also" * 2
    + "\nsee also" * 2,
    "stutter": " ".join(f"{word} {word}" for word in make_text(8).split()),
}


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "<a> \n"], k=length))
        for length in range(6, 160, 2)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *repetitive_texts,
                "a " * 8,
                "a " * 9,
                "la " * 50_000,
                *REJECTED_TEXT_BY_RULE.values(),
            ],
            200,
        ),
    ]
    metric_names = list(plain.measures(""))
    assessed_df = assess_quality(
        make_corpus_df(spark, rows), [TOO_SHORT], report=metric_names
    )
    expected = [(doc_id, *plain.measures(text).values()) for doc_id, text in rows]
    assert collect_sorted(assessed_df, "doc_id", *metric_names) == sort_rows(expected)
    assert_extra_columns_preserved(assessed_df)


def test_rules_reject_low_quality_text_and_accept_boundary_values(spark):
    valid_texts = [
        make_text(1, 20),
        f"{make_text(2, 15)} {make_text(3, 70)} {make_text(2, 15)}",
        make_text(5).replace(" ", "# ", 6),
    ]
    expected = (
        {text: None for text in valid_texts}
        | {text: name for name, text in REJECTED_TEXT_BY_RULE.items()}
        | {None: "too_short"}
    )
    docs_df = make_corpus_df(spark, list(enumerate(expected)))
    assert (
        dict(collect_sorted(assess_quality(docs_df), "text", "rejected_by")) == expected
    )
    assert collect_sorted(drop_low_quality(docs_df.union(docs_df)), "doc_id") == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_rules_are_ranked_by_marginal_rejections_per_cost():
    outcomes = [
        ([True, True, False, False], 50),
        ([False, False, True, False], 10),
        ([False] * 4, 40),
    ]
    assert rank_rules_by_efficiency([1, 2, 5, 3], outcomes) == [0, 2, 1, 3]
    assert rank_rules_by_efficiency([100, 90, 5, 3], outcomes) == [2, 1, 3, 0]


def test_rule_order_depends_on_sample(spark):
    for rule in (TOO_SHORT, REPEATED_PASSAGES):
        docs_df = make_corpus_df(
            spark, [(doc_id, REJECTED_TEXT_BY_RULE[rule.name]) for doc_id in range(200)]
        )
        assert (
            order_rules(docs_df, [REPEATED_PASSAGES, TOO_SHORT], sample_size=50)[0]
            is rule
        )


def test_rule_evaluation_short_circuits_after_rejection(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "order_rules", lambda docs, rules, **_: rules)
    non_empty_assertion = Rule(
        "touchy", lambda metric: F.assert_true(metric("n_words") > 0).isNotNull()
    )
    filtered_df = drop_low_quality(
        make_corpus_df(spark, [(1, ""), (2, make_text(2))]),
        [TOO_SHORT, non_empty_assertion],
    )
    assert collect_sorted(filtered_df, "doc_id") == [(2,)]
