"""Heuristic quality rules, run as a cascade that stops at the first rejection. Uses DataFrame functions only.

The default rules follow those of Rae et al., "Scaling language models" (2021), without the ones that assume English.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.llm.corpus import (
    WORD_PATTERN,
    evaluate_once,
    store,
    text_or_empty,
    temp_column_name,
    split_words,
)

REPEAT_WINDOW = 8
SAMPLE_SIZE = 1_000

_MIN_SECONDS = 1e-3

# Resolves a name in MEASURES to its column expression.
Measure = Callable[[str], Column]


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return evaluate_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_consecutive_duplicate_words(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by an n-gram of REPEAT_WINDOW words that occurs at least twice in the text."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda ngram_hash, start: F.struct(
                ngram_hash.alias("window"), start.alias("start")
            ),
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats,
            evaluate_once(
                evaluate_once(F.sort_array(ngrams), find_repeat_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW,
        evaluate_once(_ngram_hashes(words, REPEAT_WINDOW), count_repeated_words),
    ).otherwise(0)


def _ngram_hashes(words: Column, size: int) -> Column:
    """Hash every n-gram of `size` words by recursively combining the hashes of its two halves."""
    if size == 1:
        return words
    shift = size // 2

    def combine_halves(halves: Column) -> Column:
        count = F.size(halves) - shift
        return F.zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, shift + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    return evaluate_once(_ngram_hashes(words, size - shift), combine_halves)


# Counts that rules can use, each computed from a text and its words.
MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: _count_characters(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, words: _count_characters(text, r"\p{Lu}"),
    "n_non_letters": lambda text, words: _count_characters(
        F.concat_ws("", words), r"[^\p{L}\p{M}]"
    ),
    "n_lines": lambda text, words: F.size(F.split(text, "\n")),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_stuttered_words": lambda text, words: _count_consecutive_duplicate_words(words),
    "n_repeat_words": lambda text, words: _count_words_in_repeated_ngrams(words),
}


@dataclass(frozen=True)
class Rule:
    """A named rejection rule, defined by a predicate on a document's measures."""

    name: str
    rejects: Callable[[Measure], Column]


def make_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> Rule:
    """Build a rule that rejects documents whose `numerator` measure exceeds `max_percent` percent of `denominator`."""
    return Rule(
        name,
        lambda measure: 100 * measure(numerator) > max_percent * measure(denominator),
    )


TOO_SHORT = Rule("too_short", lambda measure: measure("n_words") < 20)
REPEATED_PASSAGES = make_ratio_rule(
    "repeated_passages", "n_repeat_words", "n_words", 30
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule(
        "odd_word_length",
        lambda measure: ~F.try_divide(
            measure("word_chars"), measure("n_words")
        ).between(3, 12),
    ),
    make_ratio_rule("symbols", "n_symbols", "n_words", 10),
    make_ratio_rule("shouting", "n_capitals", "word_chars", 50),
    make_ratio_rule("few_letters", "n_non_letters", "word_chars", 50),
    make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
    make_ratio_rule("stutter", "n_stuttered_words", "n_words", 30),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add `rejected_by`: the name of the first rule that rejects the document, or null if it passes all rules.

    Rules run in the order returned by `order_rules` and short-circuit, so a rule's measures are computed only for
    documents that passed the earlier rules. The order affects the reported reason, never which rows are rejected.
    Rows are evaluated independently, without a shuffle. Null or empty text has no words and is too short; there is
    no maximum length. All rows (including duplicates) and columns are preserved, but existing columns with the
    output names are overwritten. On empty input nothing is rejected, so the rules are ordered by cost alone.

    Args:
        report: Names of MEASURES to add as columns. They are computed once for every row, and rules reuse them.
        sample_size: Approximate number of documents sampled to order the rules.
    """
    ordered_rules = order_rules(docs, rules, report, sample_size)

    def build_assessment(measure: Measure) -> Column:
        report_cols = [measure(name).alias(name) for name in report]
        return F.struct(
            *report_cols,
            _first_rejecting_rule(ordered_rules, measure).alias("rejected_by"),
        )

    result_col = temp_column_name()
    assessed = docs.withColumn(
        result_col, _evaluate_with_measures(build_assessment, report)
    )
    return assessed.withColumns(
        {name: F.col(result_col)[name] for name in [*report, "rejected_by"]}
    ).drop(result_col)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the rows that pass all rules, unchanged. See `assess_quality` for details."""
    ordered_rules = order_rules(docs, rules, sample_size=sample_size)
    return docs.filter(
        _evaluate_with_measures(
            lambda measure: _first_rejecting_rule(ordered_rules, measure)
        ).isNull()
    )


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    precomputed: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[Rule]:
    """Order rules by rejections per second on a random sample, excluding the cost of `precomputed` measures."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    texts = docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)
    texts = texts.withColumn("words", split_words(F.col("text")))
    sample = store(
        texts.withColumns(
            {
                name: _evaluate_with_measures(lambda measure: measure(name))
                for name in precomputed
            }
        ).repartition(1)
    )

    def measure(name: str) -> Column:
        return (
            F.col(name)
            if name in precomputed
            else MEASURES[name](F.col("text"), F.col("words")).cast("long")
        )

    def time_predicate(predicate: Column) -> float:
        start_time = time.perf_counter()
        sample.agg(
            F.count_if(predicate), F.max(F.size("words")), F.count("text")
        ).collect()
        return time.perf_counter() - start_time

    predicates = [F.coalesce(rule.rejects(measure), F.lit(False)) for rule in rules]
    outcome_counts = sample.groupBy(F.array(*predicates)).count().collect()
    overhead = min(time_predicate(F.lit(True)) for _ in range(2))
    costs = [
        max(time_predicate(predicate) - overhead, _MIN_SECONDS)
        for predicate in predicates
    ]
    return [rules[i] for i in rank_rules_by_efficiency(costs, outcome_counts)]


def rank_rules_by_efficiency(
    costs: Sequence[float], outcome_counts: Sequence[tuple[Sequence[bool], int]]
) -> list[int]:
    """Greedily order rule indices by rejections per unit cost among the documents not yet rejected.

    Args:
        outcome_counts: Pairs of per-rule rejection flags and the number of documents with that combination.
    """
    order, remaining = [], list(range(len(costs)))
    while remaining:
        rejection_counts = {
            rule: sum(count for flags, count in outcome_counts if flags[rule])
            for rule in remaining
        }
        best = max(
            remaining,
            key=lambda rule: (rejection_counts[rule] / costs[rule], -costs[rule]),
        )
        order.append(best)
        remaining.remove(best)
        outcome_counts = [
            (flags, count) for flags, count in outcome_counts if not flags[best]
        ]
    return order


def _first_rejecting_rule(rules: Sequence[Rule], measure: Measure) -> Column:
    return F.coalesce(
        *[F.when(rule.rejects(measure), rule.name) for rule in rules],
        F.lit(None).cast("string"),
    )


def _evaluate_with_measures(
    build_expr: Callable[[Measure], Column], precomputed: Sequence[str] = ()
) -> Column:
    """Evaluate `build_expr`, splitting the text and computing each `precomputed` measure only once per row."""
    text = text_or_empty()

    def evaluate_with_words(words: Column) -> Column:
        def compute_measure(name: str) -> Column:
            return MEASURES[name](text, words).cast("long")

        values = F.struct(*[compute_measure(name).alias(name) for name in precomputed])
        return evaluate_once(
            values,
            lambda cached: build_expr(
                lambda name: (
                    cached[name] if name in precomputed else compute_measure(name)
                )
            ),
        )

    return evaluate_once(split_words(text), evaluate_with_words)
