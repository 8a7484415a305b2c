"""Detect benchmark items that have leaked into documents, using only DataFrame functions.

Items and document windows of the same word count are fingerprinted by a SimHash of their shingles. Multi-index
hashing (Norouzi, Punjani and Fleet, CVPR 2012) finds every item within a Hamming radius of a window: if two 64-bit
fingerprints differ in at most r bits, one of their four blocks differs in at most r // 4, so each item block is
indexed under all values within that distance. Candidates are verified by exact weighted Jaccard similarity.

Fingerprinting every window for every item size would cost as much as thousands of corpus scans. A window can reach
the similarity threshold only if enough of its weight comes from benchmark shingles, so all other windows are
pruned. This prefilter has no false negatives and does not identify which item a window matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.llm.corpus import (
    ROW_KEY,
    evaluate_once,
    skew_aware_join,
    row_key,
    row_key_join_condition,
    store,
    text_or_empty,
    select_keyed_texts,
    temp_column_name,
    join_row_results,
)
from touchtrail.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    with_broadcast_hint,
)

FINGERPRINT_BITS = 64
NUM_BLOCKS = 4
BLOCK_BITS = FINGERPRINT_BITS // NUM_BLOCKS


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    Attributes:
        shingle_words: Number of words per shingle. Shorter items cannot be matched reliably and are ignored.
        min_similarity: Minimum weighted Jaccard similarity between the shingles of a window and an item.
        radius: Maximum Hamming distance between candidate fingerprints. Exact copies have distance 0, and
            passages with a similarity of 0.8 differ in about ten bits.
        min_line_words: Item lines with at least this many words are also matched individually, e.g. to catch a
            question that leaks without its answer. None matches whole items only.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    min_line_words: int | None = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find every document window that is similar to an item in `benchmark` (`item_id`, `text`).

    Words are runs of letters and digits, compared case-insensitively. Shingles are IDF-weighted across items, so
    template boilerplate contributes little. A document shorter than an item is treated as one window. Null texts
    and items with a null id never match, and duplicate items count once.

    Returns:
        ROW_KEY, `item_id`, `similarity`, and the window's `start` in words and `size` in shingles.
    """
    passages = store(_build_passages(benchmark, config))
    n_items = max(passages.select("item_id").distinct().count(), 1)
    passage_shingles = passages.select(
        "passage", "item_id", "size", F.explode("shingles").alias("shingle")
    )
    idf = _integer_weight(F.lit(n_items) / F.count_distinct("item_id"))
    weights = broadcast_if_small(
        store(passage_shingles.groupBy("shingle").agg(idf.alias("weight")))
    )

    texts = select_keyed_texts(docs)
    starts = store(
        _find_candidate_starts(texts, passage_shingles.join(weights, "shingle"), config)
    )
    occurrences = store(_extract_windows(texts, starts, config.shingle_words))
    # Deduplicate windows across documents so that each is fingerprinted and verified once.
    distinct_windows = occurrences.select("window", "size", "shingles").distinct()
    windows = store(
        distinct_windows.withColumn("fingerprint", simhash(F.col("shingles")))
    )
    candidates = store(join_within_hamming_radius(windows, passages, config.radius))
    scored = _compute_weighted_jaccard(
        candidates,
        windows,
        passages,
        weights,
        unknown_weight=_integer_weight(F.lit(n_items)),
    )
    verified = store(scored.filter(F.col("similarity") >= config.min_similarity))
    return (
        skew_aware_join(occurrences.drop("shingles"), verified, "window")
        .drop("window")
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add `contaminated`, `leaked_items` (sorted item ids) and `leak_similarity` (the maximum, or 0 if clean).

    Each row is evaluated on its own text, even if its id is null or duplicated. Existing columns with these names
    are overwritten. An empty benchmark marks every row clean, and empty input returns no rows.
    """
    leaks = find_leaks(docs, benchmark, config).groupBy(ROW_KEY)
    summary = leaks.agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.max("similarity").alias("similarity"),
    )
    return join_row_results(
        docs,
        store(summary),
        lambda result: {
            "contaminated": result.isNotNull(),
            "leaked_items": F.coalesce(result["items"], F.array()),
            "leak_similarity": F.coalesce(result["similarity"], F.lit(0.0)),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows matched by `find_leaks` and return the rest unchanged."""
    key_col = temp_column_name()
    contaminated_keys = store(
        find_leaks(docs, benchmark, config)
        .select(F.struct(*ROW_KEY).alias(key_col))
        .distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_keys),
        row_key_join_condition(row_key(), F.col(key_col)),
        "left_anti",
    )


def simhash(hashes: Column) -> Column:
    """Compute the SimHash of an array of longs: a bit is set if more than half of the values have it set."""

    def count_bits(bit_counts: Column, value: Column) -> Column:
        return F.transform(bit_counts, lambda count, bit: count + F.getbit(value, bit))

    def pack_majority_bits(bit_counts: Column) -> Column:
        bits = F.transform(
            F.reverse(bit_counts),
            lambda count: (2 * count > F.size(hashes)).cast("long"),
        )
        return F.aggregate(
            bits,
            F.lit(0).cast("long"),
            lambda acc, bit: F.shiftleft(acc, 1).bitwiseOR(bit),
        )

    return F.aggregate(
        hashes,
        F.array_repeat(F.lit(0), FINGERPRINT_BITS),
        count_bits,
        pack_majority_bits,
    )


def join_within_hamming_radius(
    windows: DataFrame, passages: DataFrame, radius: int
) -> DataFrame:
    """Return all (`window`, `passage`) pairs of equal `size` whose `fingerprint` differs in at most `radius` bits."""

    def explode_blocks(df: DataFrame, id_col: str) -> DataFrame:
        shifted = [
            F.shiftrightunsigned("fingerprint", BLOCK_BITS * block)
            for block in range(NUM_BLOCKS)
        ]
        values = F.array(*[bits.bitwiseAND(2**BLOCK_BITS - 1) for bits in shifted])
        fingerprint = F.col("fingerprint").alias(f"{id_col}_bits")
        return df.select(
            id_col, "size", fingerprint, F.posexplode(values).alias("block", "value")
        )

    flip_masks = F.lit(
        [
            mask
            for mask in range(2**BLOCK_BITS)
            if mask.bit_count() <= radius // NUM_BLOCKS
        ]
    )
    index = explode_blocks(passages, "passage").withColumn(
        "flip", F.explode(flip_masks)
    )
    index = index.withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
    return (
        explode_blocks(windows, "window")
        .join(index.hint("merge"), ["size", "block", "value"])
        .filter(
            F.bit_count(F.col("window_bits").bitwiseXOR(F.col("passage_bits")))
            <= radius
        )
        .select("window", "passage")
        .distinct()
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _shingle_hash(words: Column, start: Column, shingle_words: int) -> Column:
    return F.xxhash64(*[words[start + offset] for offset in range(shingle_words)])


def _shingle_set(
    words: Column, start: Column, size: Column, shingle_words: int
) -> Column:
    starts = F.sequence(start, F.least(start + size - 1, F.size(words) - shingle_words))
    return F.array_distinct(
        F.transform(starts, lambda pos: _shingle_hash(words, pos, shingle_words))
    )


def _integer_weight(inverse_frequency: Column) -> Column:
    """Compute an IDF weight scaled to an integer, so that sums do not depend on summation order."""
    return F.round(100 * F.log1p(inverse_frequency)).cast("long")


def _build_passages(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Build a passage for each item and long line, with its `size` in shingles, shingle set and fingerprint."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).dropna()
    passages = items.select("item_id", _extract_words(F.col("text")).alias("words"))
    if config.min_line_words is not None:
        lines = items.select(
            "item_id",
            F.explode(F.transform(F.split("text", "\n"), _extract_words)).alias(
                "words"
            ),
        )
        passages = passages.union(
            lines.filter(F.size("words") >= config.min_line_words)
        )
    size = F.size("words") - config.shingle_words + 1
    return (
        passages.filter(size > 0)
        .distinct()
        .select(
            F.xxhash64("item_id", "words").alias("passage"),
            "item_id",
            size.alias("size"),
            _shingle_set(F.col("words"), F.lit(0), size, config.shingle_words).alias(
                "shingles"
            ),
        )
        .withColumn("fingerprint", simhash(F.col("shingles")))
    )


def _find_candidate_starts(
    texts: DataFrame, passage_shingles: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Collect each row's windows (`places`) with enough weight to match the lowest-weight passage of their size."""
    totals = passage_shingles.groupBy("passage", "size").agg(
        F.sum("weight").alias("weight")
    )
    thresholds = totals.groupBy("size").agg(
        F.floor(F.min("weight") * config.min_similarity).alias("needed")
    )
    shingle_lookup = store(
        passage_shingles.select("shingle", "size", "weight")
        .distinct()
        .join(thresholds, "size")
    )

    last = F.col("last")
    position = F.col("position")
    size = F.col("size")
    doc_shingles = (
        texts.select(*ROW_KEY, _extract_words(F.col("text")).alias("words"))
        .withColumn("last", F.size("words") - config.shingle_words)
        .withColumn(
            "position", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
        )
        .select(
            *ROW_KEY,
            "last",
            "position",
            _shingle_hash(F.col("words"), position, config.shingle_words).alias(
                "shingle"
            ),
        )
    )
    min_start = F.greatest(position - size + 1, F.lit(0))
    max_start = F.greatest(last - size + 1, F.lit(0))
    return (
        doc_shingles.join(broadcast_if_small(shingle_lookup), "shingle")
        .withColumn(
            "start", F.explode(F.sequence(min_start, F.least(position, max_start)))
        )
        .groupBy(*ROW_KEY, "size", "needed", "start")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") >= F.col("needed"))
        .groupBy(ROW_KEY)
        .agg(F.collect_list(F.struct("start", "size")).alias("places"))
    )


def _extract_windows(
    texts: DataFrame, starts: DataFrame, shingle_words: int
) -> DataFrame:
    def build_windows(words: Column) -> Column:
        return F.transform(
            "places",
            lambda span: span.withField(
                "shingles",
                _shingle_set(words, span["start"], span["size"], shingle_words),
            ),
        )

    n_windows = starts.select(F.explode("places")).count()
    return (
        null_safe_join(texts, with_broadcast_hint(starts, n_windows), ROW_KEY)
        .select(
            *ROW_KEY,
            F.inline(evaluate_once(_extract_words(F.col("text")), build_windows)),
        )
        .withColumn("window", F.xxhash64("size", "shingles"))
    )


def _compute_weighted_jaccard(
    candidates: DataFrame,
    windows: DataFrame,
    passages: DataFrame,
    weights: DataFrame,
    unknown_weight: Column,
) -> DataFrame:
    """Compute the weighted Jaccard `similarity` of each candidate pair, with its `window` and `item_id`."""
    pairs = candidates.join(
        windows.select("window", F.col("shingles").alias("found")), "window"
    ).join(
        passages.select("passage", "item_id", F.col("shingles").alias("wanted")),
        "passage",
    )
    intersection = F.array_intersect("found", "wanted")
    union = F.array_union("found", "wanted")
    shingle_sets = F.create_map(F.lit(True), intersection, F.lit(False), union)
    weight = F.coalesce("weight", unknown_weight)
    in_both = F.col("in_both")
    return (
        pairs.select(
            "window",
            "passage",
            "item_id",
            F.explode(shingle_sets).alias("in_both", "shingles"),
        )
        .withColumn("shingle", F.explode("shingles"))
        .join(weights, "shingle", "left")
        .groupBy("window", "passage", "item_id")
        .agg(
            (F.sum(F.when(in_both, weight)) / F.sum(F.when(~in_both, weight))).alias(
                "similarity"
            )
        )
        .drop("passage")
    )
