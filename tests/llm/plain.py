"""Naive reference implementations used to verify the production operators."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import tiktoken
import xxhash

from touchtrail.llm.pieces import SPLIT_PATTERN


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def deduplicate_lines(rows: list[tuple]) -> list[list[str]]:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 20 and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_doc_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    return [
        [
            line
            for line in (text or "").split("\n")
            if max_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, text in rows
    ]


def measures(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def majority_bits(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    return majority_bits(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def connected_components(nodes: list, edges: list[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def hamming_components(fingerprints: list[int], radius: int) -> set[frozenset]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return connected_components(fingerprints, edges)


def tokenize(text: str | None) -> list[str]:
    """Return the lowercased words plus an end token: the empty string, which cannot collide with a word."""
    return [*words(lower(text)), ""]


def base_score(text: str | None, counts: Counter) -> float:
    total = counts.total() + 0.1 * (len(counts) + 1)
    return sum(math.log10((counts[token] + 0.1) / total) for token in tokenize(text))


@cache
def tiktoken_encoding(ranks_path: str) -> tiktoken.Encoding:
    entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
