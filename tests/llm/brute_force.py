"""Pure-Python reference implementations of the operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_SECRET_PATTERNS = {
    "assign": (_ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence: list[str], length: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def shingles(sequence: list[str], length: int) -> set[tuple]:
    return set(windows(sequence, min(length, len(sequence)))) if sequence else set()


def kept_words(texts: dict[int, str | None], length: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_positions = split_words(text), set()
        for start, ngram in enumerate(windows(words, length)):
            if ngram in seen:
                duplicate_positions.update(range(start, start + length))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    secrets = [
        (kind, *match.span())
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def measure_contamination(
    texts: dict, items: list[tuple], length: int
) -> dict[int, tuple]:
    """Return each document's word count, matched word count and matching benchmark item IDs."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        for ngram in shingles(tokenize(text), length):
            ngram_index.setdefault(ngram, set()).add(item_id)
    sizes, results = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results


def build_shingle_sets(texts: dict[int, str | None], length: int) -> dict[int, set]:
    return {
        doc_id: shingles(split_words((text or "").translate(_LOWER)), length)
        for doc_id, text in texts.items()
    }


def find_similar_pairs(
    sets: dict[int, set], threshold_pct: int
) -> dict[tuple[int, int], float]:
    pairs = {}
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(sets.items()), 2
    ):
        if 100 * min(len(left_set), len(right_set)) >= threshold_pct * max(
            len(left_set), len(right_set), 1
        ):
            overlap = len(left_set & right_set)
            if 100 * overlap >= threshold_pct * (
                union := len(left_set) + len(right_set) - overlap
            ):
                pairs[left_id, right_id] = overlap / union
    return pairs


def components(nodes, pairs) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[left] != labels[right] for left, right in pairs):
        for left, right in pairs:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(windows(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(windows(words, 8))
        for offset in range(8)
        if ngram_counts[ngram] > 1
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
