"""Brute-force reference implementations that compute the expected output of each operator."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(words: Sequence[str], length: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``length`` words. A shorter, non-empty sequence yields a single shingle."""
    return [
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    ]


def checksum(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = shingles(words, 8)
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def shaped_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(candidate: str, window: int) -> float:
    window_counts = (
        Counter(candidate[start : start + window])
        for start in range(len(candidate) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in window_counts
    )


def components(sets: Sequence[set], threshold_percent: int = 80) -> list[int]:
    """Link sets by Jaccard similarity and label each with the lowest index in its connected component."""
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if labels[i] != labels[j] and not left.isdisjoint(right):
            if 100 * len(left & right) >= threshold_percent * len(left | right):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def near_duplicates(
    texts: dict[int, str | None], shingle_words: int
) -> list[tuple[int, int, int, bool]]:
    ids = list(texts)
    sets = [
        set(shingles(split_words(ascii_lower(text)), shingle_words))
        for text in texts.values()
    ]
    return [
        (doc_id, len(ngrams), ids[root], ids[root] == doc_id)
        for doc_id, ngrams, root in zip(ids, sets, components(sets))
    ]


def without_repeated_windows(
    texts: Iterable[str | None], window: int
) -> list[tuple[int, int, int, bytes]]:
    """Remove byte windows seen in earlier texts. Return (size, removed size, span count, remaining bytes) per text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        ngrams, mask = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ], bytearray(len(data))
        for start in (start for start, ngram in enumerate(ngrams) if ngram in seen):
            mask[start : start + window] = b"x" * window
        seen.update(ngrams)
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results.append(
            (
                len(data),
                len(data) - len(remaining),
                len(re.findall(b"x+", mask)),
                remaining,
            )
        )
    return results


def overlap(
    text: str | None, items: list[tuple[int | None, str | None]]
) -> tuple[int, int, list[str]]:
    """Return the word count, the number of words covered by benchmark n-grams, and the matching item IDs."""

    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    normalized_text = " ".join(words)
    for item_id, item_text in items:
        for ngram in (
            ngram
            for ngram in shingles(tokenize(item_text), 13)
            if " ".join(ngram) in normalized_text
        ):
            for start in (
                start
                for start in range(len(words))
                if tuple(words[start : start + len(ngram)]) == ngram
            ):
                matched_positions.update(range(start, start + len(ngram)))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))
