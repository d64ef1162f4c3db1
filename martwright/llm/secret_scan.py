"""Detect credentials in text using known patterns and entropy.

A candidate is a run of characters from one character class. It is reported if the Shannon entropy of any sliding
window reaches the class's threshold and no allow-list pattern matches it. This detects a key even inside a long,
low-entropy string. The scan is a single projection of built-in functions and needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    get,
    least,
    length,
    lit,
    overlay,
    position,
    regexp_extract,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from martwright.llm.corpus import text_or_empty
from martwright.llm.expressions import let, running_sums

# Entropy uses fixed-point integers (billionths of a bit), so rounding error doesn't accumulate over a candidate.
UNITS_PER_BIT = 10**9


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches are reported if capture group ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and the per-character entropy threshold at which a window is considered random."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not 0 < self.window < 256:
            raise ValueError("A window has 1 to 255 characters")


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.0,
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes of packages and scripts
    r"(?i)example|placeholder|changeme|x{8}",  # documentation placeholders
    r"(?i)abcdefgh|01234567",  # sequential letters or digits
    r"^[0-9]+$",  # numbers
    r"^[a-z/_-]+$|^[A-Z/_-]+$|^(?:[A-Z]?[a-z]{2,}+[/_-]?)++$",  # long words, names and paths
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and ``findings``, an array of (``kind``, ``start``, ``end``, ``bits``), for each input row.

    Offsets are zero-based code point positions with an exclusive end. Findings are sorted by start, with ties broken
    by detector order. Findings of the same kind never overlap. ``bits`` is the maximum window entropy; it is null for
    pattern matches, which the allow-list doesn't suppress. Null and empty texts have no findings. Ids are only passed
    through and may be null or duplicated.
    """
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    by_kind = [
        _find_pattern_matches(detector, rank) for rank, detector in enumerate(patterns)
    ]
    by_kind += [
        _find_high_entropy_matches(detector, rank, allow_regex)
        for rank, detector in enumerate(char_classes, len(patterns))
    ]
    kinds = lit([detector.kind for detector in (*patterns, *char_classes)])

    def to_finding(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("start", "end", "bits")]
        return struct(kinds[span["rank"]].alias("kind"), *fields)

    findings = transform(sort_array(concat(*by_kind)), to_finding)
    return docs.select("doc_id", text_or_empty()).select(
        "doc_id", findings.alias("findings")
    )


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a string at least one window long.

    The entropy is log2(w) - sum(c * log2(c)) / w over the character counts c. Advancing the window changes two
    counts, so only two terms of the sum need updating.
    """
    terms = [
        round(UNITS_PER_BIT * count * math.log2(count or 1))
        for count in range(char_class.window + 1)
    ]
    term_deltas = lit([higher - lower for lower, higher in zip(terms, terms[1:])]).cast(
        "array<long>"
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"),
            total.cast("long").alias("total"),
            min_total.cast("long").alias("lowest"),
        )

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, index: array(code, get(codes, index - char_class.window)),
        )

    def slide_window(acc: Column, step: Column) -> Column:
        incoming, outgoing = step[0], step[1]
        min_total = least(acc["lowest"], when(outgoing.isNotNull(), acc["total"]))

        def add_incoming(counts: Column) -> Column:
            delta = term_deltas[_get_count(counts, incoming)] - coalesce(
                term_deltas[_get_count(counts, outgoing)], lit(0)
            )
            return build_state(
                _update_count(counts, incoming, +1), acc["total"] + delta, min_total
            )

        return let(
            coalesce(_update_count(acc["counts"], outgoing, -1), acc["counts"]),
            add_incoming,
        )

    codes = transform(
        split(candidate, ""), lambda char: position(char, lit(char_class.alphabet))
    )
    initial_state = build_state(
        repeat(F.char(lit(0)), len(char_class.alphabet)), lit(0), lit(None)
    )
    min_total = aggregate(
        let(codes, build_steps),
        initial_state,
        slide_window,
        lambda acc: least(acc["lowest"], acc["total"]),
    )
    return math.log2(char_class.window) - min_total / (
        UNITS_PER_BIT * char_class.window
    )


def _find_pattern_matches(detector: SecretPattern, rank: int) -> Column:
    def evaluate(value: Column, end: Column) -> Column:
        is_long_enough = (
            length(regexp_extract(value, detector.pattern, detector.group))
            >= detector.min_length
        )
        return when(is_long_enough, _build_span(value, end, rank, lit(None)))

    return _evaluate_matches(detector.pattern, evaluate)


def _find_high_entropy_matches(
    char_class: CharacterClass, rank: int, allow_regex: str
) -> Column:
    def evaluate(value: Column, end: Column) -> Column:
        entropy = when(~value.rlike(allow_regex), peak_entropy(value, char_class))
        return let(
            entropy,
            lambda bits: when(
                bits >= char_class.min_bits, _build_span(value, end, rank, bits)
            ),
        )

    char_regex = f"[{re.escape(char_class.alphabet)}]"
    return _evaluate_matches(
        f"(?<!{char_regex}){char_regex}{{{char_class.window},}}", evaluate
    )


def _evaluate_matches(
    pattern: str, evaluate: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``evaluate`` to each match and its end offset (cumulative gap and match lengths), dropping null results."""

    def evaluate_with_offsets(values: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(size(values) > 0, let(strides, running_sums)).otherwise(array())
        return array_compact(zip_with(values, ends, evaluate))

    return let(regexp_extract_all("text", lit(pattern), 0), evaluate_with_offsets)


def _build_span(value: Column, end: Column, rank: int, bits: Column) -> Column:
    fields = {
        "start": end - length(value),
        "rank": lit(rank),
        "end": end,
        "bits": bits.cast("double"),
    }
    return struct([field.alias(name) for name, field in fields.items()])


def _get_count(counts: Column, code: Column) -> Column:
    return F.ascii(substring(counts, code, 1))


def _update_count(counts: Column, code: Column, delta: int) -> Column:
    """Add ``delta`` to one count. Counts are stored as characters of a string, so updates needn't iterate over them."""
    return overlay(counts, F.char(_get_count(counts, code) + delta), code, 1)
