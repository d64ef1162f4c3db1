from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.queries import window_dedup
from martwright.llm.radix import find_shared_prefixes
from martwright.llm.repeated_windows import plan_sort, remove_repeated_windows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    replace_words,
    generate_prose,
    table,
)


def collect_removal_results(docs, **options) -> list[tuple]:
    result = collect_sorted_by_id(remove_repeated_windows(docs, **options))
    return [(row.n_bytes, row.n_removed, len(row.removed), row.kept) for row in result]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 255]), min_size=30, max_size=200), st.integers(1, 20)
)
def test_radix_sort_returns_only_shared_prefixes_in_order(values, depth):
    starts = np.arange(len(values) - depth + 1)
    doc_ids = starts % 3
    prefixes = [values[start : start + depth] for start in starts]
    indices, min_doc_ids = find_shared_prefixes(
        np.array(values, np.uint8), starts, doc_ids, depth
    )
    doc_id_sets = [
        {doc_ids[other] for other in starts if prefixes[other] == prefix}
        for prefix in prefixes
    ]
    assert sorted(zip(indices, min_doc_ids)) == [
        (i, min(doc_id_sets[i])) for i in starts if len(doc_id_sets[i]) > 1
    ]
    assert [prefixes[i] for i in indices] == sorted(prefixes[i] for i in indices)


@pytest.mark.parametrize(
    "options",
    [{}, {"bucket_bytes": 20_000, "fan_out": 3}],
    ids=["one pass", "several passes"],
)
def test_edge_case_and_repetitive_texts_match_brute_force(spark, options):
    long_text = generate_prose(1, 25_000)
    passage = generate_prose(2, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 1, 900),
        "x" * 49,
        "x" * 50,
        "x" * 50,
        "x" * 49,
        "é" * 25 + "è",
        "é" * 26,
    ]
    texts += [
        f"{generate_prose(seed, seed % 9)} {passage} {generate_prose(seed + 500, seed % 4)}"
        for seed in range(10, 310)
    ]
    assert collect_removal_results(
        corpus(spark, texts), **options
    ) == brute_force.without_repeated_windows(texts, 50)


@pytest.mark.parametrize("window", [1, 12])
def test_short_windows_over_binary_alphabet_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(80)]
    assert collect_removal_results(
        corpus(spark, texts), window=window, bucket_bytes=300
    ) == brute_force.without_repeated_windows(texts, window)


def test_common_phrase_does_not_skew_buckets(spark):
    texts = [
        f"{generate_prose(seed, 8)[:12]}{'the same forty bytes, in every document':40}{generate_prose(-seed, 8)[:12]}"
        for seed in range(3000)
    ]
    docs = corpus(spark, texts).select("doc_id", "text")
    bucket_sizes = Counter()
    for row in (
        plan_sort(docs, window=50, bucket_bytes=10_000)
        .distribute(docs, fan_out=99)
        .collect()
    ):
        bucket_sizes[row.bucket] += row.segments
    assert (
        max(bucket_sizes.values()) < 2 * bucket_sizes.total() / len(bucket_sizes)
        and len(bucket_sizes) > 15
    )


def test_keeps_text_of_lowest_id_and_deduplicates_ids(spark):
    text = generate_prose(1, 30)
    rows = [(doc_id, text, None, None) for doc_id in (2**62, -5, -5, None)] + [
        (-5, None, None, None)
    ]
    size = len(text.encode())
    assert collect_removal_results(table(spark, rows)) == [
        (size, 0, 0, text.encode()),
        (size, size, 1, b""),
    ]
    assert collect_removal_results(corpus(spark, [])) == []


def test_sample_report_matches_brute_force(spark, sample_folder, sample_texts):
    expected = brute_force.without_repeated_windows(sample_texts.values(), 50)
    assert collect_sorted_by_id(window_dedup(spark, sample_folder)) == [
        (doc_id, *counts, brute_force.checksum(remaining))
        for doc_id, (*counts, remaining) in zip(sample_texts, expected)
    ]
