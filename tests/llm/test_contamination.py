from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.contamination import drop_contaminated, find_contamination
from martwright.llm.queries import benchmark_overlap
from martwright.llm.suffix_array import SuffixArray
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    replace_words,
    generate_prose,
    table,
)

QUESTION = generate_prose(100, 40)


def make_benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def slice_words(text: str, start: int, end: int) -> str:
    return " ".join(text.split()[start:end])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted_up_to_sentinel(values):
    tokens = [*values, 0]
    suffix_starts = SuffixArray.of(np.array(tokens)).suffixes.tolist()
    suffixes = [tokens[start : tokens.index(0, start)] for start in suffix_starts]
    assert sorted(suffix_starts) == [
        start for start, token in enumerate(tokens) if token
    ]
    assert suffixes == sorted(suffixes)


def test_returns_longest_matches_with_offsets(spark):
    texts = [
        f"{generate_prose(1, 7)} {slice_words(QUESTION, 5, 25)}, x {slice_words(QUESTION, 27, 40)}",
        slice_words(QUESTION, 0, 12),
        slice_words(QUESTION, 12, 24),
    ]
    actual = collect_sorted_by_id(
        find_contamination(corpus(spark, texts), make_benchmark(spark, [(3, QUESTION)]))
    )
    assert [row.matches for row in actual] == [
        [(7, 20, "3", 5), (28, 13, "3", 27)],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "block_bytes", [2**24, 400], ids=["one block", "several blocks"]
)
def test_edge_case_texts_and_items_match_brute_force(spark, block_bytes):
    items = [
        (2, QUESTION),
        (2, QUESTION),
        (10, slice_words(QUESTION, 3, 30)),
        (None, "one two"),
        (4, None),
        (5, "?!"),
        (6, "AB " * 20),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION.replace(" ", "--"),
        replace_words(QUESTION, 1, 1),
        f"{generate_prose(1, 50_000)} {QUESTION}",
        "ONE, two!",
    ]
    actual = collect_sorted_by_id(
        find_contamination(
            corpus(spark, texts), make_benchmark(spark, items), block_bytes=block_bytes
        )
    )
    assert [
        (
            row.n_words,
            row.n_hit,
            sorted({match.item_id for match in row.matches} - {None}),
        )
        for row in actual
    ] == [brute_force.overlap(text, items) for text in texts]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (doc_id, f"{QUESTION} {generate_prose(1, n_clean_words)}", None, None)
        for doc_id, n_clean_words in ((1, 760), (2, 761), (2, 761), (None, 900))
    ]
    docs = table(spark, rows)
    benchmark = make_benchmark(spark, [(1, QUESTION)])
    assert drop_contaminated(docs, benchmark).collect() == docs.where(
        "doc_id = 2"
    ).head(1)
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 2
    assert drop_contaminated(corpus(spark, []), benchmark).isEmpty()


def test_sample_report_matches_brute_force(spark, sample_folder, sample_texts):
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{sample_folder}/benchmark.parquet").to_pylist()
    ]
    actual = collect_sorted_by_id(benchmark_overlap(spark, sample_folder))
    for row, text in zip(actual, sample_texts.values(), strict=True):
        n_words, n_hit, ids = brute_force.overlap(text, items)
        assert row[1:6] == (
            n_words,
            n_hit,
            len(ids),
            brute_force.checksum(",".join(ids)),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
    assert any(row.contaminated for row in actual)
