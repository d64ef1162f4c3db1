from __future__ import annotations

import random

import pytest

from martwright.llm import linking
from martwright.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from martwright.llm.queries import near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    replace_words,
    generate_prose,
    table,
)


@pytest.fixture
def compared_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each verification step."""
    counts, original_verify = [], linking.verified

    def count_and_verify(pairs, *args):
        counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(linking, "verified", count_and_verify)
    return counts


def assert_equals_brute_force(spark, texts: list[str | None]) -> None:
    assert collect_sorted_by_id(
        group_near_duplicates(corpus(spark, texts))
    ) == brute_force.near_duplicates(dict(enumerate(texts)), 5)


def test_edge_case_texts_and_pairs_at_similarity_threshold(spark):
    long_text = generate_prose(1, 30_000)
    words = generate_prose(2, 104).split()
    at_threshold = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    assert_equals_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            long_text,
            replace_words(long_text, 1, 200),
            *at_threshold,
            "É",
            "é",
        ],
    )


def test_many_borderline_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "FIRST_PIVOTS", 8)
    words = generate_prose(3, 400).split()
    texts = [
        replace_words(generate_prose(seed % 2, 120), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    assert_equals_brute_force(spark, random.Random(1).sample(texts, len(texts)))


def test_components_are_unchanged_when_edges_span_multiple_tasks(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 10)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_equals_brute_force(
        spark,
        [replace_words(generate_prose(seed % 10, 200), seed, 1) for seed in range(40)],
    )


def test_large_groups_and_boilerplate_require_few_comparisons(spark, compared_pairs):
    original = generate_prose(1, 200)
    boilerplate = generate_prose(2, 70)
    texts = [original] * 1000 + [
        replace_words(original, seed, 1) for seed in range(1000)
    ]
    texts += [
        f"{boilerplate} {generate_prose(seed, 10 + seed % 30)}"
        for seed in range(10, 1010)
    ]
    assert [
        row.component_id
        for row in collect_sorted_by_id(group_near_duplicates(corpus(spark, texts)))
    ] == [0] * 2000 + [*range(2000, 3000)]
    assert sum(compared_pairs) < 5 * len(texts)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = table(
        spark,
        [(doc_id, generate_prose(1, 50), None, None) for doc_id in (7, -3, -3, None)],
    )
    assert drop_near_duplicates(docs).collect() == docs.where("doc_id = -3").head(1)
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()


def test_sample_groups_match_brute_force(spark, sample_folder, sample_texts):
    assert collect_sorted_by_id(
        near_duplicate_groups(spark, sample_folder)
    ) == brute_force.near_duplicates(sample_texts, 4)
