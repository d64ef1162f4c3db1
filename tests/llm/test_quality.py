from __future__ import annotations

import math
from itertools import product

import pyarrow.parquet as pq
import pytest

from martwright.llm.quality import drop_low_quality, fit_label_model, score_quality
from martwright.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_prose,
    table,
)

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_edge_case_statistics_match_brute_force(spark):
    phrase = generate_prose(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        phrase,
        "a " * 8,
        "a " * 9,
        f"{phrase} x\t{phrase}",
        "x\n \nx\nx \n \n<#>",
        generate_prose(2, 30_000, 9) * 2,
    ]
    actual = collect_sorted_by_id(score_quality(corpus(spark, texts)))
    assert [tuple(row[name] for name in STATISTICS) for row in actual] == list(
        map(brute_force.statistics, texts)
    )
    assert not any(row.kept for row in actual)


def test_label_model_recovers_accuracies_without_ground_truth():
    good_prior = 0.7
    accuracies = (0.95, 0.85, 0.7, 0.55)

    def likelihood(votes: tuple[int, ...], label: int) -> float:
        return math.prod(
            0.6 * (accuracy if vote == label else 1 - accuracy) if vote else 0.4
            for vote, accuracy in zip(votes, accuracies)
        )

    patterns = product((-1, 0, 1), repeat=4)
    counts = {
        votes: round(
            1e7
            * (
                good_prior * likelihood(votes, 1)
                + (1 - good_prior) * likelihood(votes, -1)
            )
        )
        for votes in patterns
    }
    model = fit_label_model(counts, 4)
    assert (model.good_share, *map(model.accuracy, range(4))) == pytest.approx(
        (good_prior, *accuracies), abs=1e-3
    )


def test_tolerates_one_negative_vote_but_not_several(spark):
    text_with_boilerplate = f"Menu\n{generate_prose(50, 200)}\nMenu"
    # Deliberately corrupted text.
    bad_texts = [
        generate_prose(51, 100).replace(" ", "### "),
        generate_prose(52, 100).upper().replace(" ", "!! "),
        generate_prose(53, 100).replace(" ", " | "),
    ]
    actual = collect_sorted_by_id(
        score_quality(
            corpus(
                spark,
                [
                    text_with_boilerplate,
                    *bad_texts,
                    *(generate_prose(seed, 100, 30) for seed in range(20)),
                ],
            )
        )
    )
    assert actual[0].objections == ["repeated_lines"]
    assert [row.kept for row in actual] == [True, False, False, False] + [True] * 20


def test_clean_corpus_keeps_one_row_per_id_and_preserves_columns(spark):
    rows = [
        (doc_id, generate_prose(doc_id or 0, 60), None, None)
        for doc_id in (1, 2, 2, 3, None)
    ]
    docs = table(spark, rows)
    assert [row.kept for row in score_quality(docs).collect()] == [True] * 5
    assert collect_sorted_by_id(drop_low_quality(docs)) == collect_sorted_by_id(
        docs.dropna(subset="doc_id").distinct()
    )
    assert drop_low_quality(corpus(spark, [])).isEmpty()


def test_sample_predictions_match_labels(spark, sample_folder, sample_texts):
    actual = {
        row.doc_id: row for row in quality_verdicts(spark, sample_folder).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        doc_id: brute_force.statistics(text) for doc_id, text in sample_texts.items()
    }
    labels = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    is_correct = [
        actual[label["doc_id"]].kept == label["quality"]
        for label in labels
        if not actual[label["doc_id"]].base_failed
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)
