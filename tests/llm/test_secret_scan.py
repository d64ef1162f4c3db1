"""Tests for secret scanning. All credentials in this module are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from martwright.llm.queries import secret_findings
from martwright.llm.secret_scan import CHARACTER_CLASSES, peak_entropy, scan_secrets
from tests.comparing import physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_prose,
    table,
)

RANDOM_KEY = "q7Xv2LmZ9pTf4KsW8bNc1RyH6dGj3uEa"


def detect_secret_kinds(spark, texts: list[str], **options) -> list[list[str]]:
    return [
        [finding.kind for finding in row.findings]
        for row in collect_sorted_by_id(scan_secrets(corpus(spark, texts), **options))
    ]


def test_pattern_findings_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        '"',
        "=",
        " : ",
        " ",
        "AKIA",
        "Q7X2LM9",
        "0a1b2c3d",
        "😀",
        "é\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token: secret : abcdefghijklm",
        "0a1b2c3d4e5f6a7b é " * 5000,
    ]
    texts += ["".join(rng.choices(fragments, k=300)) for _ in range(100)]
    actual = [
        [span[:3] for span in row.findings if span.bits is None]
        for row in collect_sorted_by_id(scan_secrets(corpus(spark, texts)))
    ]
    assert actual == list(map(brute_force.shaped_secrets, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize("chars", CHARACTER_CLASSES, ids=lambda chars: chars.kind)
def test_incremental_entropy_matches_brute_force(spark, chars):
    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(chars.alphabet[-alphabet_size:], k=chars.window + extra_length)
        )
        for alphabet_size in (1, 2, 9, 99)
        for extra_length in (0, 1, 2, 30, 500)
    ]
    actual = collect_sorted_by_id(
        corpus(spark, texts).select(
            "doc_id", peak_entropy(col("text"), chars).alias("bits")
        )
    )
    expected = [brute_force.peak_entropy(text, chars.window) for text in texts]
    assert [row.bits for row in actual] == pytest.approx(expected, abs=1e-8)


def test_detects_key_in_low_entropy_string_and_ignores_prose(spark):
    texts = [
        f"key {RANDOM_KEY}.",
        "z" * 99_999 + RANDOM_KEY + "z" * 99,
        "9F3A7C1E5B8D2046FA9C3E7B1D58",
        generate_prose(1, 20_000),
    ]
    assert detect_secret_kinds(spark, texts) == [
        ["entropy_base64"],
        ["entropy_base64"],
        ["entropy_hex"],
        [],
    ]


def test_allow_list_suppresses_entropy_findings_but_not_pattern_findings(spark):
    texts = [
        f"sha256-{RANDOM_KEY}",
        "abcdefghijklmnopqrstuvwxyz",
        "quickBrownFoxJumpsOverLazyDog",
        f"token={RANDOM_KEY}EXAMPLE",
    ]
    assert detect_secret_kinds(spark, texts) == [[], [], [], ["assign"]]
    assert all(
        "entropy_base64" in kinds
        for kinds in detect_secret_kinds(spark, texts, allow_list=[])
    )


def test_scans_each_row_without_shuffle_or_python_udf(spark):
    result = scan_secrets(
        table(spark, [(doc_id, RANDOM_KEY, None, None) for doc_id in (1, 1, None)])
    )
    assert [len(row.findings) for row in result.collect()] == [1, 1, 1]
    assert not any(
        operator in physical_plan(result) for operator in ("Exchange", "Python")
    )
    assert scan_secrets(corpus(spark, [])).isEmpty()


def test_sample_report_matches_brute_force(spark, sample_folder, sample_texts):
    for row in secret_findings(spark, sample_folder).collect():
        spans = brute_force.shaped_secrets(sample_texts[row.doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (*counts, brute_force.checksum(",".join(expected_spans)))
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ] == expected_spans
