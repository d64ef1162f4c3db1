from __future__ import annotations

import random
import re

import pytest

from martwright.llm.paragraphs import ParagraphSettings, remove_repeated_paragraphs
from martwright.llm.queries import paragraph_dedup
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    replace_words,
    generate_prose,
    table,
)

WHOLE_PARAGRAPHS_ONLY = ParagraphSettings(embedded_words=10**6)


def deduplicated_texts(
    docs, settings: ParagraphSettings = ParagraphSettings()
) -> list[str]:
    return [
        row.text
        for row in collect_sorted_by_id(remove_repeated_paragraphs(docs, settings))
    ]


def drop_similar_paragraphs(texts: list[str | None]) -> list[str]:
    lines = [
        (doc_id, f"{line}\n")
        for doc_id, text in enumerate(texts)
        for line in (text or "").split("\n")
    ]
    tokenized = [
        brute_force.split_words(brute_force.ascii_lower(line)) for _, line in lines
    ]
    roots = brute_force.components(
        [
            set(brute_force.shingles(words, 5) * (len(words) >= 20))
            for words in tokenized
        ]
    )
    deduplicated = [""] * len(texts)
    for index, ((doc_id, line), root) in enumerate(zip(lines, roots)):
        is_last = index + 1 == len(lines) or lines[index + 1][0] != doc_id
        deduplicated[doc_id] += line[: len(line) - is_last] * (root == index)
    return deduplicated


def drop_repeated_ngrams(texts: list[str | None], length: int) -> list[str]:
    seen, deduplicated = set(), []
    for text in (text or "" for text in texts):
        words = list(re.finditer(r"[^ \t-\r]+", brute_force.ascii_lower(text)))
        windows = [
            words[start : start + length] for start in range(len(words) - length + 1)
        ]
        ngrams = {
            range(window[0].start(), window[-1].end()): tuple(
                word[0] for word in window
            )
            for window in windows
        }
        removed_offsets = {
            offset for span, ngram in ngrams.items() if ngram in seen for offset in span
        }
        deduplicated.append(
            "".join(
                char
                for offset, char in enumerate(text)
                if offset not in removed_offsets
            )
        )
        seen.update(ngrams.values())
    return deduplicated


def test_lsh_banding_meets_recall_target_within_hash_budget():
    for settings in (
        ParagraphSettings(),
        ParagraphSettings(percent=90, max_hashes=200),
    ):
        bands, rows = settings.banding()
        assert bands * rows <= settings.max_hashes and rows > 2
        assert (
            1 - (settings.percent / 100) ** rows
        ) ** bands <= settings.miss_probability


def test_keeps_first_paragraph_of_each_component(spark):
    rng = random.Random(1)
    long_text = generate_prose(9, 30_000)
    paragraphs = [
        replace_words(generate_prose(seed % 4, 90), seed, seed % 3)
        for seed in range(60)
    ] + ["", generate_prose(5, 19), generate_prose(6, 20)] * 5
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 1, 99),
        *("\n".join(rng.choices(paragraphs, k=4)) for _ in range(40)),
    ]
    assert deduplicated_texts(
        corpus(spark, texts), WHOLE_PARAGRAPHS_ONLY
    ) == drop_similar_paragraphs(texts)


def test_removes_embedded_duplicates_of_50_words(spark):
    passages = [generate_prose(seed, 50, 17) for seed in range(40)]
    contexts = [
        (generate_prose(seed + 100, 60), generate_prose(seed + 200, 60))
        for seed in range(80)
    ]
    texts = [
        f"{before} {passage} {after}"
        for (before, after), passage in zip(contexts, passages * 2)
    ]
    actual = deduplicated_texts(corpus(spark, texts))
    assert actual[:40] == texts[:40]
    assert actual[40:] == [f"{before}  {after}" for before, after in contexts[40:]]


def test_keeps_embedded_duplicates_of_49_words(spark):
    texts = [
        f"{generate_prose(seed + 100, 60)} {generate_prose(seed % 5, 49)} {generate_prose(seed + 200, 60)}"
        for seed in range(10)
    ]
    assert deduplicated_texts(corpus(spark, texts)) == texts


@pytest.mark.parametrize("length", [10, 50])
def test_removes_only_ngrams_seen_in_earlier_documents(spark, length):
    rng = random.Random(length)
    words = generate_prose(3, 12 * length).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(words))
        excerpt = rng.choice([" ", "\n", " \t"]).join(
            words[start : start + rng.randint(length // 2, 3 * length)]
        )
        return rng.choice([excerpt, excerpt.replace("k", "K"), f"{excerpt} {excerpt}"])

    excerpt_texts = [
        f"{sample_excerpt()} {generate_prose(seed + 10, seed)} {sample_excerpt()}"
        for seed in range(40)
    ]
    repetitive_texts = [
        " ".join(rng.choices(["ab", "é"], [9, 1], k=4 * length)) for _ in range(8)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *excerpt_texts,
        *repetitive_texts,
        " ".join(words),
    ]
    passages_only = ParagraphSettings(min_words=10**6, embedded_words=length)
    assert deduplicated_texts(
        corpus(spark, texts), passages_only
    ) == drop_repeated_ngrams(texts, length)


def test_keeps_text_of_lowest_id_and_deduplicates_ids(spark):
    text = generate_prose(1, 60)
    assert deduplicated_texts(
        table(spark, [(doc_id, text, None, None) for doc_id in (9, -2, -2, None)])
    ) == [text, ""]
    assert deduplicated_texts(corpus(spark, [])) == []


def test_removes_all_long_duplicate_passages_from_sample(
    spark, sample_folder, sample_texts
):
    seen_long, seen_short = set(), set()
    for row in collect_sorted_by_id(paragraph_dedup(spark, sample_folder)):
        words = brute_force.split_words(
            brute_force.ascii_lower(sample_texts[row.doc_id])
        )
        short_ngrams = brute_force.shingles(words, 10)
        assert not seen_long.intersection(
            ngram
            for ngram in brute_force.shingles(
                brute_force.ascii_lower(row.text).split(), 50
            )
            if len(ngram) == 50
        )
        assert (
            row.n_removed == 0
            or not seen_short.isdisjoint(short_ngrams)
            or len(set(short_ngrams)) < len(short_ngrams)
        )
        seen_long.update(brute_force.shingles(words, 50))
        seen_short.update(short_ngrams)
