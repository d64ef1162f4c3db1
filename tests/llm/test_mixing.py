from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from martwright.llm.mixing import MixLevel, MixConfig, mix_sources, get_mixed_documents
from martwright.llm.queries import training_mixture
from tests.llm.brute_force import split_words
from tests.llm.corpora import corpus, generate_prose, table

UNIFORM_RECIPE = MixConfig([MixLevel("lang", "lang"), MixLevel("source", "source")])


def one_word_documents(spark, sizes: dict[tuple, int]):
    leaves = [leaf for leaf, size in sizes.items() for _ in range(size)]
    return table(spark, [(doc_id, "word", *leaf) for doc_id, leaf in enumerate(leaves)])


def tokens_per_leaf(mixture) -> dict[tuple, int]:
    return {
        tuple(path): n_tokens
        for path, n_tokens in mixture.groupBy("path").sum("n_tokens").collect()
    }


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ([250, 250, 250, 250], [100, 100, 100, 100]),
        ([20, 380, 300, 300], [20, 180, 100, 100]),
        ([20, 60, 120, 800], [20, 60, 120, 200]),
    ],
    ids=["no shortage", "the sibling makes up for it", "only then the cousins do"],
)
def test_redistributes_unmet_quota_to_siblings_first(spark, sizes, quotas):
    leaves = [("de", "a"), ("de", None), (None, "a"), (None, "b")]
    mixture = mix_sources(
        one_word_documents(spark, dict(zip(leaves, sizes))),
        replace(UNIFORM_RECIPE, budget_share=0.4),
    )
    assert tokens_per_leaf(mixture) == dict(zip(leaves, quotas))


def test_upsamples_small_source_and_excludes_zero_weight_source(spark):
    docs = one_word_documents(
        spark, {("en", "small"): 20, ("en", "large"): 150, ("en", "banned"): 30}
    )
    config = MixConfig(
        [MixLevel("source", "source", {"large": 3, "banned": 0})], max_epochs=3
    )
    assert Counter(
        (row.path[0], row.epoch) for row in mix_sources(docs, config).collect()
    ) == {
        ("small", 0): 20,
        ("small", 1): 20,
        ("small", 2): 10,
        ("large", 0): 150,
    }
    mixed_docs = get_mixed_documents(docs, config)
    assert (mixed_docs.dtypes, mixed_docs.count()) == (docs.dtypes, 200)


def test_leaf_samples_in_seeded_order_until_quota_is_met(spark):
    sizes = [1 + doc_id % 17 for doc_id in range(500)]
    docs = corpus(spark, ["w " * size for size in sizes])
    sort_key = shiftrightunsigned(xxhash64(lit(7), lit(0).cast("long"), "doc_id"), 1)
    sorted_ids = [row.doc_id for row in docs.orderBy(sort_key).collect()]
    offsets = accumulate((sizes[doc_id] for doc_id in sorted_ids), initial=0)
    expected = sorted(
        doc_id
        for doc_id, offset in zip(sorted_ids, offsets)
        if offset < round(0.3 * sum(sizes))
    )
    mixture = mix_sources(
        docs.repartition(5), replace(UNIFORM_RECIPE, budget_share=0.3, seed=7)
    )
    assert sorted(row.doc_id for row in mixture.collect()) == expected


def test_edge_case_rows_when_budget_exceeds_available_tokens(spark):
    rows = [
        (1, None, "de", "blank"),
        (2, "", "en", "a"),
        (3, "x", "en", "a"),
        (3, "x", "en", "a"),
        (None, "y", "en", "a"),
    ]
    mixture = mix_sources(
        table(spark, [*rows, (4, generate_prose(1, 50_000), None, None)]),
        replace(UNIFORM_RECIPE, budget_share=9, max_epochs=2),
    )
    assert sorted(row[:3] for row in mixture.collect()) == [
        (doc_id, epoch, n_tokens)
        for doc_id, n_tokens in ((2, 0), (3, 1), (4, 50_000))
        for epoch in (0, 1)
    ]
    assert mix_sources(corpus(spark, []), UNIFORM_RECIPE).isEmpty()


def test_sample_mixture_matches_domain_weights(spark, sample_folder, sample_texts):
    mixture = training_mixture(spark, sample_folder)
    leaf_stats = mixture.groupBy("domain", "lang", "source").agg(
        F.sum("n_tokens").alias("sum"), F.max("n_tokens").alias("max")
    )
    budget = 0.8 * sum(len(split_words(text)) for text in sample_texts.values())
    for domain, n_tokens, tolerance in (
        leaf_stats.groupBy("domain").sum("sum", "max").collect()
    ):
        assert (
            -40
            <= n_tokens - budget * {"web": 0.5, "books": 0.3, "articles": 0.2}[domain]
            < tolerance
        )
