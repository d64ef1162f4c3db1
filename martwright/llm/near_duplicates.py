"""Near-duplicate document detection using bottom-k sketches (Broder, 1997; Cohen and Kaplan, 2007).

All shingles are hashed with a single hash function, and a document's sketch is its k smallest hashes. An inverted
index on those hashes yields candidate pairs. The k smallest hashes across two sketches are a uniform sample of the
union of both shingle sets, so the fraction present in both sketches estimates the Jaccard similarity. Candidates with
a low estimate are pruned, and the rest are verified against their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    min_by,
    size,
    sort_array,
    struct,
)

from martwright.llm import linking
from martwright.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    iter_chunks,
    enumerate_group_members,
)
from martwright.llm.corpus import (
    Workspace,
    deduplicate_by_id,
    select_id_and_text,
    exclude_documents,
)
from martwright.llm.words import ShingleSets

# Probability of pruning a pair whose true similarity is exactly at the threshold. It drops quickly above the threshold.
FALSE_NEGATIVE_PROBABILITY = 1e-9


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, sketch_size: int = 64
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``percent``, ignoring ASCII case.

    Returns one row per document after ``deduplicate_by_id``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``). A text shorter
    than a shingle counts as one shingle. Null texts and texts without words have no shingles and never match, even
    with each other. Empty input returns no rows. Shingles are compared by their 64-bit hashes.
    """
    if not 0 < percent <= 100 or min(shingle_words, sketch_size) < 1:
        raise ValueError(
            "The similarity must be 1 to 100 percent, and shingles and sketches must not be empty"
        )
    texts = deduplicate_by_id(select_id_and_text(docs)).toDF("id", "text")
    estimate_threshold = compute_estimate_threshold(percent, sketch_size)
    with Workspace() as workspace:
        sketches = workspace.store(_compute_sketches(texts, shingle_words, sketch_size))
        fingerprint_groups = workspace.store(
            linking.group_by_fingerprint(sketches.where("n_shingles > 0"))
        )
        # Pivot on the member with the fewest rarer hashes: it has the least unique content, so it tends to match the rest.
        pivot = min_by("id", struct(col("size") - col("remaining"), "size", "id"))
        postings = workspace.store(
            linking.build_prefix_postings(
                fingerprint_groups, "signature", estimate_threshold
            )
        )
        posting_lists = workspace.store(linking.build_posting_lists(postings, pivot))
        shingle_sets = workspace.store(
            linking.build_shingle_sets(
                texts.join(posting_lists.select("id").distinct(), "id"), shingle_words
            )
        )
        pairs = _filter_candidate_pairs(
            linking.generate_pivot_pairs(posting_lists),
            fingerprint_groups,
            sketch_size,
            estimate_threshold,
        )
        components = linking.find_linked_components(
            posting_lists, pairs, shingle_sets, percent, workspace
        )
        clustered = linking.with_components(
            sketches, fingerprint_groups, components
        ).select("id", "n_shingles", "component")
        result = workspace.result(
            clustered.toDF("doc_id", "n_shingles", "component_id")
        )
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_near_duplicates`` cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, group_near_duplicates(docs, shingle_words, percent).where("NOT kept")
    )


def compute_estimate_threshold(percent: int, sketch_size: int) -> int:
    """Return the estimated-similarity cutoff, in percent, that keeps misses within ``FALSE_NEGATIVE_PROBABILITY``."""
    similarity = percent / 100
    pmf = (
        math.comb(sketch_size, n)
        * similarity**n
        * (1 - similarity) ** (sketch_size - n)
        for n in range(sketch_size + 1)
    )
    min_matches = sum(
        cumulative_prob <= FALSE_NEGATIVE_PROBABILITY
        for cumulative_prob in accumulate(pmf)
    )
    return 100 * min_matches // sketch_size


def _compute_sketches(
    texts: DataFrame, shingle_words: int, sketch_size: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = ShingleSets.of_texts(chunk["text"], shingle_words)
            sketch_lengths = np.minimum(shingle_sets.sizes, sketch_size)
            doc_indices, ranks = enumerate_group_members(sketch_lengths)
            sketches = to_list_array(
                shingle_sets.values[shingle_sets.bounds[doc_indices] + ranks],
                sizes_to_offsets(sketch_lengths),
            )
            doc_columns = {
                "id": chunk["id"],
                "n_shingles": shingle_sets.sizes,
                **shingle_sets.fingerprints(),
            }
            yield pa.record_batch(doc_columns | {"signature": sketches})

    return texts.mapInArrow(
        sketch_batches,
        "id long, n_shingles long, print_high long, print_low long, signature array<long>",
    )


def _filter_candidate_pairs(
    pairs: DataFrame,
    fingerprint_groups: DataFrame,
    sketch_size: int,
    estimate_threshold: int,
) -> DataFrame:
    union_sketch = F.slice(sort_array(array_union("of_a", "of_b")), 1, sketch_size)
    shared_hashes = array_intersect(array_intersect("of_a", "of_b"), union_sketch)
    pair_sketches = linking.join_pair_values(pairs, fingerprint_groups, "signature")
    return pair_sketches.where(
        100 * size(shared_hashes) >= estimate_threshold * size(union_sketch)
    ).select("a", "b")
