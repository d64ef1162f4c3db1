"""Find connected components by exact Jaccard similarity, without comparing all pairs in each candidate posting list.

1. Identical sets are deduplicated into one *equivalence class* before they are added to any posting list.
2. The members of a list are compared only with its *pivot*. If this yields a single component, the list is resolved.
3. The full sets in the unresolved lists are indexed by their rarest values, using the prefix and positional filters
   of Xiao et al. (2008), which have no false negatives. In the resulting lists, members outside the largest component
   are used as pivots in successive rounds until none remain.

Posting lists are only aggregated or joined to a few rows per key, so a hot key is spread across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from martwright.llm.arrays import to_list_array, iter_chunks
from martwright.llm.corpus import Workspace
from martwright.llm.words import ShingleSets
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join

FINGERPRINT_COLUMNS = ["print_high", "print_low"]
FIRST_PIVOTS, PIVOT_GROWTH = 32, 8
LINKS_PER_TASK = 2**20


def group_by_fingerprint(items: DataFrame) -> DataFrame:
    """Return the minimum ``id`` and the shared ``signature`` for each fingerprint."""
    return items.groupBy(FINGERPRINT_COLUMNS).agg(
        F.min("id").alias("id"), first("signature").alias("signature")
    )


def with_components(
    items: DataFrame, classes: DataFrame, roots: DataFrame
) -> DataFrame:
    """Add ``component``, the minimum ``id`` connected to each item. Items with no equivalence class are singletons."""
    class_roots = _with_roots(classes, roots).select(*FINGERPRINT_COLUMNS, "root")
    return (
        lookup_join(items, class_roots, FINGERPRINT_COLUMNS)
        .withColumn("component", coalesce("root", "id"))
        .drop("root")
    )


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``id`` with ``shingles``, the hashes of the distinct shingles in its ``text``."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = ShingleSets.of_texts(chunk["text"], shingle_words)
            yield pa.record_batch(
                {"id": chunk["id"], "shingles": to_list_array(sets.values, sets.bounds)}
            )

    return texts.mapInArrow(hash_shingles, "id long, shingles array<long>")


def build_prefix_postings(sets: DataFrame, values_col: str, percent: int) -> DataFrame:
    """Build (``key``, ``id``) postings so that two sets share a key if they overlap by at least ``percent`` of each.

    With values ordered by ascending frequency, both sets have at least that many values ``remaining`` from their first
    common value onwards. Values beyond this prefix are not indexed, so boilerplate does not create long posting lists.
    Values that occur in only one set are also skipped.
    """
    postings = sets.select(
        "id", F.size(values_col).alias("size"), explode(values_col).alias("key")
    )
    shared_keys = postings.groupBy("key").count().where("count > 1")
    remaining = row_number().over(
        Window.partitionBy("id").orderBy(desc("count"), "key")
    )
    ranked = lookup_join(postings, shared_keys, "key", "inner").withColumn(
        "remaining", remaining
    )
    upcast_postings = ranked.select(
        "key", "id", col("size").cast("long"), col("remaining").cast("long")
    )
    return upcast_postings.where(100 * col("remaining") >= percent * col("size"))


def build_posting_lists(postings: DataFrame, pivot_agg: Column) -> DataFrame:
    """Keep the postings whose key occurs more than once, adding each list's ``length`` and aggregated ``pivot``."""
    list_stats = (
        postings.groupBy("key")
        .agg(pivot_agg.alias("pivot"), count("*").alias("length"))
        .where("length > 1")
    )
    return lookup_join(postings.select("key", "id"), list_stats, "key", "inner")


def generate_pivot_pairs(posting_lists: DataFrame) -> DataFrame:
    """Return the distinct pairs of a pivot (``a``) and another member of its posting list (``b``)."""
    return (
        posting_lists.where("id != pivot")
        .select(col("pivot").alias("a"), col("id").alias("b"))
        .distinct()
    )


def join_pair_values(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Look up ``column`` for both sides of each pair as ``of_a`` and ``of_b``. ``table`` must be unique on ``id``."""
    for side in "ba":
        pairs = lookup_join(
            pairs,
            table.select(col("id").alias(side), col(column).alias(f"of_{side}")),
            side,
            "inner",
        )
    return pairs


def find_linked_components(
    posting_lists: DataFrame,
    pairs: DataFrame,
    sets: DataFrame,
    percent: int,
    workspace: Workspace,
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum id in its component. Roots have no row of their own.

    ``pairs`` holds the candidate pairs from ``generate_pivot_pairs``, and ``sets`` is the output of
    ``build_shingle_sets`` for all members of the posting lists.
    """
    roots = _find_connected_components(
        workspace.store(verified(pairs, sets, percent)), workspace
    )
    long_lists = posting_lists.where("length > 2")
    unresolved_keys = (
        _with_roots(long_lists, roots)
        .groupBy("key")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .where("mixed")
    )
    unresolved_sets = workspace.store(
        sets.join(
            lookup_join(long_lists, unresolved_keys, "key", "inner")
            .select("id")
            .distinct(),
            "id",
        )
    )
    if unresolved_sets.isEmpty():
        return roots
    postings = workspace.store(
        _apply_positional_filter(
            build_prefix_postings(unresolved_sets, "shingles", percent), percent
        )
    )
    n_pivots = FIRST_PIVOTS
    while True:
        members = workspace.store(
            _assign_pivot_rounds(_with_roots(postings, roots), n_pivots)
        )
        edges = workspace.store(
            verified(_generate_round_pairs(members, percent), unresolved_sets, percent)
        )
        if not edges.isEmpty():
            roots = _find_connected_components(edges.union(roots), workspace)
        if members.where("turn > 0").isEmpty():
            return roots
        postings = members.where("turn IS NULL OR turn > 0").select(postings.columns)
        n_pivots = n_pivots * PIVOT_GROWTH


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs whose full sets have a Jaccard similarity of at least ``percent``."""
    overlap = F.size(array_intersect("of_a", "of_b")).cast("long")
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("of_a").cast("long"), F.size("of_b"), percent
    )
    return join_pair_values(pairs, sets, "shingles").where(is_similar).select("a", "b")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether the overlap is at least ``percent`` of the union."""
    return (100 + percent) * overlap >= percent * (size + other_size)


def _apply_positional_filter(postings: DataFrame, percent: int) -> DataFrame:
    """Keep the postings with enough remaining values to match the smallest eligible set in their posting list."""
    size = col("size")
    remaining = col("remaining")
    can_be_smaller_set = _meets_jaccard_threshold(remaining, size, size, percent)
    min_sizes = postings.groupBy("key").agg(
        F.min(when(can_be_smaller_set, size)).alias("smallest")
    )
    can_meet_threshold = _meets_jaccard_threshold(
        remaining, size, col("smallest"), percent
    )
    return (
        lookup_join(postings, min_sizes, "key", "inner")
        .where(can_meet_threshold)
        .drop("smallest")
    )


def _assign_pivot_rounds(members: DataFrame, n_pivots: int) -> DataFrame:
    """Keep the posting lists that span multiple components and schedule their pivots.

    Members outside a list's largest component get a round number in ``turn``, with about ``n_pivots`` in round 0.
    """
    n_outside_largest = F.sum("count") - F.max("count")
    list_stats = (
        members.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            ceil(n_outside_largest / n_pivots).alias("turns"),
        )
    )
    pivot_round = when(
        col("root") != col("largest"), pmod(xxhash64("id", lit(n_pivots)), col("turns"))
    )
    return lookup_join(members, list_stats.where("turns > 0"), "key", "inner").select(
        *members.columns, pivot_round.alias("turn")
    )


def _generate_round_pairs(members: DataFrame, percent: int) -> DataFrame:
    pivots = members.where("turn = 0").select(
        "key", struct("id", "root", "size", "remaining").alias("pivot")
    )
    can_meet_threshold = _meets_jaccard_threshold(
        least("remaining", "pivot.remaining"), col("size"), col("pivot.size"), percent
    )
    candidates = lookup_join(members, pivots, "key", "inner").where(
        (col("root") != col("pivot.root")) & can_meet_threshold
    )
    return candidates.select(
        least("id", "pivot.id").alias("a"), greatest("id", "pivot.id").alias("b")
    ).distinct()


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(rows, roots.toDF("id", "root"), "id").withColumn(
        "root", coalesce("root", "id")
    )


def _find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Contract edges within partitions of bounded size, then merge the results if there is more than one partition."""
    n_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    local_roots = workspace.store(
        edges.coalesce(n_partitions).mapInArrow(_contract_edges, "node long, root long")
    )
    return local_roots if n_partitions == 1 else connected_components(local_roots)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.concatenate(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)],
        axis=1,
    )
    nodes, edges = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(nodes))
    while (edges[0] != edges[1]).any():
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
    is_leaf = nodes != nodes[parents]
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[parents][is_leaf]})
