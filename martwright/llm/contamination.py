"""Benchmark decontamination using suffix arrays of the training text.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of the benchmark. Only the matches are shuffled, not the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martwright.llm.arrays import iter_chunks, enumerate_group_members
from martwright.llm.corpus import (
    deduplicate_by_id,
    select_id_and_text,
    text_or_empty,
    exclude_documents,
)
from martwright.llm.suffix_array import PATTERN_STOP, TEXT_STOP, SuffixArray
from martwright.llm.words import Words, byte_class
from martwright.storage.scratch import materialize

# Words consist of ASCII letters, digits and any non-ASCII bytes.
WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
MATCH_FIELDS = ["start", "length", "item_id", "item_start"]
FINDINGS_SCHEMA = "doc_id long, n_words long, start long, length long, item_id string, item_start long"
SHARD_BYTES = 2**22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    *,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Find overlap between documents and a benchmark of ``item_id`` and ``text``, ignoring ASCII case and punctuation.

    Returns one row per document after ``deduplicate_by_id``: ``doc_id``, ``n_words``, ``matches``, ``n_hit`` and
    ``contaminated``. A match is a maximal verbatim sequence of at least ``ngram_size`` words, or an entire item. It is
    reported as (``start``, ``length``, ``item_id`` as a string, ``item_start``), with zero-based word offsets.
    ``n_hit`` counts the words covered by a match. A document is contaminated if ``n_hit`` is positive and at least
    ``min_percent`` of its words. Null and empty texts have no words and never match. Duplicate items count once, items
    with a null id still match, and an empty benchmark flags no documents.

    The benchmark is broadcast in blocks of about ``block_bytes``, and the documents are scanned once per block. Each
    block's matches are materialised before the next block is fetched, so no process has to hold the whole benchmark.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    blocks = _iter_benchmark_blocks(benchmark, ngram_size, block_bytes)
    findings = reduce(
        DataFrame.union, (materialize(_find_matches(texts, block)) for block in blocks)
    )
    matches = sort_array(collect_list(when(isnotnull("length"), struct(*MATCH_FIELDS))))
    return (
        findings.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), matches.alias("matches"))
        .withColumn("n_hit", _count_covered_words(col("matches")))
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words")),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by ``find_contamination``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contaminated = find_contamination(docs, benchmark, ngram_size, min_percent).where(
        "contaminated"
    )
    return exclude_documents(docs, materialize(contaminated.select("doc_id")))


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items encoded as word ids, with the suffixes that are long enough to match."""

    ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    token_bounds: np.ndarray
    starts: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> _BenchmarkBlock:
        words = Words.of(items["text"].combine_chunks(), WORD_BYTES)
        encoded = words.spellings().dictionary_encode()
        tokens, token_offsets = _insert_sentinels(
            encoded.indices.to_numpy() + 1, words.bounds, PATTERN_STOP
        )
        lengths = np.diff(words.bounds)
        item_indices, positions = enumerate_group_members(
            np.maximum(lengths - ngram_size + 1, lengths > 0)
        )
        starts = token_offsets[item_indices] + positions
        min_lengths = np.minimum(lengths, ngram_size)[item_indices]
        return cls(
            items["item_id"].combine_chunks(),
            encoded.dictionary,
            tokens,
            token_offsets,
            starts,
            min_lengths,
        )

    def search(self, shard: pa.RecordBatch) -> pa.Table:
        """Return a word-count row per document and a row per match. Out-of-vocabulary words become sentinels."""
        words = Words.of(shard["text"], WORD_BYTES)
        word_ids = (
            pc.add(pc.index_in(words.spellings(), self.vocabulary), 1)
            .fill_null(TEXT_STOP)
            .to_numpy()
        )
        tokens, token_offsets = _insert_sentinels(word_ids, words.bounds, TEXT_STOP)
        match_batches = SuffixArray.of(tokens).longest_matches(
            self.tokens, self.starts, self.needed
        )
        block_positions, shard_positions, lengths = np.concatenate(
            [np.empty((3, 0), np.int64), *match_batches], axis=1
        )
        item_indices = np.searchsorted(self.token_bounds, block_positions, "right") - 1
        doc_indices = np.searchsorted(token_offsets, shard_positions, "right") - 1
        word_counts = pa.table(
            {"doc_id": shard["doc_id"], "n_words": np.diff(words.bounds)}
        )
        matches = pa.table(
            {
                "doc_id": shard["doc_id"].take(doc_indices),
                "start": shard_positions - token_offsets[doc_indices],
                "length": lengths,
                "item_id": self.ids.take(item_indices),
                "item_start": block_positions - self.token_bounds[item_indices],
            }
        )
        return pa.concat_tables([word_counts, matches], promote_options="default")


def _iter_benchmark_blocks(
    benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    items = benchmark.select(col("item_id").cast("string"), text_or_empty()).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    for i in range(n_blocks):
        yield _BenchmarkBlock.of(
            items.where(pmod(xxhash64("item_id", "text"), n_blocks) == i).toArrow(),
            ngram_size,
        )


def _find_matches(texts: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_chunks(batches, SHARD_BYTES):
            yield from block.search(shard).to_batches()

    return texts.mapInArrow(search_partition, FINDINGS_SCHEMA)


def _insert_sentinels(
    word_ids: np.ndarray, offsets: np.ndarray, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(word_ids, offsets[1:], sentinel), offsets + np.arange(len(offsets))


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def add_match(acc: Column, match: Column) -> Column:
        n_covered, prev_end = acc[0], acc[1]
        end = greatest(match["start"] + match["length"], prev_end)
        return array(n_covered + end - greatest(match["start"], prev_end), end)

    return aggregate(matches, lit([0, 0]).cast("array<long>"), add_match)[0]
