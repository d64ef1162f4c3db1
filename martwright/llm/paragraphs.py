"""Passage deduplication using MinHash LSH on paragraphs (Leskovec, Rajaraman and Ullman, chapter 3).

Each line is treated as a paragraph. Paragraphs that collide in an LSH band are verified by exact Jaccard similarity.
Matches are clustered into connected components, and the first paragraph of each component is kept.

Paragraph-level LSH cannot detect a passage embedded in other text, because the enclosing paragraphs remain dissimilar.
These passages are found by winnowing, which takes the minimum hash over a sliding window of shingles (Schleimer et
al., 2003). Segments that share the excerpt around their minimum are then verified window by window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    monotonically_increasing_id,
    struct,
    substring,
    transform,
)

from martwright.llm import linking
from martwright.llm.arrays import (
    to_list_array,
    iter_chunks,
    enumerate_group_members,
    is_run_start,
    mix64,
    sliding_argmin,
)
from martwright.llm.corpus import Workspace, deduplicate_by_id, select_id_and_text
from martwright.llm.cutting import merge_spans, remove_spans
from martwright.llm.expressions import let
from martwright.llm.words import ShingleSets, Words, hash_runs
from martwright.operators.joins import lookup_join

PASSAGES_SCHEMA = "doc_id long, start int, end int, print_high long, print_low long"


@dataclass(frozen=True)
class ParagraphSettings:
    """Settings for paragraph and passage deduplication.

    Lines shorter than ``min_words``, such as headings, repeat naturally and are kept. ``embedded_words`` is the
    minimum length of a duplicate passage embedded in other text. ``miss_probability`` bounds the probability that a
    pair at the similarity threshold does not collide in any band.
    """

    shingle_words: int = 5
    percent: int = 80
    min_words: int = 20
    embedded_words: int = 50
    miss_probability: float = 1e-4
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.percent < 100
            and self.min_words > 0
            and 0 < self.shingle_words <= self.excerpt_words
        ):
            raise ValueError(
                "The similarity must be 1 to 99 percent, and a shingle must fit into an excerpt"
            )

    @property
    def excerpt_words(self) -> int:
        return 3 * self.embedded_words // 5

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using as many rows as the target recall allows to reduce false positives."""
        for rows in range(self.max_hashes, 0, -1):
            bands = math.ceil(
                math.log(self.miss_probability)
                / math.log1p(-((self.percent / 100) ** rows))
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(f"{self.max_hashes} hashes are too few for this recall")


def remove_repeated_paragraphs(
    docs: DataFrame, settings: ParagraphSettings = ParagraphSettings()
) -> DataFrame:
    """Remove near-duplicates of earlier paragraphs, and long passages that also appear in an earlier document.

    Returns one row per document after ``deduplicate_by_id``, with the columns of ``remove_spans`` but with the
    remaining bytes decoded as ``text``. "Earlier" means a smaller id, or a smaller offset in the same document.
    Paragraphs are removed along with their line break. In addition, a window of ``embedded_words`` words is removed
    if and only if it appears in an input document with a smaller id, ignoring ASCII case and whitespace. Null and
    empty texts are returned as empty strings. Empty input returns no rows.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    spans = _find_repeated_paragraphs(texts, settings).union(
        _find_repeated_passages(texts, settings)
    )
    cleaned = remove_spans(texts, merge_spans(spans))
    return cleaned.withColumn("text", col("kept").cast("string")).drop("kept")


def _find_repeated_paragraphs(
    texts: DataFrame, settings: ParagraphSettings
) -> DataFrame:
    with Workspace() as workspace:
        paragraphs = workspace.store(
            _compute_lsh_bands(texts, settings).withColumn(
                "id", monotonically_increasing_id()
            )
        )
        fingerprint_groups = workspace.store(linking.group_by_fingerprint(paragraphs))
        posting_lists = workspace.store(
            linking.build_posting_lists(
                fingerprint_groups.select("id", explode("signature").alias("key")),
                F.min("id"),
            )
        )
        candidates = paragraphs.join(posting_lists.select("id").distinct(), "id")
        shingle_sets = workspace.store(
            linking.build_shingle_sets(
                _extract_paragraph_texts(candidates, texts), settings.shingle_words
            )
        )
        components = linking.find_linked_components(
            posting_lists,
            linking.generate_pivot_pairs(posting_lists),
            shingle_sets,
            settings.percent,
            workspace,
        )
        span = struct("doc_id", "start", "end").alias("place")
        clustered = workspace.store(
            linking.with_components(paragraphs, fingerprint_groups, components).select(
                "component", span
            )
        )
        first_occurrences = clustered.groupBy("component").agg(
            F.min("place").alias("first"), count("*").alias("size")
        )
        duplicates = lookup_join(
            clustered, first_occurrences.where("size > 1"), "component", "inner"
        ).where("place > first")
        return workspace.result(duplicates.select("place.*"))


def _compute_lsh_bands(texts: DataFrame, settings: ParagraphSettings) -> DataFrame:
    """Return each paragraph's byte span, fingerprint and ``signature`` (one hash per LSH band)."""
    bands, rows = settings.banding()
    multipliers = (mix64(np.arange(1, bands * rows + 1)) | np.uint64(1)).reshape(
        bands, rows
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            line_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
            word_bounds = np.searchsorted(words.starts, line_bounds)
            line_indices = np.flatnonzero(np.diff(word_bounds) >= settings.min_words)
            shingle_sets = ShingleSets.of(
                words,
                word_bounds[line_indices],
                np.diff(word_bounds)[line_indices],
                settings.shingle_words,
            )
            band_hashes = np.zeros((len(line_indices), bands), np.uint64)
            for (band, _), multiplier in np.ndenumerate(multipliers):
                min_hashes = np.minimum.reduceat(
                    shingle_sets.values.view(np.uint64) * multiplier,
                    shingle_sets.bounds[:-1],
                )
                band_hashes[:, band] = mix64(band_hashes[:, band] + min_hashes)
            signatures = to_list_array(
                band_hashes.view(np.int64).ravel(),
                bands * np.arange(len(line_indices) + 1),
            )
            spans = _places(
                chunk, words, line_bounds[line_indices], line_bounds[line_indices + 1]
            )
            yield pa.record_batch(
                {**spans, **shingle_sets.fingerprints(), "signature": signatures}
            )

    return texts.mapInArrow(
        compute_signatures, f"{PASSAGES_SCHEMA}, signature array<long>"
    )


def _extract_paragraph_texts(paragraphs: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            text = substring(
                text_bytes, span["start"] + 1, span["end"] - span["start"]
            ).cast("string")
            return struct(span["id"].alias("id"), text.alias("text"))

        return transform("wanted", extract_span)

    spans_by_doc = paragraphs.groupBy("doc_id").agg(
        collect_list(struct("id", "start", "end")).alias("wanted")
    )
    return texts.join(spans_by_doc, "doc_id").select(
        inline(let(col("text").cast("binary"), extract_spans))
    )


def _find_repeated_passages(texts: DataFrame, settings: ParagraphSettings) -> DataFrame:
    """Return spans covering the windows of ``embedded_words`` words that also appear in an earlier document.

    A segment that appears in an earlier document is flagged as a whole. Only segments that share an anchor with a
    different segment, such as those at the edges of a copied passage, are expanded into windows. This avoids
    generating one row per word for exact duplicates.
    """
    with Workspace() as workspace:
        with Workspace() as search_workspace:
            candidates = workspace.store(
                _filter_shared_anchors(
                    search_workspace.store(_build_anchored_segments(texts, settings))
                )
            )
        segments = workspace.store(_flag_duplicates(candidates))
        variants = _filter_shared_anchors(segments.where("NOT is_copy")).withColumn(
            "id", struct("doc_id", "start")
        )
        windows = workspace.store(
            _extract_word_windows(
                _extract_paragraph_texts(workspace.store(variants), texts),
                settings.embedded_words,
            )
        )
        flagged = segments.drop("anchor").unionByName(_flag_duplicates(windows))
        return workspace.result(
            flagged.where("is_copy").select("doc_id", "start", "end")
        )


def _build_anchored_segments(
    texts: DataFrame, settings: ParagraphSettings
) -> DataFrame:
    """Merge consecutive word windows that select the same anchor excerpt into segments.

    A window's ``anchor`` is the hash of the excerpt whose central shingle has the smallest hash, so identical windows
    have identical anchors.
    """
    window_words = settings.embedded_words
    excerpt_words = settings.excerpt_words

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            hashes, (_, window_starts) = words.hashes(), _find_window_starts(
                words, window_words
            )
            centres = (
                np.arange(len(hashes) - excerpt_words + 1)
                + (excerpt_words - settings.shingle_words) // 2
            )
            anchor_starts = sliding_argmin(
                hash_runs(hashes, centres, settings.shingle_words),
                window_words - excerpt_words + 1,
            )[window_starts]
            segment_offsets = np.flatnonzero(is_run_start(anchor_starts))
            lengths = (
                np.diff(segment_offsets, append=len(window_starts)) + window_words - 1
            )
            anchors = hash_runs(
                hashes, anchor_starts[segment_offsets], excerpt_words
            ).view(np.int64)
            yield pa.record_batch(
                _build_passage_columns(
                    chunk, words, hashes, window_starts[segment_offsets], lengths
                )
                | {"anchor": anchors}
            )

    return texts.mapInArrow(build_segments, f"{PASSAGES_SCHEMA}, anchor long")


def _extract_word_windows(segments: DataFrame, window_words: int) -> DataFrame:
    """Expand each segment's ``text`` into sliding word windows. Its ``id`` holds its ``doc_id`` and ``start`` offset."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            text_indices, window_starts = _find_window_starts(words, window_words)
            windows, base_offsets = (
                _build_passage_columns(
                    chunk, words, words.hashes(), window_starts, window_words
                ),
                chunk["start"].to_numpy()[text_indices],
            )
            yield pa.record_batch(
                windows
                | {
                    column: windows[column] + base_offsets
                    for column in ("start", "end")
                }
            )

    return segments.select("id.*", "text").mapInArrow(extract_windows, PASSAGES_SCHEMA)


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    return lookup_join(
        segments, _find_first_occurrences(segments, ["anchor"]), "anchor", "inner"
    ).drop("first")


def _flag_duplicates(passages: DataFrame) -> DataFrame:
    joined = lookup_join(
        passages,
        _find_first_occurrences(passages, linking.FINGERPRINT_COLUMNS),
        linking.FINGERPRINT_COLUMNS,
    )
    is_duplicate = col("doc_id") > coalesce("first", "doc_id")
    return joined.withColumn("is_copy", is_duplicate).drop(
        "first", *linking.FINGERPRINT_COLUMNS
    )


def _find_first_occurrences(passages: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that occur in multiple documents, each with its smallest ``doc_id`` as ``first``."""
    doc_id_ranges = passages.groupBy(keys).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return doc_id_ranges.where("first < last").drop("last")


def _find_window_starts(
    words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every window of ``window_words`` words within a text."""
    text_indices, word_offsets = enumerate_group_members(
        np.maximum(np.diff(words.bounds) - window_words + 1, 0)
    )
    return text_indices, words.bounds[text_indices] + word_offsets


def _build_passage_columns(
    chunk: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    start_indices: np.ndarray,
    lengths: np.ndarray | int,
) -> dict:
    """Build the ``PASSAGES_SCHEMA`` columns for the given word ranges."""
    high, low = (
        hash_runs(values, start_indices, lengths).view(np.int64)
        for values in (hashes, mix64(hashes))
    )
    spans = _places(
        chunk,
        words,
        words.starts[start_indices],
        words.ends[start_indices + lengths - 1],
    )
    return spans | {"print_high": high, "print_low": low}


def _places(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert byte ranges in ``words.data`` to document-relative spans."""
    doc_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
    base_offsets = words.text_bounds[doc_indices]
    ends = np.minimum(ends, words.text_bounds[doc_indices + 1] - 1)
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "start": np.int32(starts - base_offsets),
        "end": np.int32(ends - base_offsets),
    }
