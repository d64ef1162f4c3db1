"""Exact substring deduplication using a depth-limited radix sort of all suffixes (based on Lee et al., 2022).

Suffixes are sorted only by their first ``window`` bytes, so the groups still tied at that depth are exactly the
repeated windows. The leading digits come from the hash of a window's anchor (its minimizer, see ``segments``), and
each takes one shuffle. The remaining digits are the window's own bytes, sorted within a bucket. Hashes are used only
for partitioning, never to test equality.

Two measures limit skew. Each pass resolves duplicates locally before shuffling, so even a text that makes up a third
of the corpus doesn't overload a bucket. Windows with a hot anchor are partitioned individually, by all their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from martwright.llm.arrays import is_run_start, slice_by_size
from martwright.llm.corpus import Workspace, deduplicate_by_id, select_id_and_text
from martwright.llm.cutting import merge_spans, remove_spans
from martwright.llm.segments import BY_ANCHOR, SETTLED, SegmentFormat
from martwright.session import shuffle_partitions

BLOCKS_SCHEMA = "bucket long, segments long, texts binary, fields binary"
SPANS_SCHEMA = "doc_id long, start int, end int"
SEGMENTS_PER_BATCH = 2**18
# Hot anchors are tracked by hash slot, which bounds the size of the hot-key list.
SKEW_HASH_SLOTS = 2**22
HOT_SLOT_SAMPLE_HITS = 32


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, *, bucket_bytes: int = 2**21, fan_out: int = 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per document from ``deduplicate_by_id``, with the columns of ``remove_spans``. ``kept`` is binary
    because a removed span may split a character. Windows are matched against the original input, and repeats within
    one document are retained. Null, empty and other short texts have no windows and are left intact, with null
    treated as zero bytes. Empty input returns no rows.

    Each bucket is sorted in memory and holds the windows for ``bucket_bytes`` of text. Each shuffle splits its input
    ``fan_out`` ways. Neither setting affects the result.
    """
    if not 0 < window < 2**16 or fan_out < 2:
        raise ValueError(
            "The window must have 1 to 65,535 bytes, and a pass must split at least two ways"
        )
    texts_df = deduplicate_by_id(select_id_and_text(docs))
    sorter = plan_sort(texts_df, window, bucket_bytes)
    with Workspace() as workspace:
        return remove_spans(
            texts_df,
            workspace.result(
                merge_spans(sorter.finish(sorter.distribute(texts_df, fan_out)))
            ),
        )


@dataclass(frozen=True)
class WindowSort:
    """Multi-pass distributed radix sort of text windows."""

    form: SegmentFormat
    buckets: int
    crowded_slots: np.ndarray

    def distribute(self, texts_df: DataFrame, fan_out: int) -> DataFrame:
        """Partition segments into blocks labeled by bucket. Each pass splits them into ranges of ``stride`` buckets.

        Which duplicates a task resolves depends on its row order, so rows are sorted to make retries deterministic.
        """
        stride = 1
        while stride * fan_out < self.buckets:
            stride *= fan_out
        blocks_df = texts_df.sortWithinPartitions("doc_id").mapInArrow(
            self._pass(self._from_texts, stride), BLOCKS_SCHEMA
        )
        while stride > 1:
            shuffled_df = blocks_df.repartition(
                "bucket", pmod(xxhash64("fields"), stride)
            )
            stride //= fan_out
            sorted_df = shuffled_df.sortWithinPartitions("bucket", "fields")
            blocks_df = sorted_df.mapInArrow(
                self._pass(self._from_blocks, stride), BLOCKS_SCHEMA
            )
        return blocks_df

    def finish(self, blocks_df: DataFrame) -> DataFrame:
        """Return the spans of repeated windows. Duplicates are emitted on arrival, so no segment is buffered twice."""

        def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = np.empty(0, self.form.dtype)
            for segments in _rebatch_segments(self._unpacked(batches)):
                buffer = self.form.settle_copies(np.concatenate([buffer, segments]))
                yield self._spans(buffer.compress(buffer["route"] == SETTLED))
                buffer = buffer.compress(buffer["route"] != SETTLED)
            yield self._spans(self.form.repeated_runs(buffer))

        return blocks_df.groupBy("bucket").applyInArrow(sort_bucket, SPANS_SCHEMA)

    def _pass(self, read_segments, stride: int):
        def partition_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segments in read_segments(batches):
                digits = (
                    self.form.route_keys(segments) % self.buckets // stride
                ).astype(np.int64)
                order = np.argsort(digits, stable=True)
                run_starts = np.flatnonzero(is_run_start(digits[order]))
                chunks = np.split(segments.take(order), run_starts[1:])
                columns = (
                    digits[order[run_starts]],
                    list(map(len, chunks)),
                    *zip(*map(self.form.pack, chunks)),
                )
                yield pa.record_batch(
                    list(map(pa.array, columns)),
                    ["bucket", "segments", "texts", "fields"],
                )

        return partition_segments

    def _from_texts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for segments in _rebatch_segments(
            chunk for batch in batches for chunk in self.form.cut(batch)
        ):
            self.form.settle_copies(segments)
            slots = _keys_to_slots(self.form.route_keys(segments))
            is_hot = np.isin(slots, self.crowded_slots) & (
                segments["route"] == BY_ANCHOR
            )
            if not is_hot.all():
                yield segments.compress(~is_hot)
            segments = segments.compress(is_hot)
            for chunk in slice_by_size(segments["windows"], SEGMENTS_PER_BATCH):
                yield self.form.settle_copies(self.form.single_windows(segments[chunk]))

    def _from_blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return map(self.form.settle_copies, _rebatch_segments(self._unpacked(batches)))

    def _unpacked(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from map(
                self.form.unpack,
                *(batch[name].to_pylist() for name in ("texts", "fields", "segments")),
            )

    def _spans(self, duplicates: np.ndarray) -> pa.RecordBatch:
        ends = duplicates["start"] + duplicates["windows"] + (self.form.window - 1)
        return pa.record_batch(
            {
                "doc_id": duplicates["doc_id"].copy(),
                "start": duplicates["start"].copy(),
                "end": ends,
            }
        )


def plan_sort(texts_df: DataFrame, window: int, bucket_bytes: int) -> WindowSort:
    """Choose the number of buckets and detect the hot anchors that would cause skew."""
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / bucket_bytes), shuffle_partitions(texts_df.sparkSession)
    )
    segment_format = SegmentFormat(window)
    return WindowSort(
        segment_format,
        n_buckets,
        _find_hot_slots(texts_df, segment_format, occurrences=bucket_bytes / window),
    )


def _find_hot_slots(
    texts_df: DataFrame, segment_format: SegmentFormat, occurrences: float
) -> np.ndarray:
    """Return the hash slots of anchors seen about ``occurrences`` times or more. Sampling only affects load balance."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _rebatch_segments(
            chunk for batch in batches for chunk in segment_format.cut(batch)
        ):
            keys, counts = np.unique(
                segment_format.route_keys(segments), return_counts=True
            )
            yield pa.record_batch(
                {
                    "key": keys.view(np.int64),
                    "slot": _keys_to_slots(keys),
                    "seen": counts,
                }
            )

    sample_df = texts_df.sample(min(1.0, HOT_SLOT_SAMPLE_HITS / occurrences), seed=0)
    counts_df = (
        sample_df.mapInArrow(count_anchors, "key long, slot int, seen long")
        .groupBy("key", "slot")
        .sum("seen")
    )
    hot_slots_df = (
        counts_df.where(col("sum(seen)") >= HOT_SLOT_SAMPLE_HITS)
        .select("slot")
        .distinct()
    )
    return hot_slots_df.toArrow()["slot"].to_numpy()


def _keys_to_slots(keys: np.ndarray) -> np.ndarray:
    return ((keys >> 32) % SKEW_HASH_SLOTS).astype(np.int32)


def _rebatch_segments(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup segments into non-empty batches of about ``SEGMENTS_PER_BATCH``."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= SEGMENTS_PER_BATCH:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield np.concatenate(buffer)
