"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

The stream is split at document boundaries into shards, one per task and file, and each shard into frames of a few
megabytes. Parquet is the container format, so files are committed atomically on any file system Spark can write to:

``frames``  per frame: ``shard``, ``offset`` (token offset within the shard), ``doc_ids``, ``doc_bounds`` (document
            offsets within the frame), ``blocks`` (see ``patched_blocks``) and the index ``block_starts``
``shards``  per shard: ``shard_start`` (token offset within the stream) and ``n_tokens``

Token i of a frame is value i % 128 of the block at ``block_starts[i // 128]``, which can be decoded independently.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    element_at,
    greatest,
    least,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from martwright.llm.arrays import to_binary_array, to_list_array, iter_chunks
from martwright.llm.corpus import select_id_and_text
from martwright.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from martwright.llm.tokenizing import BatchEncoder

FRAMES_SCHEMA = "shard int, offset long, doc_ids array<long>, doc_bounds array<int>, block_starts array<int>, blocks binary"
SHARDS_SCHEMA = "shard int, shard_start long, n_tokens long"
FRAME_TEXT_BYTES = 2**22
# Readers load a whole row group into memory, and by default Parquet checks its size only every 100 rows.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int = 0,
    percentile: float = 90,
) -> None:
    """Tokenize each row's text, append ``eos_token_id``, and write the token ids in ascending ``doc_id`` order.

    The folder must not already contain token files. Null and empty texts produce only the EOS token. Every row is
    written, including duplicates. Null document ids sort first, and ties are broken by a hash of the text. Empty
    input produces an empty stream. The tokenizer file is read only on the driver.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must lie above 0 and at most at 100")
    spark = docs.sparkSession
    # A Python worker keeps its copy of a broadcast between tasks. Caching the encoder there saves later tasks from
    # reloading the vocabulary and re-encoding common words.
    cache = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = cache.value.pop("encoder", None) or BatchEncoder(
            cache.value["definition"]
        )
        frame_offset = 0
        for chunk in iter_chunks(batches, FRAME_TEXT_BYTES):
            ids, doc_offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, doc_offsets[1:], eos_token_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            blocks, block_starts = encode_blocks(ids, percentile)
            yield pa.record_batch(
                {
                    "shard": chunk["shard"][:1],
                    "offset": [frame_offset],
                    "doc_ids": to_list_array(
                        chunk["doc_id"], np.array([0, len(chunk)])
                    ),
                    "doc_bounds": [doc_offsets.astype(np.int32)],
                    "block_starts": [block_starts.astype(np.int32)],
                    "blocks": [blocks.tobytes()],
                }
            )
            frame_offset += len(ids)
        cache.value["encoder"] = encoder

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sharded_df = sorted_df.withColumns(
        {"shard": spark_partition_id(), "text": make_valid_utf8("text")}
    )
    sharded_df.mapInArrow(encode_partition, FRAMES_SCHEMA).write.options(
        **SMALL_ROW_GROUP_OPTIONS
    ).parquet(f"{folder}/frames", compression="none")

    sizes_df = (
        _read_frames(spark, folder)
        .groupBy("shard")
        .agg(F.sum(element_at("doc_bounds", -1)).alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    sizes_df.select(
        "shard", shard_start.alias("shard_start"), "n_tokens"
    ).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens``, and ``ids`` as little-endian uint32."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            doc_offsets = frame["doc_bounds"].values.to_numpy().astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": frame["start"].as_py() + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": to_binary_array(
                        _decode_id_range(frame, 0, doc_offsets[-1]), 4 * doc_offsets
                    ).cast(pa.binary()),
                }
            )

    return _read_frames_with_offsets(spark, folder).mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the token range [``start``, ``end``) as rows of ``start`` and ``ids``, decoding only overlapping blocks."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            first, stop, frame_start = (
                frame[name].as_py() for name in ("first", "stop", "start")
            )
            ids = _decode_id_range(frame, first - frame_start, stop - frame_start)
            yield pa.record_batch({"start": [first], "ids": [ids.tobytes()]})

    overlaps_df = _read_frames_with_offsets(spark, folder).withColumns(
        {
            "first": greatest("start", lit(start)),
            "stop": least(col("start") + element_at("doc_bounds", -1), lit(end)),
        }
    )
    return overlaps_df.where("first < stop").mapInArrow(
        decode_partition, "start long, ids binary"
    )


def _decode_id_range(frame: pa.StructScalar, first: int, stop: int) -> np.ndarray:
    block_starts = frame["block_starts"].values.to_numpy()[
        first // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 1
    ]
    values = decode_blocks(
        np.frombuffer(frame["blocks"].as_buffer(), np.uint8), block_starts
    )
    return values[first % BLOCK_SIZE :][: stop - first].astype("<u4", copy=False)


def _read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FRAMES_SCHEMA).parquet(f"{folder}/frames")


def _read_frames_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read frames with their stream offset ``start``. The broadcast has at most one row per shuffle partition."""
    shards_df = broadcast(spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/shards"))
    return (
        _read_frames(spark, folder)
        .join(shards_df, "shard")
        .withColumn("start", col("shard_start") + col("offset"))
    )
