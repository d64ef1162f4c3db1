"""Start streaming queries and apply their micro-batches to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.storage.scratch import ScratchTable
from martwright.storage.store import Store

# Late data is never dropped, so no watermark evicts state. Keep it on disk in RocksDB, with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, location: str, every: str | None
) -> StreamingQuery:
    """Start a stream with its checkpoint under ``location``. Existing session config overrides ``STATE_SETTINGS``."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    missing_settings = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        return writer.option("checkpointLocation", f"{location}/checkpoint").start()
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def start_merge_stream(
    stream_df: DataFrame,
    store: Store,
    merge_batch: Callable[[DataFrame, int], None],
    every: str | None,
    *,
    stateful: bool = False,
    mode: str = "append",
    after_commit: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Call ``merge_batch`` with each micro-batch and its load number inside a store transaction.

    The load number is committed with the tables, so a batch that Spark replays after a restart is skipped.
    Batches of a ``stateful`` stream are materialized first, so its operators run exactly once, even if the merge
    reads the batch several times or is skipped. ``after_commit`` runs after every batch, including skipped ones.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTable(store.spark) as scratch, store.transaction() as progress:
            load_no = batch_id + 1
            committed_load_no = progress.get("load_no", 0)
            if load_no < committed_load_no:
                raise RuntimeError(
                    f"The checkpoint in {store.location} is behind the tables stored there"
                )
            df = scratch.replace(batch_df) if stateful else batch_df
            if load_no > committed_load_no:
                merge_batch(df.withColumn("load_no", lit(load_no)), load_no)
                progress["load_no"] = load_no
        after_commit()

    return start(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        store.location,
        every,
    )


def deduplicate_stream(stream_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, drop rows containing nulls, and deduplicate over the lifetime of the stream.

    Streaming deduplication has no map-side stage, so all duplicates of a row would be shuffled to one task.
    Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    non_null_df = stream_df.select(*columns).dropna()
    return non_null_df.mapInArrow(
        deduplicate_batches, non_null_df.schema
    ).dropDuplicates()
