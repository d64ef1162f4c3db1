"""Shared Spark helpers for the corpus operators: document id handling and storage for intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    to_json,
)

from martwright.storage.scratch import ScratchTable, materialize
from martwright.storage.store import MAX_BROADCAST_IDS

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a key.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept. Only the ids
    are shuffled unless there are duplicates.
    """
    docs_with_id = docs.where(isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs_with_id
    window = Window.partitionBy("row.doc_id").orderBy(desc("row.text"), to_json("row"))
    ranked = docs_with_id.select(struct("*").alias("row")).withColumn(
        "number", row_number().over(window)
    )
    return ranked.where("number = 1").select("row.*")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialised table ``rejected`` on ``doc_id``, leaving the columns unchanged."""
    rejected_ids = with_join_hint(rejected.select(col("doc_id").alias("rejected_id")))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )


def with_join_hint(ids: DataFrame) -> DataFrame:
    """Broadcast materialised ids if small enough. Otherwise hint a shuffle hash join to avoid sorting the texts."""
    return (
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids.hint("shuffle_hash")
    )


class Workspace(ExitStack):
    """Context manager for tables in the cluster's checkpoint directory. Tables from ``store`` are dropped on exit."""

    def store(self, df: DataFrame) -> DataFrame:
        with _enable_shuffle_cleanup(df.sparkSession):
            return self.enter_context(ScratchTable(df.sparkSession)).replace(df)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a table that remains available after the ``with`` block exits."""
        with _enable_shuffle_cleanup(df.sparkSession):
            return materialize(df)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which are never read again once a table is written."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
