"""Merge byte spans and remove them from texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    isnull,
    length,
    lit,
    octet_length,
    sort_array,
    substring,
    when,
    zip_with,
)

from martwright.llm.expressions import let


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) spans into a sorted ``removed`` array per ``doc_id``."""
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = isnull("reached") | (col("start") > col("reached"))
    starts, ends = (
        sort_array(collect_list(when(is_new_span, col(name))))
        for name in ("start", "reached")
    )
    return (
        spans.withColumn("reached", F.max("end").over(preceding_window))
        .groupBy("doc_id")
        .agg(starts.alias("start"), array_append(ends, F.max("end")).alias("end"))
        .select("doc_id", arrays_zip("start", "end").alias("removed"))
    )


def remove_spans(texts: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Remove the merged spans from each text.

    Returns ``doc_id``, the original size ``n_bytes``, the ``removed`` spans, their total size in bytes ``n_removed``,
    and the remaining bytes as ``kept``.
    """
    removed = col("removed")

    def concat_remaining_bytes(data: Column) -> Column:
        starts = array_prepend(removed["end"], 0)
        ends = array_append(removed["start"], length(data))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "").cast("binary")

    joined = texts.join(merged_spans, "doc_id", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    return joined.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "removed",
        aggregate(removed, lit(0), lambda acc, span: acc + span["end"] - span["start"])
        .cast("long")
        .alias("n_removed"),
        let(col("text").cast("binary"), concat_remaining_bytes).alias("kept"),
    )
