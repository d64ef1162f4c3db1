"""Streaming ingestion of delivered CSV records into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    get,
    isnull,
    map_from_arrays,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.csv_text import find_column_index
from martwright.landing.records import parse_records, with_header
from martwright.model import SHOP
from martwright.streaming.runner import start

INGESTED_SCHEMA = (
    "record_id bigint, file_id bigint, delivery_date date, file_name string, fields map<string, string>, "
    "record_text string, reject_reason string, zone string, source string"
)


def start_ingest(
    records: DataFrame, files: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Append valid records to ``zone=staging`` and rejected records to ``zone=quarantine``.

    Valid records carry a map of column names to values; rejected records carry their raw text and reject reason.
    Each zone is partitioned by source. Both zones share one file sink, which commits them atomically.
    """
    source = coalesce(
        *[
            when(col("file_name") == spec.file_name, name)
            for name, spec in SHOP.sources.items()
        ]
    )
    file_metadata = (
        with_header(files)
        .withColumns({"source": source, "names": array_distinct("header")})
        .withColumn(
            "positions",
            transform("names", lambda name: find_column_index(col("header"), name)),
        )
    )
    reason = when(isnull("file_name"), "unlisted_file").when(
        isnull("source"), "unknown_source"
    )
    parsed_df = parse_records(records, file_metadata, "left").withColumn(
        "reject_reason", reason.otherwise(col("defect"))
    )

    is_valid = isnull("reject_reason")
    fields = map_from_arrays(
        "names", transform("positions", lambda position: get("fields", position))
    )
    output_df = parsed_df.select(
        "record_id",
        "file_id",
        "delivery_date",
        "file_name",
        when(is_valid, fields).alias("fields"),
        when(~is_valid, col("record_text")).alias("record_text"),
        "reject_reason",
        when(is_valid, "staging").otherwise("quarantine").alias("zone"),
        "source",
    )
    writer = (
        output_df.writeStream.format("parquet")
        .option("path", f"{location}/records")
        .partitionBy("zone", "source")
    )
    return start(records.sparkSession, writer, location, every)


def ingested_records(spark: SparkSession, location: str) -> DataFrame:
    """Read all committed records. Filters on ``zone`` and ``source`` benefit from partition pruning."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(f"{location}/records")


def ingest_counts(ingested_df: DataFrame) -> DataFrame:
    """Count staged and quarantined records per delivery date and file name."""
    return ingested_df.groupBy("delivery_date", "file_name").agg(
        count_if(col("zone") == "staging").alias("staged_rows"),
        count_if(col("zone") == "quarantine").alias("quarantined_rows"),
    )
