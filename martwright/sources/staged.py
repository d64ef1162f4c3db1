"""Readers for the input folder that queries run against.

The folder either contains staged tables, each a Parquet file or folder named ``<table>.parquet``, or is a warehouse
root. For a warehouse, its staging tables are read and its built dimensions and facts are reused without recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.model import OPTIONAL_LAYER, SHOP
from martwright.storage.files import SharedPath
from martwright.storage.warehouse import MART, STAGING, TableBuilds

SCHEMAS = {source.staging_table: source.schema for source in SHOP.sources.values()} | {
    "order_changes": (
        "change_id bigint, op string, order_id bigint, user_id bigint, status string, created_at timestamp_ntz, "
        "num_of_item bigint, changed_at timestamp_ntz"
    ),
    "landing_files": (
        "file_id bigint, delivery_date date, file_name string, landed_at timestamp_ntz, header_line string"
    ),
    "landing_records": "record_id bigint, file_id bigint, record_text string",
}

# Approximate bytes of Parquet per cluster core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def table_path(spark: SparkSession, folder: str, table: str) -> str:
    return (
        TableBuilds(spark, f"{folder}/{STAGING}/{table}").current
        or f"{folder}/{table}.parquet"
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(spark, folder, table))


def read_built_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read the latest warehouse build of a dimension or fact table, or return ``None`` if the folder has none.

    Optional fact tables are only an optimization, so their builds are ignored if older than their staging table.
    """
    table = SHOP.tables[name]
    builds = TableBuilds(spark, f"{folder}/{MART}/{name}")
    if builds.query:
        return spark.sql(builds.query)
    if not builds.current:
        return None
    staging_builds = TableBuilds(
        spark, f"{folder}/{STAGING}/{table.source.staging_table}"
    )
    is_stale = (
        table.layer == OPTIONAL_LAYER
        and builds.finished_at < staging_builds.finished_at
    )
    return None if is_stale else spark.read.parquet(builds.current)


def stream_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` as a stream, processing existing files first and then new files as they arrive."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    if SharedPath(spark, f"{folder}/{table}.parquet").is_folder():
        return reader.parquet(f"{folder}/{table}.parquet")
    # A file stream requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(f"{folder}/{{{table}}}.parquet")
