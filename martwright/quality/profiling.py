"""Data profiling for the raw staging tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from martwright.model import RECEIVED_AT, Source
from martwright.operators.joins import lookup_join
from martwright.operators.reshape import explode_records, constant_rows, union_all


def find_duplicate_keys(
    sources: Iterable[Source], read_raw: Callable[[Source], DataFrame]
) -> DataFrame:
    """Return business keys with multiple rows. A key is ``ambiguous`` if distinct rows tie for its latest version."""
    versions = union_all(
        _candidate_duplicate_versions(source, read_raw(source).drop(RECEIVED_AT))
        for source in sources
    )
    counts_by_timestamp = versions.groupBy("table_name", "key_value", "moment").agg(
        F.sum("copies").alias("copies"), count("*").alias("versions")
    )
    is_tie = col("versions") > 1
    key_stats = counts_by_timestamp.groupBy("table_name", "key_value").agg(
        F.sum("copies").alias("row_count"),
        F.sum("versions").alias("version_count"),
        (
            bool_or(is_tie)
            & F.max(when(is_tie, col("moment"))).eqNullSafe(F.max("moment"))
        ).alias("ambiguous"),
    )
    return key_stats.where(col("row_count") > 1)


def _candidate_duplicate_versions(source: Source, raw_df: DataFrame) -> DataFrame:
    """Return one row per distinct version of each potentially duplicated key, with its count in ``copies``.

    Most keys are unique, so keys are counted before full rows are compared. Null keys are counted together with key 0.
    """
    keyed_df = raw_df.withColumn("_slot", zeroifnull(source.key))
    duplicate_keys = (
        keyed_df.groupBy("_slot").count().where(col("count") > 1).select("_slot")
    )
    version_timestamp = (
        col(source.versioned_by)
        if source.versioned_by
        else lit(None).cast("timestamp_ntz")
    )
    versions = (
        lookup_join(keyed_df, duplicate_keys, "_slot", "left_semi")
        .groupBy(raw_df.columns)
        .count()
    )
    return versions.select(
        lit(source.staging_table), source.key, version_timestamp, "count"
    ).toDF("table_name", "key_value", "moment", "copies")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, exact cardinality, top value frequency and maximum string length.

    Each table is scanned once. Counting by column and value distributes the work across the cluster, and the
    profile is then aggregated from those counts.
    """
    columns = [
        {"table_name": name, "column_name": column}
        for name, df in tables.items()
        for column in df.columns
    ]
    column_offsets = accumulate((len(df.columns) for df in tables.values()), initial=0)
    frequencies = union_all(map(_value_counts, tables.values(), column_offsets))
    names_df = constant_rows(
        frequencies.sparkSession,
        [{"column_no": i} | column for i, column in enumerate(columns)],
    )
    non_null_count = when(~col("is_null"), col("count"))
    profile = (
        union_all([frequencies, names_df])
        .groupBy("column_no")
        .agg(
            zeroifnull(F.sum("count")).alias("row_count"),
            zeroifnull(F.sum(when(col("is_null"), col("count")))).alias("null_count"),
            count(non_null_count).alias("distinct_count"),
            zeroifnull(F.max(non_null_count)).alias("top_count"),
            F.max("length").alias("max_length"),
        )
    )
    return names_df.join(profile, "column_no").drop("column_no")


def _value_counts(rows: DataFrame, first_no: int) -> DataFrame:
    """Count the values of all columns in one pass, using one value column per data type to avoid casting to string."""
    value_cols = {
        dtype: f"slot_{i}"
        for i, dtype in enumerate(
            dict.fromkeys(["string", *dict(rows.dtypes).values()])
        )
    }
    records = [
        {"column_no": i, "is_null": isnull(name)}
        | dict.fromkeys(value_cols.values())
        | {value_cols[dtype]: col(name)}
        for i, (name, dtype) in enumerate(rows.dtypes, start=first_no)
    ]
    counts = (
        rows.select(explode_records(records))
        .groupBy("column_no", "is_null", *value_cols.values())
        .count()
    )
    return counts.select(
        "column_no", "is_null", "count", length(value_cols["string"]).alias("length")
    )
