"""CSV schema inference. Every value is scanned, so a single nonconforming value widens the column's type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, count, posexplode, when

from martwright.functions.csv_text import parse_value
from martwright.functions.sql_text import identifier
from martwright.model import Source
from martwright.sources.csv_files import read_header, read_source


def infer_source(
    spark: SparkSession, name: str, path: str, delimiter: str = ","
) -> Source:
    """Infer the definition of a new CSV source, using its first column as the business key."""
    columns = list(read_header(spark, path, delimiter))
    raw_df = read_source(
        spark, Source(name, dict.fromkeys(columns, "string"), delimiter=delimiter), path
    )
    inferred = infer_field_types(
        raw_df.select(array(*map(identifier, columns)).alias("fields"))
    ).collect()
    types = {
        columns[row.position]: row.inferred_type.replace("timestamp", "timestamp_ntz")
        for row in inferred
    }
    return Source(name, dict.fromkeys(columns, "string") | types, delimiter=delimiter)


def infer_field_types(records: DataFrame, *group_cols: str) -> DataFrame:
    """Return the non-empty value count and narrowest common type per group and ``position`` in the ``fields`` array."""
    values = records.select(
        *group_cols, posexplode("fields").alias("position", "value")
    ).where(col("value") != "")
    counts = values.groupBy(
        *group_cols, "position", _infer_narrowest_type(col("value")).alias("kind")
    ).count()
    # A mix of bigint and double widens to double. Any other mix falls back to string.
    common_type = (
        when(count("*") == 1, F.min("kind"))
        .when(bool_and(col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return counts.groupBy(*group_cols, "position").agg(
        F.sum("count").alias("value_count"), common_type.alias("inferred_type")
    )


def _infer_narrowest_type(value: Column) -> Column:
    """Infer a value's narrowest type. Zero-padded codes stay strings because a numeric cast would drop the zeros."""

    def can_parse_as(dtype: str) -> Column:
        return parse_value(value, dtype).isNotNull()

    has_leading_zero = value.rlike(r"\A-?0[0-9]")
    return (
        when(~has_leading_zero & can_parse_as("bigint"), "bigint")
        .when(~has_leading_zero & can_parse_as("double"), "double")
        .when(can_parse_as("boolean"), "boolean")
        .when(can_parse_as("date"), "date")
        .when(can_parse_as("timestamp_ntz"), "timestamp")
        .otherwise("string")
    )
