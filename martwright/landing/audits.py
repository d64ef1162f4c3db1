"""Audits of delivered files, based on a full scan of their records. Each audit aggregates before it shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    transform,
    when,
    zeroifnull,
)

from martwright.functions.csv_text import is_type_mismatch, find_column_index
from martwright.landing.records import (
    parse_records,
    get_well_formed_records,
    with_header,
)
from martwright.model import SHOP, Model
from martwright.operators.joins import lookup_join
from martwright.operators.reshape import record_array
from martwright.sources.inference import infer_field_types


def audit_record_validity(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records per file that are well formed, have invalid quoting or have the wrong number of fields."""
    counts = (
        parse_records(records, with_header(files))
        .groupBy("file_id")
        .agg(
            count("*").alias("record_count"),
            count_if(isnull("defect")).alias("well_formed_count"),
            count_if(col("defect") == "bad_quote").alias("bad_quote_count"),
            count_if(col("defect") == "bad_width").alias("bad_width_count"),
        )
    )
    return (
        files.select("file_id", "file_name").join(counts, "file_id", "left").fillna(0)
    )


def audit_duplicate_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count each file's new records, redeliveries from earlier files of the same name, and in-file duplicates."""
    delivery_window = Window.partitionBy("file_name").orderBy("landed_at", "file_id")
    files = files.select(
        "file_id", "file_name", row_number().over(delivery_window).alias("turn")
    )
    distinct_records = records.select("file_id", "record_text").distinct()
    new_record_counts = (
        lookup_join(distinct_records, files, "file_id", "inner")
        .groupBy("file_name", "record_text")
        .agg(F.min("turn").alias("turn"))
        .groupBy("file_name", "turn")
        .agg(count("*").alias("new_count"))
    )
    counts = (
        files.join(
            records.groupBy("file_id").agg(count("*").alias("record_count")),
            "file_id",
            "left",
        )
        .join(
            distinct_records.groupBy("file_id").agg(count("*").alias("distinct_count")),
            "file_id",
            "left",
        )
        .join(new_record_counts, ["file_name", "turn"], "left")
        .fillna(0)
    )
    return counts.select(
        "file_id",
        "file_name",
        "record_count",
        "new_count",
        (col("distinct_count") - col("new_count")).alias("redelivered_count"),
        (col("record_count") - col("distinct_count")).alias("repeated_count"),
    )


def infer_column_types(files: DataFrame, records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, for each column of each file."""
    files = with_header(files)
    inferred_types = infer_field_types(
        get_well_formed_records(records, files), "file_id"
    )
    header_columns = files.select(
        "file_id", posexplode("header").alias("position", "column_name")
    )
    return header_columns.join(inferred_types, ["file_id", "position"], "left").select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        "column_name",
        zeroifnull("value_count").alias("value_count"),
        coalesce("inferred_type", lit("string")).alias("inferred_type"),
    )


def check_required_columns(
    files: DataFrame, records: DataFrame, model: Model = SHOP
) -> DataFrame:
    """Check that each file from a known source has its required columns, with values of the expected types."""
    files = (
        with_header(files)
        .withColumn("required", _required_columns(model))
        .where(isnotnull("required"))
    )
    field = get("fields", col("position"))
    dtypes = sorted(
        {
            dtype
            for source in model.sources.values()
            for dtype in source.required.values()
        }
    )
    mismatch_counts = (
        get_well_formed_records(records, files)
        .select("file_id", "fields", inline("required"))
        .where(
            coalesce(
                *[
                    when(col("kind") == dtype, is_type_mismatch(field, dtype))
                    for dtype in dtypes
                ]
            )
        )
        .groupBy("file_id", "column_name")
        .count()
    )
    is_present = col("position") >= 0
    expected_columns = files.select("file_id", "file_name", inline("required"))
    return expected_columns.join(
        mismatch_counts, ["file_id", "column_name"], "left"
    ).select(
        "file_id",
        "file_name",
        "column_name",
        is_present.alias("present"),
        zeroifnull("count").alias("bad_value_count"),
        (is_present & isnull("count")).alias("ok"),
    )


def _required_columns(model: Model) -> Column:
    """Return an array of a file's required columns (name, type, header position), or null for unknown files."""
    source_cases = []
    for source in model.sources.values():
        columns = record_array(
            {"column_name": name, "kind": dtype}
            for name, dtype in source.required.items()
        )
        source_cases.append(when(col("file_name") == source.file_name, columns))
    return transform(
        coalesce(*source_cases),
        lambda column: column.withField(
            "position", find_column_index(col("header"), column["column_name"])
        ),
    )
