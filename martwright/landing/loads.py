"""Landing zone loads that quarantine invalid records and support schema evolution."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from martwright.functions.csv_text import parse_value, find_column_index
from martwright.landing.records import (
    parse_records,
    get_well_formed_records,
    with_header,
)
from martwright.model import RECEIVED_AT, Source
from martwright.operators.reshape import union_all
from martwright.session import run_concurrently
from martwright.storage.scratch import ScratchTable
from martwright.storage.warehouse import Namespace

REJECT_COLUMNS = ["record_id", "file_id", "reject_reason", "record_text"]


def stage_landed_records(
    files: DataFrame, records: DataFrame, sources: Iterable[Source], staging: Namespace
) -> dict[str, int]:
    """Overwrite the sources' staging tables with valid records and ``quarantine`` with rejects; return row counts.

    A row's received timestamp is its file's landing time. These tables feed the mart just as those of a CSV load do.
    """
    spark, sources = staging.spark, list(sources)
    with ExitStack() as stack:

        def validate_source(source: Source) -> DataFrame:
            columns = {
                name: dtype
                for name, dtype in source.columns.items()
                if name != RECEIVED_AT
            }
            return stack.enter_context(ScratchTable(spark)).replace(
                _validate_records(files, records, source, columns)
            )

        validated = run_concurrently(spark, validate_source, sources)
        tables = {
            source.staging_table: df.where(isnull("reject_reason")).select(
                *source.columns
            )
            for source, df in zip(sources, validated)
        }
        rejects = union_all(
            df.dropna(subset="reject_reason").select("file_name", *REJECT_COLUMNS)
            for df in validated
        )
        return staging.replace_tables(tables | {"quarantine": rejects})


def load_with_quarantine(
    files: DataFrame, records: DataFrame, source: Source, staging: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``<source>_accepted`` with a source's valid, typed rows and ``<source>_quarantine`` with its rejects.

    Rejected records keep their raw text and a reason, 'malformed' or 'bad_value'. Returns both tables as stored.
    """
    accepted_table = f"{source.name}_accepted"
    quarantine_table = f"{source.name}_quarantine"
    with ScratchTable(staging.spark) as scratch:
        validated = scratch.replace(
            _validate_records(files, records, source, source.required)
        )
        staging.replace_tables(
            {
                accepted_table: validated.where(isnull("reject_reason")).select(
                    "record_id", "file_id", *source.required
                ),
                quarantine_table: validated.dropna(subset="reject_reason").select(
                    REJECT_COLUMNS
                ),
            }
        )
    return staging.table(accepted_table), staging.table(quarantine_table)


def load_all_columns(
    files: DataFrame, records: DataFrame, source: Source, staging: Namespace
) -> DataFrame:
    """Overwrite ``<source>_delivered`` with a source's well-formed records as strings, and return the table.

    The schema is the union of the columns in all the source's file headers. If there are none, nothing is written.
    """
    names = sorted(
        row.column_name for row in get_column_deliveries(files, source).collect()
    )
    if not names:
        return files.select().limit(0)
    fields = [
        parse_value(get("fields", col("positions")[i]), "string")
        for i in range(len(names))
    ]
    df = (
        get_well_formed_records(records, _locate_columns(files, source, names))
        .select(*fields)
        .toDF(*names)
    )
    staging.replace_tables({f"{source.name}_delivered": df})
    return staging.table(f"{source.name}_delivered")


def get_column_deliveries(files: DataFrame, source: Source) -> DataFrame:
    """Return the first and last delivery date of each non-empty column name in a source's file headers."""
    source_files = with_header(files.where(col("file_name") == source.file_name))
    return (
        source_files.select(
            "delivery_date", explode(array_remove("header", "")).alias("column_name")
        )
        .groupBy("column_name")
        .agg(
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )


def build_column_history(deliveries: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Add each loaded column's row, non-null and distinct counts and min/max to ``get_column_deliveries`` output."""
    # Delivered column names may contain any character, so reference columns by position.
    indexed = loaded_df.toDF(*[f"column_{i}" for i in range(len(loaded_df.columns))])
    unpivoted = indexed.select(
        posexplode(array(*indexed.columns).cast("array<string>")).alias(
            "position", "value"
        )
    )
    stats = (
        unpivoted.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnotnull("value"), col("count"))).alias("filled_count"),
            count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    named_stats = stats.withColumn(
        "column_name", get(lit(loaded_df.columns).cast("array<string>"), "position")
    )
    return deliveries.join(named_stats.drop("position"), "column_name", "left").fillna(
        0
    )


def _locate_columns(files: DataFrame, source: Source, names: list[str]) -> DataFrame:
    """Return the source's files with the header ``positions`` of ``names``, resolved once per file, not per record."""
    positions = transform(
        lit(names), lambda name: find_column_index(col("header"), name)
    )
    return with_header(files.where(col("file_name") == source.file_name)).withColumn(
        "positions", positions
    )


def _validate_records(
    files: DataFrame, records: DataFrame, source: Source, columns: dict[str, str]
) -> DataFrame:
    """Return all of a source's records with typed values and ``reject_reason``. Only rejects keep their raw text."""
    parsed = parse_records(records, _locate_columns(files, source, list(columns)))
    fields = {
        name: get("fields", col("positions")[i]) for i, name in enumerate(columns)
    }
    typed = parsed.withColumns(
        {name: parse_value(fields[name], dtype) for name, dtype in columns.items()}
    )
    cast_failed = reduce(
        operator.or_, [(field != "") & isnull(name) for name, field in fields.items()]
    )
    reject_reason = when(isnotnull("defect"), "malformed").when(
        cast_failed, "bad_value"
    )
    rejected_text = when(isnotnull("reject_reason"), col("record_text"))
    validated = typed.withColumn("reject_reason", reject_reason).withColumn(
        "record_text", rejected_text
    )
    return validated.select(
        *REJECT_COLUMNS, "file_name", col("landed_at").alias(RECEIVED_AT), *columns
    )
