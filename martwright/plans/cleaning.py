"""Transform staged rows into a cleaned dimension or fact according to its table definition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from martwright.functions.sql_text import identifier, to_sql_literal
from martwright.functions.text import clean_string_sql
from martwright.model import CleanColumn, Table
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import latest_versions


def select_latest_versions(
    table: Table, raw_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the latest raw row for each key. ``passthrough_cols`` are retained and act as final tiebreakers."""
    source = table.source
    return latest_versions(
        raw_df.select(*table.deciding_columns, *passthrough_cols),
        [source.key],
        source.versioned_by,
    )


def clean_value(column: CleanColumn) -> Column:
    """Build a column's cleaning expression. It is assembled as SQL because each ``Column`` operator is a JVM call."""
    is_text = column.is_cleaned_text or column.lower
    sql_expr = (
        clean_string_sql(column.raw, column.lower)
        if is_text
        else identifier(column.raw)
    )
    if column.default is not None:
        sql_expr = f"coalesce({sql_expr}, {to_sql_literal(column.default)})"
    if column.cast:
        sql_expr = f"CAST({sql_expr} AS {column.cast})"
    return expr(f"{sql_expr} AS {identifier(column.name)}")


def clean_rows(
    table: Table, latest_df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Project deduplicated raw rows to the table's cleaned and derived columns, followed by ``passthrough_cols``."""
    cleaned = latest_df.select(*map(clean_value, table.columns), *passthrough_cols)
    derived = [
        expr(expression).alias(name) for name, expression in table.derived.items()
    ]
    num_cols = len(table.columns)
    return (
        cleaned.select(
            *cleaned.columns[:num_cols], *derived, *cleaned.columns[num_cols:]
        )
        if derived
        else cleaned
    )


def drop_orphans(table: Table, df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Keep only the rows whose foreign key exists in the parent table."""
    return lookup_join(
        df, parent_df.select(table.parent.key), table.parent.key, "left_semi"
    )
