"""What a refresh left in the warehouse, read back from the stored tables and views."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    when,
)

from martwright.functions.money import money_sum
from martwright.model import SHOP, Source, Table
from martwright.operators.reshape import explode_records, union_all
from martwright.plans.views import VIEWS
from martwright.quality.checks import evaluate_checks
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Namespace, Warehouse

UNIT_COLUMNS = {"fact_orders": "num_of_item", "fact_order_items": "quantity"}
# Checks whose observed value is a fact table's total row count.
SIZE_CHECKS = {
    "fact_orders": "fact_orders_not_empty",
    "fact_order_items": "fact_order_items_not_empty",
}
REVENUE_COLUMNS = {
    "daily_commerce_metrics": "category_revenue",
    "daily_summary_metrics": "daily_revenue",
    "daily_top_category": "category_revenue",
}


def audit_staging(warehouse: Warehouse, sources: Iterable[Source]) -> DataFrame:
    """Count rows, nulls and characters per staging column, for reconciling a load with its source."""

    def profile_table(name: str) -> DataFrame:
        df = warehouse.staging.table(name)
        column_metrics = [
            {
                "table_name": name,
                "column_name": column,
                "row_count": count("*"),
                "null_count": count("*") - count(column),
                "total_chars": (
                    coalesce(F.sum(length(column)), lit(0))
                    if dtype == "string"
                    else None
                ),
            }
            for column, dtype in df.dtypes
        ]
        return df.agg(explode_records(column_metrics))

    return union_all(profile_table(source.staging_table) for source in sources)


def audit_keys(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Count the staged rows, stored rows and null keys of each table."""
    return union_all(
        _audit_table(
            warehouse, table, count_if(isnull(table.key)).alias("null_key_rows")
        )
        for table in tables
    )


def audit_facts(warehouse: Warehouse, facts: Iterable[Table]) -> DataFrame:
    """Count the staged rows, stored rows, distinct orders and units of each fact table."""
    order_count = count_distinct("order_id").alias("order_count")
    return union_all(
        _audit_table(
            warehouse,
            fact,
            order_count,
            coalesce(F.sum(UNIT_COLUMNS[fact.name]), lit(0)).alias("unit_count"),
        )
        for fact in facts
    )


def audit_views(
    warehouse: Warehouse, reader: Callable[[str], DataFrame] | None = None
) -> DataFrame:
    """Return each reporting view's row count, date range and revenue. ``reader`` can supply precomputed views."""
    reader = reader or warehouse.mart.table
    return union_all(
        reader(name).agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            when(count("*") > 0, money_sum(revenue_column)).alias("revenue"),
        )
        for name, revenue_column in REVENUE_COLUMNS.items()
    )


def get_mart_inventory(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return the object type and row count of the given tables and the reporting views."""
    object_types = {table.name: "table" for table in tables} | dict.fromkeys(
        VIEWS, "view"
    )
    return union_all(
        warehouse.mart.table(name).agg(
            lit(name).alias("object_name"),
            lit(object_type).alias("object_type"),
            count("*").alias("row_count"),
        )
        for name, object_type in object_types.items()
    )


def count_table_rows(namespace: Namespace, names: Iterable[str]) -> DataFrame:
    """Return each table's ``name`` with its row count as ``observed``."""
    row_count = count("*").alias("observed")
    return union_all(
        namespace.table(name).agg(lit(name).alias("name"), row_count) for name in names
    )


def get_mart_status(warehouse: Warehouse) -> DataFrame:
    """Return ``observed``, ``ok`` and ``revenue``, where applicable, for each dimension, fact, view and check."""
    reader = _make_cached_view_reader(warehouse.mart)
    tables_to_count = [
        table.name
        for table in SHOP.layer("dimensions", "facts")
        if table.name not in SIZE_CHECKS
    ]
    return union_all(
        [
            count_table_rows(warehouse.mart, tables_to_count),
            _with_fact_row_counts(evaluate_checks(reader)),
            audit_views(warehouse, reader).selectExpr(
                "view_name AS name", "row_count AS observed", "revenue"
            ),
        ]
    )


def _with_fact_row_counts(checks: DataFrame) -> DataFrame:
    """Return check results by ``name`` plus a row per fact, reusing the checks' row counts to avoid another scan."""
    check_name = col("check_name")
    observed = col("observed")
    result = {"name": check_name, "observed": observed, "ok": col("ok")}
    counts = [
        {**result, "name": when(check_name == name, fact), "ok": None}
        for fact, name in SIZE_CHECKS.items()
    ]
    return checks.select(explode_records([result, *counts])).dropna(subset="name")


def _make_cached_view_reader(mart: Namespace) -> Callable[[str], DataFrame]:
    """Return a table reader that caches all views' dates and revenue, materialized in one query to share joins."""
    cached_views = materialize(
        union_all(
            mart.table(name).select(
                lit(name).alias("view_name"), "order_date", revenue_column
            )
            for name, revenue_column in REVENUE_COLUMNS.items()
        )
    )
    return lambda name: (
        cached_views.where(col("view_name") == name)
        if name in REVENUE_COLUMNS
        else mart.table(name)
    )


def _audit_table(
    warehouse: Warehouse, table: Table, *aggregations: Column
) -> DataFrame:
    source_count = (
        warehouse.staging.table(table.source.staging_table).agg(count("*")).scalar()
    )
    metrics = warehouse.mart.table(table.name).agg(
        count("*").alias("row_count"), *aggregations
    )
    return metrics.select(
        lit(table.name).alias("table_name"), source_count.alias("source_rows"), "*"
    )
