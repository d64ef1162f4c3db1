"""Audit and reconciliation reports that trace rows and values from staging to the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from martwright.functions.money import money_sum
from martwright.functions.text import clean_string
from martwright.model import CleanColumn, Table
from martwright.operators.joins import lookup_join
from martwright.operators.reshape import (
    Record,
    explode_records,
    constant_rows,
    union_all,
)
from martwright.plans.sales import is_cancelled, is_returned


def count_default_fills(table: Table, deduplicated_df: DataFrame) -> DataFrame:
    """For each column with a default, count the raw values that are null, blank or changed by cleaning."""

    def build_column_metrics(column: CleanColumn) -> Record:
        raw = col(column.raw)
        is_blank = is_changed = lit(False)
        if column.is_cleaned_text:
            cleaned = clean_string(column.raw, column.lower)
            is_blank = raw.isNotNull() & cleaned.isNull()
            is_changed = cleaned != raw
        return {
            "table_name": table.name,
            "column_name": column.name,
            "row_count": count("*"),
            "null_count": count_if(raw.isNull()),
            "blank_count": count_if(is_blank),
            "cleaned_count": count_if(is_changed),
        }

    return deduplicated_df.agg(
        explode_records(
            build_column_metrics(column)
            for column in table.columns
            if column.default is not None
        )
    )


def reconcile_items(
    raw_items: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Break down staged item row counts and amounts by the first reason that excludes them from revenue.

    ``items`` holds the deduplicated rows, including orphans. Every staged row is first counted as superseded, then
    offsetting deltas move each deduplicated row to its final outcome. This avoids having to group the superseded
    versions of a key. Row counts are netted per price, so monetary amounts are never subtracted.
    """
    outcome_conditions = {
        "orphan": isnull("order_status"),
        "undated": isnull("order_date"),
        "order_cancelled": is_cancelled("order_status"),
        "item_cancelled": is_cancelled("item_status"),
        "item_returned": is_returned(),
        "sold": lit(True),
    }
    outcome = coalesce(
        *[when(condition, name) for name, condition in outcome_conditions.items()]
    )
    price = col("sale_price")
    items_with_orders = lookup_join(
        items, orders.select("order_id", "order_date", "order_status"), "order_id"
    )
    adjustments = [
        {"fate": "superseded", "rows": -1, "price": price},
        {"fate": outcome, "rows": 1, "price": price},
    ]
    deltas = union_all(
        [
            raw_items.select(
                lit("superseded").alias("fate"),
                lit(1).alias("rows"),
                price.alias("price"),
            ),
            items_with_orders.select(explode_records(adjustments)),
            constant_rows(
                items.sparkSession,
                [
                    {"fate": name, "rows": 0}
                    for name in ("superseded", *outcome_conditions)
                ],
            ),
        ]
    )
    net_counts = deltas.groupBy("fate", "price").agg(F.sum("rows").alias("rows"))
    amount = money_sum(col("price") * col("rows"), where=col("rows") > 0)
    return net_counts.groupBy("fate").agg(
        F.sum("rows").alias("row_count"), amount.alias("amount")
    )
