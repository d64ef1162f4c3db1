"""Referential integrity and cross-table consistency checks for the mart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from martwright.operators.joins import lookup_join
from martwright.operators.reshape import explode_records, union_all
from martwright.plans.sales import SOLD_ITEM_PREDICATE
from martwright.storage.scratch import materialize

# Maps each child table to its foreign key columns and the parent tables they reference.
FOREIGN_KEYS = {
    "fact_orders": {"user_id": "dim_users"},
    "fact_order_items": {
        "user_id": "dim_users",
        "order_id": "fact_orders",
        "product_id": "dim_products",
    },
    "dim_products": {"distribution_center_id": "dim_distribution_centers"},
}


def orphaned_items(items: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Return items that have no matching order, with their revenue and a reason code."""
    reason = when(isnull("order_id"), "null_order_id").otherwise("unknown_order")
    return lookup_join(items, order_ids, "order_id", "left_anti").select(
        "order_item_id",
        "order_id",
        "product_id",
        "line_revenue",
        reason.alias("reason"),
    )


def anomalous_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with no date, no items, or an item count or user ID that does not match their items."""
    item_stats = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.min("user_id").alias("least_user"),
        F.max("user_id").alias("greatest_user"),
    )
    user_mismatch = (col("least_user") != col("user_id")) | (
        col("greatest_user") != col("user_id")
    )
    flags = {
        "no_date": isnull("order_date"),
        "no_items": col("item_count") == 0,
        "count_mismatch": col("item_count") != col("num_of_item"),
        "user_mismatch": coalesce(user_mismatch, lit(False)),
    }
    flagged = (
        orders.join(item_stats, "order_id", "left")
        .fillna(0, ["item_count"])
        .withColumns(flags)
    )
    return flagged.where(" OR ".join(flags)).select(
        "order_id", "num_of_item", "item_count", *flags
    )


def stock_mismatches(items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return order items whose inventory item is unknown, for another product, not marked sold, or allocated twice or more.

    Cancelled and returned items release their inventory, so they are excluded.
    """
    allocations = items.where(SOLD_ITEM_PREDICATE).dropna(subset="inventory_item_id")
    allocations = materialize(
        allocations.select("order_item_id", "inventory_item_id", "product_id")
    )
    inventory_lookup = inventory.select(
        "inventory_item_id", struct("product_id", "sold_date").alias("unit")
    )
    allocation_counts = (
        allocations.groupBy("inventory_item_id")
        .count()
        .join(inventory_lookup, "inventory_item_id", "left")
    )
    flags = {
        "unknown_unit": isnull("unit"),
        "other_product": coalesce(
            col("product_id") != col("unit.product_id"), lit(False)
        ),
        "still_in_stock": isnotnull("unit") & isnull("unit.sold_date"),
        "shared_unit": col("count") > 1,
    }
    flagged = lookup_join(
        allocations, allocation_counts, "inventory_item_id", "inner"
    ).withColumns(flags)
    return flagged.where(" OR ".join(flags)).select(
        "order_item_id", "inventory_item_id", *flags
    )


def foreign_key_report(
    get_table: Callable[[str], DataFrame], get_keys: Callable[[str], DataFrame]
) -> DataFrame:
    """Count null and orphaned values for each foreign key in ``FOREIGN_KEYS``.

    ``get_table`` returns a table by name, and ``get_keys`` returns its distinct keys.
    """
    return union_all(
        _check_foreign_keys(child_table, get_table(child_table), get_keys)
        for child_table in FOREIGN_KEYS
    )


def _check_foreign_keys(
    child_table: str, df: DataFrame, get_keys: Callable[[str], DataFrame]
) -> DataFrame:
    """Check all foreign keys of a table in one pass. Keys are aggregated before the join, so hot keys cause no skew."""
    foreign_keys = FOREIGN_KEYS[child_table]
    key_counts = (
        df.unpivot([], list(foreign_keys), "link", "key").groupBy("link", "key").count()
    )
    parent_keys = union_all(
        get_keys(parent_table).select(
            lit(fk_col).alias("link"),
            col(fk_col).alias("key"),
            lit(True).alias("known"),
        )
        for fk_col, parent_table in foreign_keys.items()
    )
    is_orphaned = isnotnull("key") & isnull("known")
    records = []
    for fk_col in foreign_keys:
        fk_row_count = when(col("link") == fk_col, col("count"))
        records.append(
            {
                "child_table": child_table,
                "child_column": fk_col,
                "child_rows": zeroifnull(F.sum(fk_row_count)),
                "null_rows": zeroifnull(F.sum(when(isnull("key"), fk_row_count))),
                "orphan_rows": zeroifnull(F.sum(when(is_orphaned, fk_row_count))),
                "orphan_keys": count(when(is_orphaned, fk_row_count)),
            }
        )
    return key_counts.join(parent_keys, ["link", "key"], "left").agg(
        explode_records(records)
    )
