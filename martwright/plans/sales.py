"""Revenue rules, and the item-grain and order-grain sales datasets that all reports build on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from martwright.functions.money import money_sum
from martwright.operators.joins import lookup_join

# Normalized statuses that exclude an item from revenue. 'returned' applies only at item level, not at order level.
CANCELLED = ("cancelled", "canceled")
RETURNED = "returned"

# Order-level and item-level revenue predicates, written in SQL so catalog views and DataFrame plans can share them.
VALID_ORDER_PREDICATE = f"order_date IS NOT NULL AND order_status NOT IN {CANCELLED}"
SOLD_ITEM_PREDICATE = f"item_status NOT IN {(*CANCELLED, RETURNED)}"


def is_cancelled(status_col: str) -> Column:
    return col(status_col).isin(*CANCELLED)


def is_returned() -> Column:
    return col("item_status") == RETURNED


def sold_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per item that counts toward revenue, with its product ID, revenue and all order columns."""
    sold_items = items.where(SOLD_ITEM_PREDICATE).select(
        "order_item_id", "order_id", "product_id", "line_revenue"
    )
    return lookup_join(
        sold_items, orders.where(VALID_ORDER_PREDICATE), "order_id", "inner"
    )


def sold_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per order that counts toward revenue, with ``units_sold`` and ``revenue`` added.

    Items are pre-aggregated, so the join is one-to-one and both sides are already partitioned by the join key.
    """
    order_totals = (
        items.where(SOLD_ITEM_PREDICATE)
        .groupBy("order_id")
        .agg(count("*").alias("units_sold"), money_sum("line_revenue").alias("revenue"))
    )
    return orders.where(VALID_ORDER_PREDICATE).join(order_totals, "order_id")


def wide_sales(
    orders: DataFrame,
    items: DataFrame,
    users: DataFrame,
    products: DataFrame,
    centers: DataFrame,
) -> DataFrame:
    """Enrich sold items with attributes from all three dimensions. Unmatched keys yield null attributes.

    Each dimension is joined at the coarsest grain that has its key, so items are shuffled for only two joins.
    """
    enriched_orders = lookup_join(
        orders, users.select("user_id", "country", "traffic_source"), "user_id"
    )
    enriched_products = lookup_join(
        products,
        centers.select("distribution_center_id", "center_name"),
        "distribution_center_id",
    )
    return lookup_join(
        sold_lines(enriched_orders, items), enriched_products, "product_id"
    ).select(
        "order_item_id",
        "order_id",
        "order_date",
        "user_id",
        "country",
        "traffic_source",
        "product_id",
        "category",
        "brand",
        "distribution_center_id",
        "center_name",
        "line_revenue",
        col("cost").alias("unit_cost"),
    )


def basket_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders of any status with their item count and value, before and after cancellations and returns."""
    order_totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        money_sum("line_revenue").alias("gross_value"),
        count_if(expr(SOLD_ITEM_PREDICATE)).alias("units_sold"),
        money_sum("line_revenue", where=expr(SOLD_ITEM_PREDICATE)).alias("net_value"),
    )
    not_cancelled = ~is_cancelled("order_status")
    return orders.join(order_totals, "order_id", "left").select(
        "order_id",
        "user_id",
        "order_date",
        "order_status",
        *[coalesce(name, lit(0)).alias(name) for name in ("item_count", "gross_value")],
        *[
            coalesce(when(not_cancelled, col(name)), lit(0)).alias(name)
            for name in ("units_sold", "net_value")
        ],
    )
