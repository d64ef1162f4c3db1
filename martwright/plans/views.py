"""The three reporting views.

They are written in Spark SQL because catalog views are stored as SQL text. Batch, incremental and streaming jobs
run the same SQL over DataFrames, so each metric has a single definition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.functions.money import money_sum_sql
from martwright.plans.sales import SOLD_ITEM_PREDICATE, VALID_ORDER_PREDICATE


@dataclass(frozen=True)
class View:
    """A SQL template with a ``{placeholder}`` for each input table or view."""

    name: str
    reads: tuple[str, ...]
    query: str

    def evaluate(self, get_table: Callable[[str], DataFrame]) -> DataFrame:
        inputs = {name: get_table(name) for name in self.reads}
        return inputs[self.reads[0]].sparkSession.sql(self.query, **inputs)

    def definition(self, qualify_name: Callable[[str], str]) -> str:
        return self.query.format(**{name: qualify_name(name) for name in self.reads})


def _commerce_metrics_sql(items_are_dated: bool = False) -> str:
    """Build the daily category metrics query, skipping the orders join if items already have order date and status.

    Items are pre-aggregated by order and category before the orders join, so large orders cause no skew and distinct
    order counts become plain counts. Flagging one row per order gives the daily order volume in the same pass.
    Products are joined on bitwise-complemented keys; see ``lookup_join`` for the reason.
    """
    if items_are_dated:
        order_cols = "order_id, order_date"
        predicate = f"{SOLD_ITEM_PREDICATE} AND {VALID_ORDER_PREDICATE}"
        from_clause = "order_lines"
    else:
        order_cols = "order_id"
        predicate = SOLD_ITEM_PREDICATE
        from_clause = f"order_lines JOIN {{fact_orders}} USING (order_id) WHERE {VALID_ORDER_PREDICATE}"
    return f"""
    WITH order_lines AS (
        SELECT {order_cols}, category, count(*) AS units, {money_sum_sql("line_revenue")} AS revenue,
               row_number() OVER (PARTITION BY order_id ORDER BY category) = 1 AS opens_order
        FROM {{fact_order_items}} AS item
        LEFT JOIN {{dim_products}} AS product ON ~item.product_id = ~product.product_id
        WHERE {predicate}
        GROUP BY {order_cols}, category
    ),
    day_lines AS (
        SELECT order_date, category, count(*) AS category_order_volume, sum(units) AS units_sold,
               {money_sum_sql("revenue")} AS category_revenue, count_if(opens_order) AS orders_opened
        FROM {from_clause}
        GROUP BY order_date, category
    )
    SELECT order_date, category, category_order_volume, units_sold, category_revenue,
           sum(orders_opened) OVER (PARTITION BY order_date) AS daily_order_volume,
           {money_sum_sql("category_revenue", "OVER (PARTITION BY order_date)")} AS daily_revenue
    FROM day_lines
    """


COMMERCE_METRICS = View(
    "daily_commerce_metrics",
    ("fact_orders", "fact_order_items", "dim_products"),
    _commerce_metrics_sql(),
)
DATED_ITEM_COMMERCE_METRICS = View(
    COMMERCE_METRICS.name,
    ("fact_order_items", "dim_products"),
    _commerce_metrics_sql(items_are_dated=True),
)

# Daily totals need no product attributes, so they are computed directly from the fact tables.
SUMMARY_METRICS = View(
    "daily_summary_metrics",
    ("fact_orders", "fact_order_items"),
    f"""
    WITH baskets AS (
        SELECT order_id, {money_sum_sql("line_revenue")} AS revenue
        FROM {{fact_order_items}}
        WHERE {SOLD_ITEM_PREDICATE}
        GROUP BY order_id
    )
    SELECT order_date, count(*) AS daily_order_volume, {money_sum_sql("revenue")} AS daily_revenue
    FROM baskets JOIN {{fact_orders}} USING (order_id)
    WHERE {VALID_ORDER_PREDICATE}
    GROUP BY order_date
    """,
)

# Select the category with the highest revenue, rounded to cents. Break ties by category (ascending, nulls last).
TOP_CATEGORY = View(
    "daily_top_category",
    ("daily_commerce_metrics",),
    """
    WITH leaders AS (
        SELECT order_date,
               min_by(struct(category, category_revenue),
                      struct(-round(category_revenue, 2), category IS NULL, category)) AS leader
        FROM {daily_commerce_metrics}
        GROUP BY order_date
    )
    SELECT order_date, leader.category AS category, leader.category_revenue AS category_revenue FROM leaders
    """,
)

VIEWS = {view.name: view for view in (COMMERCE_METRICS, SUMMARY_METRICS, TOP_CATEGORY)}


def commerce_metrics(
    orders: DataFrame | None, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders, units and revenue by day and category, plus daily totals.

    If ``orders`` is None, each item must include its order's ``order_date`` and ``order_status`` (null for orphans).
    """
    tables = {
        "fact_orders": orders,
        "fact_order_items": items,
        "dim_products": products,
    }
    return (
        DATED_ITEM_COMMERCE_METRICS if orders is None else COMMERCE_METRICS
    ).evaluate(tables.get)
