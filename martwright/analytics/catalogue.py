"""Product and category performance metrics.

Sales are pre-aggregated by product before joining to the catalogue, so best sellers do not skew the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    count,
    count_if,
    lag,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from martwright.functions.money import (
    combine_money_parts,
    split_money,
    money_sum,
    round_to_cents,
)
from martwright.functions.times import month_start
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import top_n_per_group
from martwright.operators.running import PrecedingSum, with_running
from martwright.plans.sales import is_cancelled, is_returned


def compute_return_rates(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute unit cancellation and return rates by department and category. Return rates exclude cancelled units."""
    cancelled = is_cancelled("order_status") | is_cancelled("item_status")
    count_exprs = {
        "ordered_units": count("*"),
        "cancelled_units": count_if(cancelled),
        "returned_units": count_if(~cancelled & is_returned()),
    }
    order_lines = lookup_join(
        items, orders.select("order_id", "order_status"), "order_id", "inner"
    )
    product_counts = order_lines.groupBy("product_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    totals = (
        product_counts.join(products, "product_id", "left")
        .groupBy("department", "category")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
    )
    return totals.withColumns(
        {
            "cancel_rate": col("cancelled_units") / col("ordered_units"),
            "return_rate": try_divide(
                "returned_units", col("ordered_units") - col("cancelled_units")
            ),
        }
    )


def get_top_products(sold_lines: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products per month and category by revenue rounded to cents. Ties go to the lower ID."""
    monthly_sales = _aggregate_monthly_sales(sold_lines).join(products, "product_id")
    order_by = [round_to_cents("revenue").desc(), asc("product_id")]
    return top_n_per_group(
        monthly_sales, ["order_month", "category"], order_by, n
    ).select(
        "order_month",
        "category",
        "rank_no",
        "product_id",
        "product_name",
        "units_sold",
        "revenue",
    )


def compute_category_growth(sold_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue, share of the monthly total and month-over-month growth factor."""
    monthly_sales = (
        _aggregate_monthly_sales(sold_lines)
        .join(products, "product_id", "left")
        .groupBy("order_month", "category")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
        )
    )
    month_total = combine_money_parts(
        *(
            F.sum(part).over(Window.partitionBy("order_month"))
            for part in split_money("revenue")
        )
    )
    category_window = Window.partitionBy("category").orderBy("order_month")
    is_consecutive_month = lag("order_month").over(category_window) == add_months(
        "order_month", -1
    )
    return (
        monthly_sales.withColumn("revenue_share", _revenue_ratio(month_total))
        .withColumn(
            "previous_revenue",
            when(is_consecutive_month, lag("revenue").over(category_window)),
        )
        .withColumn("growth_factor", _revenue_ratio(col("previous_revenue")))
    )


def compute_pareto_curve(sold_lines: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Rank all products in the catalogue by revenue, with cumulative revenue and cumulative share of the total."""
    sales = sold_lines.groupBy("product_id").agg(
        round_to_cents(money_sum("line_revenue")).alias("revenue")
    )
    products = (
        product_ids.dropna()
        .join(sales, "product_id", "left")
        .withColumn("revenue", zeroifnull("revenue"))
    )
    whole_units, micros = split_money("revenue")
    ranked = with_running(
        products.withColumn("descending", -col("revenue")),
        keys=[],
        order=["descending", "product_id"],
        products_ahead=PrecedingSum(lit(1)),
        whole_ahead=PrecedingSum(whole_units),
        micros_ahead=PrecedingSum(micros),
    )
    cumulative_revenue = combine_money_parts(
        col("whole_ahead") + whole_units, col("micros_ahead") + micros
    )
    return ranked.select(
        "product_id",
        "revenue",
        (col("products_ahead") + 1).alias("rank_no"),
        cumulative_revenue.alias("cumulative_revenue"),
        try_divide(cumulative_revenue, ranked.agg(money_sum("revenue")).scalar()).alias(
            "cumulative_share"
        ),
    )


def _aggregate_monthly_sales(sold_lines: DataFrame) -> DataFrame:
    return sold_lines.groupBy(
        month_start("order_date").alias("order_month"), "product_id"
    ).agg(count("*").alias("units_sold"), money_sum("line_revenue").alias("revenue"))


def _revenue_ratio(divisor: Column) -> Column:
    return when(round_to_cents(divisor) != 0, col("revenue") / divisor)
