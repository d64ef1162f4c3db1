"""Revenue metrics by date, geography and customer segment.

Each order has one date and one user, so distinct order and buyer counts become additive once sales are aggregated
by order and then by user. This also reduces the shared guest account to one row before any join, avoiding skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    get,
    grouping_id,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    pmod,
    sequence,
    try_subtract,
    when,
    zeroifnull,
)

from martwright.functions.money import money_sum, round_to_cents
from martwright.functions.times import month_start
from martwright.operators.calendar import fill_calendar
from martwright.operators.joins import lookup_join
from martwright.plans.sales import SOLD_ITEM_PREDICATE, is_cancelled, is_returned

DAYS_PER_WEEK = 7
BUYER_WINDOW_DAYS = 28
MAX_DAYS_PER_MONTH = 31


def compute_gross_to_net(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Break down daily gross revenue into cancelled, returned and net revenue."""
    order_totals = items.groupBy("order_id").agg(
        money_sum("line_revenue").alias("gross"),
        money_sum("line_revenue", where=is_cancelled("item_status")).alias("cancelled"),
        money_sum("line_revenue", where=is_returned()).alias("returned"),
        money_sum("line_revenue", where=expr(SOLD_ITEM_PREDICATE)).alias("net"),
    )
    not_cancelled = ~is_cancelled("order_status")
    return (
        orders.dropna(subset="order_date")
        .join(order_totals, "order_id")
        .groupBy("order_date")
        .agg(
            money_sum("gross").alias("gross_revenue"),
            money_sum(
                when(not_cancelled, col("cancelled")).otherwise(col("gross"))
            ).alias("cancelled_revenue"),
            money_sum("returned", where=not_cancelled).alias("returned_revenue"),
            money_sum("net", where=not_cancelled).alias("net_revenue"),
        )
    )


def aggregate_by_geography(sold_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Roll up orders, buyers, units and revenue from city to state, country and grand total."""
    geo_level = get(
        lit(["city", "state", "country", "total"]), bit_count(grouping_id())
    )
    totals = (
        _aggregate_by_buyer(sold_orders, users)
        .rollup("country", "state", "city")
        .agg(
            geo_level.alias("geo_level"),
            F.sum("orders").alias("order_count"),
            count("user_id").alias("buyer_count"),
            F.sum("units_sold").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
        )
    )
    return totals.select("geo_level", *totals.drop("geo_level").columns)


def aggregate_by_segment(sold_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Cube orders and revenue by channel, gender and age decade. ``rolled_up`` is the grouping ID bitmask."""
    buyers = _aggregate_by_buyer(sold_orders, users).withColumn(
        "age_decade", try_subtract("age", pmod("age", 10))
    )
    totals = buyers.cube("traffic_source", "gender", "age_decade").agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("orders").alias("order_count"),
        money_sum("revenue").alias("revenue"),
        (money_sum("revenue") / F.sum("orders")).alias("mean_order_value"),
    )
    return totals.select("rolled_up", *totals.drop("rolled_up").columns)


def compute_center_margins(
    sold_lines: DataFrame, products: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute monthly orders, revenue, cost and margin by the product's distribution center. Unknown products cost 0."""
    lines_with_cost = lookup_join(sold_lines, products, "product_id").withColumn(
        "cost", zeroifnull("cost")
    )
    totals = lines_with_cost.groupBy(
        month_start("order_date").alias("order_month"), "distribution_center_id"
    ).agg(
        count_distinct("order_id").alias("order_count"),
        count("*").alias("units_sold"),
        money_sum("line_revenue").alias("revenue"),
        money_sum("cost").alias("total_cost"),
        round_to_cents(money_sum(col("line_revenue") - col("cost"))).alias("margin"),
        count_if(col("line_revenue") < col("cost")).alias("loss_units"),
    )
    enriched_totals = totals.join(centers, "distribution_center_id", "left")
    return enriched_totals.select(
        *totals.columns[:2], "center_name", *totals.columns[2:]
    )


def compute_trailing_metrics(sold_orders: DataFrame) -> DataFrame:
    """Compute daily, 7-day and month-to-date revenue, 7-day orders and 28-day distinct buyers for every calendar day.

    A purchase marks its buyer as active until their next purchase, for at most 28 days. No buyer is counted twice on
    one day, so the exact distinct count becomes a sum. Only daily aggregates are exploded across the window.
    """
    user_days = sold_orders.groupBy("user_id", "order_date").agg(
        count("*").alias("orders"), money_sum("revenue").alias("revenue")
    )
    next_purchase = lead("order_date").over(
        Window.partitionBy("user_id").orderBy("order_date")
    )
    active_days = when(
        isnotnull("user_id"),
        least(datediff(next_purchase, "order_date"), lit(BUYER_WINDOW_DAYS)),
    )
    daily_totals = (
        user_days.withColumn("stands_for", active_days)
        .groupBy(col("order_date").alias("day"), "stands_for")
        .agg(
            count("*").alias("buyers"),
            F.sum("orders").alias("orders"),
            money_sum("revenue").alias("revenue"),
        )
    )
    day_offset = col("age")
    exploded = fill_calendar(daily_totals, "day").withColumn(
        "age", explode(sequence(lit(0), lit(MAX_DAYS_PER_MONTH - 1)))
    )
    return (
        exploded.groupBy(date_add("day", day_offset).alias("order_date"))
        .agg(
            F.min(day_offset).alias("youngest"),
            money_sum("revenue", where=day_offset == 0).alias("daily_revenue"),
            money_sum("revenue", where=day_offset < DAYS_PER_WEEK).alias("revenue_7d"),
            money_sum(
                "revenue", where=day_offset <= datediff(last_day("day"), "day")
            ).alias("revenue_mtd"),
            _total("orders", where=day_offset < DAYS_PER_WEEK).alias("orders_7d"),
            _total("buyers", where=day_offset < col("stands_for")).alias("buyers_28d"),
        )
        .where(col("youngest") == 0)
        .drop("youngest")
    )


def _total(column_name: str, where: Column) -> Column:
    return zeroifnull(F.sum(when(where, col(column_name))))


def _aggregate_by_buyer(sold_orders: DataFrame, users: DataFrame) -> DataFrame:
    totals = sold_orders.groupBy("user_id").agg(
        count("*").alias("orders"),
        F.sum("units_sold").alias("units_sold"),
        money_sum("revenue").alias("revenue"),
    )
    return totals.join(users, "user_id", "left")
