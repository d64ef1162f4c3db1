"""Approximate aggregations using mergeable sketches, which shuffle small summaries instead of every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from martwright.functions.money import money_sum, round_to_cents
from martwright.functions.times import month_start
from martwright.operators.joins import lookup_join
from martwright.operators.reshape import explode_records

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%. Nearly exact at low cardinality.
HLL_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many products bounds the count error at 0.011% of total units. A 0.075% reporting threshold
# therefore includes every product with a share of at least 0.1%, and none with less than 0.05%.
MAX_TRACKED_PRODUCTS = 20_000
MIN_REPORTED_SHARE = 0.00075
MERGE_FAN_IN = 256


def estimate_commerce_metrics(sold_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute exact units and revenue by day and category, with approximate category and daily order counts."""
    category_totals = (
        lookup_join(sold_lines, products, "product_id")
        .groupBy("order_date", "category")
        .agg(
            count("*").alias("units_sold"),
            money_sum("line_revenue").alias("category_revenue"),
            hll_sketch_agg("order_id", HLL_PRECISION).alias("orders"),
        )
    )
    daily_order_sketch = hll_union_agg("orders").over(Window.partitionBy("order_date"))
    return category_totals.withColumns(
        {
            "category_order_estimate": hll_sketch_estimate("orders"),
            "daily_order_estimate": hll_sketch_estimate(daily_order_sketch),
        }
    ).drop("orders")


def build_daily_buyer_sketches(sold_orders: DataFrame) -> DataFrame:
    """Build one compact row per day with units sold and an HLL sketch of buyers, to be stored for later rollups."""
    return (
        sold_orders.dropna(subset="user_id")
        .groupBy("order_date")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            hll_sketch_agg("user_id", HLL_PRECISION).alias("buyers"),
        )
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into units sold and approximate distinct buyers per day, week, month and overall."""
    day = col("order_date")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": month_start(day),
        "all": None,
    }
    periods = sketches.select(
        "*",
        explode_records(
            {"grain": grain, "period_start": start}
            for grain, start in period_starts.items()
        ),
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("units_sold").alias("units_sold"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
    )


def estimate_order_value_quantiles(sold_orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of net order value per month, plus an overall row with a null month."""
    order_values = sold_orders.select(
        month_start("order_date").alias("order_month"),
        round_to_cents("revenue").alias("value"),
    )
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return order_values.rollup("order_month").agg(
        count("*").alias("order_count"),
        *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def estimate_best_sellers(sold_lines: DataFrame) -> DataFrame:
    """Find products that account for roughly 0.1% or more of units sold, using a frequent-items sketch.

    Per-task sketches are merged in a two-level tree aggregation, so no single task has to merge them all.
    """
    sketches = (
        sold_lines.dropna(subset="product_id")
        .groupBy(spark_partition_id() % MERGE_FAN_IN)
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {MAX_TRACKED_PRODUCTS})").alias(
                "sketch"
            ),
            count("*").alias("units"),
        )
    )
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_PRODUCTS})").alias("sketch"),
        F.sum("units").alias("total_units"),
    )
    product_counts = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_PRODUCTS})")),
        "total_units",
    )
    best_sellers = product_counts.where(
        col("count") >= MIN_REPORTED_SHARE * col("total_units")
    )
    return best_sellers.toDF("product_id", "units_estimate", "total_units")
