"""Entry points for the analytics reports, computed from a folder of staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics import (
    accounts,
    baskets,
    catalogue,
    customers,
    estimates,
    lifecycle,
    revenue,
    stock,
    web,
)
from martwright.plans.mart import Mart
from martwright.sources.staged import read_table
from martwright.storage.warehouse import Warehouse


def gross_to_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Break down daily gross revenue into cancellations, returns and net revenue."""
    mart = Mart.from_folder(spark, folder)
    return revenue.compute_gross_to_net(mart.orders, mart.items)


def revenue_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up orders, buyers and revenue from city to state, country and grand total."""
    mart = Mart.from_folder(spark, folder)
    return revenue.aggregate_by_geography(mart.sold_orders, mart.users)


def revenue_by_customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute orders, revenue and average order value for every combination of channel, gender and age decade."""
    mart = Mart.from_folder(spark, folder)
    return revenue.aggregate_by_segment(mart.sold_orders, mart.users)


def distribution_center_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly orders, revenue, cost and margin for each distribution center."""
    mart = Mart.from_folder(spark, folder)
    return revenue.compute_center_margins(mart.sold_lines, mart.products, mart.centers)


def rolling_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue for every calendar day, with rolling and month-to-date sums and exact rolling distinct buyers."""
    return revenue.compute_trailing_metrics(Mart.from_folder(spark, folder).sold_orders)


def category_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute item cancellation and return rates by department and category."""
    mart = Mart.from_folder(spark, folder)
    return catalogue.compute_return_rates(mart.orders, mart.items, mart.products)


def top_products_per_category(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue for each category and month."""
    mart = Mart.from_folder(spark, folder)
    return catalogue.get_top_products(mart.sold_lines, mart.products, count)


def monthly_category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's monthly revenue, share of the monthly total and month-over-month growth."""
    mart = Mart.from_folder(spark, folder)
    return catalogue.compute_category_growth(mart.sold_lines, mart.products)


def product_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by revenue, with their cumulative share of total revenue."""
    mart = Mart.from_folder(spark, folder)
    return catalogue.compute_pareto_curve(mart.sold_lines, mart.keys("dim_products"))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 relative to all buyers."""
    return customers.compute_rfm_scores(Mart.from_folder(spark, folder).sold_orders)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by month of first purchase."""
    return customers.compute_monthly_cohorts(
        Mart.from_folder(spark, folder).sold_orders
    )


def dim_users_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's email and location, with version numbers and validity intervals."""
    return accounts.build_user_history(read_table(spark, folder, "users_raw"))


def orders_with_user_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to the buyer's location as of the time the order was placed."""
    return accounts.join_order_locations(
        Mart.from_folder(spark, folder).orders, dim_users_history(spark, folder)
    )


def duplicate_account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email or postal address."""
    return accounts.cluster_accounts(read_table(spark, folder, "users_raw"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs bought in the same orders, with confidence and lift."""
    return baskets.compute_product_affinity(Mart.from_folder(spark, folder).sold_lines)


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_pagerank(Mart.from_folder(spark, folder).sold_lines)


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find category itemsets of any size that frequently occur in the same order."""
    mart = Mart.from_folder(spark, folder)
    return baskets.find_frequent_category_sets(mart.sold_lines, mart.products)


def daily_stock_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stock movements and closing stock for each distribution center and calendar day."""
    return stock.compute_stock_levels(
        Mart.from_folder(spark, folder).table("fact_inventory_items")
    )


def stock_cover(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Compute each product's stock on hand, stock age and days of cover at the recent sales rate."""
    return stock.compute_stock_cover(
        Mart.from_folder(spark, folder).table("fact_inventory_items"), days
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency and mean duration of each order status transition in the change log."""
    changes = read_table(spark, folder, "order_changes")
    return lifecycle.compute_status_transitions(
        changes, Mart.from_folder(spark, folder).orders
    )


def web_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each web session, including its user, traffic source, start and end times, and purchase flag."""
    return web.summarize_sessions(Mart.from_folder(spark, folder).table("fact_events"))


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions at each funnel step (product view, cart, purchase) by day and channel."""
    return web.compute_funnel(Mart.from_folder(spark, folder).table("fact_events"))


def order_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each order's revenue to the buyer's last non-purchase web event in the preceding week."""
    mart = Mart.from_folder(spark, folder)
    return web.attribute_last_touch(mart.sold_orders, mart.table("fact_events"))


def approx_daily_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily category metrics with approximate order counts and exact units and revenue."""
    mart = Mart.from_folder(spark, folder)
    return estimates.estimate_commerce_metrics(mart.sold_lines, mart.products)


def approx_buyer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily buyer sketches and use them to estimate distinct buyers per day, week, month and overall."""
    sketches = estimates.build_daily_buyer_sketches(
        Mart.from_folder(spark, folder).sold_orders
    )
    temp_mart = Warehouse.temporary(spark).mart
    temp_mart.replace_tables({"daily_buyer_sketches": sketches})
    return estimates.estimate_buyers_per_period(temp_mart.table("daily_buyer_sketches"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of net order value, per month and overall."""
    return estimates.estimate_order_value_quantiles(
        Mart.from_folder(spark, folder).sold_orders
    )


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Find products that account for roughly 0.1% or more of units sold, with approximate counts."""
    return estimates.estimate_best_sellers(Mart.from_folder(spark, folder).sold_lines)
