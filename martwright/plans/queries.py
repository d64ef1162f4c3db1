"""The mart's tables, views and dashboard tiles, computed from a folder of staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import dashboard, sales
from martwright.plans.mart import Mart


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each user, with trimmed strings and defaults for missing values."""
    return Mart.from_folder(spark, folder).table("dim_users")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned row per product, with defaults for missing strings and prices."""
    return Mart.from_folder(spark, folder).table("dim_products")


def dim_distribution_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned row per distribution center."""
    return Mart.from_folder(spark, folder).table("dim_distribution_centers")


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order, with a lowercase status and the UTC order date."""
    return Mart.from_folder(spark, folder).table("fact_orders")


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order item with its quantity and revenue, excluding orphans."""
    return Mart.from_folder(spark, folder).table("fact_order_items")


def fact_inventory_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each inventory item, with its days in stock before sale."""
    return Mart.from_folder(spark, folder).table("fact_inventory_items")


def fact_events(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned row per web event."""
    return Mart.from_folder(spark, folder).table("fact_events")


def daily_commerce_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, units and revenue by day and category, plus daily totals. Unknown products have a null category."""
    return Mart.from_folder(spark, folder).table("daily_commerce_metrics")


def daily_summary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's net revenue and count of orders with at least one sold item."""
    return Mart.from_folder(spark, folder).table("daily_summary_metrics")


def daily_top_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category with the highest revenue for each day."""
    return Mart.from_folder(spark, folder).table("daily_top_category")


def bi_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard tile of order count and net revenue for the ten most recent days."""
    return dashboard.revenue_tile(daily_summary_metrics(spark, folder))


def bi_category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard tile of the ten most recent category rows, highest revenue first within each day."""
    return dashboard.category_tile(daily_commerce_metrics(spark, folder))


def bi_top_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard tile of the top category for each of the ten most recent days."""
    return dashboard.leader_tile(daily_top_category(spark, folder))


def sold_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one denormalized row per sold item, with user, product and distribution center attributes."""
    mart = Mart.from_folder(spark, folder)
    return sales.wide_sales(
        mart.orders, mart.items, mart.users, mart.products, mart.centers
    )


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order with its item count, gross value and net value."""
    mart = Mart.from_folder(spark, folder)
    return sales.basket_totals(mart.orders, mart.items)
