"""Data quality reports over a folder of staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.model import RECEIVED_AT, SHOP
from martwright.operators.reshape import union_all
from martwright.plans.mart import Mart
from martwright.quality import arrivals, integrity, lineage, plausibility, profiling
from martwright.sources.staged import read_table

STAGING_TABLES = [source.staging_table for source in SHOP.sources.values()]
TIMESTAMPED_TABLES = [
    source.staging_table
    for source in SHOP.sources.values()
    if RECEIVED_AT in source.columns
]


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each duplicate business key in staging and whether its latest version is ambiguous."""
    return profiling.find_duplicate_keys(
        SHOP.sources.values(), Mart.from_folder(spark, folder).raw
    )


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report each staging column's null count, cardinality, top value frequency and maximum string length."""
    return profiling.column_profile(
        {name: read_table(spark, folder, name) for name in STAGING_TABLES}
    )


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Report items dropped from the item fact table for having no matching order, with the affected revenue."""
    mart = Mart.from_folder(spark, folder)
    return integrity.orphaned_items(mart.items_and_orphans, mart.keys("fact_orders"))


def order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders that have no date, have no items or are inconsistent with their items."""
    mart = Mart.from_folder(spark, folder)
    return integrity.anomalous_orders(mart.orders, mart.items)


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and dangling foreign keys for each of the mart's five relationships."""
    mart = Mart.from_folder(spark, folder)
    return integrity.foreign_key_report(mart.table, mart.keys)


def stock_sale_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Report order items that conflict with inventory records, such as two items shipped from the same unit."""
    mart = Mart.from_folder(spark, folder)
    return integrity.stock_mismatches(
        mart.table("fact_order_items"), mart.table("fact_inventory_items")
    )


def price_outliers(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Report items counted as revenue whose price is zero, negative or more than ``factor`` times the retail price."""
    mart = Mart.from_folder(spark, folder)
    return plausibility.anomalous_prices(mart.sold_lines, mart.products, factor)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Report spelling variants of categorical values that remain after cleaning, with their most frequent spelling."""
    return plausibility.inconsistent_spellings(Mart.from_folder(spark, folder).table)


def default_fill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often cleaning filled in a default or modified a string, per dimension and fact column."""
    mart = Mart.from_folder(spark, folder)
    tables = SHOP.layer("dimensions", "facts")
    return union_all(
        lineage.count_default_fills(table, mart.chosen_rows(table.name))
        for table in tables
    )


def staging_to_mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staged item row counts and amounts with reported revenue."""
    mart = Mart.from_folder(spark, folder)
    return lineage.reconcile_items(
        read_table(spark, folder, "order_items_raw"),
        mart.items_and_orphans,
        mart.orders,
    )


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report received row counts, late row counts and staleness per source and calendar day."""
    return arrivals.freshness(
        {name: read_table(spark, folder, name) for name in TIMESTAMPED_TABLES}
    )


def row_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report days when a source's row count was less than half or more than twice its mean over the preceding week."""
    return arrivals.volume_drift(
        {name: read_table(spark, folder, name) for name in TIMESTAMPED_TABLES}
    )


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's completeness at delay thresholds ranging from one hour to three months."""
    return arrivals.completeness_by_wait(
        {name: read_table(spark, folder, name) for name in TIMESTAMPED_TABLES}
    )
