"""Sales dashboard tiles: the latest rows of each reporting view, with columns renamed for display."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

TILE_ROWS = 10

# Dashboard column headings, in Turkish.
DAILY_REVENUE_HEADINGS = {
    "daily_order_volume": "Toplam Sipariş",
    "daily_revenue": "Net Ciro ($)",
}
CATEGORY_HEADINGS = {
    "category": "Kategori",
    "units_sold": "Satılan Ürün Adedi",
    "category_revenue": "Kategori Cirosu ($)",
}
LEADER_HEADINGS = {
    "category": "Günün Lider Kategorisi",
    "category_revenue": "Elde Edilen Ciro ($)",
}


def revenue_tile(summary_metrics: DataFrame, limit: int = TILE_ROWS) -> DataFrame:
    """Return order count and net revenue for the most recent days."""
    return _build_tile(summary_metrics, DAILY_REVENUE_HEADINGS, limit)


def category_tile(commerce_metrics: DataFrame, limit: int = TILE_ROWS) -> DataFrame:
    """Return the latest category metrics, sorted by date and then revenue, both descending."""
    return _build_tile(
        commerce_metrics,
        CATEGORY_HEADINGS,
        limit,
        desc("category_revenue"),
        asc_nulls_last("category"),
    )


def leader_tile(top_category: DataFrame, limit: int = TILE_ROWS) -> DataFrame:
    """Return the top category for each of the most recent days."""
    return _build_tile(top_category, LEADER_HEADINGS, limit)


def _build_tile(
    view: DataFrame, headings: dict[str, str], limit: int, *secondary_sort: Column
) -> DataFrame:
    latest_df = view.orderBy(desc("order_date"), *secondary_sort).limit(limit)
    return latest_df.select("order_date", *headings).withColumnsRenamed(headings)
