"""Plausibility checks for values that pass cleaning but are likely to be wrong."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    lower,
    regexp_replace,
    when,
)

from martwright.operators.joins import lookup_join
from martwright.operators.ranking import top_n_per_group
from martwright.operators.reshape import union_all
from martwright.storage.scratch import materialize

# String columns that reports group or filter by, so inconsistent spellings distort the results.
CATEGORICAL_COLUMNS = {
    "dim_users": ["gender", "country", "traffic_source"],
    "dim_products": ["category", "brand", "department"],
    "fact_orders": ["order_status"],
    "fact_order_items": ["item_status"],
}


def anomalous_prices(
    sold_lines: DataFrame, products: DataFrame, factor: float
) -> DataFrame:
    """Return sold items whose price is zero, negative or more than ``factor`` times the retail price."""
    sale_price = col("line_revenue")
    retail_price = col("retail_price")
    is_inflated = (retail_price > 0) & (sale_price > factor * retail_price)
    reason = (
        when(sale_price < 0, "negative")
        .when(sale_price == 0, "free")
        .when(is_inflated, "above_retail")
    )
    return (
        lookup_join(sold_lines, products, "product_id")
        .select(
            "order_item_id",
            "order_date",
            "product_id",
            sale_price,
            retail_price,
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )


def inconsistent_spellings(get_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return values in ``CATEGORICAL_COLUMNS`` that differ from a more frequent value only in case or whitespace.

    Cleaning preserves tabs and, in most columns, case. As a result, 'DENIM' becomes a separate category, and an item
    with a tab before 'returned' counts as revenue.
    """
    values = union_all(
        get_table(name)
        .withColumn("table_name", lit(name))
        .unpivot("table_name", columns, "column_name", "spelling")
        for name, columns in CATEGORICAL_COLUMNS.items()
    )
    counts = values.groupBy(values.columns).agg(count("*").alias("row_count"))
    spellings = materialize(
        counts.withColumn(
            "folded", lower(regexp_replace("spelling", r"[\t\n\r\p{Zs}]", ""))
        )
    )
    group_keys = ["table_name", "column_name", "folded"]
    canonical = top_n_per_group(
        spellings, group_keys, [desc("row_count"), asc("spelling")], 1
    )
    canonical = canonical.select(
        *group_keys,
        col("spelling").alias("usual_spelling"),
        col("row_count").alias("usual_row_count"),
    )
    return (
        lookup_join(spellings, canonical, group_keys, "inner")
        .where(col("spelling") != col("usual_spelling"))
        .drop("folded")
    )
