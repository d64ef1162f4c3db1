"""Hourly data quality metrics for the order item stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.times import period_start
from martwright.operators.joins import lookup_join
from martwright.quality.arrivals import is_late
from martwright.storage.merging import merge_into
from martwright.storage.store import Store, StoredTable
from martwright.streaming.runner import start_merge_stream

ITEM_FAULTS = StoredTable("hourly_item_faults")


def start_item_monitor(
    raw_items: DataFrame, product_ids: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Add each batch's row and data quality violation counts to ``ITEM_FAULTS``, grouped by arrival hour.

    The product lookup runs inside each batch, where adaptive query execution can split partitions skewed by
    best-selling products. The counts are additive, so the stream itself is stateless.
    """
    known_products = product_ids.withColumn("is_known", lit(True))
    metric_conditions = {
        "row_count": lit(True),
        "missing_key_rows": isnull("id") | isnull("order_id"),
        "bad_price_rows": zeroifnull("sale_price") <= 0,
        "unknown_product_rows": isnull("is_known"),
        "undated_rows": isnull("created_at"),
        "late_rows": is_late(),
    }

    def sum_by_hour(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in metric_conditions]
        )

    def merge_batch(batch_df: DataFrame, load_no: int) -> None:
        hour = period_start(col("received_at"), timedelta(hours=1)).alias("hour_start")
        flags = [
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in metric_conditions.items()
        ]
        merge_into(
            store,
            ITEM_FAULTS,
            lookup_join(batch_df, known_products, "product_id").select(hour, *flags),
            sum_by_hour,
        )

    items = raw_items.select(
        "id", "order_id", "product_id", "sale_price", "created_at", "received_at"
    )
    return start_merge_stream(items, store, merge_batch, every)
