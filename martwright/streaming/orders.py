"""Maintain the mart's fact tables and metrics from streams of orders, items and order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from martwright.incremental.changes import (
    read_active_orders,
    merge_changes,
    seed_orders,
    without_tombstones,
)
from martwright.incremental.metrics import update_metrics
from martwright.incremental.upserts import (
    ORDERS,
    keep_latest,
    to_stored_table,
    to_stored_rows,
)
from martwright.operators.reshape import union_all
from martwright.storage.merging import merge_into
from martwright.storage.store import Store, StoredTable
from martwright.streaming.runner import start_merge_stream

STATUS_COUNTS = StoredTable("order_status_counts")


def start_order_fact(
    raw_orders: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert order versions into the order fact table, counting the rows received per order in ``rows_seen``."""

    def deduplicate_and_count(df: DataFrame) -> DataFrame:
        # Count null-key rows separately, because a null-safe join would add a shuffle on both sides.
        rows_seen = F.sum("rows_seen").alias("rows_seen")
        null_key_count = df.where(isnull("order_id")).agg(rows_seen).scalar()
        latest_df = keep_latest(ORDERS, df).join(
            df.groupBy("order_id").agg(rows_seen), "order_id", "left"
        )
        return latest_df.withColumn("rows_seen", coalesce("rows_seen", null_key_count))

    def merge_batch(batch_df: DataFrame, load_no: int) -> None:
        merge_into(
            store,
            to_stored_table(ORDERS),
            to_stored_rows(ORDERS, batch_df).withColumn("rows_seen", lit(1)),
            deduplicate_and_count,
        )

    return start_merge_stream(raw_orders, store, merge_batch, every)


def start_status_counts(
    changes: DataFrame, orders: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Apply the change log to the ``orders`` fact table and maintain ``STATUS_COUNTS`` for non-deleted orders.

    Each batch subtracts the affected orders' old rows from the counts and adds their new rows.
    """
    seed_orders(store, orders)
    if not store.holds(STATUS_COUNTS):
        with store.transaction():
            store.replace(
                STATUS_COUNTS,
                _sum_contributions(_contributions(read_active_orders(store), 1)),
            )

    def merge_batch(batch_df: DataFrame, load_no: int) -> None:
        before_df, after_df = map(without_tombstones, merge_changes(store, batch_df))
        merge_into(
            store,
            STATUS_COUNTS,
            _contributions(before_df, -1).unionByName(_contributions(after_df, 1)),
            _sum_contributions,
        )

    return start_merge_stream(changes, store, merge_batch, every)


def start_daily_metrics(
    raw_orders: DataFrame,
    raw_items: DataFrame,
    products: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the daily category metrics so that they match a full rebuild over all received data.

    New versions retract the contributions of old ones, which a streaming aggregation can't do. The two streams are
    therefore unioned, and each batch is applied as an incremental load.
    """
    combined_df = union_all(
        [
            raw_orders.select(struct("*").alias("order")),
            raw_items.select(struct("*").alias("item")),
        ]
    )

    def merge_batch(batch_df: DataFrame, load_no: int) -> None:
        new_orders, new_items = (
            batch_df.dropna(subset=entity).select(f"{entity}.*", "load_no")
            for entity in ("order", "item")
        )
        update_metrics(store, new_orders, new_items, products)

    return start_merge_stream(combined_df, store, merge_batch, every)


def _contributions(orders: DataFrame, sign: int) -> DataFrame:
    declared_items = (sign * col("num_of_item")).alias("declared_items")
    return orders.select(
        "order_date", "order_status", lit(sign).alias("order_count"), declared_items
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("order_count", "declared_items")]
    return (
        contributions.groupBy("order_date", "order_status")
        .agg(*totals)
        .where(col("order_count") > 0)
    )
