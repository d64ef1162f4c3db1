"""Materialized daily category metrics, partitioned by order date, with incremental updates and backfills."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from martwright.functions.money import round_to_cents
from martwright.incremental.upserts import (
    ITEMS,
    ORDERS,
    keep_latest,
    to_stored_table,
    to_stored_rows,
    upsert,
)
from martwright.operators.joins import lookup_join
from martwright.operators.sieve import apply_bloom_filter
from martwright.plans.views import commerce_metrics
from martwright.session import run_concurrently
from martwright.storage.merging import MergeScope
from martwright.storage.scratch import ScratchTable
from martwright.storage.store import NULL_PARTITION, Store, StoredTable

METRICS = StoredTable("daily_commerce_metrics", date="order_date", is_summary=True)
# The latest version of each item with its order's date and status, which are null until the order arrives.
DATED_ITEMS = StoredTable("dated_order_items", ITEMS.key, "order_date")
# Index from item key to order date, used to locate an item's stored version when a new one arrives.
ITEM_DATES = StoredTable("order_item_dates", ITEMS.key)
ORDER_STATE_COLUMNS = ["order_id", "order_date", "order_status"]


def update_metrics(
    store: Store, new_orders: DataFrame, new_items: DataFrame, products: DataFrame
) -> None:
    """Merge a batch of orders and items, and recompute the metrics for the affected dates.

    Stored items are read only from the date partitions of the batch's orders and items, plus the null partition.
    """
    order_merge = upsert(store, ORDERS, new_orders)
    incoming_items = to_stored_rows(ITEMS, new_items)
    if not store.holds(DATED_ITEMS):
        store.replace(
            DATED_ITEMS,
            _join_order_state(keep_latest(ITEMS, incoming_items), order_merge.after),
        )
        dated_items = store.read(DATED_ITEMS)
        derived_tables = [
            (ITEM_DATES, dated_items.select(ITEMS.key, "order_date")),
            (METRICS, _compute_metrics(dated_items, products)),
        ]
        run_concurrently(
            store.spark,
            lambda table_and_df: store.replace(*table_and_df),
            derived_tables,
        )
        return
    with ScratchTable(store.spark) as old_scratch, ScratchTable(
        store.spark
    ) as new_scratch:
        affected_items = old_scratch.replace(
            _get_affected_items(store, incoming_items, new_orders, order_merge.before)
        )
        item_versions = incoming_items.unionByName(
            affected_items.select(incoming_items.columns)
        )
        orders = MergeScope.of(store, to_stored_table(ORDERS), item_versions).read(
            to_stored_table(ORDERS)
        )
        dated_items = new_scratch.replace(
            _join_order_state(keep_latest(ITEMS, item_versions), orders)
        )
        _store_items(store, dated_items)
        state_counts = (
            dated_items.unionByName(affected_items)
            .groupBy(ITEMS.key, "load_no", *ORDER_STATE_COLUMNS)
            .count()
        )
        changed_dates = list(
            store.partition_sizes(
                METRICS, state_counts.where("count = 1 AND order_date IS NOT NULL")
            )
        )
    store.replace(
        METRICS,
        _compute_metrics(store.read(DATED_ITEMS, changed_dates), products),
        changed_dates,
    )


def rebuild_metrics(
    store: Store, orders: DataFrame, items: DataFrame, products: DataFrame
) -> None:
    """Recompute the metrics and overwrite all date partitions."""
    with store.transaction():
        store.replace(METRICS, commerce_metrics(orders, items, products))


def backfill(
    store: Store,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: date,
    end: date,
) -> None:
    """Recompute the date partitions from ``start`` to ``end`` inclusive, leaving all other partitions untouched."""
    if end < start:
        raise ValueError(f"The range ends on {end}, before it starts on {start}")
    dates = [
        (start + timedelta(offset)).isoformat()
        for offset in range((end - start).days + 1)
    ]
    orders = orders.where(col("order_date").between(start, end))
    items = lookup_join(items, orders.select("order_id"), "order_id", "left_semi")
    with store.transaction():
        store.replace(METRICS, commerce_metrics(orders, items, products), dates)


def find_restatements(old_metrics: DataFrame, new_metrics: DataFrame) -> DataFrame:
    """Return the dates and categories whose units or revenue differ between two builds of the metrics."""

    def select_measures(df: DataFrame, prefix: str) -> DataFrame:
        join_key = struct("order_date", "category")
        return df.select(join_key, "units_sold", "category_revenue").toDF(
            "key", f"{prefix}_units", f"{prefix}_revenue"
        )

    has_changed = (col("old_units") != col("new_units")) | (
        round_to_cents("old_revenue") != round_to_cents("new_revenue")
    )
    change_type = (
        when(isnull("old_units"), "added")
        .when(isnull("new_units"), "removed")
        .when(has_changed, "changed")
    )
    return (
        select_measures(old_metrics, "old")
        .join(select_measures(new_metrics, "new"), "key", "full")
        .select(
            "key.*",
            change_type.alias("change_type"),
            "old_units",
            "new_units",
            "old_revenue",
            "new_revenue",
        )
        .dropna(subset="change_type")
    )


def _get_affected_items(
    store: Store, new_items: DataFrame, new_orders: DataFrame, old_orders: DataFrame
) -> DataFrame:
    """Return the stored items whose item key or order ID appears in the batch.

    A few late-arriving rows touch nearly every date partition, so unaffected items are filtered out before any shuffle.
    """
    scope = MergeScope.of(store, ITEM_DATES, new_items)
    item_dates = scope.read(ITEM_DATES)
    dates = store.partition_sizes(
        DATED_ITEMS,
        item_dates.select("order_date").union(old_orders.select("order_date")),
    )
    partitions = sorted({*dates, NULL_PARTITION})
    order_ids = new_orders.select("order_id")
    matched_by_item = replace(scope, partitions=partitions).read(DATED_ITEMS)
    candidates = apply_bloom_filter(
        store.read(DATED_ITEMS, partitions), "order_id", order_ids
    )
    matched_by_order = lookup_join(
        candidates, order_ids.distinct(), "order_id", "left_semi"
    )
    return matched_by_item.unionByName(matched_by_order).dropDuplicates([ITEMS.key])


def _join_order_state(items: DataFrame, orders: DataFrame) -> DataFrame:
    return lookup_join(items, orders.select(ORDER_STATE_COLUMNS), "order_id")


def _store_items(store: Store, dated_items: DataFrame) -> None:
    patches = [
        (DATED_ITEMS, dated_items),
        (ITEM_DATES, dated_items.select(ITEMS.key, "order_date")),
    ]
    run_concurrently(store.spark, lambda patch: store.patch(*patch), patches)


def _compute_metrics(dated_items: DataFrame, products: DataFrame) -> DataFrame:
    return commerce_metrics(orders=None, items=dated_items, products=products)
