"""Propagate the CDC stream to the order and item fact tables, the mart's views and its data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.incremental.changes import (
    merge_changes,
    seed_orders,
    without_tombstones,
)
from martwright.incremental.mart import publish_to_mart
from martwright.incremental.upserts import ITEMS, ORDERS, to_stored_table
from martwright.jobs.refresh import publish_views
from martwright.model import SHOP
from martwright.operators.joins import lookup_join
from martwright.plans.mart import Mart
from martwright.quality.checks import failed_checks, evaluate_checks
from martwright.session import run_concurrently
from martwright.storage.merging import MergeScope
from martwright.storage.scratch import ScratchTable
from martwright.storage.store import Store, StoredTable
from martwright.storage.warehouse import Warehouse
from martwright.streaming.runner import start_merge_stream

PRODUCTS = SHOP.tables["dim_products"]
# All items, including orphans, keyed for lookup by order ID.
ITEMS_BY_ORDER = StoredTable("items_by_order", "order_id")


def start_cdc_mart(
    changes: DataFrame,
    base_mart: Mart,
    warehouse: Warehouse,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Apply the log to the facts of ``origin``, and show them in the warehouse's mart after every batch.

    An order's items leave the fact when it is deleted, and enter when it appears or comes back. The checks run after
    every batch. Their failures are logged and don't stop the stream.
    """
    seed_orders(store, base_mart.orders)
    if not store.holds(ITEMS_BY_ORDER):
        seed_dfs = {
            to_stored_table(table): base_mart.table(table.name)
            for table in (ITEMS, PRODUCTS)
        }
        seed_dfs[ITEMS_BY_ORDER] = base_mart.items_and_orphans
        with store.transaction():
            run_concurrently(
                store.spark,
                lambda table: store.replace(table, seed_dfs[table]),
                seed_dfs,
            )

    def merge_batch(batch_df: DataFrame, load_no: int) -> None:
        before_df, after_df = map(without_tombstones, merge_changes(store, batch_df))
        deltas = before_df.selectExpr("order_id", "-1 AS gain").union(
            after_df.selectExpr("order_id", "1")
        )
        with ScratchTable(store.spark) as scratch:
            net_deltas = scratch.replace(
                deltas.groupBy("order_id")
                .agg(F.sum("gain").alias("gain"))
                .where("gain != 0")
            )
            candidate_items = MergeScope.of(store, ITEMS_BY_ORDER, net_deltas).read(
                ITEMS_BY_ORDER
            )
            items = scratch.replace(
                lookup_join(candidate_items, net_deltas, "order_id")
            )
            store.patch(
                to_stored_table(ITEMS),
                items.where("gain > 0").drop("gain"),
                emptied=items.where("gain < 0"),
            )

    def publish_facts() -> None:
        publish_to_mart(warehouse, ORDERS, store, where="NOT deleted")
        publish_to_mart(warehouse, ITEMS, store)

    def publish_and_check() -> None:
        publish_facts()
        failed_checks(evaluate_checks(warehouse.mart.table))

    publish_to_mart(warehouse, PRODUCTS, store)
    publish_facts()
    publish_views(warehouse)
    return start_merge_stream(
        changes, store, merge_batch, every, after_commit=publish_and_check
    )
