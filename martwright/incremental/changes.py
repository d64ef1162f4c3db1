"""Merge the order system's change data capture (CDC) log into the stored order fact table.

The change with the highest log position determines an order's row. A deleted order is retained as a tombstone with
that position, so an older, late-arriving update cannot restore it, and replaying a change is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martwright.incremental.upserts import ORDERS, to_stored_table
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import latest_versions
from martwright.plans.cleaning import clean_rows
from martwright.storage.merging import MergeResult, MergeScope, merge_into
from martwright.storage.scratch import ScratchTable
from martwright.storage.store import Store


def seed_orders(store: Store, orders: DataFrame) -> None:
    """Write the initial snapshot of the order fact table, unless the table already exists."""
    if not store.holds(to_stored_table(ORDERS)):
        cdc_columns = {
            "last_change_id": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
        with store.transaction():
            store.replace(to_stored_table(ORDERS), orders.withColumns(cdc_columns))


def apply_changes(store: Store, changes: DataFrame) -> None:
    """Merge and commit a CDC batch. Batches may arrive in any order; stale or replayed changes cause no writes."""
    positions = (
        MergeScope.of(store, to_stored_table(ORDERS), changes)
        .read(to_stored_table(ORDERS))
        .select("order_id", "last_change_id")
    )
    pending = lookup_join(changes, positions, "order_id").where(
        "last_change_id IS NULL OR change_id > last_change_id"
    )
    with ScratchTable(store.spark) as scratch, store.transaction():
        merge_changes(store, scratch.replace(pending.select(changes.columns)))


def merge_changes(store: Store, changes: DataFrame) -> MergeResult:
    position = col("change_id").alias("last_change_id")
    is_deleted = (col("op") == "delete").alias("deleted")
    row_images = clean_rows(ORDERS, changes, position, is_deleted)
    return merge_into(
        store,
        to_stored_table(ORDERS),
        row_images,
        lambda df: latest_versions(df, ["order_id"], "last_change_id"),
    )


def read_active_orders(store: Store) -> DataFrame:
    return without_tombstones(store.read(to_stored_table(ORDERS)))


def without_tombstones(orders: DataFrame) -> DataFrame:
    return orders.where(~col("deleted")).drop("deleted")
