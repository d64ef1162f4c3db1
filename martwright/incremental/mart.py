"""Keeping the warehouse's mart current load by load, so that its views, checks and dashboard need no rebuild."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.incremental.loads import due_rows, next_load
from martwright.incremental.upserts import (
    ITEMS,
    ORDERS,
    USERS,
    to_stored_table,
    upsert,
    upsert_items,
)
from martwright.jobs.refresh import publish_views
from martwright.model import RECEIVED_AT, SHOP, Source, Table
from martwright.plans.mart import Mart
from martwright.session import run_concurrently
from martwright.storage.store import Store, StoredTable
from martwright.storage.warehouse import Warehouse

TABLES = SHOP.layer("dimensions", "facts")


def load_mart(
    warehouse: Warehouse,
    store: Store,
    read_raw: Callable[[Source], DataFrame],
    until: datetime | None = None,
) -> None:
    """Merge the rows past the high-water mark into the dimension and fact tables, and publish them to the mart.

    Sources without arrival timestamps are treated as snapshots, and only their differences are merged. All tables
    are committed atomically. Retrying an interrupted load is idempotent and completes the publish step.
    """
    sources = [
        read_raw(table.source).select(*table.deciding_columns, RECEIVED_AT)
        for table in (USERS, ORDERS, ITEMS)
    ]
    with due_rows(store, until, *sources) as batches, next_load(
        store, until, *batches
    ) as (_, users, orders, items):
        new_rows = {USERS.name: users, ORDERS.name: orders}

        def merge_table(table: Table) -> None:
            if table is ITEMS:
                upsert_items(store, items, orders)
            elif RECEIVED_AT in table.source.columns:
                upsert(store, table, new_rows[table.name])
            else:
                _sync_snapshot(
                    store, to_stored_table(table), Mart(read_raw).table(table.name)
                )

        run_concurrently(store.spark, merge_table, TABLES)
    warehouse.mart.create()
    run_concurrently(
        store.spark, lambda table: publish_to_mart(warehouse, table, store), TABLES
    )
    publish_views(warehouse)


def publish_to_mart(
    warehouse: Warehouse, table: Table, store: Store, where: str = "true"
) -> None:
    """Expose a stored table's current rows as a mart dimension or fact, excluding metadata columns."""
    query = f"SELECT {', '.join(table.column_names)} FROM ({store.as_query(to_stored_table(table))}) WHERE {where}"
    warehouse.mart.replace_by_query(table.name, query)


def _sync_snapshot(store: Store, table: StoredTable, snapshot: DataFrame) -> None:
    if store.holds(table):
        store.patch(
            table,
            snapshot.subtract(store.read(table)),
            emptied=store.read(table).subtract(snapshot),
        )
    else:
        store.replace(table, snapshot)
