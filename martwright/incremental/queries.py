"""Incremental jobs that read from a folder of staged tables.

Each job stores its tables under ``location`` and resumes from the high-water mark saved there. It runs one load
per cutoff timestamp in ``loads``, where ``None`` means all available rows. By default it starts from an empty
temporary store and replays the year-end loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.incremental.changes import (
    apply_changes,
    read_active_orders,
    seed_orders,
)
from martwright.incremental.loads import load_items, load_metrics, load_table
from martwright.incremental.mart import load_mart
from martwright.incremental.metrics import (
    METRICS,
    backfill,
    rebuild_metrics,
    find_restatements,
)
from martwright.incremental.upserts import ORDERS, USERS, read_clean, read_items
from martwright.jobs.audits import get_mart_status
from martwright.operators.reshape import union_all
from martwright.plans.mart import Mart
from martwright.sources.staged import read_table
from martwright.storage.scratch import materialize
from martwright.storage.store import Store
from martwright.storage.warehouse import Warehouse

LoadCutoffs = Sequence[datetime | None]

MONTH_CLOSE = datetime(2025, 12, 1)
REPLAY_CUTOFFS = (MONTH_CLOSE, datetime(2025, 12, 25), None)


def incremental_fact_orders(
    spark: SparkSession,
    folder: str,
    loads: LoadCutoffs = REPLAY_CUTOFFS,
    location: str | None = None,
) -> DataFrame:
    """Return the order fact table after all loads, with the number of the load that wrote each row."""
    store = Store.open(spark, location)
    orders = read_table(spark, folder, "orders_raw")
    for cutoff in loads:
        load_table(store, ORDERS, orders, cutoff)
    return read_clean(store, ORDERS, "load_no")


def incremental_fact_order_items(
    spark: SparkSession,
    folder: str,
    loads: LoadCutoffs = REPLAY_CUTOFFS,
    location: str | None = None,
) -> DataFrame:
    """Return the item fact table after all loads, with the load by which both each item and its order had arrived."""
    store = Store.open(spark, location)
    items = read_table(spark, folder, "order_items_raw")
    orders = read_table(spark, folder, "orders_raw")
    for cutoff in loads:
        load_items(store, items, orders, cutoff)
    return read_items(store)


def incremental_dim_users(
    spark: SparkSession,
    folder: str,
    loads: LoadCutoffs = REPLAY_CUTOFFS,
    location: str | None = None,
) -> DataFrame:
    """Upsert the user dimension and return the inserted, updated and unchanged counts for each load."""
    store = Store.open(spark, location)
    users = read_table(spark, folder, "users_raw")
    return union_all(
        load_table(store, USERS, users, cutoff).report() for cutoff in loads
    )


def incremental_daily_metrics(
    spark: SparkSession,
    folder: str,
    loads: LoadCutoffs = REPLAY_CUTOFFS,
    location: str | None = None,
) -> DataFrame:
    """Return a snapshot of the stored daily category metrics after each load."""
    store = Store.open(spark, location)
    products = Mart.from_folder(spark, folder).products
    orders = read_table(spark, folder, "orders_raw")
    items = read_table(spark, folder, "order_items_raw")
    snapshots = []
    for cutoff in loads:
        load_no = load_metrics(store, orders, items, products, cutoff)
        snapshots.append(store.read(METRICS).select(lit(load_no).alias("load_no"), "*"))
    return union_all(snapshots)


def incremental_mart_refresh(
    spark: SparkSession, folder: str, loads: LoadCutoffs = REPLAY_CUTOFFS
) -> DataFrame:
    """Refresh a mart incrementally and return its row counts, revenue and check results after each load."""
    warehouse = Warehouse.temporary(spark)
    store = Store.open(spark)
    read_raw = Mart.from_folder(spark, folder).raw
    reports = []
    for load_no, cutoff in enumerate(loads, start=1):
        load_mart(warehouse, store, read_raw, cutoff)
        reports.append(
            materialize(
                get_mart_status(warehouse).select(lit(load_no).alias("load_no"), "*")
            )
        )
    return union_all(reports)


def cdc_merge_orders(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply the CDC log's inserts, updates and deletes to the order fact table and return the active orders."""
    store = Store.open(spark, location)
    seed_orders(store, Mart.from_folder(spark, folder).orders)
    apply_changes(store, read_table(spark, folder, "order_changes"))
    return read_active_orders(store)


def backfill_date_range(
    spark: SparkSession,
    folder: str,
    first: date = date(2025, 11, 1),
    last: date = date(2025, 11, 30),
    built_at: datetime = MONTH_CLOSE,
) -> DataFrame:
    """Build the metrics as of ``built_at``, backfill a date range from all available rows, and return the result."""
    store = Store.open(spark)
    mart = Mart.from_folder(spark, folder)
    snapshot = mart.as_received_before(built_at)
    rebuild_metrics(store, snapshot.orders, snapshot.items, snapshot.products)
    backfill(store, mart.orders, mart.items, mart.products, first, last)
    return store.read(METRICS)


def revenue_restatements(
    spark: SparkSession, folder: str, published_at: datetime = MONTH_CLOSE
) -> DataFrame:
    """Return the daily metrics that late-arriving or corrected rows have changed since publication."""
    mart = Mart.from_folder(spark, folder)
    old_metrics, new_metrics = (
        snapshot.table("daily_commerce_metrics").where(
            col("order_date") < published_at.date()
        )
        for snapshot in (mart.as_received_before(published_at), mart)
    )
    return find_restatements(old_metrics, new_metrics)
