"""Streaming jobs over a directory of staged tables. Each returns its result once the stream terminates.

A job stores its tables and checkpoint under ``location`` and resumes from there; by default it uses a new scratch
directory. It stops after processing the available data, unless ``every`` sets a trigger interval. Lookup tables,
such as products, are read as a static snapshot at startup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.incremental.metrics import METRICS
from martwright.incremental.upserts import ORDERS, read_clean
from martwright.plans.mart import Mart
from martwright.sources.staged import read_table, stream_table
from martwright.storage.scratch import scratch_folder
from martwright.storage.store import Store
from martwright.storage.warehouse import Warehouse
from martwright.streaming import changes, ingest, matching, monitor, orders, web


def stream_staging_ingest(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the delivered records and return staged and quarantined counts per delivery date and file name."""
    location = location or scratch_folder(spark, "ingest")
    records = stream_table(spark, folder, "landing_records")
    files = read_table(spark, folder, "landing_files")
    ingest.start_ingest(records, files, location, every).awaitTermination()
    return ingest.ingest_counts(ingest.ingested_records(spark, location))


def stream_fact_orders(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Build the order fact table from a stream of order versions, with the number of rows received per order."""
    store = Store.open(spark, location)
    orders.start_order_fact(
        stream_table(spark, folder, "orders_raw"), store, every
    ).awaitTermination()
    return read_clean(store, ORDERS, "rows_seen")


def stream_cdc_status_counts(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply the CDC stream and count non-deleted orders and their declared items by date and status."""
    store = Store.open(spark, location)
    fact_orders = Mart.from_folder(spark, folder).orders
    orders.start_status_counts(
        stream_table(spark, folder, "order_changes"), fact_orders, store, every
    ).awaitTermination()
    return store.read(orders.STATUS_COUNTS)


def stream_changes_to_mart(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Apply the CDC stream to a mart and return its daily category metrics with the item fact table's row count."""
    warehouse = warehouse or Warehouse.temporary(spark)
    store = Store.open(spark, location)
    change_log = stream_table(spark, folder, "order_changes")
    base_mart = Mart.from_folder(spark, folder)
    changes.start_cdc_mart(
        change_log, base_mart, warehouse, store, every
    ).awaitTermination()
    item_count = warehouse.mart.table("fact_order_items").groupBy().count().scalar()
    return warehouse.mart.table("daily_commerce_metrics").withColumn(
        "stored_items", item_count
    )


def stream_daily_commerce_metrics(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute the daily category metrics from the order and item streams."""
    store = Store.open(spark, location)
    products = Mart.from_folder(spark, folder).products
    orders.start_daily_metrics(
        *_stream_orders_and_items(spark, folder), products, store, every
    ).awaitTermination()
    return store.read(METRICS)


def stream_order_item_match(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match streamed items to the versions of their order created up to an hour earlier."""
    store = Store.open(spark, location)
    matching.start_item_matching(
        *_stream_orders_and_items(spark, folder), store, every
    ).awaitTermination()
    return matching.item_matches(store)


def stream_quality_monitor(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count streamed items that are late or have missing keys, invalid prices or unknown products, per arrival hour."""
    store = Store.open(spark, location)
    product_ids = Mart.from_folder(spark, folder).keys("dim_products")
    items = stream_table(spark, folder, "order_items_raw")
    monitor.start_item_monitor(items, product_ids, store, every).awaitTermination()
    return store.read(monitor.ITEM_FAULTS)


def stream_trending_products(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return the ten most viewed products in each 24-hour sliding window of the event stream."""
    store = Store.open(spark, location)
    web.start_trending(
        stream_table(spark, folder, "events_raw"), store, every
    ).awaitTermination()
    return store.read(web.TRENDING)


def stream_web_sessions(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each signed-in user's events into visits, split by more than 30 minutes of inactivity."""
    store = Store.open(spark, location)
    web.start_visits(
        stream_table(spark, folder, "events_raw"), store, every
    ).awaitTermination()
    return web.read_visits(store)


def _stream_orders_and_items(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, folder, "orders_raw"), stream_table(
        spark, folder, "order_items_raw"
    )
