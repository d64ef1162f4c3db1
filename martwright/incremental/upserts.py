"""Upsert new raw rows into stored dimensions and facts. Shared by batch and streaming loads.

Each stored row has a ``raw`` struct with the original values that cleaning may have changed, so later loads break
ties exactly as a full rebuild would, regardless of arrival order. ``load_no`` identifies the load that ingested a row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct

from martwright.model import SHOP, Table
from martwright.operators.joins import lookup_join
from martwright.plans.cleaning import select_latest_versions, clean_rows
from martwright.session import run_concurrently
from martwright.storage.merging import MergeResult, MergeScope, merge_into
from martwright.storage.scratch import ScratchTable
from martwright.storage.store import Store, StoredTable

USERS, ORDERS, ITEMS = (
    SHOP.tables[name] for name in ("dim_users", "fact_orders", "fact_order_items")
)

KNOWN_ORDERS = StoredTable("known_orders", "order_id")
PENDING_ITEMS = StoredTable("held_order_items", ITEMS.key)


def to_stored_table(table: Table) -> StoredTable:
    return StoredTable(table.name, table.key)


def read_clean(store: Store, table: Table, *metadata_columns: str) -> DataFrame:
    """Read the cleaned columns of a stored dimension or fact, plus any requested metadata columns."""
    return store.read(to_stored_table(table)).select(
        *table.column_names, *metadata_columns
    )


def read_items(store: Store) -> DataFrame:
    """Read the item fact, setting ``load_no`` to the later of the item version's load and its order's load."""
    load_no = greatest("load_no", "order_load_no").alias("load_no")
    return store.read(to_stored_table(ITEMS)).select(*ITEMS.column_names, load_no)


def to_stored_rows(table: Table, raw_df: DataFrame, *carried: str) -> DataFrame:
    """Convert raw rows to the stored schema: cleaned columns, ``raw``, ``load_no`` and any ``carried`` columns."""
    altered_columns = [
        name for name in table.deciding_columns if name not in table.unaltered_columns
    ]
    return clean_rows(
        table,
        raw_df,
        struct(*altered_columns or [table.source.key]).alias("raw"),
        "load_no",
        *carried,
    )


def keep_latest(table: Table, rows: DataFrame, *carried: str) -> DataFrame:
    """Deduplicate rows in the stored schema to the latest version per key, keeping that version's earliest load."""
    raw_columns = [
        col(table.unaltered_columns.get(name, f"raw.{name}")).alias(name)
        for name in table.deciding_columns
    ]
    raw_df = rows.select(*raw_columns, "load_no", *carried)
    return to_stored_rows(
        table, select_latest_versions(table, raw_df, "load_no", *carried), *carried
    )


def upsert(store: Store, table: Table, new_rows: DataFrame) -> MergeResult:
    """Insert new keys and replace superseded versions."""
    return merge_into(
        store,
        to_stored_table(table),
        to_stored_rows(table, new_rows),
        partial(keep_latest, table),
    )


def upsert_items(store: Store, new_items: DataFrame, new_orders: DataFrame) -> None:
    """Upsert into the item fact, buffering items in ``PENDING_ITEMS`` until their order arrives.

    A new version can also move an item back to pending. Orders are looked up only for new and pending items.
    """
    order_loads = new_orders.select(
        "order_id", col("load_no").alias("order_load_no")
    ).dropna()
    first_load_no = F.min("order_load_no").alias("order_load_no")
    merge_into(
        store,
        KNOWN_ORDERS,
        order_loads,
        lambda df: df.groupBy("order_id").agg(first_load_no),
    )

    incoming = to_stored_rows(ITEMS, new_items)
    if not store.holds(PENDING_ITEMS):
        _route_items(
            store,
            lookup_join(incoming, store.read(KNOWN_ORDERS), "order_id"),
            held=None,
        )
        return
    matched = lookup_join(
        store.read(PENDING_ITEMS),
        order_loads.select("order_id").distinct(),
        "order_id",
        "left_semi",
    )
    with ScratchTable(store.spark) as scratch:
        scope = MergeScope.of(
            store,
            PENDING_ITEMS,
            scratch.replace(incoming.unionByName(matched).select(ITEMS.key)),
        )
        pending = scope.read(PENDING_ITEMS)
        candidates = incoming.unionByName(pending)
        orders = MergeScope.of(store, KNOWN_ORDERS, candidates).read(KNOWN_ORDERS)
        _route_items(
            store,
            lookup_join(candidates, orders, "order_id").unionByName(
                scope.read(to_stored_table(ITEMS))
            ),
            pending,
        )


def _route_items(store: Store, versions: DataFrame, held: DataFrame | None) -> None:
    """Write each item's latest version to the fact if it has an ``order_load_no``, otherwise to ``PENDING_ITEMS``."""
    with ScratchTable(store.spark) as scratch:
        latest = scratch.replace(keep_latest(ITEMS, versions, "order_load_no"))
        unmatched = latest.where(isnull("order_load_no")).drop("order_load_no")
        patches = [
            (to_stored_table(ITEMS), latest.dropna(subset="order_load_no"), unmatched),
            (PENDING_ITEMS, unmatched, held),
        ]
        run_concurrently(store.spark, lambda patch: store.patch(*patch), patches)


def get_written_rows(merge_result: MergeResult, load_no: int) -> DataFrame:
    """Return the row versions written by the given load."""
    return merge_result.after.where(col("load_no") == load_no)
