"""MERGE (upsert) for stored tables. For keyed tables, only rows with keys in the batch are compared and written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from martwright.storage.store import MAX_BROADCAST_IDS, Store, StoredTable


class MergeResult(NamedTuple):
    """Before and after snapshots of the stored rows in a merge's scope."""

    before: DataFrame
    after: DataFrame


def merge_into(
    store: Store,
    table: StoredTable,
    incoming_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> MergeResult:
    """Upsert ``incoming_df``, replacing matching stored rows with ``merge_fn`` applied to the union of both.

    ``merge_fn`` must process each key (or each date, for unkeyed tables) independently and return at least one row
    per key. Call this inside a transaction.
    """
    if not store.holds(table):
        store.replace(table, merge_fn(incoming_df))
        return MergeResult(store.read(table).limit(0), store.read(table))
    scope = MergeScope.of(store, table, incoming_df)
    existing_df = scope.read(table)
    merged_df = merge_fn(existing_df.unionByName(incoming_df))
    if table.key:
        store.patch(table, merged_df)
    else:
        store.replace(table, merged_df, scope.partitions)
    return MergeResult(existing_df, scope.read(table))


@dataclass(frozen=True)
class MergeScope:
    """The stored rows a batch can affect: those in its ``partitions``, restricted to its ``ids`` for keyed tables."""

    store: Store
    partitions: list[str]
    ids: DataFrame | None
    many_ids: bool = False

    @classmethod
    def of(cls, store: Store, table: StoredTable, incoming_df: DataFrame) -> MergeScope:
        row_counts = store.partition_sizes(table, incoming_df)
        if not table.key:
            return cls(store, list(row_counts), None)
        ids = incoming_df.select(table.key)
        exceeds_limit = sum(row_counts.values()) > MAX_BROADCAST_IDS
        return cls(
            store,
            list(row_counts),
            ids.distinct() if exceeds_limit else broadcast(ids),
            exceeds_limit,
        )

    def read(self, table: StoredTable) -> DataFrame:
        return self.store.read(table, self.partitions, self.ids, self.many_ids)
