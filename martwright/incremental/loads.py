"""Incremental loads based on a high-water mark.

Each load reads the staged rows received from the store's high-water mark (inclusive) to ``until`` (exclusive), or
all pending rows if ``until`` is omitted. The high-water mark is committed atomically with the tables, so loads are
idempotent: an interrupted load can be retried, and rerunning a completed one is a no-op.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, zeroifnull

from martwright.functions.times import timestamp_literal
from martwright.incremental.metrics import update_metrics
from martwright.incremental.upserts import (
    to_stored_table,
    upsert,
    upsert_items,
    get_written_rows,
)
from martwright.model import RECEIVED_AT, Table
from martwright.operators.reshape import union_all
from martwright.session import run_concurrently
from martwright.storage.merging import MergeResult
from martwright.storage.scratch import ScratchTable
from martwright.storage.store import Store


@dataclass(frozen=True)
class TableLoad:
    """A completed dimension or fact load: its raw rows, its merge result and the table's resulting ``content``."""

    table: Table
    load_no: int
    new_rows: DataFrame
    change: MergeResult
    content: DataFrame

    def report(self) -> DataFrame:
        """Return a one-row summary: rows received, keys inserted, updated and unchanged, and the table's row count."""
        key = col(self.table.key)
        values = struct(*self.table.column_names)
        written_rows = get_written_rows(self.change, self.load_no).select(
            key.alias("key"), values.alias("new")
        )
        previous_rows = self.change.before.select(
            key.alias("old_key"), values.alias("old")
        )
        comparison = written_rows.join(
            previous_rows, col("key").eqNullSafe(col("old_key")), "left"
        )
        key_stats = union_all(
            [
                self.new_rows.groupBy(self.table.source.key)
                .agg(count("*").alias("copies"))
                .select("copies"),
                comparison.select(
                    isnull("old").alias("is_new"),
                    (col("old") != col("new")).alias("differs"),
                ),
            ]
        )
        inserted = count_if("is_new")
        updated = count_if("differs")
        counts = key_stats.agg(
            lit(self.load_no).alias("load_no"),
            zeroifnull(F.sum("copies")).alias("rows_received"),
            inserted.alias("inserted"),
            updated.alias("updated"),
            (count("copies") - inserted - updated).alias("unchanged"),
        )
        return counts.withColumn("row_count", self.content.agg(count("*")).scalar())


def load_table(
    store: Store, table: Table, raw_df: DataFrame, until: datetime | None = None
) -> TableLoad:
    """Incrementally load a table that has no parent table."""
    with next_load(store, until, raw_df) as (load_no, new_rows):
        merge_result = upsert(store, table, new_rows)
    return TableLoad(
        table, load_no, new_rows, merge_result, store.read(to_stored_table(table))
    )


def load_items(
    store: Store,
    raw_items: DataFrame,
    raw_orders: DataFrame,
    until: datetime | None = None,
) -> None:
    """Incrementally load the order item fact table."""
    with next_load(store, until, raw_items, raw_orders) as (_, new_items, new_orders):
        upsert_items(store, new_items, new_orders)


def load_metrics(
    store: Store,
    raw_orders: DataFrame,
    raw_items: DataFrame,
    products: DataFrame,
    until: datetime | None = None,
) -> int:
    """Incrementally update the daily category metrics and return the load number."""
    with (
        due_rows(store, until, raw_orders, raw_items) as batches,
        next_load(store, until, *batches) as (load_no, new_orders, new_items),
    ):
        update_metrics(store, new_orders, new_items, products)
    return load_no


@contextmanager
def due_rows(
    store: Store, until: datetime | None, *sources: DataFrame
) -> Iterator[Sequence[DataFrame]]:
    """Yield each source's rows for ``next_load``, materialized in scratch tables until the context exits.

    A merge reads its input several times and would otherwise scan the full staged history each time. The initial
    load needs that history and has nothing to merge with, so it receives the sources unchanged.
    """
    high_water_mark = store.progress.get("high_water_mark")
    if high_water_mark is None:
        yield sources
        return
    in_load_window = col(RECEIVED_AT) >= timestamp_literal(
        datetime.fromisoformat(high_water_mark)
    )
    if until is not None:
        in_load_window &= col(RECEIVED_AT) < timestamp_literal(until)
    with ExitStack() as stack:

        def materialize_batch(df: DataFrame) -> DataFrame:
            return stack.enter_context(ScratchTable(store.spark)).replace(
                df.where(in_load_window)
            )

        yield run_concurrently(store.spark, materialize_batch, sources)


@contextmanager
def next_load(
    store: Store, until: datetime | None, *sources: DataFrame
) -> Iterator[tuple]:
    """Yield the load number and each source's new rows in a transaction. Advance the high-water mark on success."""
    with store.transaction() as progress:
        load_no = progress.get("load_no", 0) + 1
        high_water_mark = datetime.fromisoformat(
            progress.get("high_water_mark", datetime.min.isoformat())
        )
        pending = [
            df.where(col(RECEIVED_AT) >= timestamp_literal(high_water_mark))
            for df in sources
        ]
        if until is None:
            max_received_at = (
                union_all(df.select(RECEIVED_AT) for df in pending)
                .agg(F.max(RECEIVED_AT))
                .first()[0]
            )
            until = (
                max_received_at + timedelta(microseconds=1)
                if max_received_at
                else high_water_mark
            )
        before_cutoff = col(RECEIVED_AT) < timestamp_literal(until)
        yield load_no, *[
            df.where(before_cutoff).withColumn("load_no", lit(load_no))
            for df in pending
        ]
        if until > high_water_mark:
            progress.update(load_no=load_no, high_water_mark=until.isoformat())
