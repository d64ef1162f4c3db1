"""Match streamed items to the versions of their order that were created shortly before them.

Either side can arrive months late, so both must be retained indefinitely. A stream-stream join would hold them in
its state store, with all items of a large order under one key in a single task. Instead, they are stored in a
Parquet table and each micro-batch runs a batch join, where Spark can split skewed keys.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, isnull
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.times import interval_literal, period_index
from martwright.operators.joins import lookup_join
from martwright.operators.reshape import union_all
from martwright.storage.merging import merge_into
from martwright.storage.store import Store, StoredTable
from martwright.streaming.runner import start_merge_stream

# Deduplicated rows from both streams, each with its earliest load number. Order rows have a null ``order_item_id``.
SEEN_ROWS = StoredTable("seen_orders_and_items", "order_id")
MATCH_WINDOW = timedelta(hours=1)
MATCH_SCHEMA = (
    "order_item_id bigint, order_id bigint, order_created_at timestamp_ntz, item_created_at timestamp_ntz, "
    "lag_seconds bigint"
)


def start_item_matching(
    raw_orders: DataFrame, raw_items: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Match each item to the versions of its order created up to an hour earlier, writing each match exactly once.

    A match is written to the partition of the first batch in which both sides are available. Retries are idempotent.
    """
    combined_df = union_all(
        [
            raw_items.select(
                col("id").alias("order_item_id"), "order_id", "created_at"
            ).dropna(),
            raw_orders.select("order_id", "created_at").dropna(),
        ]
    )

    def keep_earliest_load(df: DataFrame) -> DataFrame:
        return df.groupBy(combined_df.columns).agg(F.min("load_no").alias("load_no"))

    def merge_batch(batch_df: DataFrame, load_no: int) -> None:
        seen_df = merge_into(store, SEEN_ROWS, batch_df, keep_earliest_load).after
        _find_new_matches(seen_df, load_no).write.parquet(
            f"{store.location}/matches/load_no={load_no}", mode="overwrite"
        )

    return start_merge_stream(combined_df, store, merge_batch, every)


def item_matches(store: Store) -> DataFrame:
    """Read the matches written so far."""
    return (
        store.spark.read.schema(MATCH_SCHEMA)
        .parquet(f"{store.location}/matches")
        .drop("load_no")
    )


def _find_new_matches(seen_df: DataFrame, load_no: int) -> DataFrame:
    """Return the matches where at least one side first arrived in this load.

    The join key is the order ID and hour bucket, so each item is compared only with versions that could match it.
    """
    order_ts = col("order_created_at")
    item_ts = col("item_created_at")
    hour = period_index(col("created_at"), MATCH_WINDOW)
    items = seen_df.dropna(subset="order_item_id").withColumns(
        {"hour": hour, "item_created_at": col("created_at")}
    )
    order_versions = seen_df.where(isnull("order_item_id")).select(
        "order_id",
        explode(array(hour, hour + 1)).alias("hour"),
        col("created_at").alias("order_created_at"),
        col("load_no").alias("order_load_no"),
    )
    return (
        lookup_join(items, order_versions, ["order_id", "hour"], "inner")
        .where(item_ts.between(order_ts, order_ts + interval_literal(MATCH_WINDOW)))
        .where(greatest("load_no", "order_load_no") == load_no)
        .withColumn("lag_seconds", (item_ts - order_ts).cast("bigint"))
        .select("order_item_id", "order_id", order_ts, item_ts, "lag_seconds")
    )
