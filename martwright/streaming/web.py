"""Compute trending products and user visits from the web event stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, lit, window
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.text import clean_string
from martwright.functions.times import interval_literal, period_index
from martwright.operators.ranking import top_n_per_group
from martwright.storage.merging import merge_into
from martwright.storage.store import Store, StoredTable
from martwright.streaming.runner import deduplicate_stream, start_merge_stream

TRENDING = StoredTable("trending_products")
DAILY_VISITS = StoredTable("daily_visits", date="day")
VISIT_GAP = timedelta(minutes=30)


def start_trending(
    raw_events: DataFrame, store: Store, every: str | None = None, top_n: int = 10
) -> StreamingQuery:
    """Maintain the most viewed products in ``TRENDING``, using 24-hour windows that slide every six hours.

    The stream emits only the view counts that changed in each batch. Counts never decrease, so a window's new top N
    is always a subset of its previous top N plus the updated products.
    """
    product_views = raw_events.where(
        clean_string("event_type", lower=True) == "product"
    )
    view_counts = (
        deduplicate_stream(product_views, "id", "product_id", "created_at")
        .groupBy(window("created_at", "24 hours", "6 hours"), "product_id")
        .agg(count("*").alias("view_count"))
        .select(col("window.start").alias("window_start"), "product_id", "view_count")
    )

    def get_top_products(candidates_df: DataFrame) -> DataFrame:
        latest_df = candidates_df.groupBy("window_start", "product_id").agg(
            F.max("view_count").alias("view_count")
        )
        ranked_df = top_n_per_group(
            latest_df, ["window_start"], [desc("view_count"), asc("product_id")], top_n
        )
        return ranked_df.select("window_start", "rank_no", "product_id", "view_count")

    def merge_batch(batch_df: DataFrame, load_no: int) -> None:
        merge_into(
            store,
            TRENDING,
            batch_df.select(
                *view_counts.columns, lit(None).cast("int").alias("rank_no")
            ),
            get_top_products,
        )

    return start_merge_stream(
        view_counts, store, merge_batch, every, stateful=True, mode="update"
    )


def start_visits(
    raw_events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Sessionize signed-in users' events into visits, split by more than 30 minutes of inactivity.

    Visits are stored by day, so a batch rewrites only the days it affects; ``read_visits`` merges visits that span
    midnight. Events are pre-aggregated into 30-minute buckets, which caps each user at 48 rows per day.
    """

    def merge_batch(batch_df: DataFrame, load_no: int) -> None:
        ts = col("created_at")
        intervals = batch_df.groupBy(
            "user_id",
            ts.cast("date").alias("day"),
            period_index(ts, VISIT_GAP).alias("cell"),
        ).agg(
            F.min(ts).alias("first_event_at"),
            F.max(ts).alias("last_event_at"),
            count("*").alias("event_count"),
        )
        merge_into(
            store,
            DAILY_VISITS,
            intervals.drop("cell"),
            lambda df: _merge_intervals(df, "user_id", "day"),
        )

    return start_merge_stream(
        deduplicate_stream(raw_events, "id", "user_id", "created_at"),
        store,
        merge_batch,
        every,
        stateful=True,
    )


def read_visits(store: Store) -> DataFrame:
    """Return all visits so far, including those that are still open."""
    return _merge_intervals(store.read(DAILY_VISITS), "user_id")


def _merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge the intervals in each group that overlap or are at most ``VISIT_GAP`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("first_event_at")
    prev_max_end = F.max("last_event_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "follows_gap",
            col("first_event_at") > prev_max_end + interval_literal(VISIT_GAP),
        )
        .withColumn("visit_no", count_if("follows_gap").over(window_spec))
        .groupBy(*keys, "visit_no")
        .agg(
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("visit_no")
    )
