"""Session summaries, purchase funnel and attribution, computed from web events.

Event order is resolved with min/max aggregates over ``position`` instead of sorting each session, so even very long
sessions, such as those from crawlers, benefit from map-side aggregation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from martwright.functions.times import interval_literal
from martwright.operators.as_of import as_of_join
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

ATTRIBUTION_WINDOW = timedelta(days=7)


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its user, traffic source, time range, activity counts and outcome."""
    return (
        _get_session_events(events)
        .groupBy("session_id")
        .agg(
            min_by("user_id", when(isnotnull("user_id"), col("position"))).alias(
                "user_id"
            ),
            min_by("traffic_source", "position").alias("traffic_source"),
            F.min("created_at_utc").alias("started_at"),
            F.max("created_at_utc").alias("ended_at"),
            count("*").alias("event_count"),
            count_distinct(_when_event_type("product", "product_id")).alias(
                "products_viewed"
            ),
            max_by("event_type", "position").alias("exit_event"),
            bool_or(col("event_type") == "purchase").alias("purchased"),
        )
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count sessions at each step of the ordered funnel (product view, cart, purchase) by day and channel.

    A session converts if it has a cart event between its first product view and its last purchase.
    """
    event_columns = [
        "session_id",
        "position",
        "created_at_utc",
        "traffic_source",
        "event_type",
    ]
    events = materialize(_get_session_events(events).select(event_columns))
    sessions = events.groupBy("session_id").agg(
        F.min("created_at_utc").cast("date").alias("session_date"),
        min_by("traffic_source", "position").alias("traffic_source"),
        F.min(_when_event_type("product", "position")).alias("first_view"),
        F.max(_when_event_type("cart", "position")).alias("last_cart"),
        F.max(_when_event_type("purchase", "position")).alias("last_purchase"),
    )
    sessions = materialize(sessions)
    has_cart_after_view = col("first_view") < col("last_cart")
    candidate_sessions = sessions.where(
        has_cart_after_view & (col("first_view") < col("last_purchase"))
    )
    cart_events = events.where(col("event_type") == "cart").select(
        "session_id", "position"
    )
    converted_sessions = (
        lookup_join(cart_events, candidate_sessions, "session_id", "inner")
        .where(col("position").between(col("first_view"), col("last_purchase")))
        .select("session_id", lit(True).alias("got_through"))
        .distinct()
    )
    return (
        sessions.join(converted_sessions, "session_id", "left")
        .groupBy("session_date", "traffic_source")
        .agg(
            count("*").alias("session_count"),
            count("first_view").alias("viewed"),
            count_if(has_cart_after_view).alias("carted"),
            count("got_through").alias("purchased"),
            (count("got_through") / count("*")).alias("conversion"),
        )
    )


def attribute_last_touch(
    sold_orders: DataFrame, events: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each order's revenue to the buyer's last non-purchase event within ``lookback`` before the order."""
    touchpoints = events.where(col("event_type") != "purchase").withColumnRenamed(
        "created_at_utc", "touched_at"
    )
    touch_columns = ["event_id", "touched_at", "traffic_source"]
    matched = as_of_join(
        sold_orders.select("order_id", "user_id", "created_at_utc", "revenue"),
        touchpoints.select("user_id", *touch_columns),
        "user_id",
        row_order=("created_at_utc", "order_id"),
        history_order=("touched_at", "event_id"),
    )
    is_in_window = col("touched_at") >= col("created_at_utc") - interval_literal(
        lookback
    )
    return matched.select(
        "order_id",
        "revenue",
        *[when(is_in_window, col(name)).alias(name) for name in touch_columns],
    )


def _get_session_events(events: DataFrame) -> DataFrame:
    """Return events with a session ID and timestamp, adding a ``position`` sort key (time, then ID with nulls last)."""
    position = struct(
        "created_at_utc", isnull("event_id").alias("has_no_id"), "event_id"
    )
    return events.dropna(subset=["session_id", "created_at_utc"]).withColumn(
        "position", position
    )


def _when_event_type(event_type: str, column_name: str) -> Column:
    return when(col("event_type") == event_type, col(column_name))
