"""Order status transitions, derived from the order system's change data capture (CDC) log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, struct, when

from martwright.model import SHOP
from martwright.operators.joins import lookup_join
from martwright.operators.running import PreviousValue, with_running
from martwright.plans.cleaning import clean_rows

DELETED = "deleted"
SECONDS_PER_HOUR = 3600


def compute_status_transitions(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each status transition's count, share of changes from the same status, and mean duration.

    An order's first transition starts from its status in ``orders``, or from null for a new order. ``mean_hours``
    includes only changes made at least one second after the previous change.
    """
    status = when(col("op") == "delete", DELETED).otherwise(col("order_status"))
    cleaned_changes = clean_rows(
        SHOP.tables["fact_orders"], changes, "op", "change_id", "changed_at"
    )
    status_changes = cleaned_changes.select(
        "order_id", "change_id", "changed_at", status.alias("to_status")
    ).distinct()
    transitions = with_running(
        lookup_join(
            status_changes, orders.select("order_id", "order_status"), "order_id"
        ),
        keys=["order_id"],
        order=["change_id"],
        last=PreviousValue(struct("to_status", "changed_at")),
    )
    seconds = (col("changed_at") - col("last.changed_at")).cast("bigint")
    transition_stats = transitions.groupBy(
        coalesce("last.to_status", "order_status").alias("from_status"), "to_status"
    ).agg(
        count("*").alias("change_count"),
        (avg(when(seconds > 0, seconds)) / SECONDS_PER_HOUR).alias("mean_hours"),
    )
    share = col("change_count") / F.sum("change_count").over(
        Window.partitionBy("from_status")
    )
    return transition_stats.select(
        "from_status", "to_status", "change_count", share.alias("share"), "mean_hours"
    )
