"""Deterministic mart sampling for development, keeping all orders and items of each sampled user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from martwright.functions.sampling import hash_to_uniform
from martwright.operators.joins import lookup_join
from martwright.storage.warehouse import Namespace


def write_sample(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    target: Namespace,
    fraction: float,
    seed: int,
) -> None:
    """Overwrite three tables in ``target`` with a sample of users, their orders and their order items."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not be {fraction}")
    is_sampled = isnotnull("user_id") & (hash_to_uniform("user_id", seed) < fraction)
    target.replace_tables({"dim_users": users.where(is_sampled)})
    # Apply the sample filter to orders first to shrink the join, which only drops orders of unknown users.
    user_ids = target.table("dim_users").select("user_id")
    target.replace_tables(
        {
            "fact_orders": lookup_join(
                orders.where(is_sampled), user_ids, "user_id", "left_semi"
            )
        }
    )
    order_ids = target.table("fact_orders").select("order_id")
    target.replace_tables(
        {"fact_order_items": lookup_join(items, order_ids, "order_id", "left_semi")}
    )


def count_rows_per_user(mart: Namespace) -> DataFrame:
    """Count the orders and order items of each user in a stored mart."""
    item_counts = mart.table("fact_order_items").groupBy("order_id").count()
    totals = (
        mart.table("fact_orders")
        .join(item_counts, "order_id", "left")
        .groupBy("user_id")
        .agg(count("*").alias("order_count"), F.sum("count").alias("item_count"))
    )
    users = mart.table("dim_users").select("user_id")
    return users.join(totals, "user_id", "left").fillna(
        0, ["order_count", "item_count"]
    )
