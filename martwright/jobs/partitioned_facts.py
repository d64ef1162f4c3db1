"""Write both fact tables as Parquet partitioned by order date, enabling partition pruning on date filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from martwright.functions.money import money_sum
from martwright.operators.joins import lookup_join
from martwright.operators.reshape import union_all
from martwright.session import run_concurrently


def write_facts_by_date(
    orders: DataFrame, items: DataFrame, location: str
) -> list[DataFrame]:
    """Overwrite both facts under ``location`` and read them back. Items are partitioned by their order's date."""
    spark = orders.sparkSession
    facts = {
        "fact_orders": orders,
        "fact_order_items": lookup_join(
            items, orders.select("order_id", "order_date"), "order_id", "inner"
        ),
    }

    def write_fact(name: str) -> DataFrame:
        # Rebalance to handle skew: low-volume dates get one file, while high-volume dates are split across tasks.
        writer = (
            facts[name]
            .hint("rebalance", "order_date")
            .write.option("partitionOverwriteMode", "static")
        )
        writer.parquet(f"{location}/{name}", mode="overwrite", partitionBy="order_date")
        return spark.read.schema(facts[name].schema).parquet(f"{location}/{name}")

    return run_concurrently(spark, write_fact, facts)


def compute_partition_totals(orders: DataFrame, dated_items: DataFrame) -> DataFrame:
    """Return the order count, item count and gross revenue per order date, including the null date."""
    combined = union_all(
        [
            orders.select("order_date", "order_status"),
            dated_items.select("order_date", "line_revenue"),
        ]
    )
    return combined.groupBy("order_date").agg(
        count("order_status").alias("order_count"),
        count("line_revenue").alias("item_count"),
        money_sum("line_revenue").alias("gross_revenue"),
    )
