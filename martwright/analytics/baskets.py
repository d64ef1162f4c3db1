"""Market basket analysis of products and categories bought in the same order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_distinct, size, sort_array

from martwright.operators.joins import lookup_join
from martwright.operators.pagerank import pagerank
from martwright.operators.pairs import find_frequent_pairs
from martwright.session import shuffle_partitions
from martwright.storage.scratch import materialize, materialize_counted


def compute_product_affinity(sold_lines: DataFrame) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least two orders."""
    basket_items = _get_basket_items(sold_lines)
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "pair_orders"
    )
    pairs = lookup_join(pairs, item_counts.toDF("product_a", "orders_a"), "product_a")
    pairs = lookup_join(pairs, item_counts.toDF("product_b", "orders_b"), "product_b")
    confidence = col("pair_orders") / col("orders_a")
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    return pairs.withColumns(
        {"confidence": confidence, "lift": confidence * basket_count / col("orders_b")}
    )


def compute_product_pagerank(sold_lines: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, where edges represent shared orders."""
    return pagerank(
        find_frequent_pairs(_get_basket_items(sold_lines))
    ).withColumnRenamed("node", "product_id")


def find_frequent_category_sets(
    sold_lines: DataFrame,
    products: DataFrame,
    min_orders: int = 3,
    support_divisor: int = 1000,
) -> DataFrame:
    """Find category itemsets with at least ``min_orders`` orders and a support of at least ``1 / support_divisor``."""
    categorised_lines = lookup_join(
        sold_lines, products.select("product_id", "category"), "product_id", "inner"
    )
    baskets = categorised_lines.groupBy("order_id").agg(
        collect_set("category").alias("items")
    )
    baskets, basket_count = materialize_counted(baskets.select("items"))
    min_count = max(min_orders, math.ceil(basket_count / support_divisor))
    # FPGrowth converts minSupport back to a count. Subtract 0.5 so floating-point error cannot shift the threshold.
    min_support = (min_count - 0.5) / max(basket_count, min_count)
    itemsets = (
        FPGrowth(
            minSupport=min_support,
            numPartitions=shuffle_partitions(baskets.sparkSession),
        )
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.where(col("freq") >= min_count).select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / basket_count).alias("support"),
    )


def _get_basket_items(sold_lines: DataFrame) -> DataFrame:
    return materialize(
        sold_lines.select("order_id", "product_id")
        .toDF("basket", "item")
        .dropna()
        .distinct()
    )
