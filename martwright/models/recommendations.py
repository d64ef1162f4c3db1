"""Product recommendations based on category affinity and product popularity.

Purchase probability is modelled as the buyer's affinity for a category times the product's share of that category.
Affinities use the shop-wide category shares as a prior and move towards the buyer's own with every purchase.

Under this model, a buyer's best unpurchased products rank at the top of a few groups: the categories they bought
from, and the global group of all products. Reading each group's ranking to a depth of ``count`` plus the buyer's
purchases in it gives the exact top N. The cost scales with purchases rather than with a buyer-product cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from martwright.operators.joins import lookup_join
from martwright.operators.ranking import top_n_per_group
from martwright.operators.running import PrecedingSum, with_running
from martwright.storage.scratch import materialize

# Strength of the shop-wide prior, as an equivalent number of the buyer's own purchases.
PRIOR_PURCHASES = 8
# Sentinel for the group of all products. Cleaned categories are never empty, so it cannot collide with one.
GLOBAL_GROUP = ""
PAGE_SIZE = 16


def recommend(sold_lines: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products for each buyer in ``sold_lines``, among those purchased only by others."""
    purchases = sold_lines.select("user_id", "product_id").dropna().distinct()
    purchases = materialize(
        lookup_join(
            purchases, products.select("product_id", "category"), "product_id", "inner"
        )
    )
    group_purchases = purchases.withColumn(
        "shelf", explode(array("category", lit(GLOBAL_GROUP)))
    )

    depth = col("owned") + count
    user_group_counts = group_purchases.groupBy("user_id", "shelf").agg(
        F.count("*").alias("owned")
    )
    pages = user_group_counts.withColumn(
        "page", explode(sequence(lit(0), floor((depth - 1) / PAGE_SIZE)))
    )
    candidates = lookup_join(
        pages, _rank_products_by_group(group_purchases), ["shelf", "page"], "inner"
    ).where(col("place") < depth)

    user_affinity = when(
        col("shelf") != GLOBAL_GROUP, col("owned") / col("shelf_buyers")
    ).otherwise(0)
    prior_affinity = PRIOR_PURCHASES / purchases.agg(F.count("*")).scalar()
    score = (user_affinity + prior_affinity) * col("buyers")
    scored = candidates.groupBy("user_id", "product_id").agg(
        F.max(score).alias("score")
    )
    unpurchased = scored.join(purchases, ["user_id", "product_id"], "left_anti")
    top_products = top_n_per_group(
        unpurchased, ["user_id"], [desc("score"), asc("product_id")], count
    )
    return top_products.select("user_id", "rank_no", "product_id", "score")


def _rank_products_by_group(group_purchases: DataFrame) -> DataFrame:
    """Rank each group's products by descending ``buyers``, adding a zero-based rank (``place``) and ``page``."""
    popularity = group_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    totals = group_purchases.groupBy("shelf").agg(F.count("*").alias("shelf_buyers"))
    with_sort_key = lookup_join(popularity, totals, "shelf").withColumn(
        "descending", -col("buyers")
    )
    ranked = with_running(
        with_sort_key,
        ["shelf"],
        ["descending", "product_id"],
        place=PrecedingSum(lit(1)),
    )
    return ranked.withColumn("page", floor(col("place") / PAGE_SIZE))
