"""Find item pairs that co-occur in at least two baskets, without enumerating every pair in a large basket.

Each such pair forms a 4-cycle in the bipartite basket-item graph, which can be enumerated from its cheaper side (Chiba
and Nishizeki, 1985). Items are paired directly within a basket, unless the basket is large and its size far exceeds
the item's frequency. Those rows are deferred (flagged ``aside``) and self-joined on item to find basket overlaps
instead: any two items in the same overlap are a frequent pair by definition. A basket falls back to direct pairing
if its overlaps would generate more pairs than the basket itself.

No basket is sampled or truncated, yet one with a million rare items costs only about a million rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

SMALL_BASKET_THRESHOLD = 256
# Approximate cost of processing a row through basket overlaps, relative to counting it directly.
OVERLAP_COST_FACTOR = 4
PAIR_COLUMNS = ["item_a", "item_b"]
OVERLAP_COLUMNS = ["basket", "other_basket"]


def find_frequent_pairs(
    basket_items: DataFrame, size_threshold: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Return frequent pairs (``item_a`` < ``item_b``) with their co-occurrence count in ``shared``.

    The input must be materialized and contain distinct (``basket``, ``item``) rows.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    item_counts = (
        basket_items.groupBy("item")
        .agg(count("*").alias("reach"))
        .where(col("reach") > 1)
    )
    basket_items = lookup_join(
        lookup_join(basket_items, item_counts, "item", "inner"),
        basket_sizes,
        "basket",
        "inner",
    )
    basket_items = basket_items.withColumn(
        "aside",
        col("size") > greatest(lit(size_threshold), OVERLAP_COST_FACTOR * col("reach")),
    )
    if not basket_sizes.where(col("size") > size_threshold).isEmpty():
        basket_items = materialize(basket_items)
        if not basket_items.where("aside").isEmpty():
            basket_items = materialize(
                _undefer_dense_baskets(basket_items, size_threshold)
            )
            pairs = _with_set_aside(
                _count_direct_pairs(basket_items, size_threshold),
                basket_items.where("aside"),
                size_threshold,
            )
            return pairs.where(col("shared") > 1)
    return _count_direct_pairs(basket_items, size_threshold).where(col("shared") > 1)


def _undefer_dense_baskets(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Clear the deferred flag for baskets whose share of overlap pairs exceeds their direct pair count."""
    overlaps = (
        _find_common_items(basket_items.where("aside"), tile_size)
        .groupBy(OVERLAP_COLUMNS)
        .count()
    )
    overlap_costs = overlaps.select(
        explode(array(OVERLAP_COLUMNS)).alias("basket"),
        (F.pow("count", 2) / 4).alias("pairs"),
    )
    with_costs = lookup_join(
        basket_items,
        overlap_costs.groupBy("basket").agg(F.sum("pairs").alias("pairs")),
        "basket",
    )
    return with_costs.withColumn(
        "aside", col("aside") & (zeroifnull("pairs") < F.pow("size", 2) / 2)
    ).drop("pairs")


def _count_direct_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count, for each pair, the baskets in which at least one of its two items is not deferred."""
    partners = basket_items.select(
        "basket",
        "size",
        col("item").alias("partner"),
        col("aside").alias("partner_aside"),
    )
    joined = _tiled_join(
        basket_items.where(~col("aside")), partners, ["basket"], "size", tile_size
    )
    deduplicated = joined.where(col("partner_aside") | (col("item") < col("partner")))
    ordered_pairs = deduplicated.select(
        least("item", "partner"), greatest("item", "partner")
    ).toDF(*PAIR_COLUMNS)
    return ordered_pairs.groupBy(PAIR_COLUMNS).agg(count("*").alias("shared"))


def _with_set_aside(
    direct_counts: DataFrame, deferred: DataFrame, tile_size: int
) -> DataFrame:
    """Add the pairs found only in deferred rows, and include deferred co-occurrences in every pair's count."""
    candidates = direct_counts.unionByName(
        _find_overlap_pairs(deferred, tile_size).withColumn("shared", lit(0))
    )
    candidates = materialize(
        candidates.groupBy(PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))
    )
    matched_a = lookup_join(
        candidates,
        deferred.select("basket", col("item").alias("item_a")),
        "item_a",
        "inner",
    )
    matched_both = lookup_join(
        matched_a,
        deferred.select("basket", col("item").alias("item_b")),
        ["basket", "item_b"],
        "left_semi",
    )
    partial_counts = candidates.unionByName(
        matched_both.select(*PAIR_COLUMNS, lit(1).alias("shared"))
    )
    return partial_counts.groupBy(PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _find_common_items(deferred: DataFrame, tile_size: int) -> DataFrame:
    joined = _tiled_join(
        deferred,
        deferred.select("item", "reach", col("basket").alias("partner")),
        ["item"],
        "reach",
        tile_size,
    )
    return (
        joined.where(col("basket") < col("partner"))
        .select("basket", "partner", "item")
        .toDF(*OVERLAP_COLUMNS, "item")
    )


def _find_overlap_pairs(deferred: DataFrame, tile_size: int) -> DataFrame:
    """Return the item pairs within each overlap of two baskets. All of them are frequent by definition."""
    common_items = _find_common_items(deferred, tile_size)
    overlap_sizes = (
        common_items.groupBy(OVERLAP_COLUMNS)
        .agg(count("*").alias("size"))
        .where(col("size") > 1)
    )
    common_items = materialize(
        lookup_join(common_items, overlap_sizes, OVERLAP_COLUMNS, "inner")
    )
    pairs = _tiled_join(
        common_items,
        common_items.withColumnRenamed("item", "partner"),
        OVERLAP_COLUMNS,
        "size",
        tile_size,
    )
    return (
        pairs.where(col("item") < col("partner"))
        .select("item", "partner")
        .toDF(*PAIR_COLUMNS)
    )


def _tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    size_col: str,
    tile_size: int,
) -> DataFrame:
    """Join on ``join_keys``, salting each key into tiles of about ``tile_size`` right-side rows to avoid skew."""
    num_tiles = ceil(col(size_col) / tile_size)
    replicated = left.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    return replicated.join(
        right.withColumn("tile", pmod(xxhash64("partner"), num_tiles)).drop(size_col),
        [*join_keys, "tile"],
    )
