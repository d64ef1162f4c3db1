"""Test the generic operators against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit

from martwright.functions.money import money_sum
from martwright.operators.as_of import as_of_join
from martwright.operators.components import connected_components
from martwright.operators.pairs import find_frequent_pairs
from martwright.operators.running import (
    NextValue,
    PreviousValue,
    PrecedingSum,
    with_running,
)
from martwright.storage.scratch import materialize
from tests.comparing import assert_same_rows


@pytest.fixture
def draw() -> random.Random:
    return random.Random(3)


@pytest.mark.parametrize("slices", ["1", "7", "40"])
def test_running_values_carry_across_slice_boundaries(spark, configure, draw, slices):
    configure({"spark.sql.shuffle.partitions": slices})
    rows = [
        (draw.choice([1, 1, 1, None, 2, step]), step, draw.choice([step, *[None] * 9]))
        for step in range(300)
    ]
    expected = []
    for key, step, value in rows:
        group = [row for row in rows if row[0] == key and row[2] is not None]
        preceding = [row[2] for row in group if row[1] < step]
        following = [row[2] for row in group if row[1] > step]
        expected.append(
            (
                key,
                step,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    value = col("value")
    df = spark.createDataFrame(rows, "key int, step int, value int")
    measures = {
        "sum": PrecedingSum(value),
        "last": PreviousValue(value),
        "next": NextValue(value),
    }
    assert_same_rows(
        with_running(df, ["key"], ["step"], **measures).collect(), expected
    )


def test_as_of_join_includes_equal_timestamps_and_ignores_nulls(spark):
    rows = [(1, 7, 9), (2, 7, 10), (3, 7, 25), (4, 7, None), (5, None, 30), (6, 8, 30)]
    history = [
        (7, 10, 1),
        (7, 20, None),
        (7, 20, 3),
        (7, 20, 2),
        (7, None, 4),
        (None, 5, 5),
    ]
    joined = as_of_join(
        spark.createDataFrame(rows, "id int, key int, time int"),
        spark.createDataFrame(history, "key int, since int, version int"),
        "key",
        row_order=("time", "id"),
        history_order=("since", "version"),
    )
    assert dict(joined.select("id", "version").collect()) == {
        1: None,
        2: 1,
        3: 3,
        4: None,
        5: None,
        6: None,
    }


@pytest.mark.parametrize("small_basket", [2, 8, 1000])
def test_frequent_pairs_are_independent_of_basket_size_threshold(
    spark, draw, small_basket
):
    sizes = [70, 40, 40, 25, 12, 9] + [1, 2, 3, 4] * 20
    baskets = [{int(120 ** draw.random()) for _ in range(size)} for size in sizes]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = find_frequent_pairs(
        materialize(spark.createDataFrame(rows, "basket bigint, item bigint")),
        small_basket,
    )
    assert_same_rows(
        result.collect(),
        [(*pair, count) for pair, count in counts.items() if count > 1],
    )


def test_huge_baskets_are_not_exploded_into_all_pairs(spark):
    even_basket = spark.range(0, 400_000, 2).select(
        lit(-1).alias("basket"), col("id").alias("item")
    )
    odd_basket = (
        spark.range(1, 400_000, 2).union(spark.range(0, 6, 2)).select(lit(-2), "id")
    )
    single_item_baskets = spark.range(400_000).select("id", "id")
    result = find_frequent_pairs(
        materialize(even_basket.union(odd_basket).union(single_item_baskets))
    )
    assert sorted(result.collect()) == [(0, 2, 2), (0, 4, 2), (2, 4, 2)]


@pytest.mark.parametrize("baskets", [10, 160])
def test_identical_large_baskets_use_direct_pair_expansion(spark, monkeypatch, baskets):
    def assert_no_deferred_baskets(direct_df, deferred_df, tile):
        assert deferred_df.isEmpty()
        return direct_df

    monkeypatch.setattr(
        "martwright.operators.pairs._with_set_aside", assert_no_deferred_baskets
    )
    basket_items = materialize(
        spark.range(300 * baskets).selectExpr(
            "id div 300 AS basket", "id % 300 AS item"
        )
    )
    assert find_frequent_pairs(basket_items).groupBy("shared").count().collect() == [
        (baskets, 44_850)
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark, draw):
    shuffled_nodes = draw.sample(range(1000), 1000)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(2000, 2300)),
        *[(3999, leaf) for leaf in range(3000, 3200)],
    ]
    edges += [(-3, -2), (-2, -1), (-1, -3), (-1, -3), (-9, -9), (None, 5)]
    expected = {-2: -3, -1: -3, 3999: 3000} | dict.fromkeys(range(1, 1000), 0)
    expected |= dict.fromkeys(range(2001, 2300), 2000) | dict.fromkeys(
        range(3001, 3200), 3000
    )
    result = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert_same_rows(result.collect(), expected.items())


def test_money_sums_are_exact_under_any_partitioning(spark):
    small_prices = spark.range(100_000).select(lit(0.1).alias("price"))
    assert {
        small_prices.repartition(n).agg(money_sum("price")).first()[0]
        for n in (1, 3, 7)
    } == {10_000.0}
    large_prices = spark.range(100_000).select((col("id") * 1000 + 0.01).alias("price"))
    totals = {
        large_prices.repartition(n).agg(money_sum("price")).first()[0]
        for n in (1, 3, 7)
    }
    assert totals == {4_999_950_001_000.0}
