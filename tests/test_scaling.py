"""Test query plan properties that results on small datasets cannot reveal: pruning, shuffles and skew handling."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when

from martwright.incremental.loads import load_table
from martwright.incremental.upserts import ORDERS
from martwright.operators.joins import lookup_join
from martwright.operators.running import OrderedGroups, PrecedingSum
from martwright.plans import queries
from martwright.plans.views import commerce_metrics
from martwright.quality.queries import orphan_order_items
from martwright.storage import merging
from martwright.storage.store import Store, StoredTable
from tests.comparing import physical_plan, count_shuffled_rows

ROWS = 300_000


@pytest.fixture
def as_on_a_cluster(configure):
    """Simulate cluster scale: disable automatic broadcasts and lower AQE thresholds so a hot key counts as skew."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and the rest have unique keys."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(ROWS, numPartitions=8).select(
        "id", key.alias("key"), rand(1).alias("amount")
    )


def final_plan(df) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def test_deduplication_applies_partial_limit_before_single_shuffle(spark, sample_shop):
    plan = physical_plan(queries.fact_orders(spark, sample_shop))
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit .* Partial", plan
    )
    assert plan.count("Exchange") == 1


def test_columns_not_needed_for_tie_breaking_are_pruned(spark, sample_shop, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(queries.dim_users(spark, sample_shop))
    assert "created_at:timestamp_ntz>" in plan and "street_address" not in plan


def test_load_pushes_down_high_water_mark_filter(spark, awkward_shop, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    raw_df = spark.read.parquet(f"{awkward_shop}/orders_raw.parquet")
    load = load_table(Store.open(spark), ORDERS, raw_df, datetime(2025, 12, 1))
    assert re.search(
        r"PushedFilters: .*LessThan\(received_at,2025-12-01",
        physical_plan(load.new_rows),
    )


def test_metrics_scan_each_table_once(spark, sample_shop):
    assert (
        physical_plan(queries.daily_commerce_metrics(spark, sample_shop)).count(
            "FileScan"
        )
        == 3
    )
    assert (
        physical_plan(queries.daily_summary_metrics(spark, sample_shop)).count(
            "FileScan"
        )
        == 2
    )


def test_orders_are_not_reshuffled_for_items_join(spark, sample_shop, as_on_a_cluster):
    # One shuffle each to deduplicate orders, deduplicate items, aggregate by order and aggregate by day.
    assert (
        physical_plan(queries.daily_summary_metrics(spark, sample_shop)).count(
            "Exchange"
        )
        == 4
    )


@pytest.mark.parametrize(
    ("query", "operator"),
    [
        (queries.fact_order_items, "LeftSemi"),
        (orphan_order_items, "LeftAnti"),
        (queries.bi_daily_revenue, "TakeOrderedAndProject"),
        (queries.bi_category_performance, "TakeOrderedAndProject"),
        (queries.bi_top_category, "TakeOrderedAndProject"),
    ],
)
def test_query_plan_uses_efficient_operator(spark, sample_shop, query, operator):
    assert operator in physical_plan(query(spark, sample_shop))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_unlike_plain_join(
    hot_rows, as_on_a_cluster, how
):
    lookup_df = hot_rows.select("key").distinct().withColumn("label", col("key") % 7)
    plain_result = hot_rows.join(lookup_df, "key", how)
    lookup_result = lookup_join(hot_rows, lookup_df, "key", how)
    assert "skew=true" not in final_plan(plain_result.groupBy().sum())
    assert "skew=true" in final_plan(lookup_result.groupBy().sum())


def test_skew_is_detected_with_thousands_of_partitions(
    spark, hot_rows, as_on_a_cluster, configure
):
    configure({"spark.sql.shuffle.partitions": "2001"})
    joined = lookup_join(hot_rows, spark.range(ROWS).toDF("key"), "key", "inner")
    assert "skew=true" in final_plan(joined.groupBy().sum())


def test_commerce_metrics_use_skew_join_for_hot_product_key(
    spark, hot_rows, as_on_a_cluster
):
    orders = spark.range(ROWS).selectExpr(
        "id AS order_id", "DATE '2025-07-01' AS order_date", "'new' AS order_status"
    )
    items = hot_rows.toDF("order_id", "product_id", "line_revenue").withColumn(
        "item_status", lit("new")
    )
    products = items.select("product_id").distinct().withColumn("category", lit("Hats"))
    assert "skew=true" in final_plan(commerce_metrics(orders, items, products))


@pytest.mark.parametrize("keys", [["key"], []])
def test_skewed_group_is_split_into_balanced_slices(hot_rows, as_on_a_cluster, keys):
    slice_counts = (
        OrderedGroups.of(hot_rows, keys, ["id"]).sliced.groupBy(*keys, "_slice").count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 2 * ROWS / 32


def test_small_groups_use_plain_window(hot_rows):
    groups = OrderedGroups.of(hot_rows.where("key > 0"), ["key"], ["id"])
    plan = physical_plan(groups.with_running(before=PrecedingSum(col("amount"))).rows)
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_merge_broadcasts_ids_only_for_small_loads(spark, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(merging, "MAX_BROADCAST_IDS", 10)
    store = Store.open(spark)
    table = StoredTable("numbers", "id")
    with store.transaction():
        store.replace(table, spark.range(1000))
    small_df, large_df = (
        merging.MergeScope.of(store, table, spark.range(size)).read(table)
        for size in (10, 11)
    )
    assert small_df.count() == 10 and "Exchange hashpartitioning" not in physical_plan(
        small_df
    )
    assert large_df.count() == 11 and "Broadcast" not in physical_plan(large_df)


def test_large_load_does_not_shuffle_unmatched_stored_rows(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(merging, "MAX_BROADCAST_IDS", 10)
    store = Store.open(spark)
    table = StoredTable("numbers", "id")
    with store.transaction():
        store.replace(table, spark.range(1_000_000))
    matched_df = merging.MergeScope.of(
        store, table, spark.range(0, 2_000_000, 1000)
    ).read(table)
    assert count_shuffled_rows(matched_df) < 20_000
    assert sorted(row.id for row in matched_df.collect()) == list(
        range(0, 1_000_000, 1000)
    )


@pytest.mark.parametrize("large_patch", [False, True])
def test_reading_patched_table_avoids_full_shuffle(
    spark, monkeypatch, as_on_a_cluster, large_patch
):
    if large_patch:
        monkeypatch.setattr("martwright.storage.store.MAX_BROADCAST_IDS", 10)
    store = Store.open(spark)
    table = StoredTable("numbers", "id")
    for ids, version in (
        (spark.range(1_000_000), 1),
        (spark.range(0, 2_000_000, 1000), 2),
    ):
        with store.transaction():
            store.patch(table, ids.withColumn("seen", lit(version)))
    for df in (store.read(table), spark.sql(store.as_query(table))):
        counts = df.groupBy("seen").count()
        assert count_shuffled_rows(counts) < 20_000
        assert dict(counts.collect()) == {1: 999_000, 2: 2000}
