"""Check that approximate aggregates match exact results within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from martwright.analytics import queries
from martwright.analytics.estimates import estimate_best_sellers
from tests.comparing import run_reference_query


@pytest.fixture(params=["large_shop", "awkward_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    assert all(
        estimate >= 1 and abs(estimate - exact) <= max(3, 0.15 * exact)
        for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def assert_best_sellers(rows: list[tuple], exact_units: Counter) -> None:
    total = exact_units.total()
    assert {
        product_id
        for product_id, count in exact_units.items()
        if count >= 0.001 * total
    } <= {row[0] for row in rows}
    for product_id, estimate, total_units in rows:
        assert total_units == total and exact_units[product_id] >= 0.0005 * total
        assert abs(estimate - exact_units[product_id]) <= 0.0002 * total


def test_order_volumes(spark, shop):
    exact_by_key = {
        (row["order_date"], row["category"]): row
        for row in run_reference_query("daily_commerce_metrics", shop)
    }
    pairs = [
        (row, exact_by_key[row[:2]])
        for row in queries.approx_daily_order_volume(spark, shop).collect()
    ]
    assert len(pairs) == len(exact_by_key)
    assert all(
        row[2:4] == pytest.approx((exact["units_sold"], exact["category_revenue"]))
        for row, exact in pairs
    )
    assert_close_counts(
        [
            (row.category_order_estimate, exact["category_order_volume"])
            for row, exact in pairs
        ]
    )
    assert_close_counts(
        [
            (row.daily_order_estimate, exact["daily_order_volume"])
            for row, exact in pairs
        ]
    )


def test_buyers_per_period(spark, shop):
    buyers = defaultdict(list)
    for line in run_reference_query("sold_lines", shop):
        day = line["order_date"]
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "all": None,
        }
        for period in period_starts.items() if line["user_id"] is not None else []:
            buyers[period].append(line["user_id"])
    rows = queries.approx_buyer_rollup(spark, shop).collect()
    assert {row[:2]: row.units_sold for row in rows} == {
        period: len(user_ids) for period, user_ids in buyers.items()
    }
    assert_close_counts(
        [(row.buyer_estimate, len(set(buyers[row[:2]]))) for row in rows]
    )


def test_order_value_quantiles(spark, shop):
    values_by_month = defaultdict(list)
    for order in run_reference_query("order_totals", shop):
        if order["order_date"] and order["units_sold"]:
            for month in (order["order_date"].replace(day=1), None):
                values_by_month[month].append(
                    round(order["net_value"] * (1 + 1e-12), 2)
                )
    rows = queries.approx_order_value_quantiles(spark, shop).collect()
    assert {row.order_month: row.order_count for row in rows} == {
        month: len(values) for month, values in values_by_month.items()
    }
    for month, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values_by_month[month]
            assert (
                sum(value < estimate for value in values_by_month[month])
                <= (quantile + 0.002) * count
            )
            assert (
                sum(value <= estimate for value in values_by_month[month])
                >= (quantile - 0.002) * count
            )


def test_best_sellers(spark, shop):
    exact_units = Counter(
        line["product_id"]
        for line in run_reference_query("sold_lines", shop)
        if line["product_id"] is not None
    )
    assert_best_sellers(queries.approx_best_sellers(spark, shop).collect(), exact_units)


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    product_id = when(row_id % 2 == 0, row_id).otherwise(
        -floor(sqrt(row_id * 7919 % 600_000))
    )
    lines_df = spark.range(600_000, numPartitions=5).select(
        product_id.alias("product_id")
    )
    assert_best_sellers(
        estimate_best_sellers(lines_df).collect(),
        Counter(lines_df.toArrow()["product_id"].to_pylist()),
    )
