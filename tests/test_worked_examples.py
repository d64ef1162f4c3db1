"""Test report queries on small datasets against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from martwright.analytics import queries as analytics
from martwright.landing import queries as landing
from martwright.quality import queries as quality
from martwright.sources.staged import SCHEMAS
from tests.awkward_shop import write_shop

DAY = date(2025, 7, 1)
ORDER = {"order_id": 1, "status": "Processing", "created_at": datetime(2025, 7, 1)}


def timestamp_at(**offset: float) -> datetime:
    return datetime(2025, 7, 1) + timedelta(**offset)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on tables built from row dicts. Omitted columns default to null."""

    def run_query(query, **tables: list[dict]) -> list[tuple]:
        columns = {
            table: [column.split()[0] for column in SCHEMAS[table].split(", ")]
            for table in tables
        }
        table_rows = {
            table: [tuple(map(row.get, columns[table])) for row in rows]
            for table, rows in tables.items()
        }
        return sorted(
            query(spark, write_shop(tmp_path, **table_rows)).collect(), key=repr
        )

    return run_query


def make_landing_file(file_id: int, file_name: str, **offset: float) -> dict:
    return {
        "file_id": file_id,
        "delivery_date": DAY,
        "file_name": file_name,
        "landed_at": timestamp_at(**offset),
    }


def make_records(*texts_by_file: str) -> list[dict]:
    """Build one landing record per character, treating each argument as a separate file."""
    return [
        {"record_id": 10 * file_id + position, "file_id": file_id, "record_text": text}
        for file_id, texts in enumerate(texts_by_file)
        for position, text in enumerate(texts)
    ]


def test_records_count_as_new_in_earliest_landed_file(run):
    files = [
        make_landing_file(0, "users.csv", hours=2),
        make_landing_file(1, "users.csv", hours=1),
        make_landing_file(2, "orders.csv", hours=3),
    ]
    assert run(
        landing.redelivered_records,
        landing_files=files,
        landing_records=make_records("aabc", "ab", "a"),
    ) == [
        (0, "users.csv", 4, 1, 2, 1),
        (1, "users.csv", 2, 2, 0, 0),
        (2, "orders.csv", 1, 1, 0, 0),
    ]


def test_completeness_increases_with_wait_hours(run):
    orders = [
        ORDER | {"received_at": timestamp_at(hours=hours)}
        for hours in (-1, 1, 1.5, 1000)
    ] + [{"received_at": timestamp_at()}]
    completeness = {
        row.wait_hours: row.completeness
        for row in run(quality.arrival_delays, orders_raw=orders)
    }
    assert completeness == {
        0: 0.25,
        1: 0.5,
        6: 0.75,
        24: 0.75,
        72: 0.75,
        168: 0.75,
        720: 0.75,
        2160: 1.0,
    }


def test_price_outliers_include_only_revenue_items(run):
    items = [
        {"id": i, "order_id": 1, "product_id": 1, "sale_price": price}
        for i, price in enumerate([-1, None, 30, 30.01])
    ]
    items.append(items[0] | {"id": 9, "status": "Returned"})
    rows = run(
        quality.price_outliers,
        orders_raw=[ORDER],
        order_items_raw=items,
        products_raw=[{"id": 1, "retail_price": 10}],
    )
    assert [(row.order_item_id, row.reason) for row in rows] == [
        (0, "negative"),
        (1, "free"),
        (3, "above_retail"),
    ]


def test_spelling_variants_are_values_that_differ_after_cleaning(run):
    products = [
        {"id": i, "category": name}
        for i, name in enumerate(["Hats", " Hats ", "hats", "Hats\t", "Caps"])
    ]
    assert {
        row[2:] for row in run(quality.spelling_variants, products_raw=products)
    } == {
        ("hats", 1, "Hats", 2),
        ("Hats\t", 1, "Hats", 2),
    }


def test_flags_each_stock_sale_mismatch_type(run):
    sold = {
        "product_id": 1,
        "created_at": timestamp_at(),
        "sold_at": timestamp_at(days=1),
    }
    units = [
        sold | {"id": 1},
        sold | {"id": 2, "product_id": 7},
        sold | {"id": 3, "sold_at": None},
        sold | {"id": 4},
    ]
    items = [
        {"id": i, "order_id": 1, "product_id": 1, "inventory_item_id": unit_id}
        for i, unit_id in enumerate([9, 1, 2, 3, 4, 4])
    ]
    rows = run(
        quality.stock_sale_mismatches,
        orders_raw=[ORDER],
        order_items_raw=items,
        inventory_items_raw=units,
    )
    assert [
        (
            row.order_item_id,
            *(name for name, value in row.asDict().items() if value is True),
        )
        for row in rows
    ] == [
        (0, "unknown_unit"),
        (2, "other_product"),
        (3, "still_in_stock"),
        (4, "shared_unit"),
        (5, "shared_unit"),
    ]


def test_stock_cover_uses_trailing_four_week_sales(run):
    sale_times = [
        None,
        None,
        None,
        timestamp_at(days=12),
        timestamp_at(days=13),
        timestamp_at(days=40),
    ]
    units = [
        {
            "id": i,
            "product_id": 1,
            "cost": 2.5,
            "created_at": timestamp_at(),
            "sold_at": sold_at,
        }
        for i, sold_at in enumerate(sale_times)
    ]
    assert run(analytics.stock_cover, inventory_items_raw=units) == [
        (1, 3, 7.5, 40, 2, 42.0)
    ]


def test_status_transitions_follow_log_position_and_ignore_duplicates(run):
    shipped = {
        "change_id": 1,
        "op": "update",
        "order_id": 1,
        "status": "Shipped",
        "changed_at": timestamp_at(hours=1),
    }
    deleted = {
        "change_id": 2,
        "op": "delete",
        "order_id": 1,
        "changed_at": timestamp_at(hours=2.5),
    }
    assert run(
        analytics.order_status_transitions,
        orders_raw=[ORDER],
        order_changes=[deleted, shipped, shipped],
    ) == [
        ("processing", "shipped", 1, 1.0, None),
        ("shipped", "deleted", 1, 1.0, 1.5),
    ]


@pytest.mark.parametrize("extreme", [1e15, 1e300, math.inf, math.nan])
def test_extreme_price_does_not_affect_superseded_amount_precision(run, extreme):
    items = [
        {
            "id": 1,
            "order_id": 1,
            "created_at": timestamp_at(hours=i),
            "sale_price": price,
        }
        for i, price in enumerate([10.01, extreme])
    ]
    assert ("superseded", 1, 10.01) in run(
        quality.staging_to_mart_reconciliation,
        orders_raw=[ORDER],
        order_items_raw=items,
    )


@pytest.mark.parametrize("extreme", [1e15, 1e300, math.inf, -math.inf, math.nan])
def test_extreme_cost_affects_stock_value_only_until_unit_is_sold(run, extreme):
    units = [
        {"id": 1, "cost": 10.01, "created_at": timestamp_at()},
        {
            "id": 2,
            "cost": extreme,
            "created_at": timestamp_at(),
            "sold_at": timestamp_at(days=1),
        },
    ]
    rows = sorted(
        run(analytics.daily_stock_on_hand, inventory_items_raw=units),
        key=lambda row: row.stock_date,
    )
    assert [row.stock_value for row in rows] == [
        pytest.approx(extreme, nan_ok=True),
        10.01,
    ]
