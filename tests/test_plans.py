from __future__ import annotations

from datetime import date, datetime

import pytest

from martwright.plans import queries
from tests.awkward_shop import NO_BREAK, WIDE, write_shop
from tests.comparing import assert_matches_reference, assert_same_rows

MONDAY = datetime(2025, 7, 7, 9)
TUESDAY = datetime(2025, 7, 8, 9)

QUERIES = [
    queries.dim_users,
    queries.dim_products,
    queries.dim_distribution_centers,
    queries.fact_orders,
    queries.fact_order_items,
    queries.fact_inventory_items,
    queries.fact_events,
    queries.daily_commerce_metrics,
    queries.daily_summary_metrics,
    queries.daily_top_category,
    queries.bi_daily_revenue,
    queries.bi_category_performance,
    queries.bi_top_category,
    queries.sold_items,
    queries.order_totals,
]


def order(order_id, status="Complete", created_at=MONDAY, user_id=1):
    return order_id, user_id, status, created_at, 1, TUESDAY


def item(
    item_id, order_id, product_id=1, price=10.0, status="Complete", created_at=MONDAY
):
    return item_id, order_id, 1, product_id, None, status, created_at, price, TUESDAY


def product(product_id, category):
    return product_id, "Cap", category, "Acme", "Men", 10.0, 4.0, 1


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference(spark, shop, query):
    assert_matches_reference(query(spark, shop), query.__name__, shop)


def test_deduplicates_on_raw_values_before_cleaning(spark, tmp_path):
    orders = [
        *[
            order(1, "Old", MONDAY),
            order(1, f"{WIDE}New{NO_BREAK}", TUESDAY),
            order(1, "Undated", None),
        ],
        *[order(2, "Alpha"), order(2, " Zulu"), order(2, None)],
        *[order(None, "\tTabbed "), order(None, "Later in the alphabet")],
        order(3, NO_BREAK),
    ]
    fact_orders = queries.fact_orders(spark, write_shop(tmp_path, orders_raw=orders))
    statuses = dict(fact_orders.select("order_id", "order_status").collect())
    assert statuses == {1: "new", 2: "zulu", None: "\ttabbed", 3: "unknown"}


def test_orphaned_item_does_not_fall_back_to_older_version(spark, tmp_path):
    items = [item(1, 1), item(1, 99, created_at=TUESDAY), item(2, None), item(3, 1)]
    data_dir = write_shop(
        tmp_path, orders_raw=[order(1), order(None)], order_items_raw=items
    )
    assert [
        row.order_item_id for row in queries.fact_order_items(spark, data_dir).collect()
    ] == [3]


def test_order_is_counted_once_per_day_and_once_per_category(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        products_raw=[product(1, "Hats"), product(2, " ")],
        orders_raw=[
            order(1),
            order(2, "Returned"),
            order(3, "Canceled"),
            order(4, created_at=None),
            order(5),
        ],
        order_items_raw=[
            *[
                item(1, 1),
                item(2, 1),
                item(3, 1, product_id=2),
                item(4, 1, product_id=99),
                item(5, 2),
            ],
            *[item(6, 3), item(7, 4), item(8, 5, status="Returned")],
        ],
    )
    day = date(2025, 7, 7)
    expected = [
        (day, "Hats", 2, 3, 30.0),
        (day, "Uncategorized", 1, 1, 10.0),
        (day, None, 1, 1, 10.0),
    ]
    assert_same_rows(
        queries.daily_commerce_metrics(spark, data_dir).collect(),
        [(*row, 2, 50.0) for row in expected],
    )


def test_top_category_breaks_rounded_revenue_ties_by_name_nulls_last(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        products_raw=[product(1, "Hats"), product(2, "Bags")],
        orders_raw=[order(1)],
        order_items_raw=[
            item(1, 1, 1, 0.1),
            item(2, 1, 1, 0.204),
            item(3, 1, 2, 0.295),
            item(4, 1, 99, 0.3),
        ],
    )
    assert queries.daily_top_category(spark, data_dir).collect() == [
        (date(2025, 7, 7), "Bags", 0.295)
    ]
