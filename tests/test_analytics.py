from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from martwright.analytics import queries
from tests.awkward_shop import write_shop
from tests.comparing import assert_matches_reference, run_reference_query

QUERIES = [
    queries.gross_to_net_revenue,
    queries.revenue_by_geography,
    queries.revenue_by_customer_segment,
    queries.distribution_center_margin,
    queries.rolling_daily_metrics,
    queries.category_return_rates,
    queries.top_products_per_category,
    queries.monthly_category_growth,
    queries.product_revenue_pareto,
    queries.customer_rfm,
    queries.cohort_retention,
    queries.dim_users_history,
    queries.orders_with_user_as_of,
    queries.duplicate_account_clusters,
    queries.products_bought_together,
    queries.frequent_category_sets,
    queries.daily_stock_on_hand,
    queries.stock_cover,
    queries.order_status_transitions,
    queries.web_sessions,
    queries.purchase_funnel,
    queries.order_last_touch,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference(spark, shop, query):
    assert_matches_reference(query(spark, shop), query.__name__, shop)


@pytest.mark.parametrize(
    "query", [queries.dim_users_history, queries.orders_with_user_as_of]
)
def test_skewed_user_history_is_complete_across_slices(
    spark, tmp_path, awkward_tables, query
):
    """The synthetic guest account rarely changes city, so long runs of identical versions span slice boundaries."""
    rng = random.Random(5)
    city = "Ely"
    users = list(awkward_tables["users_raw"])
    orders = []
    for hour in range(1500):
        timestamp = datetime(2025, 7, 1) + timedelta(hours=hour)
        city = rng.choice(["Ely", "Rye", None]) if rng.random() < 0.008 else city
        users.append(
            (
                500,
                "Guest",
                None,
                None,
                None,
                None,
                city,
                None,
                None,
                None,
                timestamp,
                None,
                None,
                timestamp,
            )
        )
        orders.append(
            (
                hour,
                500,
                "Complete",
                timestamp - timedelta(minutes=rng.choice([0, 90])),
                1,
                timestamp,
            )
        )
    shop = write_shop(tmp_path, users_raw=users, orders_raw=orders)
    assert_matches_reference(query(spark, shop), query.__name__, shop)


def test_product_pagerank_matches_exact_solution(spark, shop):
    ranked = sorted(queries.product_copurchase_rank(spark, shop).collect())
    index_by_product = {row.product_id: i for i, row in enumerate(ranked)}
    weights = np.zeros((len(ranked), len(ranked)))
    for pair in run_reference_query("products_bought_together", shop):
        index_a = index_by_product[pair["product_a"]]
        index_b = index_by_product[pair["product_b"]]
        weights[index_a, index_b] = weights[index_b, index_a] = pair["pair_orders"]
    coefficients = np.eye(len(ranked)) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(
        coefficients, np.full(len(ranked), 0.15) / len(ranked)
    )
    assert [row.link_count for row in ranked] == list((weights > 0).sum(axis=0))
    assert [row.link_weight for row in ranked] == list(weights.sum(axis=0))
    np.testing.assert_allclose([row.score for row in ranked], exact_scores, rtol=1e-8)
