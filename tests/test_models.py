"""Compare the models with simple baselines on held-out data, and validate their output on edge-case and empty data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from martwright.models import queries
from martwright.models.forecast import backtest
from martwright.models.labels import suggest_categories
from martwright.models.propensity import predict_repeat_purchase, predict_return_risk
from martwright.models.segments import cluster_buyers
from martwright.plans.mart import Mart
from tests.comparing import assert_same_rows, run_reference_query

NOVEMBER = date(2025, 11, 1)
DECEMBER = date(2025, 12, 1)


def area_under_curve(labels: list[bool], scores: list[float]) -> float:
    ranks = pd.Series(scores).rank()[labels]
    n_positive = sum(labels)
    return (
        (ranks.sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(labels) - n_positive)
    )


def most_frequent(values: list[str]) -> str:
    return min(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))[0]


def test_return_risk_is_competitive_with_category_rate_baseline(
    spark, shop, sample_shop
):
    orders = {row["order_id"]: row for row in run_reference_query("fact_orders", shop)}
    categories = {
        row["product_id"]: row["category"]
        for row in run_reference_query("dim_products", shop)
    } | {None: None}
    train_labels, holdout = defaultdict(list), {}
    for item in run_reference_query("fact_order_items", shop):
        order = orders[item["order_id"]]
        category = categories.get(item["product_id"])
        if order["order_date"] and not {order["order_status"], item["item_status"]} & {
            "cancelled",
            "canceled",
        }:
            if order["order_date"] < NOVEMBER:
                train_labels[category].append(item["item_status"] == "returned")
            else:
                holdout[item["order_item_id"]] = (
                    item["item_status"] == "returned",
                    category,
                )

    rows = queries.return_risk_model(spark, shop).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(item_id, returned) for item_id, (returned, _) in holdout.items()],
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    if shop == sample_shop:
        base_rate = np.mean(sum(train_labels.values(), []))
        labels = [row.is_returned for row in rows]
        risks = [row.risk for row in rows]
        baseline = [
            np.mean(train_labels.get(holdout[row.order_item_id][1], base_rate))
            for row in rows
        ]
        assert (
            area_under_curve(labels, risks) >= area_under_curve(labels, baseline) - 0.01
        )
        assert np.mean(risks) == pytest.approx(base_rate, abs=0.02)


def test_holdout_returns_do_not_leak_into_return_risk(spark, awkward_shop):
    mart = Mart.from_folder(spark, awkward_shop)
    holdout_ids = [
        row.order_id
        for row in mart.orders.where(col("order_date") >= NOVEMBER).collect()
    ]
    flipped_status = when(
        col("order_id").isin(holdout_ids) & (col("item_status") == "complete"),
        "returned",
    )
    risks = [
        dict(
            predict_return_risk(mart.orders, items, mart.products, mart.users, NOVEMBER)
            .drop("is_returned")
            .collect()
        )
        for items in (
            mart.items,
            mart.items.withColumn(
                "item_status", flipped_status.otherwise(col("item_status"))
            ),
        )
    ]
    assert risks[0] == pytest.approx(risks[1])


def test_repeat_purchase_model_beats_order_count_baseline(spark, shop, sample_shop):
    past_orders = defaultdict(set)
    holdout_buyers = set()
    for line in run_reference_query("sold_lines", shop):
        if line["user_id"] is not None and line["order_date"] < DECEMBER:
            past_orders[line["user_id"]].add(line["order_id"])
        elif line["order_date"].replace(day=1) == DECEMBER:
            holdout_buyers.add(line["user_id"])

    rows = queries.repeat_purchase_model(spark, shop).collect()
    expected = [
        (user, len(orders), user in holdout_buyers)
        for user, orders in past_orders.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    if shop == sample_shop:
        _, order_counts, labels, probabilities = map(list, zip(*rows))
        assert (
            area_under_curve(labels, probabilities)
            >= area_under_curve(labels, order_counts) + 0.05
        )


def test_holdout_sales_do_not_leak_into_repeat_purchase_probability(spark, sample_shop):
    sold_orders = Mart.from_folder(spark, sample_shop).sold_orders
    probabilities = [
        dict(
            predict_repeat_purchase(orders, DECEMBER)
            .select("user_id", "probability")
            .collect()
        )
        for orders in (sold_orders, sold_orders.where(col("order_date") < DECEMBER))
    ]
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_customer_clusters_are_compact(spark, shop, sample_shop):
    buyers = sorted(
        run_reference_query("customer_rfm", shop), key=lambda buyer: buyer["user_id"]
    )
    rows = sorted(queries.customer_clusters(spark, shop).collect())
    assert [row.user_id for row in rows] == [buyer["user_id"] for buyer in buyers]
    if not rows:
        return
    log_rfm = np.log1p(
        pd.DataFrame(buyers)[["recency_days", "frequency", "monetary"]]
        .clip(lower=0)
        .to_numpy()
    )
    points = pd.DataFrame([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    np.testing.assert_allclose(
        points, (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0), atol=1e-9
    )
    if shop == sample_shop:
        centroids = points.groupby(segments).mean()
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        nearest_centroid = (
            ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        assert (nearest_centroid == segments).mean() >= 0.98
        m_scores = np.array([buyer["m_score"] for buyer in buyers])
        inertia = [
            ((points - points.groupby(by).transform("mean")) ** 2).sum().sum()
            for by in (segments, m_scores)
        ]
        assert inertia[0] <= 0.8 * inertia[1]


def test_non_finite_amounts_are_imputed_with_mean(spark):
    amounts = [0.0, 99.0, float("nan"), float("inf")]
    schema = "user_id bigint, recency_days int, frequency bigint, monetary double"
    buyers = spark.createDataFrame(
        [(user_id, 5, 1, amount) for user_id, amount in enumerate(amounts)], schema
    )
    assert [
        row.monetary_z for row in sorted(cluster_buyers(buyers, 2).collect())
    ] == pytest.approx([-1, 1, 0, 0])


def test_recommendations_are_unpurchased_personalized_and_beat_popularity_baseline(
    spark, shop, sample_shop
):
    past_purchases = defaultdict(set)
    holdout = defaultdict(set)
    for line in run_reference_query("sold_items", shop):
        if line["user_id"] is not None and line["category"]:
            (past_purchases if line["order_date"] < DECEMBER else holdout)[
                line["user_id"]
            ].add(line["product_id"])
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, shop).collect()):
        recommendations[row.user_id].append(row)

    assert set(recommendations) <= set(past_purchases)
    metrics = Counter()
    for user, products in past_purchases.items():
        candidates = buyer_counts.keys() - products
        recommended_ids = {row.product_id for row in recommendations[user]}
        assert recommended_ids <= candidates and len(recommended_ids) == min(
            10, len(candidates)
        )
        assert [row.rank_no for row in recommendations[user]] == list(
            range(1, len(recommended_ids) + 1)
        )
        assert recommendations[user] == sorted(
            recommendations[user], key=lambda row: -row.score
        )
        baseline = set(
            islice(
                (product for product in popular_products if product not in products), 10
            )
        )
        metrics["hits"] += bool(recommended_ids & holdout[user])
        metrics["baseline hits"] += bool(baseline & holdout[user])
        metrics["personal"] += recommended_ids != baseline
    if shop == sample_shop:
        assert (
            metrics["hits"] >= 1.2 * metrics["baseline hits"]
            and metrics["personal"] >= len(past_purchases) / 2
        )


def test_forecast_beats_trailing_mean_baseline(spark, shop, sample_shop):
    metrics = run_reference_query("daily_commerce_metrics", shop)
    revenue = Counter(
        {
            (row["category"], row["order_date"]): row["category_revenue"]
            for row in metrics
        }
    )
    last_day = max((day for _, day in revenue), default=DECEMBER)
    days = [last_day - timedelta(offset) for offset in range(42)]
    categories = {category for category, day in revenue if day <= days[14]}

    rows = queries.category_revenue_forecast(spark, shop).collect()
    expected = [
        (category, day, float(revenue[category, day]))
        for category in categories
        for day in days[:14]
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast_revenue < float("inf") for row in rows)
    if shop == sample_shop:
        means = {
            category: np.mean([revenue[category, day] for day in days[14:]])
            for category in categories
        }
        baseline_error = sum(
            abs(row.actual_revenue - means[row.category]) for row in rows
        )
        assert (
            sum(abs(row.actual_revenue - row.forecast_revenue) for row in rows)
            <= 0.95 * baseline_error
        )


def test_forecast_captures_weekly_seasonality_and_ignores_spikes_and_holdout(spark):
    days = [NOVEMBER + timedelta(offset) for offset in range(70)]
    seasonal = {day: 200.0 if day.weekday() >= 5 else 100.0 for day in days}
    actual = seasonal | dict.fromkeys([days[50], *days[56:]], 9000.0)
    schema = "category string, order_date date, category_revenue double"
    forecast = backtest(
        spark.createDataFrame([(None, *entry) for entry in actual.items()], schema),
        horizon=14,
    )
    assert dict(forecast.select("order_date", "forecast_revenue").collect()) == {
        d: seasonal[d] for d in days[56:]
    }


def test_suggested_categories_beat_brand_majority_baseline(spark, shop, sample_shop):
    products = {
        row["product_id"]: row
        for row in run_reference_query("dim_products", shop)
        if row["product_id"] is not None
    }
    rows = queries.uncategorized_product_labels(spark, shop).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, product["category"]) for key, product in products.items()],
    )
    assert all(
        (row.data_split == "unlabelled") == (row.category == "Uncategorized")
        for row in rows
    )
    train, test = (
        [row for row in rows if row.data_split == split] for split in ("train", "test")
    )
    assert {row.suggested_category for row in rows} <= {row.category for row in train}
    if shop == sample_shop:
        assert 0.12 <= len(test) / len(train + test) <= 0.28
        labels_by_brand = defaultdict(list)
        for row in train:
            labels_by_brand[products[row.product_id]["brand"]].append(row.category)
        train_labels = [row.category for row in train]
        baseline = [
            most_frequent(
                labels_by_brand.get(products[row.product_id]["brand"], train_labels)
            )
            for row in test
        ]
        baseline_hits = sum(
            prediction == row.category for prediction, row in zip(baseline, test)
        )
        assert (
            sum(row.suggested_category == row.category for row in test)
            >= 1.1 * baseline_hits
        )


def test_suggest_categories_handles_high_cardinality_brands(spark):
    products = spark.range(400_000).selectExpr(
        "id AS product_id",
        "'Shirt' AS product_name",
        "concat('category ', id div 4 % 5) AS category",
        "string(id div 4) AS brand",
        "'Men' AS department",
        "10D AS retail_price",
    )
    holdout = suggest_categories(products).where("data_split = 'test'")
    assert (
        holdout.selectExpr("avg(int(suggested_category = category))").first()[0] > 0.99
    )
