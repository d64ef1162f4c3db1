"""Train and apply the models on a folder of staging tables. Each trains only on data from before its cutoff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.analytics.customers import compute_rfm_metrics
from martwright.models.forecast import SEASON_DAYS, backtest
from martwright.models.labels import suggest_categories
from martwright.models.propensity import predict_repeat_purchase, predict_return_risk
from martwright.models.recommendations import recommend
from martwright.models.segments import cluster_buyers
from martwright.plans.mart import Mart


def return_risk_model(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 11, 1)
) -> DataFrame:
    """Predict return risk for every item ordered on or after the cutoff, alongside the actual outcome."""
    mart = Mart.from_folder(spark, folder)
    return predict_return_risk(
        mart.orders, mart.items, mart.products, mart.users, cutoff
    )


def repeat_purchase_model(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 12, 1)
) -> DataFrame:
    """Return each existing buyer's purchase probability and actual outcome for the month starting at the cutoff."""
    return predict_repeat_purchase(Mart.from_folder(spark, folder).sold_orders, cutoff)


def customer_clusters(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM)."""
    return cluster_buyers(
        compute_rfm_metrics(Mart.from_folder(spark, folder).sold_orders), count
    )


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 12, 1), count: int = 10
) -> DataFrame:
    """Recommend the most likely next products for each buyer with a purchase before the cutoff."""
    mart = Mart.from_folder(spark, folder)
    return recommend(
        mart.sold_lines.where(col("order_date") < cutoff), mart.products, count
    )


def category_revenue_forecast(
    spark: SparkSession, folder: str, horizon: int = 14, season_days: int = SEASON_DAYS
) -> DataFrame:
    """Backtest category revenue forecasts on the last ``horizon`` days, using the preceding ``season_days``."""
    return backtest(
        Mart.from_folder(spark, folder).table("daily_commerce_metrics"),
        horizon,
        season_days,
    )


def uncategorized_product_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for every product, using a model trained on labelled products."""
    return suggest_categories(Mart.from_folder(spark, folder).products)
