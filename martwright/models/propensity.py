"""Logistic propensity models for item returns and repeat purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    floor,
    lit,
    log,
    log1p,
    log2,
    when,
    zeroifnull,
)

from martwright.models.logistic import fit_probability
from martwright.operators.joins import lookup_join
from martwright.plans.sales import VALID_ORDER_PREDICATE, is_cancelled, is_returned
from martwright.storage.scratch import materialize

RETURN_FEATURES = ["category", "age_decade", "price_band"]
# Prior strength, in items, for smoothing each feature value's return rate towards the overall rate.
PRIOR_ITEMS = 20

REPEAT_FEATURES = ["log_orders", "momentum", "months_silent", "log_tenure"]
MONTH_DAYS = 30


def predict_return_risk(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    users: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on items ordered before ``cutoff`` and predict the return risk of items ordered on or after it.

    The features are product category, buyer age and sale price. Statuses from ``cutoff`` on are not used in training.
    """
    valid_orders = lookup_join(
        orders.where(VALID_ORDER_PREDICATE), users, "user_id"
    ).select("order_id", "order_date", "age")
    valid_items = lookup_join(
        items.where(~is_cancelled("item_status")), valid_orders, "order_id", "inner"
    )
    item_features = lookup_join(valid_items, products, "product_id").select(
        "order_item_id",
        is_returned().alias("is_returned"),
        (col("order_date") < cutoff).alias("is_past"),
        "category",
        floor(col("age") / 10).cast("string").alias("age_decade"),
        floor(log2("sale_price")).cast("string").alias("price_band"),
    )
    item_features = materialize(item_features.fillna("", RETURN_FEATURES))
    scored = lookup_join(
        item_features.where("NOT is_past"),
        _fit_risk_by_features(item_features),
        RETURN_FEATURES,
    )
    return scored.select("order_item_id", "is_returned", "risk")


def _fit_risk_by_features(item_features: DataFrame) -> DataFrame:
    """Estimate risk per feature combination by regression on features target-encoded as historical log odds."""
    is_past = col("is_past")
    returned = col("is_returned")
    label_aggs = [
        count_if(is_past & returned).alias("hits"),
        count_if(is_past & ~returned).alias("misses"),
    ]
    counts = materialize(item_features.groupBy(RETURN_FEATURES).agg(*label_aggs))
    positives = zeroifnull(F.sum("hits"))
    negatives = zeroifnull(F.sum("misses"))
    base_rate = counts.agg((positives + 1) / (positives + negatives + 2)).first()[0]
    log_odds = log(
        (positives + PRIOR_ITEMS * base_rate)
        / (negatives + PRIOR_ITEMS * (1 - base_rate))
    )

    encoded_names = {feature: f"{feature}_odds" for feature in RETURN_FEATURES}
    encoded = counts
    for feature, encoded_name in encoded_names.items():
        encoded = lookup_join(
            encoded, counts.groupBy(feature).agg(log_odds.alias(encoded_name)), feature
        )
    encoded = materialize(encoded)
    risk = fit_probability(
        encoded, list(encoded_names.values()), fallback=lit(base_rate)
    )
    return encoded.select(*RETURN_FEATURES, risk.alias("risk"))


def predict_repeat_purchase(sold_orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each existing buyer's purchase probability and actual outcome for the month starting at ``cutoff``.

    The model is trained with the cutoff shifted back one month, so no data from ``cutoff`` on leaks into training.
    """
    daily_orders = materialize(
        sold_orders.dropna(subset="user_id").groupBy("user_id", "order_date").count()
    )
    training = _build_buyer_features(daily_orders, add_months(lit(cutoff), -1))
    holdout = _build_buyer_features(daily_orders, lit(cutoff))
    label_aggs = [
        count_if("bought_again").alias("hits"),
        count_if(~col("bought_again")).alias("misses"),
    ]
    counts = materialize(training.groupBy(REPEAT_FEATURES).agg(*label_aggs))
    frequency_baseline = col("past_orders") / (col("past_orders") + 2)
    probability = fit_probability(counts, REPEAT_FEATURES, fallback=frequency_baseline)
    return holdout.select(
        "user_id", "past_orders", "bought_again", probability.alias("probability")
    )


def _build_buyer_features(daily_orders: DataFrame, cutoff: Column) -> DataFrame:
    """Build each buyer's label and features as of the cutoff. ``momentum`` decays orders exponentially with age."""
    is_past = col("order_date") < cutoff
    months_ago = when(is_past, datediff(cutoff, "order_date") / MONTH_DAYS)
    past_orders = F.sum(when(is_past, col("count")))
    buyers = daily_orders.groupBy("user_id").agg(
        past_orders.alias("past_orders"),
        bool_or(~is_past & (col("order_date") < add_months(cutoff, 1))).alias(
            "bought_again"
        ),
        log(past_orders).alias("log_orders"),
        log1p(F.sum(col("count") * exp(-months_ago))).alias("momentum"),
        F.min(months_ago).alias("months_silent"),
        log1p(F.max(months_ago)).alias("log_tenure"),
    )
    return buyers.dropna(subset="past_orders")
