"""Customer analytics: RFM (recency, frequency, monetary) scoring and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    months_between,
    sequence,
    when,
    zeroifnull,
)

from martwright.functions.money import money_sum, round_to_cents
from martwright.functions.times import month_start
from martwright.operators.reshape import explode_records
from martwright.operators.running import PrecedingSum, with_running
from martwright.storage.scratch import materialize

MAX_RFM_SCORE = 5


def compute_rfm_metrics(sold_orders: DataFrame) -> DataFrame:
    """Compute each buyer's recency (in days, relative to the latest order overall), order count and total spend."""
    buyers = sold_orders.groupBy("user_id").agg(
        F.max("order_date").alias("last_date"),
        count("*").alias("frequency"),
        round_to_cents(money_sum("revenue")).alias("monetary"),
    )
    buyers = materialize(buyers)
    recency = datediff(buyers.agg(F.max("last_date")).scalar(), "last_date")
    return buyers.dropna(subset="user_id").select(
        "user_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def compute_rfm_scores(sold_orders: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on each RFM metric, based on the fraction of buyers with a strictly worse value."""
    buyers = compute_rfm_metrics(sold_orders)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in sorted(
        _compute_score_thresholds(buyers, metrics).collect()
    ):
        scores[name] = when(metrics[name] >= threshold, score).otherwise(scores[name])
    return buyers.withColumns(scores)


def _compute_score_thresholds(
    buyers: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    """Return the minimum value for each metric and score (at most 15 rows).

    Only distinct values are ranked, so the many one-time buyers collapse to one row and buyer rows are never sorted.
    """
    metric_values = buyers.select(
        explode_records(
            {"name": name, "merit": metric} for name, metric in metrics.items()
        )
    )
    value_counts = metric_values.groupBy("name", "merit").count()
    ranked = with_running(
        value_counts, ["name"], ["merit"], worse=PrecedingSum(col("count"))
    )
    score = 1 + floor(MAX_RFM_SCORE * col("worse") / buyers.agg(count("*")).scalar())
    return (
        ranked.withColumn("score", score).groupBy("name", "score").agg(F.min("merit"))
    )


def compute_monthly_cohorts(sold_orders: DataFrame) -> DataFrame:
    """Compute monthly active buyers, retention and revenue for cohorts defined by month of first purchase."""
    user_months = (
        sold_orders.dropna(subset="user_id")
        .groupBy("user_id", month_start("order_date").alias("month"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    activity = materialize(
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_users"), money_sum("revenue").alias("revenue"))
    )
    last_offset = months_between(
        activity.agg(F.max("month")).scalar(), "cohort_month"
    ).cast("int")
    cohort_spine = (
        activity.where(col("month") == col("cohort_month"))
        .select(
            "cohort_month",
            col("active_users").alias("cohort_size"),
            last_offset.alias("last_offset"),
        )
        .withColumn("month_offset", explode(sequence(lit(0), "last_offset")))
        .withColumn("month", add_months("cohort_month", "month_offset"))
    )
    return cohort_spine.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        zeroifnull("active_users").alias("active_users"),
        (zeroifnull("active_users") / col("cohort_size")).alias("retention"),
        zeroifnull("revenue").alias("revenue"),
    )
