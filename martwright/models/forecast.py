"""Daily revenue forecasting by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    dayofweek,
    greatest,
    isnotnull,
    lit,
    median,
    nanvl,
    try_divide,
    when,
    zeroifnull,
)

from martwright.operators.calendar import fill_calendar

SEASON_DAYS = 84
TREND_DAYS = 28


def backtest(
    metrics: DataFrame,
    horizon: int,
    season_days: int = SEASON_DAYS,
    trend_days: int = TREND_DAYS,
) -> DataFrame:
    """Hold out the last ``horizon`` days of the daily category metrics and return forecast and actual revenue.

    The forecast is the product of a shop-wide weekday baseline, a trend factor (recent revenue over baseline) and
    the category's revenue share. Each factor is a median, so promotion days don't distort it, and the first two are
    estimated shop-wide, so they also hold for sparse categories. All windows run over days or categories.

    The baseline and share use the last ``season_days`` before the holdout period, and the trend uses the last
    ``trend_days``. Older data is excluded because it is no longer representative.
    """
    revenues = metrics.select("category", "order_date", "category_revenue")
    by_category = Window.partitionBy("category")
    by_weekday = Window.partitionBy("category", dayofweek("order_date"))
    age = col("age")
    daily_revenue = (
        fill_calendar(revenues, "order_date", ["category"], shared_span=True)
        .withColumn(
            "age",
            datediff(F.max("order_date").over(by_category), "order_date") - horizon,
        )
        .withColumn(
            "seen",
            when(age.between(0, season_days - 1), zeroifnull("category_revenue")),
        )
        .withColumn("total", F.sum("seen").over(Window.partitionBy("order_date")))
        .withColumn(
            "usual",
            coalesce(
                median("total").over(by_weekday), median("total").over(by_category)
            ),
        )
    )
    trend = median(when(age < trend_days, try_divide("total", "usual"))).over(
        by_category
    )
    share = median(try_divide("seen", "total")).over(by_category)
    forecast = nanvl(col("usual") * coalesce(trend, lit(1.0)) * share, lit(0.0))
    fitted = daily_revenue.withColumns(
        {
            "actual_revenue": zeroifnull("category_revenue"),
            "forecast_revenue": greatest(forecast, lit(0.0)),
            "has_history": bool_or((age >= 0) & isnotnull("category_revenue")).over(
                by_category
            ),
        }
    )
    holdout = fitted.where((age < 0) & col("has_history"))
    return holdout.select(
        "category", "order_date", "actual_revenue", "forecast_revenue"
    )
