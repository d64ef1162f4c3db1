"""Inventory metrics by distribution center and product. Units with no stocked date, or sold before it, are excluded."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from martwright.functions.money import money_sum, round_to_cents
from martwright.operators.calendar import fill_calendar
from martwright.operators.reshape import explode_records
from martwright.storage.scratch import materialize

CENTER_KEY = "distribution_center_id"
LARGE_COST_THRESHOLD = 1e20


def compute_stock_levels(inventory: DataFrame) -> DataFrame:
    """Compute units received, units sold, and closing stock quantity and value per center and calendar day.

    Each unit produces up to two movements rather than one row per day in stock, and stock levels are running sums of
    the daily totals. Costs are summed as decimals so that a sale exactly offsets its receipt. Costs that do not fit
    in a decimal are tracked separately and affect the stock value only while such a unit is on hand.
    """
    movement_records = [
        {"stock_date": col("stocked_date"), "change": 1},
        {"stock_date": col("sold_date"), "change": -1},
    ]
    movements = (
        _filter_valid_units(inventory)
        .select(CENTER_KEY, "cost", explode_records(movement_records))
        .dropna(subset="stock_date")
    )
    cost, change = col("cost"), col("change")
    is_large_cost = (F.abs(cost) >= LARGE_COST_THRESHOLD) & (F.abs(cost) < math.inf)
    # Spark orders NaN above infinity, so a NaN cost counts as both +inf and -inf, which sum back to NaN.
    delta_exprs = {
        "exact": when(
            F.abs(cost) < LARGE_COST_THRESHOLD, (change * cost).cast("decimal(38, 6)")
        ),
        "huge": when(is_large_cost, change * cost),
        "huge_units": when(is_large_cost, change),
        "above_all": when(cost >= math.inf, change),
        "below_all": when(-cost >= math.inf, change),
    }
    daily_totals = movements.groupBy(CENTER_KEY, "stock_date").agg(
        count_if(change > 0).alias("units_in"),
        count_if(change < 0).alias("units_out"),
        *(F.sum(expr).alias(name) for name, expr in delta_exprs.items()),
    )
    gap_filled = fill_calendar(
        daily_totals, "stock_date", [CENTER_KEY], shared_span=True
    ).fillna(0, ["units_in", "units_out"])
    running_window = Window.partitionBy(CENTER_KEY).orderBy("stock_date")
    balances = {name: F.sum(name).over(running_window) for name in delta_exprs}
    overflow_values = {
        "huge_units": balances["huge"],
        "above_all": math.inf,
        "below_all": -math.inf,
    }
    overflow_total = sum(
        when(balances[name] > 0, value).otherwise(0.0)
        for name, value in overflow_values.items()
    )
    return gap_filled.withColumns(
        {
            "units_on_hand": F.sum(col("units_in") - col("units_out")).over(
                running_window
            ),
            "stock_value": zeroifnull(round_to_cents(balances["exact"]).cast("double"))
            + overflow_total,
        }
    ).drop(*delta_exprs)


def compute_stock_cover(inventory: DataFrame, lookback_days: int) -> DataFrame:
    """Compute stock and days of cover per product as of the last movement date, using ``lookback_days`` of sales."""
    inventory = materialize(
        _filter_valid_units(inventory).select(
            "product_id", "cost", "stocked_date", "sold_date"
        )
    )
    as_of_date = lit(
        inventory.agg(F.max(greatest("stocked_date", "sold_date"))).first()[0]
    ).cast("date")
    is_on_hand = isnull("sold_date")
    product_stock = inventory.groupBy("product_id").agg(
        count_if(is_on_hand).alias("units_on_hand"),
        money_sum("cost", where=is_on_hand).alias("stock_value"),
        F.max(when(is_on_hand, datediff(as_of_date, "stocked_date"))).alias(
            "oldest_unit_days"
        ),
        count_if(datediff(as_of_date, "sold_date") < lookback_days).alias(
            "recent_units_sold"
        ),
    )
    return product_stock.withColumn(
        "days_of_cover",
        try_divide(col("units_on_hand") * lookback_days, "recent_units_sold"),
    )


def _filter_valid_units(inventory: DataFrame) -> DataFrame:
    return inventory.where(col("stocked_date") <= coalesce("sold_date", "stocked_date"))
