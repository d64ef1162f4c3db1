"""Daily monitoring of source freshness, volume and completeness.

Window functions here run on aggregates with one row per source and day, never on the staged rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from martwright.functions.times import interval_literal
from martwright.operators.calendar import fill_calendar
from martwright.operators.reshape import explode_records, union_all

LATENESS_THRESHOLD = timedelta(hours=24)
BASELINE_DAYS = 7
DRIFT_FACTOR = 2
# Immediate, 1 hour, 6 hours, 1 day, 3 days, 1 week, 1 month and 1 quarter.
WAIT_HOURS = [0, 1, 6, 24, 72, 168, 720, 2160]


def is_late() -> Column:
    return col("received_at") > col("created_at") + interval_literal(LATENESS_THRESHOLD)


def freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Count received and late rows per source and day. A day is stale if the latest ``created_at`` so far predates it."""
    daily = _aggregate_by_load_date(
        tables,
        count("*").alias("rows_received"),
        count_if(is_late()).alias("late_rows"),
        F.max("created_at").alias("newest_created_at"),
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("load_date")
    is_stale = coalesce(
        col("newest_created_at").cast("date") < col("load_date"), lit(True)
    )
    return daily.withColumn(
        "newest_created_at", F.max("newest_created_at").over(cumulative_window)
    ).withColumn("stale", is_stale)


def volume_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """Compare each source's daily row count with its prior 7-day average, alerting below half or above double."""
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    has_full_baseline = count("*").over(baseline_window) == BASELINE_DAYS
    daily = _aggregate_by_load_date(tables, count("*").alias("row_count"))
    daily = daily.withColumn(
        "baseline", when(has_full_baseline, avg("row_count").over(baseline_window))
    )
    row_count = col("row_count")
    baseline = col("baseline")
    alert = when(row_count < baseline / DRIFT_FACTOR, "low").when(
        row_count > baseline * DRIFT_FACTOR, "high"
    )
    return daily.withColumns({"ratio": try_divide(row_count, baseline), "alert": alert})


def completeness_by_wait(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows per source that arrived within each of ``WAIT_HOURS`` of creation, ignoring null ``created_at``.

    This shows how long late-arriving data keeps changing a day's metrics, and therefore when a period can be closed.
    """
    wait_records = []
    for hours in WAIT_HOURS:
        arrived_count = count_if(
            col("delay") <= interval_literal(timedelta(hours=hours))
        )
        wait_records.append(
            {
                "wait_hours": hours,
                "arrived_rows": arrived_count,
                "pending_rows": count("*") - arrived_count,
            }
        )
    delays = (
        _union_arrivals(tables)
        .dropna(subset="created_at")
        .withColumn("delay", expr("received_at - created_at"))
    )
    counts = delays.groupBy("table_name").agg(explode_records(wait_records))
    return counts.withColumn(
        "completeness", expr("arrived_rows / (arrived_rows + pending_rows)")
    )


def _union_arrivals(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), "created_at", "received_at")
        for name, df in tables.items()
    )


def _aggregate_by_load_date(
    tables: dict[str, DataFrame], *measures: Column
) -> DataFrame:
    daily = (
        _union_arrivals(tables)
        .groupBy("table_name", col("received_at").cast("date").alias("load_date"))
        .agg(*measures)
    )
    return fill_calendar(daily, "load_date", ["table_name"]).fillna(0)
