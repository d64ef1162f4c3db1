"""The seven data quality checks that a built mart must pass before use."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from martwright.operators.reshape import Record, explode_records, union_all

log = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    def __init__(self, names: list[str]):
        super().__init__(f"The mart fails these checks: {', '.join(names)}")
        self.names = names


def evaluate_checks(get_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per check, with the ``observed`` count and an ``ok`` flag.

    ``get_table`` returns a table or view by name. The five fact table checks share a single aggregation by order ID.
    """
    facts = union_all(
        [
            get_table("fact_orders").select(
                "order_id", isnull("order_date").alias("undated")
            ),
            get_table("fact_order_items").select("order_id", lit(True).alias("item")),
        ]
    )
    per_order = facts.groupBy("order_id").agg(
        F.count("undated").alias("orders"),
        count_if("undated").alias("undated"),
        F.count("item").alias("items"),
    )
    is_orphaned = isnull("order_id") | (col("orders") == 0)
    fact_checks = [
        _expect_positive("fact_orders_not_empty", F.sum("orders")),
        _expect_positive("fact_order_items_not_empty", F.sum("items")),
        _expect_zero("order_date_not_null", F.sum("undated")),
        _expect_zero("fact_items_orphaned", F.sum(when(is_orphaned, col("items")))),
        _expect_zero("fact_orders_pk_unique", count_if(col("orders") > 1)),
    ]
    return union_all(
        [
            per_order.agg(explode_records(fact_checks)),
            get_table("daily_commerce_metrics").agg(
                explode_records(
                    [_expect_positive("daily_metrics_not_empty", F.count("*"))]
                )
            ),
            get_table("daily_summary_metrics").agg(
                explode_records(
                    [_expect_positive("daily_summary_not_empty", F.count("*"))]
                )
            ),
        ]
    )


def failed_checks(checks: DataFrame) -> list[str]:
    """Log every check result and return the sorted names of the failed checks."""
    results = checks.collect()
    for result in results:
        log.log(
            logging.INFO if result.ok else logging.ERROR,
            "check measured",
            extra=result.asDict(),
        )
    return sorted(result.check_name for result in results if not result.ok)


def require_passing(checks: DataFrame) -> None:
    """Raise ``ChecksFailed`` listing all failed checks, if there are any."""
    if failed := failed_checks(checks):
        raise ChecksFailed(failed)


def _expect_positive(name: str, count: Column) -> Record:
    observed = coalesce(count, lit(0))
    return {"check_name": name, "observed": observed, "ok": observed > 0}


def _expect_zero(name: str, count: Column) -> Record:
    observed = coalesce(count, lit(0))
    return {"check_name": name, "observed": observed, "ok": observed == 0}
