from __future__ import annotations

from datetime import date

import pytest

from martwright.quality import queries
from martwright.quality.checks import ChecksFailed, evaluate_checks, require_passing
from tests.comparing import assert_matches_reference

QUERIES = [
    queries.duplicate_key_report,
    queries.staging_column_profile,
    queries.orphan_order_items,
    queries.order_anomalies,
    queries.referential_integrity_report,
    queries.default_fill_audit,
    queries.staging_to_mart_reconciliation,
    queries.source_freshness,
    queries.row_count_drift,
    queries.arrival_delays,
    queries.price_outliers,
    queries.spelling_variants,
    queries.stock_sale_mismatches,
]
DAY = date(2025, 7, 1)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference(spark, shop, query):
    assert_matches_reference(query(spark, shop), query.__name__, shop)


def evaluate_sample_checks(spark, orders, item_order_ids, view_rows):
    tables = {
        "fact_orders": spark.createDataFrame(
            orders, "order_id bigint, order_date date"
        ),
        "fact_order_items": spark.createDataFrame(
            [(order_id,) for order_id in item_order_ids], "order_id bigint"
        ),
        "daily_commerce_metrics": spark.range(view_rows),
        "daily_summary_metrics": spark.range(view_rows),
    }
    return evaluate_checks(tables.get)


def test_valid_mart_passes_quality_checks(spark):
    require_passing(
        evaluate_sample_checks(spark, [(1, DAY), (2, DAY)], [1, 1], view_rows=1)
    )


def test_checks_report_observed_row_and_violation_counts(spark):
    orders = [(1, DAY), (1, DAY), (1, None), (None, DAY), (None, None), (2, DAY)]
    observed = dict(
        evaluate_sample_checks(spark, orders, [1, 2, 9, 9, None], view_rows=3)
        .drop("ok")
        .collect()
    )
    assert observed == {
        "fact_orders_not_empty": 6,
        "fact_order_items_not_empty": 5,
        "daily_metrics_not_empty": 3,
        "daily_summary_not_empty": 3,
        "order_date_not_null": 2,
        "fact_items_orphaned": 3,
        "fact_orders_pk_unique": 2,
    }


def test_require_passing_reports_every_failed_check(spark):
    with pytest.raises(ChecksFailed) as exc_info:
        require_passing(evaluate_sample_checks(spark, [(1, None)], [9], view_rows=0))
    expected = [
        "daily_metrics_not_empty",
        "daily_summary_not_empty",
        "fact_items_orphaned",
        "order_date_not_null",
    ]
    assert exc_info.value.names == expected
