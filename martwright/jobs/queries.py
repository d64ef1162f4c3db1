"""Trial builds: each runs a job on a folder of staged tables, writes to scratch storage and reports on the output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.functions.money import money_sum
from martwright.jobs import audits
from martwright.jobs.gate import Gate
from martwright.jobs.partitioned_facts import (
    compute_partition_totals,
    write_facts_by_date,
)
from martwright.jobs.refresh import build_tables, publish_views, refresh
from martwright.jobs.sample import count_rows_per_user, write_sample
from martwright.landing.loads import stage_landed_records
from martwright.model import SHOP, Table
from martwright.operators.reshape import union_all
from martwright.plans.mart import Mart
from martwright.plans.views import COMMERCE_METRICS
from martwright.quality.checks import evaluate_checks
from martwright.sources.staged import read_table, table_path
from martwright.storage.scratch import scratch_folder
from martwright.storage.warehouse import Warehouse

DIMENSIONS = SHOP.layer("dimensions")
FACTS = SHOP.layer("facts")
GATE_REPORT_SCHEMA = (
    "build_no int, published boolean, failed_checks string, live_build_no int, user_count bigint, order_count bigint, "
    "item_count bigint, revenue double"
)


def transform_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build dimensions, facts and views from staging, and list the eight objects with their row counts."""
    warehouse = _create_temp_warehouse(spark, folder, DIMENSIONS + FACTS)
    refresh(warehouse, "transform")
    return audits.get_mart_inventory(warehouse, DIMENSIONS + FACTS)


def transform_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Build only the dimensions, and report their staged rows, stored rows and null keys."""
    warehouse = _create_temp_warehouse(spark, folder, DIMENSIONS)
    refresh(warehouse, "transform_dims")
    return audits.audit_keys(warehouse, DIMENSIONS)


def transform_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build only the facts, orders first, and report their staged rows, stored rows, orders and units."""
    warehouse = _create_temp_warehouse(spark, folder, FACTS)
    refresh(warehouse, "transform_facts")
    return audits.audit_facts(warehouse, FACTS)


def transform_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reporting views over a stored mart, and report the row count, date range and revenue of each."""
    return audits.audit_views(_build_reporting_mart(spark, folder))


def run_dq_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the seven data quality checks on a stored mart. Failures are returned as rows rather than raised."""
    return evaluate_checks(_build_reporting_mart(spark, folder).mart.table)


def landing_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the landed files, quarantine invalid records, build the mart, and report row counts and check results."""
    warehouse = Warehouse.temporary(spark)
    files, records = (
        read_table(spark, folder, name) for name in ("landing_files", "landing_records")
    )
    staged_counts = stage_landed_records(
        files, records, SHOP.sources.values(), warehouse.staging
    )
    refresh(warehouse, "transform")
    return union_all(
        [
            audits.count_table_rows(warehouse.staging, staged_counts),
            audits.get_mart_status(warehouse),
        ]
    )


def gated_mart_publish(
    spark: SparkSession, folder: str, first_built_at: datetime = datetime(2025, 12, 1)
) -> DataFrame:
    """Submit three builds to the quality gate, and report the result and live mart metrics after each.

    The builds are an early snapshot without undated orders, a build of all rows, and a full one without undated orders.
    """
    full_mart = Mart.from_folder(spark, folder)
    gate = Gate(Warehouse.temporary(spark))
    dated_mart = Mart(
        lambda source: full_mart.raw(source).dropna(
            subset=["created_at"] if source.name == "orders" else []
        )
    )
    reports = []
    for build_no, mart in enumerate(
        [dated_mart.as_received_before(first_built_at), full_mart, dated_mart], start=1
    ):
        failed_checks = gate.submit(build_no, mart).failed_checks
        reports.append(
            (
                build_no,
                not failed_checks,
                ", ".join(failed_checks),
                *_get_live_metrics(gate),
            )
        )
    return spark.createDataFrame(reports, GATE_REPORT_SCHEMA)


def partitioned_fact_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write both facts partitioned by order date, and report the totals per partition."""
    mart = Mart.from_folder(spark, folder)
    return compute_partition_totals(
        *write_facts_by_date(mart.orders, mart.items, scratch_folder(spark, "facts"))
    )


def dev_mart_sample(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Write a deterministic sample of users with all their orders and items, and report the counts per user."""
    mart = Mart.from_folder(spark, folder)
    target = Warehouse.temporary(spark).mart
    write_sample(mart.users, mart.orders, mart.items, target, fraction, seed)
    return count_rows_per_user(target)


def _get_live_metrics(gate: Gate) -> list:
    if not (live_build := gate.live()):
        return [None] * 5
    reader = gate.warehouse.mart.table
    row_counts = [
        reader(name).count()
        for name in ("dim_users", "fact_orders", "fact_order_items")
    ]
    return [
        live_build.build_no,
        *row_counts,
        reader("daily_summary_metrics").agg(money_sum("daily_revenue")).first()[0],
    ]


def _create_temp_warehouse(
    spark: SparkSession, folder: str, tables: list[Table]
) -> Warehouse:
    """Create a temporary warehouse, linking the staging tables that ``tables`` need to the files in ``folder``."""
    warehouse = Warehouse.temporary(spark)
    warehouse.staging.create()
    for table in tables:
        name = table.source.staging_table
        warehouse.staging.link_table(
            name,
            table_path(spark, folder, name),
            StructType.fromDDL(table.source.schema),
        )
    return warehouse


def _build_reporting_mart(spark: SparkSession, folder: str) -> Warehouse:
    tables = [SHOP.tables[name] for name in COMMERCE_METRICS.reads]
    warehouse = _create_temp_warehouse(spark, folder, tables)
    build_tables(warehouse, tables)
    publish_views(warehouse)
    return warehouse
