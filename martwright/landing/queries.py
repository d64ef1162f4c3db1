"""Reports and trial loads on the ``landing_files`` and ``landing_records`` tables in a staging folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.landing import audits, loads
from martwright.model import SHOP
from martwright.operators.reshape import union_all
from martwright.sources.staged import read_table
from martwright.storage.warehouse import Warehouse


def csv_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the valid and malformed records in each delivered file."""
    return audits.audit_record_validity(*_read_landing_zone(spark, folder))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many records in each file are new, duplicated within the file, or duplicated from earlier files."""
    return audits.audit_duplicate_records(*_read_landing_zone(spark, folder))


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each delivered file from all of its records."""
    return audits.infer_column_types(*_read_landing_zone(spark, folder))


def source_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each delivered file has the columns and types required by its source contract."""
    return audits.check_required_columns(*_read_landing_zone(spark, folder))


def csv_load_with_quarantine(
    spark: SparkSession, folder: str, source: str = "order_items"
) -> DataFrame:
    """Load a source's files into a typed table, quarantine invalid records, and return each record's outcome."""
    staging = Warehouse.temporary(spark).staging
    accepted, rejected = loads.load_with_quarantine(
        *_read_landing_zone(spark, folder), SHOP.source(source), staging
    )
    return union_all([rejected.drop("record_text"), accepted])


def schema_evolution_load(
    spark: SparkSession, folder: str, source: str = "users"
) -> DataFrame:
    """Load a source's files into one table with a merged schema, and return the history of each column."""
    files, records = _read_landing_zone(spark, folder)
    table = loads.load_all_columns(
        files, records, SHOP.source(source), Warehouse.temporary(spark).staging
    )
    return loads.build_column_history(
        loads.get_column_deliveries(files, SHOP.source(source)), table
    )


def _read_landing_zone(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "landing_files"), read_table(
        spark, folder, "landing_records"
    )
