"""Tests for mart load paths other than full refresh: landing files, incremental loads, change log and quality gate."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from martwright.incremental.mart import TABLES, load_mart
from martwright.incremental.queries import REPLAY_CUTOFFS, incremental_mart_refresh
from martwright.jobs.audits import get_mart_status
from martwright.jobs.gate import Gate
from martwright.jobs.queries import gated_mart_publish, landing_to_mart
from martwright.jobs.refresh import open_mart, refresh
from martwright.model import RECEIVED_AT, SHOP
from martwright.plans.dashboard import leader_tile
from martwright.plans.mart import Mart
from martwright.plans.queries import bi_daily_revenue
from martwright.quality.checks import failed_checks, evaluate_checks
from martwright.storage.store import Store
from martwright.storage.warehouse import Namespace, Warehouse
from tests.awkward_shop import write_shop
from tests.comparing import (
    ReadCounter,
    assert_same_rows,
    connect,
    run_reference_query,
    physical_plan,
)
from tests.deliveries import ORDER, ROWS, write_delivery, create_warehouse

FIRST_DAY = date(2025, 7, 1)
SECOND_DAY = date(2025, 7, 2)
SECOND_SALE = {
    "orders": [ORDER | {"order_id": 2, "created_at": "2025-07-02 10:00:00"}],
    "order_items": [
        ROWS["order_items"][0] | {"id": 2, "order_id": 2, "sale_price": 30}
    ],
}


def copy_shop_before(
    shop: str, output_dir, cutoff: datetime | None = None, dated_only: bool = False
) -> str:
    """Copy the staging tables, keeping rows received before the cutoff and optionally dropping undated orders."""
    output_dir.mkdir()
    for source in SHOP.sources.values():
        conditions = [
            (
                f"{RECEIVED_AT} < '{cutoff}'"
                if cutoff and RECEIVED_AT in source.columns
                else "true"
            )
        ]
        conditions += ["created_at IS NOT NULL"] * (
            dated_only and source.name == "orders"
        )
        rows = (
            connect(shop).table(source.staging_table).filter(" AND ".join(conditions))
        )
        rows.write_parquet(str(output_dir / f"{source.staging_table}.parquet"))
    return str(output_dir)


def read_top_categories(warehouse: Warehouse) -> list[tuple]:
    """Reopen the warehouse, as another application would, and return the dashboard's top categories."""
    mart = open_mart(create_warehouse(warehouse.spark, warehouse.location))
    return [
        tuple(row) for row in leader_tile(mart.table("daily_top_category")).collect()
    ]


def test_landing_records_propagate_to_views_and_checks(spark, tmp_path):
    headers = {
        "orders.csv": "order_id,created_at",
        "order_items.csv": "sale_price,id,order_id",
        "notes.csv": "id",
    }
    files = [
        (file_id, FIRST_DAY, name, datetime(2025, 7, 2), headers[name])
        for file_id, name in enumerate(headers)
    ]
    # The last order record and the last two item records are deliberately invalid.
    texts = [
        ["1,2025-07-01 10:00:00", "2,", "3,2025-02-30 10:00:00"],
        ["2.5,1,1", "2.5,1,1", "4,2,1", "n/a,3,1", "1"],
        ["1"],
    ]
    records = [
        (10 * file_id + i, file_id, text)
        for file_id in range(3)
        for i, text in enumerate(texts[file_id])
    ]
    result = landing_to_mart(
        spark, write_shop(tmp_path, landing_files=files, landing_records=records)
    )
    actual = {row.name: row[1:] for row in result.collect()}
    assert (
        result.schema.simpleString()
        == "struct<name:string,observed:bigint,ok:boolean,revenue:double>"
    )
    row_counts = {
        "users_raw": 0,
        "orders_raw": 2,
        "order_items_raw": 3,
        "quarantine": 3,
        "fact_order_items": 2,
    }
    assert len(actual) == 23 and all(
        actual[name] == (count, None, None) for name, count in row_counts.items()
    )
    assert actual["daily_summary_metrics"] == (1, None, 6.5)
    assert {name: row for name, row in actual.items() if row[1] is False} == {
        "order_date_not_null": (1, False, None)
    }


def test_every_landing_record_is_staged_or_quarantined(spark, awkward_shop):
    counts = {
        row.name: row.observed for row in landing_to_mart(spark, awkward_shop).collect()
    }
    file_names = tuple(source.file_name for source in SHOP.sources.values())
    records = connect(awkward_shop).sql(
        f"FROM landing_records JOIN landing_files USING (file_id) WHERE file_name IN {file_names}"
    )
    assert counts["quarantine"] + sum(
        counts[source.staging_table] for source in SHOP.sources.values()
    ) == len(records)
    items = run_reference_query("csv_load_with_quarantine", awkward_shop)
    assert (
        counts["order_items_raw"]
        == sum(row["reject_reason"] is None for row in items)
        > 0
    )


def test_status_does_not_recompute_views_per_metric(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path / "warehouse")
    refresh(warehouse, inputs=write_delivery(tmp_path / "inputs"))
    status = get_mart_status(warehouse)
    assert "Join" not in physical_plan(status)
    actual = {row.name: row[1:] for row in status.collect()}
    assert (
        actual["daily_top_category"]
        == actual["daily_summary_metrics"]
        == (1, None, 12.5)
    )
    assert (
        actual["daily_metrics_not_empty"]
        == actual["daily_summary_not_empty"]
        == (1, True, None)
    )


def test_status_scans_each_fact_table_once_for_row_count_and_checks(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path / "warehouse")
    orders = [
        ORDER,
        ORDER,
        ORDER | {"order_id": None},
        ORDER | {"order_id": 2, "created_at": ""},
    ]
    refresh(warehouse, inputs=write_delivery(tmp_path / "inputs", orders=orders))
    status = get_mart_status(warehouse)
    assert [
        physical_plan(status).count(f"mart.{fact.name}[")
        for fact in SHOP.layer("facts")
    ] == [1, 1]
    actual = {row.name: row[1:] for row in status.collect()}
    assert len(actual) == 15 and actual["fact_orders_not_empty"] == (3, True, None)
    assert (actual["fact_orders"], actual["fact_order_items"]) == (
        (3, None, None),
        (1, None, None),
    )


def test_incremental_load_reads_each_source_once(
    spark, tmp_path, awkward_shop, awkward_tables
):
    def read_with_counter(source):
        return (
            counter.watch(mart.raw(source))
            if RECEIVED_AT in source.columns
            else mart.raw(source)
        )

    warehouse = create_warehouse(spark, tmp_path / "warehouse")
    store = Store(spark, str(tmp_path / "store"))
    mart = Mart.from_folder(spark, awkward_shop)
    counter = ReadCounter(spark)
    load_mart(warehouse, store, mart.raw, REPLAY_CUTOFFS[0])
    load_mart(warehouse, Store(spark, store.location), read_with_counter)
    assert counter.rows == sum(
        len(awkward_tables[name])
        for name in ("users_raw", "orders_raw", "order_items_raw")
    )
    load_mart(warehouse, Store(spark, store.location), mart.raw)
    assert len(list(tmp_path.glob("store/commits/*.json"))) == 2
    for table in TABLES:
        assert_same_rows(
            warehouse.mart.table(table.name).collect(), mart.table(table.name).collect()
        )


def test_incremental_loads_and_full_rebuilds_can_be_interleaved(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path / "the warehouse")
    store = Store(spark, str(tmp_path / "the store"))
    read_raw = Mart.from_folder(spark, warehouse.location).raw
    refresh(warehouse, inputs=write_delivery(tmp_path / "first"))
    load_mart(warehouse, store, read_raw)
    refresh(
        warehouse,
        "load",
        write_delivery(tmp_path / "second", written_at=86_400, **SECOND_SALE),
    )
    load_mart(warehouse, store, read_raw)
    assert read_top_categories(warehouse) == [
        (SECOND_DAY, "Hats", 30.0),
        (FIRST_DAY, "Hats", 12.5),
    ]
    assert bi_daily_revenue(spark, warehouse.location).count() == 2
    assert failed_checks(evaluate_checks(warehouse.mart.table)) == []
    refresh(warehouse, "transform")
    assert (
        warehouse.mart.table("daily_top_category").collect()
        == read_top_categories(warehouse)
        == [(SECOND_DAY, "Hats", 30.0)]
    )


def test_interrupted_publish_resumes_without_rebuilding(spark, tmp_path, monkeypatch):
    def fail_on_order_items(
        namespace, name, query, original_replace=Namespace.replace_by_query
    ):
        if name == "fact_order_items":
            raise OSError("stopped midway")
        original_replace(namespace, name, query)

    warehouse = create_warehouse(spark, tmp_path / "warehouse")
    refresh(warehouse, inputs=write_delivery(tmp_path / "first"))
    refresh(warehouse, "load", write_delivery(tmp_path / "second", **SECOND_SALE))
    candidate = Mart(Mart.from_folder(spark, warehouse.location).raw)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Namespace, "replace_by_query", fail_on_order_items)
        Gate(warehouse).submit(1, candidate)
    Gate(create_warehouse(spark, warehouse.location)).submit(1, candidate)
    assert read_top_categories(warehouse) == [(SECOND_DAY, "Hats", 30.0)]
    assert (
        len(Gate(warehouse).verdicts())
        == len(list(tmp_path.glob("warehouse/gate/builds/*")))
        == 1
    )
