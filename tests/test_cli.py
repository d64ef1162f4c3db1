from __future__ import annotations

import json
from datetime import date, datetime
from uuid import uuid4

import pytest

from martwright.cli import main as cli
from martwright.incremental.metrics import METRICS
from martwright.model import Model
from martwright.storage.store import Store
from tests.awkward_shop import write_table
from tests.comparing import assert_matches_reference
from tests.deliveries import ORDER, ROWS, write_delivery


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner for one warehouse. Each call uses a unique namespace prefix to simulate a new application."""
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    return lambda *args: cli.main(
        [
            "--warehouse",
            str(tmp_path / "built"),
            "--prefix",
            f"cli{uuid4().hex}_",
            *args,
        ]
    )


def read_log_records(capsys) -> list[dict]:
    return [
        json.loads(line)
        for line in capsys.readouterr().err.splitlines()
        if line.startswith('{"at"')
    ]


def test_daily_run_logs_row_counts_and_populates_dashboard(run, tmp_path, capsys):
    assert run("daily", "--inputs", write_delivery(tmp_path / "inputs")) == 0
    row_counts = {
        record["table"].split(".")[1]: record["rows"]
        for record in read_log_records(capsys)
        if "table" in record
    }
    assert (
        len(row_counts) == 12
        and row_counts["fact_orders"] == 1
        and row_counts["events_raw"] == 0
    )
    assert run("dashboard") == 0
    assert "Hats" in capsys.readouterr().out


def test_failures_are_logged_and_exit_nonzero(run, tmp_path, capsys):
    assert run("refresh", "--inputs", str(tmp_path)) == 1
    assert "users.csv, orders.csv" in read_log_records(capsys)[-1]["event"]
    assert (
        run(
            "refresh",
            "--inputs",
            write_delivery(tmp_path / "inputs", orders=[ORDER, {"order_id": 2}]),
        )
        == 0
    )
    assert run("check") == 1
    assert (
        read_log_records(capsys)[-1]["event"]
        == "The mart fails these checks: order_date_not_null"
    )


def test_report_accepts_parameters_as_options_and_writes_full_result(
    run, spark, tmp_path
):
    items = [
        *ROWS["order_items"],
        {"id": 2, "order_id": 1, "product_id": 2, "sale_price": 20},
    ]
    products = [
        {"id": product_id, "name": f"Hat {product_id}", "category": "Hats"}
        for product_id in (1, 2)
    ]
    run(
        "refresh",
        "--inputs",
        write_delivery(tmp_path / "inputs", order_items=items, products=products),
    )
    assert (
        run(
            "report",
            "top_products_per_category",
            "--count",
            "1",
            "--output",
            str(tmp_path / "top"),
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).collect() == [
        (date(2025, 7, 1), "Hats", 1, 2, "Hat 2", 1, 20.0)
    ]


def test_mart_can_be_exported_and_sampled(run, tmp_path):
    run("build", "--inputs", write_delivery(tmp_path / "inputs"))
    assert run("export", str(tmp_path / "facts")) == 0
    assert len(list(tmp_path.glob("facts/*/order_date=2025-07-01"))) == 2
    assert (
        run(
            "sample",
            str(tmp_path / "dev"),
            "--fraction",
            "1",
            "--target-prefix",
            "cli_sample_",
        )
        == 0
    )
    assert {path.name for path in tmp_path.glob("dev/mart/*")} == {
        "dim_users",
        "fact_orders",
        "fact_order_items",
    }


def test_backfill_applies_corrected_category_to_incremental_metrics(
    run, spark, tmp_path, capsys
):
    run("refresh", "--step", "load", "--inputs", write_delivery(tmp_path / "first"))
    assert run("increment", "daily_metrics") == 0
    assert "Hats" in capsys.readouterr().out
    corrected_inputs = write_delivery(
        tmp_path / "second", products=[{"id": 1, "category": "Caps"}]
    )
    run(
        "refresh",
        "--step",
        "load_table",
        "--source",
        "products",
        "--inputs",
        corrected_inputs,
    )
    assert run("backfill", "2025-07-01", "2025-07-31") == 0
    metrics_df = Store(
        spark, str(tmp_path / "built" / "increments" / "daily_metrics")
    ).read(METRICS)
    assert [row.category for row in metrics_df.collect()] == ["Caps"]


def test_incremental_mart_passes_checks_and_failing_build_is_not_published(
    run, tmp_path, capsys
):
    run("refresh", "--step", "load", "--inputs", write_delivery(tmp_path / "first"))
    assert (run("increment", "mart"), run("check")) == (0, 0)
    run(
        "refresh",
        "--step",
        "load",
        "--inputs",
        write_delivery(tmp_path / "second", orders=[]),
    )
    assert (run("publish", "1"), run("dashboard")) == (1, 0)
    assert "Hats" in capsys.readouterr().out


def test_stream_resumes_from_previous_run(run, spark, tmp_path):
    staged_dir = tmp_path / "staged"
    for day, status in enumerate(["Processing", "Shipped"], start=1):
        timestamp = datetime(2025, 7, day)
        write_table(
            staged_dir,
            "orders_raw",
            [(1, 1, status, timestamp, 1, timestamp)],
            f"{day}.parquet",
        )
        output_args = ["--output", str(tmp_path / status), "--output-format", "csv"]
        assert (
            run("stream", "fact_orders", "--staged", str(staged_dir), *output_args) == 0
        )
    fact_df = spark.read.csv(str(tmp_path / "Shipped"), header=True)
    assert fact_df.select("order_status", "rows_seen").collect() == [("shipped", "2")]


def test_help_includes_report_descriptions(run, capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    assert "One cleaned row per web event" in capsys.readouterr().out


def test_describe_infers_loadable_schema_from_all_rows(run, tmp_path, capsys):
    lines = [
        "ID,Zip,Rate,Seen,Open,Note",
        *["1,12345,2,2025-07-01 10:00:00+03:00,true,"] * 500,
        "2,01234,2.5,,FALSE,",
    ]
    (tmp_path / "shops.csv").write_text("\n".join(lines))
    assert run("describe", str(tmp_path / "shops.csv")) == 0
    model_toml = capsys.readouterr().out
    schema = "id bigint, zip string, rate double, seen timestamp_ntz, open boolean, note string"
    assert Model.from_toml(model_toml).source("shops").schema == schema
    (tmp_path / "model.toml").write_text(model_toml)
    assert (
        run("build", "--inputs", str(tmp_path), "--model", str(tmp_path / "model.toml"))
        == 0
    )
    assert read_log_records(capsys)[-1]["rows"] == 501


def test_landing_zone_and_change_log_load_into_warehouse(
    run, spark, tmp_path, awkward_shop
):
    assert run("land", "users", "--staged", awkward_shop) == 0
    assert run("land", "users", "--staged", awkward_shop, "--all-columns") == 0
    staging_tables = {path.name for path in tmp_path.glob("built/staging/*")}
    assert staging_tables == {"users_accepted", "users_quarantine", "users_delivered"}
    assert run("land", "all", "--staged", awkward_shop) == 0
    assert {"users_raw", "events_raw", "quarantine"} < {
        path.name for path in tmp_path.glob("built/staging/*")
    }
    assert (
        run("changes", "--staged", awkward_shop, "--output", str(tmp_path / "orders"))
        == 0
    )
    assert_matches_reference(
        spark.read.parquet(str(tmp_path / "orders")), "cdc_merge_orders", awkward_shop
    )
