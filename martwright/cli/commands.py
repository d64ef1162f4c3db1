"""CLI commands. Each function's docstring is its help text, and its parameters are its options."""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable
from datetime import date, datetime
from pathlib import PurePosixPath
from types import ModuleType

from pyspark.sql import DataFrame

from martwright.analytics import queries as analytics
from martwright.incremental import metrics
from martwright.incremental import queries as incremental
from martwright.incremental.mart import load_mart
from martwright.jobs import refresh as steps
from martwright.jobs.audits import get_mart_status
from martwright.jobs.daily_run import DailyRun
from martwright.jobs.gate import Gate
from martwright.jobs.partitioned_facts import write_facts_by_date
from martwright.jobs.sample import write_sample
from martwright.landing import queries as landing
from martwright.landing.loads import (
    load_all_columns,
    load_with_quarantine,
    stage_landed_records,
)
from martwright.model import SHOP, Model
from martwright.models import queries as models
from martwright.plans import dashboard as tiles
from martwright.plans import queries as plans
from martwright.plans.mart import Mart
from martwright.plans.views import TOP_CATEGORY
from martwright.quality import queries as quality
from martwright.quality.checks import ChecksFailed, evaluate_checks, require_passing
from martwright.sources.csv_files import write_csv
from martwright.sources.inference import infer_source
from martwright.sources.staged import read_table
from martwright.storage.scratch import materialize
from martwright.storage.store import Store
from martwright.storage.warehouse import Warehouse
from martwright.streaming import queries as streaming


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


REPORTS = {
    **_get_public_functions(plans, analytics, quality, landing, models),
    "revenue_restatements": incremental.revenue_restatements,
}
STREAMING_JOBS = {
    name.removeprefix("stream_"): job
    for name, job in _get_public_functions(streaming).items()
}
INCREMENTAL_JOBS = {
    "dim_users": incremental.incremental_dim_users,
    "fact_orders": incremental.incremental_fact_orders,
    "fact_order_items": incremental.incremental_fact_order_items,
    "daily_metrics": incremental.incremental_daily_metrics,
}


def refresh(
    warehouse: Warehouse,
    step: str,
    inputs: str | None,
    source: str | None,
    model: Model,
) -> None:
    """Rebuild the warehouse from the CSV sources, or run one step of that."""
    steps.refresh(warehouse, step, inputs, source, model)


def daily(warehouse: Warehouse, stop_after: str | None, **settings: object) -> None:
    """Start or resume a daily run, which retries failing tasks and ends with the quality checks."""
    DailyRun(warehouse, **settings).start(stop_after)


def build(warehouse: Warehouse, inputs: str, model: Model) -> None:
    """Load and clean all sources and tables of a TOML model, either the shop model or a custom one."""
    steps.build_model(warehouse, inputs, model)


def describe(warehouse: Warehouse, path: str, delimiter: str) -> None:
    """Infer the schema of a new CSV source from all of its records, and print its TOML model entry."""
    source = infer_source(warehouse.spark, PurePosixPath(path).stem, path, delimiter)
    print(f"[sources.{source.name}]")
    print(
        "columns =",
        json.dumps(
            [f"{name} {dtype}" for name, dtype in source.columns.items()],
            ensure_ascii=False,
        ),
    )
    print("delimiter =", json.dumps(delimiter))


def land(warehouse: Warehouse, source: str, staged: str, all_columns: bool) -> None:
    """Load records from the landing zone, quarantining invalid ones.

    With the source 'all', the records replace the staging tables that the mart is built from. A single source is
    loaded separately, for inspection.
    """
    files, records = (
        read_table(warehouse.spark, staged, name)
        for name in ("landing_files", "landing_records")
    )
    if source == "all":
        stage_landed_records(files, records, SHOP.sources.values(), warehouse.staging)
    else:
        loader = load_all_columns if all_columns else load_with_quarantine
        loader(files, records, SHOP.source(source), warehouse.staging)


def publish(warehouse: Warehouse, build_no: int, staged: str | None) -> None:
    """Build the mart in isolation, and replace the live mart only if all quality checks pass."""
    read_raw = Mart.from_folder(warehouse.spark, staged or warehouse.location).raw
    if failed_checks := Gate(warehouse).submit(build_no, Mart(read_raw)).failed_checks:
        raise ChecksFailed(failed_checks)


def check(warehouse: Warehouse) -> None:
    """Run the quality checks on the mart, and exit with an error if any fail."""
    require_passing(evaluate_checks(steps.open_mart(warehouse).table))


def dashboard(warehouse: Warehouse) -> None:
    """Print the tiles of the sales dashboard."""
    mart = steps.open_mart(warehouse)
    tiles.revenue_tile(mart.table("daily_summary_metrics")).show(truncate=False)
    category_metrics = materialize(mart.table("daily_commerce_metrics"))
    tiles.category_tile(category_metrics).show(truncate=False)
    tiles.leader_tile(TOP_CATEGORY.evaluate(lambda _: category_metrics)).show(
        truncate=False
    )


def report(
    warehouse: Warehouse,
    name: str,
    staged: str | None,
    output: str | None,
    output_format: str,
    **parameters: object,
) -> None:
    """Compute a table, report, audit or model."""
    _output_result(
        REPORTS[name](warehouse.spark, staged or warehouse.location, **parameters),
        output,
        output_format,
    )


def increment(
    warehouse: Warehouse,
    job: str,
    staged: str | None,
    until: datetime | None,
    output: str | None,
    output_format: str,
) -> None:
    """Merge the staged rows received since the last load into the mart or a standalone table."""
    spark = warehouse.spark
    folder = staged or warehouse.location
    location = _get_incremental_path(warehouse, job)
    if job == "mart":
        load_mart(
            warehouse,
            Store(spark, location),
            Mart.from_folder(spark, folder).raw,
            until,
        )
        result = get_mart_status(warehouse)
    else:
        result = INCREMENTAL_JOBS[job](spark, folder, [until], location)
    _output_result(result, output, output_format)


def changes(
    warehouse: Warehouse, staged: str, output: str | None, output_format: str
) -> None:
    """Merge the order system's CDC log into a stored order fact table."""
    result = incremental.cdc_merge_orders(
        warehouse.spark, staged, _get_incremental_path(warehouse, "changed_orders")
    )
    _output_result(result, output, output_format)


def backfill(warehouse: Warehouse, first: date, last: date, staged: str | None) -> None:
    """Recompute a range of order dates in the incrementally maintained daily metrics."""
    mart = Mart.from_folder(warehouse.spark, staged or warehouse.location)
    store = Store(warehouse.spark, _get_incremental_path(warehouse, "daily_metrics"))
    metrics.backfill(store, mart.orders, mart.items, mart.products, first, last)


def stream(
    warehouse: Warehouse,
    job: str,
    staged: str,
    every: str | None,
    output: str | None,
    output_format: str,
) -> None:
    """Start or resume a streaming job that processes new files in the staged tables."""
    extra_args = (
        [warehouse] if STREAMING_JOBS[job] is streaming.stream_changes_to_mart else []
    )
    result = STREAMING_JOBS[job](
        warehouse.spark,
        staged,
        f"{warehouse.location}/streams/{job}",
        every,
        *extra_args,
    )
    _output_result(result, output, output_format)


def export(warehouse: Warehouse, target: str) -> None:
    """Write both fact tables as Parquet, partitioned by order date."""
    mart = Mart.from_folder(warehouse.spark, warehouse.location)
    write_facts_by_date(mart.orders, mart.items, target)


def sample(
    warehouse: Warehouse, target: str, target_prefix: str, fraction: float, seed: int
) -> None:
    """Copy a deterministic sample of users, with all their orders and items, to a development warehouse."""
    mart = Mart.from_folder(warehouse.spark, warehouse.location)
    target_warehouse = Warehouse(warehouse.spark, target, target_prefix)
    write_sample(
        mart.users, mart.orders, mart.items, target_warehouse.mart, fraction, seed
    )


def _get_incremental_path(warehouse: Warehouse, job: str) -> str:
    return f"{warehouse.location}/increments/{job}"


def _output_result(result: DataFrame, output: str | None, output_format: str) -> None:
    if output is None:
        result.show(truncate=False)
    elif output_format == "csv":
        write_csv(result, output)
    else:
        result.write.save(output, output_format)
