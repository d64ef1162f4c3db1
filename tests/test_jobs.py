from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, xxhash64

from martwright.analytics.queries import gross_to_net_revenue, web_sessions
from martwright.jobs import queries
from martwright.jobs.audits import audit_keys, audit_staging
from martwright.jobs.daily_run import DailyRun, RunFailed
from martwright.jobs.partitioned_facts import write_facts_by_date
from martwright.jobs.refresh import build_model, refresh
from martwright.model import SHOP, Model
from martwright.plans.mart import Mart
from martwright.quality.checks import require_passing
from martwright.quality.queries import orphan_order_items
from martwright.session import run_concurrently
from martwright.sources.staged import read_table
from martwright.storage.warehouse import Warehouse
from tests.comparing import run_reference_query, physical_plan
from tests.deliveries import ORDER, ROWS, write_delivery, create_warehouse

QUERIES = [
    queries.transform_mart,
    queries.transform_dims,
    queries.transform_facts,
    queries.transform_views,
    queries.run_dq_checks,
    queries.partitioned_fact_write,
]


def data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return create_warehouse(spark, tmp_path / "the warehouse")


@pytest.mark.parametrize(
    ("step", "source", "replaced"),
    [
        ("load_table", "users", {"users_raw"}),
        (
            "transform_dims",
            None,
            {"dim_users", "dim_products", "dim_distribution_centers"},
        ),
        ("transform_facts", None, {"fact_orders", "fact_order_items"}),
        ("transform_views", None, set()),
    ],
)
def test_step_replaces_only_its_own_tables(spark, tmp_path, step, source, replaced):
    inputs = write_delivery(tmp_path / "inputs")
    warehouse_dir = tmp_path / "warehouse"
    refresh(create_warehouse(spark, warehouse_dir), inputs=inputs)
    files_before = data_files(warehouse_dir)
    assert (
        set(refresh(create_warehouse(spark, warehouse_dir), step, inputs, source))
        == replaced
    )
    assert {
        path.parents[1].name for path in files_before ^ data_files(warehouse_dir)
    } == replaced


def test_views_reflect_rebuilt_facts(tmp_path, warehouse):
    refresh(warehouse, inputs=write_delivery(tmp_path / "first"))
    assert warehouse.mart.table("daily_top_category").collect() == [
        (date(2025, 7, 1), "Hats", 12.5)
    ]
    updated_inputs = write_delivery(
        tmp_path / "second", orders=[ORDER | {"created_at": "2025-07-02 10:00:00"}]
    )
    refresh(warehouse, "load_table", updated_inputs, "orders")
    refresh(warehouse, "transform_facts")
    assert warehouse.mart.table("daily_top_category").collect() == [
        (date(2025, 7, 2), "Hats", 12.5)
    ]


def test_failed_load_leaves_all_tables_unchanged(spark, tmp_path, warehouse):
    refresh(warehouse, "load", write_delivery(tmp_path / "first"))
    # Use a non-numeric order ID to make the load fail.
    invalid_inputs = write_delivery(
        tmp_path / "second", users=[{"id": 2}], orders=[ORDER | {"order_id": "n/a"}]
    )
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="order_id is no bigint: n/a"
    ):
        refresh(warehouse, "load", invalid_inputs)
    for staging in (
        warehouse.staging,
        create_warehouse(spark, Path(warehouse.location)).staging,
    ):
        staging.create()
        assert [
            staging.table(name).first()[0] for name in ("users_raw", "orders_raw")
        ] == [1, 1]


def test_reader_stays_valid_after_rebuild_and_only_two_builds_are_retained(
    spark, warehouse
):
    mart = warehouse.mart
    warehouse_dir = Path(warehouse.location)
    mart.replace_tables({"numbers": spark.range(1)})
    snapshot_df = spark.read.parquet(*map(str, data_files(warehouse_dir)))
    mart.replace_tables({"numbers": spark.range(2)})
    assert (snapshot_df.count(), mart.table("numbers").count()) == (1, 2)
    mart.replace_tables(
        {"numbers": spark.range(3).withColumn("square", expr("id * id"))}
    )
    assert sorted(mart.table("numbers").collect()) == [(0, 0), (1, 1), (2, 4)]
    assert spark.read.parquet(*map(str, data_files(warehouse_dir))).count() == 2 + 3


def test_warehouse_reports_read_materialized_tables(spark, tmp_path, warehouse):
    orphan = {"id": 2, "order_id": 9, "sale_price": 3.5}
    refresh(
        warehouse,
        inputs=write_delivery(
            tmp_path / "inputs", order_items=[*ROWS["order_items"], orphan]
        ),
    )
    report_df = gross_to_net_revenue(spark, warehouse.location)
    assert report_df.collect() == [(date(2025, 7, 1), 12.5, 0.0, 0.0, 12.5)]
    assert all("/mart/" in file for file in report_df.inputFiles())
    assert orphan_order_items(spark, warehouse.location).collect() == [
        (2, 9, None, 3.5, "unknown_order")
    ]


@pytest.mark.parametrize("job", ["all", "load", "daily"])
def test_event_reports_reflect_latest_load(spark, tmp_path, warehouse, job):
    events = [
        {"id": i, "session_id": f"s{i}", "created_at": "2025-07-01 10:00:00"}
        for i in range(3)
    ]
    refresh(warehouse, "load", write_delivery(tmp_path / "first", events=events[:1]))
    refresh(warehouse, "transform_activity")
    inputs = write_delivery(tmp_path / "second", events=events)
    if job == "daily":
        DailyRun(warehouse, inputs, "today").start()
    else:
        refresh(warehouse, job, inputs)
    assert web_sessions(spark, warehouse.location).count() == 3
    assert warehouse.mart.table("fact_events").count() == (1 if job == "load" else 3)


@pytest.mark.parametrize("few_orphans", [True, False])
def test_small_orphan_set_is_dropped_without_reshuffling_items(
    tmp_path, warehouse, configure, monkeypatch, few_orphans
):
    def replace_tables_spy(tables, replace_tables=warehouse.mart.replace_tables):
        plans.update({name: physical_plan(df) for name, df in tables.items()})
        return replace_tables(tables)

    plans = {}
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(warehouse.mart, "replace_tables", replace_tables_spy)
    if not few_orphans:
        monkeypatch.setattr("martwright.jobs.refresh.MAX_BROADCAST_IDS", 0)
    versions = [
        (1, 1, 1),
        (2, 9, 1),
        (3, None, 1),
        (4, 1, 1),
        (4, 9, 2),
        (5, 9, 1),
        (5, 1, 2),
    ]
    items = [
        {"id": item_id, "order_id": order_id, "created_at": f"2025-07-0{day} 10:00:00"}
        for item_id, order_id, day in versions
    ]
    orders = [ORDER, ORDER | {"order_id": None}]
    refresh(
        warehouse,
        inputs=write_delivery(tmp_path / "inputs", orders=orders, order_items=items),
    )
    assert sorted(
        row.order_item_id for row in warehouse.mart.table("fact_order_items").collect()
    ) == [1, 5]
    assert ("BroadcastHashJoin" in plans["fact_order_items"]) == few_orphans
    assert ("LeftSemi" in plans["fact_order_items"]) != few_orphans


def test_staging_and_key_audits_after_model_build(tmp_path, warehouse):
    users = [
        {"id": 1, "city": "İzmir"},
        {"id": "1.0", "city": " a\nb "},
        {"first_name": "Ann"},
    ]
    build_model(warehouse, write_delivery(tmp_path / "inputs", users=users), SHOP)
    column_stats = {
        row[:2]: row[2:]
        for row in audit_staging(warehouse, SHOP.sources.values()).collect()
    }
    assert len(column_stats) == sum(
        len(source.columns) for source in SHOP.sources.values()
    )
    assert [column_stats["users_raw", name] for name in ("id", "city", "email")] == [
        (3, 1, None),
        (3, 1, 10),
        (3, 3, 0),
    ]
    assert column_stats["events_raw", "uri"] == (0, 0, 0)
    key_stats = {
        row[0]: row[1:] for row in audit_keys(warehouse, SHOP.tables.values()).collect()
    }
    assert [
        key_stats[name] for name in ("dim_users", "fact_orders", "fact_events")
    ] == [(3, 2, 1), (1, 1, 0), (0, 0, 0)]


def test_rejects_existing_namespace_at_different_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), prefix="taken_").mart.create()
    with pytest.raises(ValueError, match="already lies at"):
        Warehouse(spark, str(tmp_path / "other"), prefix="taken_").mart.create()


def test_new_source_requires_only_model_config(tmp_path, warehouse):
    model = Model.from_toml("""
        [sources.coupons]
        columns = ["code string", "kind string", "percent int", "issued_at timestamp_ntz"]
        versioned_by = "issued_at"

        [tables.dim_coupons]
        source = "coupons"
        layer = "marketing"
        columns = [{ name = "code" }, { name = "kind", default = "none", lower = true }, { name = "percent" }]
        derived = { factor = "1 - percent / 100" }
    """)
    lines = [
        "code,kind,percent,issued_at",
        "A,Old,5,2025-01-01",
        "A, Sale ,50,2025-02-01",
        "B,,25,",
    ]
    (tmp_path / "coupons.csv").write_text("\n".join(lines))
    assert build_model(warehouse, str(tmp_path), model) == {
        "coupons_raw": 3,
        "dim_coupons": 2,
    }
    assert sorted(warehouse.mart.table("dim_coupons").collect()) == [
        ("A", "sale", 50, 0.5),
        ("B", "none", 25, 0.75),
    ]


def test_interrupted_run_resumes_in_new_application_without_source_files(
    spark, tmp_path
):
    first_run = DailyRun(
        create_warehouse(spark, tmp_path / "warehouse"),
        write_delivery(tmp_path / "inputs"),
        "2025-07-02",
    )
    first_run.start(stop_after="transform_dims")
    assert first_run.status() == "unfinished"
    second_run = DailyRun(
        create_warehouse(spark, tmp_path / "warehouse"),
        str(tmp_path / "gone"),
        "2025-07-02",
    )
    second_run.start(stop_after="transform_views")
    third_run = DailyRun(
        create_warehouse(spark, tmp_path / "warehouse"),
        str(tmp_path / "gone"),
        "2025-07-02",
    )
    third_run.start()
    assert third_run.status() == "succeeded"
    assert [row.start_no for row in sorted(third_run.report().collect())] == [1] * 9 + [
        2,
        2,
        3,
    ]


def test_only_failing_task_is_retried(tmp_path, warehouse, monkeypatch):
    retry_delays = []
    monkeypatch.setattr("martwright.jobs.daily_run.sleep", retry_delays.append)
    run = DailyRun(
        warehouse,
        write_delivery(tmp_path / "inputs", orders=[ORDER | {"created_at": ""}]),
        "2025-07-02",
    )
    with pytest.raises(
        RunFailed,
        match="daily_metrics_not_empty, daily_summary_not_empty, order_date_not_null",
    ):
        run.start()
    assert run.status() == "failed"
    assert [outcome.attempts for outcome in run.outcomes()] == [1] * 11 + [4]
    assert retry_delays == [120] * 3


def test_each_attempt_checks_facts_without_recomputing_views(
    tmp_path, warehouse, monkeypatch
):
    def require_passing_spy(checks_df):
        plans.append(physical_plan(checks_df))
        input_file_sets.add(frozenset(checks_df.inputFiles()))
        require_passing(checks_df)

    plans, input_file_sets = [], set()
    monkeypatch.setattr(
        "martwright.jobs.daily_run.require_passing", require_passing_spy
    )
    orders = [
        ORDER,
        ORDER,
        ORDER | {"order_id": None},
        ORDER | {"order_id": 2, "created_at": ""},
    ]
    items = [
        *ROWS["order_items"] * 2,
        {"order_id": 1},
        {"id": 2, "order_id": 2},
        {"id": 3},
    ]
    inputs = write_delivery(tmp_path / "inputs", orders=orders, order_items=items)
    run = DailyRun(warehouse, inputs, "2025-07-02", retry_wait=timedelta(0))
    with pytest.raises(RunFailed, match="fails these checks: order_date_not_null$"):
        run.start()
    assert [outcome.row_count for outcome in run.outcomes()[-3:]] == [
        3 + 3,
        2 + 1 + 1,
        None,
    ]
    assert len(plans) == 4 and all(
        "mart.fact_orders[" in plan and "Join" not in plan for plan in plans
    )
    assert len(input_file_sets) == 1


def test_retried_check_reads_mart_rebuilt_between_attempts(
    tmp_path, warehouse, monkeypatch
):
    def rebuild_facts(seconds):
        refresh(
            warehouse, "load_table", write_delivery(tmp_path / "inputs"), "order_items"
        )
        refresh(warehouse, "transform_facts")

    monkeypatch.setattr("martwright.jobs.daily_run.sleep", rebuild_facts)
    run = DailyRun(
        warehouse, write_delivery(tmp_path / "inputs", order_items=[]), "2025-07-02"
    )
    run.start()
    views_outcome, checks_outcome = run.outcomes()[-2:]
    assert (
        views_outcome.row_count,
        checks_outcome.attempts,
        checks_outcome.succeeded,
    ) == (0, 2, True)


def test_timed_out_task_is_cancelled_and_retried(spark, warehouse, monkeypatch):
    def run_slow_query(_):
        return spark.range(10**15, numPartitions=2).agg(F.max(xxhash64("id"))).first()

    monkeypatch.setattr(
        DailyRun,
        "tasks",
        lambda run: {
            "endless": lambda: run_concurrently(spark, run_slow_query, [1, 2])
        },
    )
    run = DailyRun(
        warehouse,
        "",
        "2025-07-02",
        retries=1,
        retry_wait=timedelta(0),
        task_limit=timedelta(seconds=0.3),
    )
    with pytest.raises(
        RunFailed, match="failed 2 times: Cancelled after the time limit"
    ):
        run.start()
    assert spark.range(5).count() == 5


def test_partitioned_facts_are_fully_overwritten_and_pruned_by_date(
    spark, tmp_path, awkward_shop, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    mart = Mart.from_folder(spark, awkward_shop)
    _, items_df = write_facts_by_date(mart.orders, mart.items, str(tmp_path))
    plan = (
        items_df.where(col("order_date") == date(2025, 12, 1))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.collectLeaves().head().selectedPartitions().partitionCount() == 1
    write_facts_by_date(
        mart.orders.where(isnull("order_date")), mart.items, str(tmp_path)
    )
    assert {path.parent.name for path in data_files(tmp_path)} == {
        "order_date=__HIVE_DEFAULT_PARTITION__"
    }


def test_sample_includes_all_orders_and_items_of_sampled_users(spark, shop):
    user_ids = {row["user_id"] for row in run_reference_query("dim_users", shop)} - {
        None
    }
    order_counts, item_counts = Counter(), Counter()
    for row in run_reference_query("order_totals", shop):
        order_counts[row["user_id"]] += 1
        item_counts[row["user_id"]] += row["item_count"]
    sample = queries.dev_mart_sample(spark, shop).collect()
    assert abs(len(sample) - 0.1 * len(user_ids)) <= 1 + 1.5 * math.sqrt(len(user_ids))
    assert all(
        user_id in user_ids and counts == [order_counts[user_id], item_counts[user_id]]
        for user_id, *counts in sample
    )


def test_sample_depends_on_seed_and_grows_with_fraction(spark, sample_shop):
    def sample_user_ids(**kwargs):
        return {
            row.user_id
            for row in queries.dev_mart_sample(spark, sample_shop, **kwargs).collect()
        }

    default_sample = sample_user_ids()
    assert default_sample < sample_user_ids(fraction=0.2)
    assert default_sample != sample_user_ids(seed=2)
