from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import dayofmonth, lit

from martwright.incremental import queries
from martwright.incremental.changes import (
    apply_changes,
    read_active_orders,
    seed_orders,
)
from martwright.incremental.loads import load_items, load_metrics, load_table
from martwright.incremental.metrics import (
    DATED_ITEMS,
    METRICS,
    _compute_metrics,
    _get_affected_items,
    backfill,
    rebuild_metrics,
)
from martwright.incremental.upserts import (
    ITEMS,
    ORDERS,
    read_clean,
    to_stored_table,
    to_stored_rows,
)
from martwright.plans.mart import Mart
from martwright.sources.staged import read_table
from martwright.storage import merging
from martwright.storage.files import SharedPath
from martwright.storage.scratch import materialize
from martwright.storage.store import Store
from tests.awkward_shop import write_shop
from tests.comparing import (
    ReadCounter,
    assert_matches_reference,
    assert_same_rows,
    physical_plan,
    count_shuffled_rows,
)

QUERIES = [
    queries.incremental_fact_orders,
    queries.incremental_fact_order_items,
    queries.incremental_dim_users,
    queries.incremental_daily_metrics,
    queries.cdc_merge_orders,
    queries.backfill_date_range,
    queries.revenue_restatements,
]


def july(day: int) -> datetime:
    return datetime(2025, 7, day)


def order(order_id, created_day, received_day):
    return order_id, 1, "Complete", july(created_day), 1, july(received_day)


def item(item_id, order_id, created_day, received_day):
    return (
        item_id,
        order_id,
        1,
        1,
        None,
        "Complete",
        july(created_day),
        10.0,
        july(received_day),
    )


def partitions(files) -> set[str]:
    return {Path(file).parent.name for file in files}


@pytest.fixture(params=["small loads", "large loads"])
def store(request, spark, tmp_path, monkeypatch) -> Store:
    """Return a store where a few hundred IDs span several partitions, parametrized over both merge strategies."""
    if request.param == "large loads":
        monkeypatch.setattr(merging, "MAX_BROADCAST_IDS", 0)
    return Store(spark, str(tmp_path / "store"), ids_per_partition=100)


@pytest.fixture(scope="module")
def moving_shop(tmp_path_factory) -> str:
    """Write a dataset with four orders received by 10 July and late updates received on 20 July.

    The updates change one order's date, reassign one item to another order, and resend one order unchanged.
    """
    return write_shop(
        tmp_path_factory.mktemp("moving"),
        orders_raw=[
            *(order(100 * day, day, 9) for day in (1, 2, 3, 4)),
            order(100, 5, 20),
            order(400, 4, 20),
        ],
        order_items_raw=[
            *(item(day, 100 * day, day, 9) for day in (1, 2, 3, 4)),
            item(2, 300, 6, 20),
        ],
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference(spark, shop, query):
    assert_matches_reference(query(spark, shop), query.__name__, shop)


def test_item_fact_matches_full_rebuild_after_each_load(spark, store, awkward_shop):
    mart = Mart.from_folder(spark, awkward_shop)
    for cutoff in (
        datetime(2025, 9, 1),
        datetime(2025, 11, 24),
        datetime(2025, 12, 26),
        datetime(2026, 2, 1),
    ):
        load_items(store, mart.raw(ITEMS.source), mart.raw(ORDERS.source), cutoff)
        rebuilt_df = mart.as_received_before(cutoff).table("fact_order_items")
        assert_same_rows(read_clean(store, ITEMS).collect(), rebuilt_df.collect())


def test_load_is_atomic_and_idempotent(spark, store, awkward_shop, monkeypatch):
    def fail_commit(*args):
        raise OSError("stopped before the commit")

    raw_df = read_table(spark, awkward_shop, "orders_raw")
    load_table(store, ORDERS, raw_df, queries.REPLAY_CUTOFFS[0])
    initial_files = set(store.read(to_stored_table(ORDERS)).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "add_file", fail_commit)
        load_table(store, ORDERS, raw_df, queries.REPLAY_CUTOFFS[1])
    for reader in (store, Store(spark, store.location)):
        assert set(reader.read(to_stored_table(ORDERS)).inputFiles()) == initial_files

    for cutoff in (
        queries.REPLAY_CUTOFFS[1],
        queries.REPLAY_CUTOFFS[1],
        queries.REPLAY_CUTOFFS[0],
        None,
        None,
    ):
        load_table(Store(spark, store.location), ORDERS, raw_df, cutoff)
    assert len(list(Path(store.location).glob("commits/*.json"))) == 3
    final_df = read_clean(Store(spark, store.location), ORDERS, "load_no")
    assert_matches_reference(final_df, "incremental_fact_orders", awkward_shop)


def test_load_rewrites_only_affected_partitions(spark, store, moving_shop):
    mart = Mart.from_folder(spark, moving_shop)
    inputs = mart.raw(ORDERS.source), mart.raw(ITEMS.source), mart.products
    load_metrics(store, *inputs, july(10))
    metric_files_before, order_files_before = (
        set(store.read(table).inputFiles())
        for table in (METRICS, to_stored_table(ORDERS))
    )
    load_metrics(store, *inputs)

    units_by_day = dict(
        store.read(METRICS).select(dayofmonth("order_date"), "units_sold").collect()
    )
    assert units_by_day == {3: 2, 4: 1, 5: 1}
    assert partitions(metric_files_before & set(store.read(METRICS).inputFiles())) == {
        "part=2025-07-04"
    }
    assert order_files_before < set(store.read(to_stored_table(ORDERS)).inputFiles())
    superseded = sorted(
        Path(folder).name
        for folder in store.superseded_folders()
        if METRICS.name in folder
    )
    assert superseded == ["part=2025-07-01", "part=2025-07-02", "part=2025-07-03"]


def test_single_date_load_prunes_other_item_partitions(spark, store, tmp_path):
    days = range(1, 9)
    shop = write_shop(
        tmp_path / "shop",
        orders_raw=[*(order(day, day, 9) for day in days), order(99, 3, 20)],
        order_items_raw=[
            *(item(day, day, day, 9) for day in days),
            item(98, 99, 3, 20),
            item(3, 3, 4, 20),
        ],
    )
    mart = Mart.from_folder(spark, shop)
    inputs = mart.raw(ORDERS.source), mart.raw(ITEMS.source), mart.products
    load_metrics(store, *inputs, july(10))
    # Corrupt the files in all other date partitions so that reading any of them fails.
    other_files = list(
        Path(store.location).glob(f"{DATED_ITEMS.name}/*/part=2025-07-0[!3]/*.parquet")
    )
    for file in other_files:
        file.write_bytes(b"corrupted")
    load_metrics(store, *inputs)
    units_by_day = dict(
        store.read(METRICS).select(dayofmonth("order_date"), "units_sold").collect()
    )
    assert len(other_files) == 7 and units_by_day == dict.fromkeys(days, 1) | {3: 2}


def test_late_rows_do_not_shuffle_unaffected_items_on_same_date(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shop = write_shop(
        tmp_path / "shop",
        orders_raw=[
            *(order(i, 1, 9) for i in range(5000)),
            order(7, 2, 20),
            order(8, 2, 20),
        ],
        order_items_raw=[
            *(item(i, i, 1, 9) for i in range(5000)),
            item(8, 8, 2, 20),
            item(9, 1, 2, 20),
        ],
    )
    store = Store.open(spark)
    mart = Mart.from_folder(spark, shop)
    orders_df, items_df = mart.raw(ORDERS.source), mart.raw(ITEMS.source)
    load_metrics(store, orders_df, items_df, mart.products, july(10))
    orders_df, items_df = (
        df.where("day(received_at) = 20").withColumn("load_no", lit(2))
        for df in (orders_df, items_df)
    )
    affected_df = _get_affected_items(
        store,
        to_stored_rows(ITEMS, items_df),
        orders_df,
        store.read(to_stored_table(ORDERS)),
    )
    assert count_shuffled_rows(affected_df) < 100
    assert sorted(row.order_item_id for row in affected_df.collect()) == [7, 8, 9]


def test_incremental_metrics_load_scans_sources_and_stored_items_once(spark, tmp_path):
    undated = (3, 1, "Complete", None, 1, july(9))
    cancelled = (4, 1, "Cancelled", july(5), 1, july(20))
    orders = [
        order(1, 1, 9),
        order(1, 1, 9),
        order(None, 1, 9),
        undated,
        order(4, 4, 9),
        order(5, 1, 9),
    ]
    orders += [order(1, 2, 20), order(2, 2, 20), order(None, 2, 20), cancelled]
    items = [
        item(item_id, order_id, 1, 9)
        for item_id, order_id in enumerate([1, 1, 2, 3, 4, 5, 9, None])
    ]
    items += [
        item(None, 5, 1, 9),
        item(None, 2, 2, 20),
        item(1, 1, 1, 20),
        item(1, 1, 1, 20),
    ]
    mart = Mart.from_folder(
        spark, write_shop(tmp_path / "shop", orders_raw=orders, order_items_raw=items)
    )
    store = Store.open(spark)
    counter = ReadCounter(spark)
    sources = [mart.raw(ORDERS.source), mart.raw(ITEMS.source)]
    load_metrics(store, *sources, mart.products, july(10))
    load_metrics(store, *map(counter.watch, sources), mart.products)

    metrics_df = store.read(METRICS).select(
        dayofmonth("order_date"), "units_sold", "daily_order_volume"
    )
    assert sorted(metrics_df.collect()) == [(1, 1, 1), (2, 4, 2)]
    assert_same_rows(store.read(METRICS).collect(), mart.table(METRICS.name).collect())
    assert counter.rows == len(orders) + len(items)
    dated_items_df = materialize(store.read(DATED_ITEMS))
    assert (
        physical_plan(_compute_metrics(dated_items_df, mart.products)).count("FileScan")
        == 2
    )


def test_metrics_match_reference_when_every_table_is_prefiltered(
    spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr("martwright.storage.store.MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr("martwright.storage.store.MIN_SIFTED_ROWS", 0)
    metrics_df = queries.incremental_daily_metrics(spark, awkward_shop)
    assert_matches_reference(metrics_df, "incremental_daily_metrics", awkward_shop)


def test_backfill_clears_only_dates_in_range_and_is_idempotent(
    spark, store, moving_shop
):
    mart = Mart.from_folder(spark, moving_shop)
    snapshot = mart.as_received_before(july(10))
    rebuild_metrics(store, snapshot.orders, snapshot.items, snapshot.products)
    for _ in range(2):
        backfill(
            store,
            mart.orders,
            mart.items,
            mart.products,
            date(2025, 7, 2),
            date(2025, 7, 3),
        )
        units_df = store.read(METRICS).select(dayofmonth("order_date"), "units_sold")
        assert sorted(units_df.collect()) == [(1, 1), (3, 2), (4, 1)]


def test_cdc_merge_handles_out_of_order_changes_and_is_idempotent(
    spark, store, awkward_shop
):
    changes_df = read_table(spark, awkward_shop, "order_changes")
    for predicate in (
        "change_id >= 100",
        "change_id < 50",
        "change_id BETWEEN 20 AND 120",
    ):
        seed_orders(store, Mart.from_folder(spark, awkward_shop).orders)
        apply_changes(store, changes_df.where(predicate))
    assert_matches_reference(
        read_active_orders(store), "cdc_merge_orders", awkward_shop
    )
    files_before = set(read_active_orders(store).inputFiles())
    apply_changes(store, changes_df)
    assert set(read_active_orders(store).inputFiles()) == files_before
