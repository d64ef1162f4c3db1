from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from martwright.sources import staged
from martwright.storage.store import Store
from martwright.streaming import ingest, queries, web
from tests.awkward_shop import write_shop, write_table
from tests.comparing import assert_matches_reference

# Maps each query to its streaming source tables.
STREAM_SOURCES = {
    queries.stream_staging_ingest: ["landing_records"],
    queries.stream_fact_orders: ["orders_raw"],
    queries.stream_cdc_status_counts: ["order_changes"],
    queries.stream_changes_to_mart: ["order_changes"],
    queries.stream_daily_commerce_metrics: ["orders_raw", "order_items_raw"],
    queries.stream_order_item_match: ["orders_raw", "order_items_raw"],
    queries.stream_quality_monitor: ["order_items_raw"],
    queries.stream_trending_products: ["events_raw"],
    queries.stream_web_sessions: ["events_raw"],
}


def uncommit_last_batch(location: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the write, so Spark replays the batch."""
    commits_dir = location / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f"*{last_batch_id}.crc*"),
    ]:
        file.unlink()


@pytest.mark.parametrize("shop_name", ["sample_shop", "empty_shop"])
@pytest.mark.parametrize("query", STREAM_SOURCES)
def test_query_matches_reference(spark, request, shop_name, query):
    data_dir = request.getfixturevalue(shop_name)
    assert_matches_reference(query(spark, data_dir), query.__name__, data_dir)


@pytest.mark.parametrize("query", STREAM_SOURCES)
def test_result_is_unaffected_by_batching_restarts_and_replays(
    spark, tmp_path, monkeypatch, awkward_tables, query
):
    """Deliver the edge-case rows in three batches, out of event-time order, restarting the job for each batch."""
    data_dir = tmp_path / "staged"
    job_dir = tmp_path / "job"
    monkeypatch.setattr(Store, "open", partial(Store, ids_per_partition=100))
    for table, rows in awkward_tables.items():
        if table not in STREAM_SOURCES[query]:
            write_table(data_dir, table, rows)
    for batch_index in range(3):
        for table in STREAM_SOURCES[query]:
            write_table(
                data_dir,
                table,
                awkward_tables[table][batch_index::3],
                f"{batch_index}.parquet",
            )
        result_df = query(spark, str(data_dir), str(job_dir))
        if batch_index == 1:
            uncommit_last_batch(job_dir)
    assert_matches_reference(result_df, query.__name__, str(data_dir))


def test_running_stream_merges_sessions_across_midnight_on_late_event(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(staged, "BATCH_BYTES_PER_CORE", 1)
    first_ts, late_ts, last_ts = (
        datetime(2025, 7, 1, 23, 20) + timedelta(minutes=30 * i) for i in range(3)
    )
    for i, event_ts in enumerate([first_ts, last_ts, late_ts]):
        write_table(
            tmp_path,
            "events_raw",
            [(i, 7, "s", "home", None, "Email", "/", event_ts, last_ts)],
            f"{i}.parquet",
        )
    store = Store(spark, str(tmp_path / "job"))
    query = web.start_visits(
        staged.stream_table(spark, str(tmp_path), "events_raw"), store, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and query.lastProgress.batchId >= 2
    finally:
        query.stop()
    assert web.read_visits(store).collect() == [(7, first_ts, last_ts, 3)]


def test_ingest_stages_parsed_fields_and_quarantines_raw_text_with_reason(
    spark, tmp_path
):
    # Synthetic records; all but the first are intentionally invalid.
    landed_at = datetime(2025, 12, 1)
    files = [
        (i, landed_at.date(), name, landed_at, "ID, City,id")
        for i, name in enumerate(["users.csv", "x.csv"])
    ]
    records = [
        (1, 0, '7,"Ely, North",8'),
        (2, 0, '7,"Ely,8'),
        (3, 0, "7"),
        (4, 1, "7,Ely,8"),
        (5, 9, "7,Ely,8"),
    ]
    data_dir = write_shop(tmp_path, landing_files=files, landing_records=records)
    job_dir = str(tmp_path / "job")
    queries.stream_staging_ingest(spark, data_dir, job_dir)
    ingested_df = ingest.ingested_records(spark, job_dir).orderBy("record_id")
    assert ingested_df.select(
        "zone", "source", "fields", "record_text", "reject_reason"
    ).collect() == [
        ("staging", "users", {"id": "7", "city": "Ely, North"}, None, None),
        ("quarantine", "users", None, '7,"Ely,8', "bad_quote"),
        ("quarantine", "users", None, "7", "bad_width"),
        ("quarantine", None, None, "7,Ely,8", "unknown_source"),
        ("quarantine", None, None, "7,Ely,8", "unlisted_file"),
    ]
