from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from martwright.storage import scratch
from martwright.storage.merging import merge_into
from martwright.storage.scratch import (
    CHECKPOINT_SETTING,
    ScratchTable,
    checkpoint_root,
    materialize,
)
from martwright.storage.store import Store, StoredTable
from tests.comparing import assert_same_rows

NUMBERS = StoredTable("numbers", "id")


@pytest.fixture
def shared_folder(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "checkpoint_root", lambda spark: str(tmp_path))
    return tmp_path


def commit(store: Store, row_count: int) -> None:
    with store.transaction():
        store.replace(NUMBERS, store.spark.range(row_count))


def test_materialize_writes_to_checkpoint_root_and_truncates_lineage(
    spark, shared_folder
):
    df = materialize(spark.range(5).distinct())
    assert df.count() == 5
    assert df.inputFiles() and all(
        str(shared_folder) in file for file in df.inputFiles()
    )


def test_scratch_table_deletes_only_its_own_versions(spark, shared_folder):
    (shared_folder / "of another job").mkdir()
    with ScratchTable(spark) as table:
        doubled = table.replace(
            table.replace(spark.range(3)).selectExpr("2 * id AS id")
        )
        assert sorted(row.id for row in doubled.collect()) == [0, 2, 4]
        assert len(list(shared_folder.iterdir())) == 2
    assert [path.name for path in shared_folder.iterdir()] == ["of another job"]


def test_checkpoint_root_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///checkpoints"}
    )
    assert checkpoint_root(session) == "hdfs:///checkpoints"
    session.conf.clear()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_root(session)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    commit(first_writer, 1)
    with pytest.raises(FileExistsError):
        commit(second_writer, 2)
    assert Store(spark, str(tmp_path)).read(NUMBERS).count() == 1


def test_store_expires_only_its_own_writes(spark, tmp_path):
    commit(Store(spark, str(tmp_path)), 1)
    store = Store(spark, str(tmp_path), kept_commits=2)
    for row_count in (2, 3, 4):
        commit(store, row_count)
    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("numbers/*")) == [
        "1",
        "3",
        "4",
    ]
    assert sorted(
        Path(folder).parent.name.split("-")[0] for folder in store.superseded_folders()
    ) == ["1", "3"]


def increment_counts(store: Store, ids: range) -> None:
    """Increment the stored count for each ID."""
    updates = store.spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "id", "1L AS seen"
    )
    with store.transaction():
        merge_into(
            store,
            NUMBERS,
            updates,
            lambda combined: combined.groupBy("id").sum("seen").toDF("id", "seen"),
        )


def test_sparse_merge_writes_only_changed_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path), ids_per_partition=10_000)
    increment_counts(store, range(200_000))
    existing_files = set(tmp_path.rglob("*.parquet"))
    increment_counts(store, range(0, 200_000, 10_000))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - existing_files
        )
        == 20
    )
    assert dict(store.read(NUMBERS).groupBy("seen").count().collect()) == {
        1: 199_980,
        2: 20,
    }


def test_patches_are_merged_when_numerous_and_compacted_into_base_when_large(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("martwright.storage.store.MAX_PATCHES", 2)
    store = Store(spark, str(tmp_path))
    patch_counts = []
    for size in (100, 1, 2, 3, 4, 60):
        increment_counts(store, range(size))
        patch_counts.append(
            len(
                {
                    Path(f).parent
                    for f in store.read(NUMBERS).inputFiles()
                    if "part=" not in f
                }
            )
        )
        assert sorted(spark.sql(store.as_query(NUMBERS)).collect()) == sorted(
            store.read(NUMBERS).collect()
        )
    assert patch_counts == [0, 1, 2, 1, 2, 0]
    assert [row.seen for row in sorted(store.read(NUMBERS).collect())] == [
        6,
        5,
        4,
        3,
    ] + [2] * 56 + [1] * 40


@pytest.mark.parametrize("slots", [1, 2**20], ids=["crowded sieve", "roomy sieve"])
def test_prefiltered_reads_are_exact_with_null_and_duplicate_keys(
    spark, tmp_path, monkeypatch, slots
):
    monkeypatch.setattr("martwright.operators.sieve.SLOTS", slots)
    monkeypatch.setattr("martwright.storage.store.MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr("martwright.storage.store.MIN_SIFTED_ROWS", 0)
    store, expected = Store(spark, str(tmp_path)), []
    for load_no, ids in enumerate(
        (
            [None, None, 1, 5, -(2**63), *range(500)],
            [None, *range(0, 600, 5)],
            [5, 5, 7],
        )
    ):
        rows = [(key, load_no) for key in ids]
        expected = [row for row in expected if row[0] not in ids] + rows
        with store.transaction():
            store.patch(NUMBERS, spark.createDataFrame(rows, "id bigint, load_no int"))
        assert_same_rows(store.read(NUMBERS).collect(), expected)
    assert_same_rows(spark.sql(store.as_query(NUMBERS)).collect(), expected)
    lookup_keys = [None, 1, 5, 595, 9999]
    result = store.read(
        NUMBERS,
        keys=spark.createDataFrame([(key,) for key in lookup_keys], "id int"),
        many_keys=True,
    )
    assert_same_rows(
        result.collect(), [row for row in expected if row[0] in lookup_keys]
    )


def test_reading_missing_table_raises_with_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="has no table numbers yet"):
        Store(spark, str(tmp_path)).read(NUMBERS)
