"""Parquet tables with atomic multi-table commits for incremental and streaming jobs.

Plain Parquet has no MERGE, and overwriting partitions in place can lose rows if a job fails mid-write. Each load
therefore writes to a new folder, then adds a small commit file recording the current folders and the job's
progress. Until that file exists, readers and restarted jobs see the previous state.

A load either replaces whole partitions or appends a *patch* containing the new rows for the changed keys. Patches are
merged on read, using the latest patch for each key, and are periodically compacted into the base partitions.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, floor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from martwright.functions.sql_text import identifier
from martwright.operators.reshape import union_all
from martwright.operators.sieve import (
    might_contain_sql,
    bloom_filter_sql,
    apply_bloom_filter,
)
from martwright.session import shuffle_partitions
from martwright.storage.files import OwnedFolder, SharedPath
from martwright.storage.scratch import scratch_folder

IDS_PER_PARTITION = 4_000_000
RETAINED_COMMITS = 10
# Above this count, patches are compacted into one. Above this fraction of base rows, they are compacted into the base.
MAX_PATCHES, MAX_PATCHED_SHARE = 16, 0.5
# Maximum number of batch or patch ids to broadcast (a few tens of megabytes).
MAX_BROADCAST_IDS = 1_000_000
# Minimum table row count for Bloom filtering when ids can't be broadcast. Smaller tables are shuffled unfiltered.
MIN_SIFTED_ROWS = 1_000_000
# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A patch uses a tombstone row (``_gone``) to mark a key that may have no remaining rows.
LATEST_PATCHES_SQL = """
    SELECT patch.* FROM {patches} AS patch
    LEFT SEMI JOIN (SELECT {key} AS key, max(_version) AS version FROM {patches} GROUP BY {key}) AS latest
    ON patch.{key} <=> latest.key AND patch._version = latest.version
"""
UNPATCHED_ROWS_SQL = """
    SELECT {hint} {columns} FROM {base} AS base LEFT ANTI JOIN {patches} AS patch ON base.{key} <=> patch.{key}
"""
# Equivalent to UNPATCHED_ROWS_SQL, but only rows matching a Bloom filter of patch keys are shuffled for the anti join.
BLOOM_UNPATCHED_ROWS_SQL = """
    SELECT /*+ BROADCAST(sieve) */ {columns} FROM {base} AS base LEFT ANTI JOIN ({sieve}) AS sieve ON {passes}
    UNION ALL
    SELECT /*+ BROADCAST(sieve) */ {columns} FROM {base} AS base LEFT SEMI JOIN ({sieve}) AS sieve ON {passes}
    LEFT ANTI JOIN {patches} AS patch ON base.{key} <=> patch.{key}
"""


@dataclass(frozen=True)
class StoredTable:
    """A table partitioned by its ``date`` column if set, otherwise by ``key`` range, or unpartitioned without either.

    Patching requires a key, an integer column that need not be unique. Range partitioning is used instead of hashing
    because ids increase over time, so a day's new rows touch few partitions. ``is_summary`` marks an aggregate table
    whose partitions stay small regardless of input volume.
    """

    name: str
    key: str | None = None
    date: str | None = None
    is_summary: bool = False


class Store:
    """A job's tables and progress as of its latest commit. Only one writer at a time is supported.

    Id ranges are fixed when the store is created. Each spans ``ids_per_partition`` ids and maps to a partition modulo
    the session's shuffle partition count, so sparse ids can't produce an unbounded number of small files.

    Folders written by this instance are deleted once none of the last ``kept_commits`` commits reference them.
    Pass ``None`` to retain all commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        ids_per_partition: int = IDS_PER_PARTITION,
        kept_commits: int | None = RETAINED_COMMITS,
    ):
        self.spark = spark
        self.location = location
        self._commits = SharedPath(spark, f"{location}/commits")
        id_ranges = {"width": ids_per_partition, "count": shuffle_partitions(spark)}
        self._state = {
            "version": 0,
            "id_ranges": id_ranges,
            "progress": {},
            "tables": {},
        }
        for name in self._commits.names()[-1:]:
            self._state = json.loads((self._commits / name).read_text())
        self._own_folders: dict[str, OwnedFolder] = {}
        self._recently_named: deque[set[str]] = deque(maxlen=kept_commits)

    @classmethod
    def open(cls, spark: SparkSession, location: str | None = None) -> Store:
        """Open the store at ``location``. If omitted, create an empty scratch store that retains all commits."""
        return (
            cls(spark, location)
            if location
            else cls(spark, scratch_folder(spark, "store"), kept_commits=None)
        )

    @contextmanager
    def transaction(self) -> Iterator[dict]:
        """Atomically commit changes to the tables and the yielded progress dict on exit, or roll back on error."""
        committed_state = deepcopy(self._state)
        try:
            yield self._state["progress"]
            if self._state == committed_state:
                return
            self._state["version"] += 1
            self._commits.add_file(
                f"{self._state['version']:012}.json", json.dumps(self._state)
            )
        except BaseException:
            self._state = committed_state
            raise
        self._expire_own_folders()

    @property
    def progress(self) -> dict:
        """A copy of the job's progress. Use a transaction to update it."""
        return deepcopy(self._state["progress"])

    def holds(self, table: StoredTable) -> bool:
        return table.name in self._state["tables"]

    def read(
        self,
        table: StoredTable,
        partitions: Iterable[str] | None = None,
        keys: DataFrame | None = None,
        many_keys: bool = False,
    ) -> DataFrame:
        """Read a table snapshot, optionally filtered by ``partitions`` and a single-column DataFrame of ``keys``.

        Set ``many_keys`` if there are too many keys to broadcast. Later commits don't affect the result.
        """
        metadata = self._entry(table)
        folder = f"{self.location}/{table.name}"
        selected_parts = list(metadata["folders"] if partitions is None else partitions)
        paths = [
            f"{folder}/{metadata['folders'][part]}/part={part}"
            for part in selected_parts
            if part in metadata["folders"]
        ]
        base_df = self.spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(*paths)
        use_bloom = many_keys and metadata["rows"] >= MIN_SIFTED_ROWS
        base_df = _filter_by_keys(base_df, table, keys, use_bloom)
        if not metadata["patches"]:
            return base_df
        query = self._rows_sql(table, "{base}", "{patches}", all_keys=keys is None)
        df = self.spark.sql(
            query,
            base=base_df,
            patches=_filter_by_keys(self._patches(table), table, keys, use_bloom),
        )
        return (
            df
            if partitions is None
            else df.where(self._partition(table).isin(selected_parts))
        )

    def as_query(self, table: StoredTable) -> str:
        """Return SQL that reads the table's current snapshot, for use in a catalog view."""
        metadata = self._entry(table)
        folder = SharedPath(self.spark, f"{self.location}/{table.name}").uri

        def build_parquet_relation(names: Iterable[str]) -> str:
            return "parquet." + identifier(f"{folder}/{{{','.join(names)}}}")

        if not metadata["folders"]:
            return f"SELECT inline(CAST(array() AS array<{StructType.fromJson(metadata['schema']).simpleString()}>))"
        base = build_parquet_relation(
            f"{name}/part={partition}"
            for partition, name in metadata["folders"].items()
        )
        return self._rows_sql(table, base, build_parquet_relation(metadata["patches"]))

    def partition_sizes(self, table: StoredTable, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition. The number of partitions doesn't grow with the row count."""
        return dict(df.groupBy(self._partition(table)).count().collect())

    def replace(
        self, table: StoredTable, df: DataFrame, partitions: list[str] | None = None
    ) -> None:
        """Overwrite a table, or the given partitions of an unkeyed table, with ``df``. Call inside a transaction."""
        folders, row_count = {}, 0
        if partitions is not None and self.holds(table):
            folders = {
                part: name
                for part, name in self._entry(table)["folders"].items()
                if part not in partitions
            }
        if partitions != []:
            partitioned_df = df.withColumn("part", self._partition(table))
            if table.is_summary:
                partitioned_df = partitioned_df.repartition(
                    shuffle_partitions(self.spark), xxhash64("part")
                )
            elif table.key or table.date:
                partitioned_df = partitioned_df.hint("rebalance", "part")
            folder, row_count = self._write(table, partitioned_df, "part")
            folders |= {
                name.removeprefix("part="): folder.name for name in folder.names()
            }
        schema = df.schema.toNullable().jsonValue()
        self._state["tables"][table.name] = {
            "schema": schema,
            "folders": folders,
            "rows": row_count,
            "patches": {},
        }

    def patch(
        self, table: StoredTable, df: DataFrame, emptied: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows for its keys, and delete keys in ``emptied`` that are absent from ``df``.

        Call at most once per table in a transaction.
        """
        if not self.holds(table):
            self.replace(table, df)
            return
        metadata = self._entry(table)
        patch_dfs = [df.withColumn("_gone", lit(False))]
        if emptied is not None:
            patch_dfs.append(emptied.select(table.key, lit(True).alias("_gone")))
        version = lit(self._state["version"] + 1)
        folder, row_count = self._write(
            table, union_all(patch_dfs).withColumn("_version", version)
        )
        if not row_count:
            self._own_folders.pop(folder.name).remove()
            return
        metadata["patches"][folder.name] = row_count
        if sum(metadata["patches"].values()) > MAX_PATCHED_SHARE * metadata["rows"]:
            self.replace(table, self.read(table))
        elif len(metadata["patches"]) > MAX_PATCHES:
            compaction_sql = LATEST_PATCHES_SQL.format(
                key=table.key, patches="{patches}"
            )
            folder, row_count = self._write(
                table, self.spark.sql(compaction_sql, patches=self._patches(table))
            )
            metadata["patches"] = {folder.name: row_count}

    def superseded_folders(self) -> list[str]:
        """List folders unreferenced by the latest commit, for a retention policy to expire once no job reads them."""
        superseded = []
        for name, metadata in self._state["tables"].items():
            table_path = SharedPath(self.spark, f"{self.location}/{name}")
            for folder in (
                table_path / child
                for child in table_path.names()
                if child not in metadata["patches"]
            ):
                partition_paths = [
                    f"{folder}/{part}"
                    for part in folder.names()
                    if part.startswith("part=")
                ]
                superseded += partition_paths or [str(folder)]
            for partition, folder_name in metadata["folders"].items():
                superseded.remove(f"{table_path}/{folder_name}/part={partition}")
        return superseded

    def _entry(self, table: StoredTable) -> dict:
        if not self.holds(table):
            raise LookupError(f"{self.location} has no table {table.name} yet")
        return self._state["tables"][table.name]

    def _patches(self, table: StoredTable) -> DataFrame:
        metadata = self._entry(table)
        schema = (
            StructType.fromJson(metadata["schema"])
            .add("_gone", "boolean")
            .add("_version", "integer")
        )
        paths = [f"{self.location}/{table.name}/{name}" for name in metadata["patches"]]
        return self.spark.read.schema(schema).parquet(*paths)

    def _rows_sql(
        self, table: StoredTable, base: str, patches: str, all_keys: bool = True
    ) -> str:
        """Build merge-on-read SQL over ``base`` and ``patches``. ``all_keys`` is false if they are filtered by key."""
        metadata = self._entry(table)
        columns = ", ".join(
            identifier(field["name"]) for field in metadata["schema"]["fields"]
        )
        if not metadata["patches"]:
            return f"SELECT {columns} FROM {base}"
        params = {
            "columns": columns,
            "key": table.key,
            "base": base,
            "patches": patches,
        }
        can_broadcast = sum(metadata["patches"].values()) <= MAX_BROADCAST_IDS
        if all_keys and not can_broadcast and metadata["rows"] >= MIN_SIFTED_ROWS:
            bloom_filter = bloom_filter_sql(patches, table.key)
            might_contain = might_contain_sql(f"base.{table.key}")
            unpatched_sql = BLOOM_UNPATCHED_ROWS_SQL.format(
                **params, sieve=bloom_filter, passes=might_contain
            )
        else:
            unpatched_sql = UNPATCHED_ROWS_SQL.format(
                **params, hint="/*+ BROADCAST(patch) */" if can_broadcast else ""
            )
        latest_patches = (
            f"({LATEST_PATCHES_SQL.format(**params)})"
            if len(metadata["patches"]) > 1
            else patches
        )
        return f"{unpatched_sql} UNION ALL SELECT {columns} FROM {latest_patches} WHERE NOT _gone"

    def _write(
        self, table: StoredTable, df: DataFrame, *partition_by: str
    ) -> tuple[OwnedFolder, int]:
        parent = f"{self.location}/{table.name}"
        observation = Observation()
        folder = OwnedFolder(
            self.spark, parent, str(self._state["version"] + 1), temporary=False
        )
        self._own_folders[folder.name] = folder
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.partitionBy(*partition_by).parquet(str(folder), mode="append")
        return folder, observation.get["rows"]

    def _partition(self, table: StoredTable) -> Column:
        ranges = self._state["id_ranges"]
        if table.date:
            value = col(table.date)
        else:
            value = (
                pmod(floor(col(table.key) / ranges["width"]), ranges["count"])
                if table.key
                else lit("all")
            )
        return coalesce(value.cast("string"), lit(NULL_PARTITION))

    def _expire_own_folders(self) -> None:
        tables = self._state["tables"].values()
        referenced = {
            name
            for metadata in tables
            for name in (*metadata["folders"].values(), *metadata["patches"])
        }
        self._recently_named.append(referenced)
        for name in self._own_folders.keys() - referenced.union(*self._recently_named):
            self._own_folders.pop(name).remove()


def _filter_by_keys(
    df: DataFrame, table: StoredTable, keys: DataFrame | None, use_bloom: bool
) -> DataFrame:
    if keys is None:
        return df
    if use_bloom:
        df = apply_bloom_filter(df, table.key, keys)
    return df.join(
        keys.toDF("_key"), col(table.key).eqNullSafe(col("_key")), "left_semi"
    )
