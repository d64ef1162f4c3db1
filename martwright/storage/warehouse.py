"""Published tables and views, stored as Parquet under one location and registered in the Spark catalog.

Tables use blue-green deployment. Each build writes to the inactive directory, and the catalog switches to it only
after the write completes. A failed build therefore leaves the table unchanged, and active readers are unaffected.
Jobs that store a table's data elsewhere publish a view query instead of a directory.
"""

from __future__ import annotations

import json
import logging
import time
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from martwright.functions.sql_text import to_sql_literal
from martwright.session import run_concurrently
from martwright.storage.files import SharedPath
from martwright.storage.scratch import scratch_folder

log = logging.getLogger(__name__)

STAGING, MART = "staging", "mart"
DEPLOYMENT_SLOTS = ("green", "blue")


class TableBuilds:
    """Commit log of a table's completed builds. The latest entry identifies the active directory or view query."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._folder = table_path
        self._notes = SharedPath(spark, f"{table_path}/builds")
        self._last_no, self._last = 0, {}
        for name in self._notes.names()[-1:]:
            self._last_no, self._last = int(name.removesuffix(".json")), json.loads(
                (self._notes / name).read_text()
            )

    @property
    def current(self) -> str | None:
        """The directory of the latest completed build, or None if there is no build or it is a view query."""
        return (
            self._folder_of(self._last_no) if self._last_no and not self.query else None
        )

    @property
    def query(self) -> str | None:
        return self._last.get("query")

    @property
    def finished_at(self) -> float:
        return self._last.get("finished_at", 0.0)

    @property
    def idle(self) -> str:
        return self._folder_of(self._last_no + 1)

    def finish(self, **metadata: object) -> None:
        """Commit a build, activating the ``query`` in the metadata if given, otherwise the inactive directory."""
        entry = {"finished_at": time.time(), **metadata}
        self._notes.add_file(f"{self._last_no + 1:08}.json", json.dumps(entry))
        self._last_no, self._last = self._last_no + 1, entry

    def _folder_of(self, build_no: int) -> str:
        return f"{self._folder}/{DEPLOYMENT_SLOTS[build_no % 2]}"


class Namespace:
    """A catalog database whose tables are stored under one directory."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = SharedPath(spark, location).uri
        self._is_created = False

    def qualified(self, name: str) -> str:
        return f"{self.name}.{name}"

    def create(self) -> None:
        """Create the namespace if it does not exist. Raise ValueError if it exists at a different location.

        A catalog without a metastore starts empty, so tables written by earlier applications are re-registered.
        """
        if self._is_created:
            return
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {to_sql_literal(self.location)}"
        )
        actual_uri = unquote(self.spark.catalog.getDatabase(self.name).locationUri)
        if SharedPath(self.spark, actual_uri).uri != self.location:
            raise ValueError(
                f"The namespace {self.name} already lies at {actual_uri}, not at {self.location}"
            )
        for name in set(SharedPath(self.spark, self.location).names()) - self.names():
            builds = self._builds(name)
            if builds.query:
                self._define_view(name, builds.query)
            elif builds.current:
                self.link_table(name, builds.current)
        self._is_created = True

    def names(self) -> set[str]:
        """Return the names of the tables and views registered in this namespace."""
        return {
            row.tableName
            for row in self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
            if not row.isTemporary
        }

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def built_at(self, name: str) -> float:
        """Return the completion time of the table's latest build, or 0 if it has never been built."""
        return self._builds(name).finished_at

    def link_table(
        self, name: str, path: str, schema: StructType | None = None
    ) -> None:
        """Register existing Parquet data as an external table, without copying it."""
        self.spark.catalog.createTable(
            self.qualified(name), SharedPath(self.spark, path).uri, "parquet", schema
        )

    def replace_tables(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write tables concurrently, publish them if all writes succeed, and return their row counts."""
        self.create()
        builds = {name: self._builds(name) for name in tables}
        counts = run_concurrently(
            self.spark,
            lambda name: _write_and_count(tables[name], builds[name].idle),
            tables,
        )
        row_counts = dict(zip(tables, counts, strict=True))
        existing_names = self.names()
        for name, row_count in row_counts.items():
            builds[name].finish(row_count=row_count)
            publish = self._switch_table if name in existing_names else self.link_table
            publish(name, builds[name].current, tables[name].schema)
            log.info(
                "table replaced",
                extra={"table": self.qualified(name), "rows": row_count},
            )
        return row_counts

    def replace_view(self, name: str, query: str) -> None:
        self.create()
        self._define_view(name, query)
        log.info("view published", extra={"view": self.qualified(name)})

    def replace_by_query(self, name: str, query: str) -> None:
        """Replace a table with a view over files. The view persists across applications until the table is rebuilt."""
        self.create()
        builds = self._builds(name)
        if builds.query != query:
            builds.finish(query=query)
        if name in self.names() and not self._is_view(name):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.replace_view(name, query)

    def _define_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _is_view(self, name: str) -> bool:
        views = self.spark.sql(f"SHOW VIEWS IN {self.name}").collect()
        return any(view.viewName == name and not view.isTemporary for view in views)

    def _builds(self, name: str) -> TableBuilds:
        return TableBuilds(self.spark, f"{self.location}/{name}")

    def _switch_table(self, name: str, path: str, schema: StructType) -> None:
        """Point the table at ``path``, recreating it if it is a view or its schema changed. No files are deleted."""
        is_view = self._is_view(name)
        if (
            not is_view
            and self.table(name).schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {to_sql_literal(path)}"
            )
        else:
            self.spark.sql(
                f"DROP {'VIEW' if is_view else 'TABLE'} {self.qualified(name)}"
            )
            self.link_table(name, path, schema)


class Warehouse:
    """The ``staging`` and ``mart`` namespaces under one location.

    A ``prefix`` for their names, such as ``dev_``, lets several warehouses share a catalog.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        self.spark = spark
        self.location = location
        self.staging = Namespace(spark, f"{prefix}{STAGING}", f"{location}/{STAGING}")
        self.mart = Namespace(spark, f"{prefix}{MART}", f"{location}/{MART}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in scratch space with a unique namespace prefix."""
        return cls(
            spark, scratch_folder(spark, "warehouse"), prefix=f"tmp_{uuid4().hex[:12]}_"
        )


def _write_and_count(df: DataFrame, path: str) -> int:
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(
        path, mode="overwrite"
    )
    return observation.get["rows"]
