"""Intermediate results stored in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from martwright.storage.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted when the application exits."""
    return str(OwnedFolder(spark, checkpoint_root(spark), purpose, temporary=True))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a scratch table.

    Unlike a cached DataFrame, the table survives executor loss, truncates the lineage and has accurate size
    statistics that Spark can use to choose downstream join strategies.
    """
    return ScratchTable(rows.sparkSession).replace(rows)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with the row count observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


class ScratchTable:
    """A scratch table that retains only its latest version. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: OwnedFolder | None = None

    def __enter__(self) -> ScratchTable:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may be derived from the previous version, and then delete that version."""
        folder = OwnedFolder(
            self._spark, checkpoint_root(self._spark), "table", temporary=True
        )
        rows.write.mode("append").parquet(str(folder))
        self._release()
        self._folder = folder
        return self._spark.read.schema(rows.schema).parquet(str(folder))

    def _release(self) -> None:
        if self._folder:
            self._folder.remove()
            self._folder = None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. If unset, use a temporary folder in local mode and raise otherwise."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()
