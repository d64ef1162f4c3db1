"""Spark session setup and helpers for running jobs concurrently or with a timeout."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from threading import Event, Thread
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# None of these settings affect query results.
SETTINGS = {
    # Skew join handling requires adaptive query execution. Above 2,000 shuffle partitions it also requires the
    # third setting; otherwise Spark reports the mean size for all blocks and fails to detect the skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Avoid sorting facts: use a shuffled hash join if a dimension is too large to broadcast but has small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs build many similar plans. These three skip per-column stack trace capture and allow compiled code reuse.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by the given ones."""
    return (
        SparkSession.builder.appName("martwright")
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for every item concurrently, so small tables and straggler tasks don't leave executors idle.

    Jobs inherit the caller's job group and tags. If any fail, the first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def time_limit(spark: SparkSession, limit: timedelta) -> Iterator[None]:
    """Cancel Spark jobs started in this context once ``limit`` has elapsed, and raise ``TimeoutError``."""
    sc = spark.sparkContext
    tag = f"limited-{uuid4().hex}"
    finished, timed_out = Event(), Event()

    def cancel_on_timeout() -> None:
        # The timeout may expire between two jobs, so keep cancelling until the context exits.
        while not finished.wait(0.5 if timed_out.is_set() else limit.total_seconds()):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(f"Cancelled after the time limit of {limit}") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)
