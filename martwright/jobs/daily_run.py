"""Run the daily refresh as twelve tasks with retries, persisted state and resume support.

Scheduling is left to an external scheduler. Restarting a run is always safe: it resumes from the first
unfinished task, so a failed transform doesn't require rereading the CSV sources.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import partial
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martwright.jobs.refresh import (
    open_mart,
    rebuild_optional_tables,
    refresh,
    require_inputs,
)
from martwright.model import SHOP, Model
from martwright.operators.ranking import latest_versions
from martwright.operators.reshape import union_all
from martwright.plans.views import VIEWS
from martwright.quality.checks import evaluate_checks, require_passing
from martwright.session import time_limit
from martwright.storage.files import SharedPath
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Namespace, Warehouse

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = "task_no int, task_name string, start_no int, row_count bigint, succeeded boolean, attempts int"

Task = Callable[[], int | None]


@dataclass
class TaskOutcome:
    """A task's result for one start of the run. ``row_count`` is the total across its output tables or views."""

    task_no: int
    task_name: str
    start_no: int
    row_count: int | None = None
    succeeded: bool = False
    attempts: int = 0
    error: str | None = None


class RunFailed(RuntimeError):
    """Raised when a task exhausts its retries. The last error is chained as the cause."""


class ViewCache:
    """A cache of the mart's view rows, invalidated when an underlying table is rebuilt.

    The run only counts these rows, so only their dates are cached.
    """

    def __init__(self, mart: Namespace):
        self._mart = mart
        self._builds: dict[str, float] | None = None
        self._rows: DataFrame | None = None

    def rows(self) -> DataFrame:
        """Return the rows of all views, computed in one query to share scans and joins."""
        base_tables = {
            name for view in VIEWS.values() for name in view.reads if name not in VIEWS
        }
        build_times = {name: self._mart.built_at(name) for name in base_tables}
        if build_times != self._builds:
            views = (
                self._mart.table(name).select(
                    lit(name).alias("view_name"), "order_date"
                )
                for name in VIEWS
            )
            self._rows, self._builds = materialize(union_all(views)), build_times
        return self._rows

    def table(self, name: str) -> DataFrame:
        """Return a view's cached rows, or read any other table from the mart."""
        return (
            self.rows().where(col("view_name") == name)
            if name in VIEWS
            else self._mart.table(name)
        )


@dataclass(frozen=True)
class DailyRun:
    """One run, usually named by its date. Its record lies in the warehouse, so another process can resume it.

    An attempt that takes longer than ``task_limit`` is cancelled and counts as failed.
    """

    warehouse: Warehouse
    inputs: str
    run_id: str
    retries: int = 3
    retry_wait: timedelta = timedelta(minutes=2)
    task_limit: timedelta | None = None
    model: Model = SHOP

    def tasks(self) -> dict[str, Task]:
        view_cache = ViewCache(self.warehouse.mart)
        return {
            "validate_inputs": self._validate,
            **{
                f"load_{name}": partial(self._refresh, "load_table", name)
                for name in self.model.sources
            },
            "transform_dims": partial(self._refresh, "transform_dims"),
            "transform_facts": self._build_facts,
            "transform_views": partial(self._publish, view_cache),
            "run_dq_checks": partial(self._check, view_cache),
        }

    def start(self, stop_after: str | None = None) -> None:
        """Run unfinished tasks in order, through ``stop_after`` if given. Raises ``RunFailed`` if retries run out."""
        tasks = self.tasks()
        if stop_after is not None and stop_after not in tasks:
            raise ValueError(
                f"Unknown task {stop_after!r}; expected one of {', '.join(tasks)}"
            )
        history = self.outcomes()
        start_no = max((outcome.start_no for outcome in history), default=0) + 1
        completed_tasks = {
            outcome.task_name for outcome in history if outcome.succeeded
        }
        for task_no, (name, task) in enumerate(tasks.items(), start=1):
            if name not in completed_tasks:
                self._run(task, TaskOutcome(task_no, name, start_no))
            if name == stop_after:
                break

    def outcomes(self) -> list[TaskOutcome]:
        """Return all recorded task outcomes, oldest first."""
        return [
            TaskOutcome(**json.loads((self._record / name).read_text()))
            for name in self._record.names()
        ]

    def status(self) -> str:
        """Return 'failed' if the last attempted task failed, 'succeeded' if all are done, otherwise 'unfinished'."""
        history = self.outcomes()
        if history and not history[-1].succeeded:
            return "failed"
        return (
            "succeeded"
            if history and history[-1].task_no == len(self.tasks())
            else "unfinished"
        )

    def report(self) -> DataFrame:
        """Return the latest outcome of each attempted task."""
        history = self.warehouse.spark.read.schema(OUTCOME_SCHEMA).json(
            str(self._record)
        )
        return latest_versions(history, ["task_no"], "start_no")

    @property
    def _record(self) -> SharedPath:
        return SharedPath(
            self.warehouse.spark, f"{self.warehouse.location}/runs/{self.run_id}"
        )

    def _run(self, task: Task, outcome: TaskOutcome) -> None:
        while not outcome.succeeded:
            outcome.attempts += 1
            try:
                with (
                    time_limit(self.warehouse.spark, self.task_limit)
                    if self.task_limit
                    else nullcontext()
                ):
                    outcome.row_count = task()
                outcome.succeeded, outcome.error = True, None
            except Exception as error:
                outcome.error = str(error)
                log.warning("task attempt failed", extra=asdict(outcome), exc_info=True)
                if outcome.attempts > self.retries:
                    self._write_down(outcome)
                    raise RunFailed(
                        f"{outcome.task_name} failed {outcome.attempts} times: {error}"
                    ) from error
                sleep(self.retry_wait.total_seconds())
        self._write_down(outcome)

    def _write_down(self, outcome: TaskOutcome) -> None:
        self._record.add_file(
            f"{outcome.start_no:05}-{outcome.task_no:03}.json",
            json.dumps(asdict(outcome)),
        )
        log.info("task ended", extra=asdict(outcome))

    def _validate(self) -> None:
        require_inputs(
            SharedPath(self.warehouse.spark, self.inputs), self.model.sources.values()
        )

    def _refresh(self, step: str, source: str | None = None) -> int:
        return sum(
            refresh(self.warehouse, step, self.inputs, source, self.model).values()
        )

    def _build_facts(self) -> int:
        rebuild_optional_tables(self.warehouse, self.model)
        return self._refresh("transform_facts")

    def _publish(self, view_cache: ViewCache) -> int:
        refresh(self.warehouse, "transform_views")
        return view_cache.rows().count()

    def _check(self, view_cache: ViewCache) -> None:
        open_mart(self.warehouse)
        require_passing(evaluate_checks(view_cache.table))
