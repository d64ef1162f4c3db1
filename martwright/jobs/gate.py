"""Write-audit-publish: build each new mart in isolation and publish it only if it passes every quality check."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from martwright.functions.sql_text import identifier
from martwright.jobs.refresh import publish_views
from martwright.model import SHOP
from martwright.plans.mart import Mart
from martwright.quality.checks import failed_checks, evaluate_checks
from martwright.session import run_concurrently
from martwright.storage.files import OwnedFolder, SharedPath
from martwright.storage.warehouse import Warehouse

TABLES = [table.name for table in SHOP.layer("dimensions", "facts")]


@dataclass(frozen=True)
class BuildResult:
    """The output folder name and failed checks of a completed build."""

    build_no: int
    folder: str
    failed_checks: list[str]


@dataclass(frozen=True)
class Gate:
    """Validate a warehouse's builds and persist the results. Rejected builds are retained for inspection."""

    warehouse: Warehouse

    def verdicts(self) -> list[BuildResult]:
        return [
            BuildResult(**json.loads((self._record / name).read_text()))
            for name in self._record.names()
        ]

    def live(self) -> BuildResult | None:
        """Return the latest build that passed all checks, if any."""
        return next(
            (
                result
                for result in reversed(self.verdicts())
                if not result.failed_checks
            ),
            None,
        )

    def submit(self, build_no: int, mart: Mart) -> BuildResult:
        """Write and validate a build unless already recorded, then publish it if it is the latest passing build.

        The result is persisted before any table is swapped, so a retry completes an interrupted publish.
        """
        results_by_build = {result.build_no: result for result in self.verdicts()}
        result = results_by_build.get(build_no) or self._judge(build_no, mart)
        if result == self.live():
            for name in TABLES:
                quoted_path = identifier((self._builds / result.folder / name).uri)
                self.warehouse.mart.replace_by_query(
                    name, f"SELECT * FROM parquet.{quoted_path}"
                )
            publish_views(self.warehouse)
        return result

    @property
    def _builds(self) -> SharedPath:
        return SharedPath(
            self.warehouse.spark, f"{self.warehouse.location}/gate/builds"
        )

    @property
    def _record(self) -> SharedPath:
        return SharedPath(
            self.warehouse.spark, f"{self.warehouse.location}/gate/verdicts"
        )

    def _judge(self, build_no: int, mart: Mart) -> BuildResult:
        spark = self.warehouse.spark
        folder = OwnedFolder(spark, str(self._builds), str(build_no), temporary=False)
        tables = {name: mart.table(name) for name in TABLES}
        run_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
        )
        stored_mart = Mart(
            mart.raw,
            lambda name: spark.read.schema(tables[name].schema).parquet(
                f"{folder}/{name}"
            ),
        )
        result = BuildResult(
            build_no, folder.name, failed_checks(evaluate_checks(stored_mart.table))
        )
        self._record.add_file(f"{build_no:012}.json", json.dumps(asdict(result)))
        return result
