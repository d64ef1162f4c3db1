"""Full refresh: load CSV sources into staging, build dimensions and facts, and publish the views.

Each step is idempotent and overwrites only its own outputs, so it can be run independently and rerun safely.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnotnull

from martwright.landing.deliveries import MissingInputs
from martwright.model import OPTIONAL_LAYER, SHOP, Model, Source, Table
from martwright.operators.joins import lookup_join
from martwright.plans.cleaning import select_latest_versions, clean_rows, drop_orphans
from martwright.plans.views import VIEWS
from martwright.session import run_concurrently
from martwright.sources.csv_files import read_source
from martwright.storage.files import SharedPath
from martwright.storage.store import MAX_BROADCAST_IDS
from martwright.storage.warehouse import Namespace, Warehouse

# The layers of the warehouse that each step replaces.
STEPS = {
    "all": ("staging", "dimensions", "facts", "views"),
    "load": ("staging",),
    "load_table": ("staging",),
    "transform": ("dimensions", "facts", "views"),
    "transform_dims": ("dimensions",),
    "transform_facts": ("facts",),
    "transform_views": ("views",),
    "transform_activity": (OPTIONAL_LAYER,),
}


def refresh(
    warehouse: Warehouse,
    step: str = "all",
    inputs: str | None = None,
    source: str | None = None,
    model: Model = SHOP,
) -> dict[str, int]:
    """Run one of the ``STEPS`` and return the row count of every table that it replaced.

    Load steps require an ``inputs`` folder with every source file; ``load_table`` also requires a ``source`` name.
    """
    if step not in STEPS:
        raise ValueError(f"Unknown step {step!r}; expected one of {', '.join(STEPS)}")
    layers = STEPS[step]
    row_counts = {}
    if "staging" in layers:
        if inputs is None:
            raise ValueError(f"The step {step} needs the folder of the CSV sources")
        sources = (
            [model.source(source)]
            if step == "load_table"
            else list(model.sources.values())
        )
        require_inputs(SharedPath(warehouse.spark, inputs), model.sources.values())
        row_counts |= load_sources(warehouse, inputs, sources)
    row_counts |= build_tables(warehouse, model.layer(*layers))
    if step in ("all", "transform"):
        row_counts |= rebuild_optional_tables(warehouse, model)
    if "views" in layers:
        publish_views(warehouse)
    return row_counts


def build_model(warehouse: Warehouse, inputs: str, model: Model) -> dict[str, int]:
    """Load every source in the model and build its tables across all layers."""
    staged_counts = load_sources(warehouse, inputs, list(model.sources.values()))
    return staged_counts | build_tables(warehouse, list(model.tables.values()))


def require_inputs(inputs: SharedPath, sources: Iterable[Source]) -> None:
    missing_files = [
        source.file_name
        for source in sources
        if not (inputs / source.file_name).exists()
    ]
    if missing_files:
        raise MissingInputs(str(inputs), missing_files)


def load_sources(
    warehouse: Warehouse, inputs: str, sources: list[Source]
) -> dict[str, int]:
    """Replace the staging tables of the sources.

    Nothing is written unless all files exist with valid headers, and no table is replaced unless all values are valid.
    """
    spark = warehouse.spark
    require_inputs(SharedPath(spark, inputs), sources)
    parsed = run_concurrently(
        spark,
        lambda source: read_source(spark, source, f"{inputs}/{source.file_name}"),
        sources,
    )
    warehouse.mart.create()
    return warehouse.staging.replace_tables(
        {source.staging_table: df for source, df in zip(sources, parsed)}
    )


def build_tables(warehouse: Warehouse, tables: list[Table]) -> dict[str, int]:
    """Rebuild mart tables from staging layer by layer, parents first, with independent tables built concurrently."""
    row_counts = {}
    pending = list(tables)
    if pending:
        warehouse.staging.create()
        warehouse.mart.create()
    while pending:
        unblocked = [table for table in pending if table.parent not in pending]
        ready = [table for table in unblocked if table.layer == unblocked[0].layer]
        with ExitStack() as stack:
            dfs_by_name = {
                table.name: _build_from_staging(warehouse, table, stack)
                for table in ready
            }
            row_counts |= warehouse.mart.replace_tables(dfs_by_name)
        pending = [table for table in pending if table not in ready]
    return row_counts


def rebuild_optional_tables(warehouse: Warehouse, model: Model) -> dict[str, int]:
    """Rebuild the optional tables that already exist in the mart so they don't become stale."""
    warehouse.mart.create()
    existing_names = warehouse.mart.names()
    return build_tables(
        warehouse,
        [
            table
            for table in model.layer(OPTIONAL_LAYER)
            if table.name in existing_names
        ],
    )


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the reporting views. They are not materialized, so they always reflect the current tables."""
    for view in VIEWS.values():
        warehouse.mart.replace_view(
            view.name, view.definition(warehouse.mart.qualified)
        )


def open_mart(warehouse: Warehouse) -> Namespace:
    """Open a built mart for reading, republishing views that were lost because the catalog has no metastore."""
    mart = warehouse.mart
    mart.create()
    if not mart.names().issuperset(VIEWS):
        publish_views(warehouse)
    return mart


def _build_from_staging(
    warehouse: Warehouse, table: Table, stack: ExitStack
) -> DataFrame:
    """Build a table's rows. Orphans are found from keys alone; if few, they are broadcast to avoid a second shuffle."""
    staged = warehouse.staging.table(table.source.staging_table)
    latest = select_latest_versions(table, staged)
    if table.parent:
        join_key = table.parent.key
        parent_df = warehouse.mart.table(table.parent.name)
        foreign_keys = staged.select(join_key).where(isnotnull(join_key))
        orphan_keys = (
            lookup_join(foreign_keys, parent_df.select(join_key), join_key, "left_anti")
            .distinct()
            .persist()
        )
        stack.callback(orphan_keys.unpersist)
        if orphan_keys.count() <= MAX_BROADCAST_IDS:
            latest = lookup_join(
                latest.where(isnotnull(join_key)),
                broadcast(orphan_keys),
                join_key,
                "left_anti",
            )
        else:
            latest = drop_orphans(table, latest, parent_df)
    return clean_rows(table, latest)
