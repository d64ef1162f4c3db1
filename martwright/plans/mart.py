"""Read access to the mart for reports: persisted tables where available, otherwise lazy plans over staged rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.times import timestamp_literal
from martwright.model import RECEIVED_AT, SHOP, Source
from martwright.plans import sales
from martwright.plans.cleaning import select_latest_versions, clean_rows, drop_orphans
from martwright.plans.views import VIEWS
from martwright.sources.staged import read_built_table, read_table

ITEMS = SHOP.tables["fact_order_items"]


class Mart:
    """Provides the tables and views of the shop's mart as DataFrames.

    ``raw`` returns a source's staged rows. ``read_built`` returns a persisted table by name, or None to derive it.
    """

    def __init__(
        self,
        raw: Callable[[Source], DataFrame],
        read_built: Callable[[str], DataFrame | None] = lambda _: None,
    ):
        self.raw = raw
        self._built = cache(read_built)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Mart:
        """Create a mart from a warehouse or a folder of staged tables."""
        read_built = partial(read_built_table, spark, folder)
        return cls(
            lambda source: read_table(spark, folder, source.staging_table), read_built
        )

    def as_received_before(self, cutoff: datetime) -> Mart:
        """Return a point-in-time mart as of ``cutoff``. Sources without arrival timestamps are not filtered."""

        def read_before_cutoff(source: Source) -> DataFrame:
            df = self.raw(source)
            return (
                df.where(col(RECEIVED_AT) < timestamp_literal(cutoff))
                if RECEIVED_AT in source.columns
                else df
            )

        return Mart(read_before_cutoff)

    def table(self, name: str) -> DataFrame:
        """Return a dimension, fact or reporting view by name."""
        if name in VIEWS:
            return VIEWS[name].evaluate(self._joinable)
        built_df = self._built(name)
        return (
            clean_rows(SHOP.tables[name], self.chosen_rows(name))
            if built_df is None
            else built_df
        )

    def chosen_rows(self, name: str) -> DataFrame:
        """Return a table's raw rows after deduplication and orphan removal."""
        table = SHOP.tables[name]
        latest_df = select_latest_versions(table, self.raw(table.source))
        return (
            drop_orphans(table, latest_df, self.keys(table.parent.name))
            if table.parent
            else latest_df
        )

    def keys(self, name: str) -> DataFrame:
        """Return the distinct keys of a table that has no parent, without resolving latest versions."""
        table = SHOP.tables[name]
        built_df = self._built(name)
        if built_df is not None:
            return built_df.select(table.key)
        return (
            self.raw(table.source)
            .select(col(table.source.key).alias(table.key))
            .distinct()
        )

    @property
    def users(self) -> DataFrame:
        return self.table("dim_users")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_products")

    @property
    def centers(self) -> DataFrame:
        return self.table("dim_distribution_centers")

    @property
    def orders(self) -> DataFrame:
        return self.table("fact_orders")

    @property
    def items(self) -> DataFrame:
        """Order items for joining to orders. That join drops orphans, so they are not filtered here, saving a shuffle."""
        built_df = self._built(ITEMS.name)
        return self.items_and_orphans if built_df is None else built_df

    @property
    def items_and_orphans(self) -> DataFrame:
        """The latest version of every staged item, whether or not its order exists."""
        return clean_rows(ITEMS, select_latest_versions(ITEMS, self.raw(ITEMS.source)))

    @property
    def sold_lines(self) -> DataFrame:
        return sales.sold_lines(self.orders, self.items)

    @property
    def sold_orders(self) -> DataFrame:
        return sales.sold_orders(self.orders, self.items)

    def _joinable(self, name: str) -> DataFrame:
        return self.items if name == ITEMS.name else self.table(name)
