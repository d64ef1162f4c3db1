"""Skew-resistant running totals and previous/next values over ordered groups.

A window function sorts each group in a single task. Here, any group larger than one task's share of the rows is
first range-partitioned into slices. Windows are evaluated within each slice, then combined with a one-row summary
of each other slice. This scales even if the whole table is one group or a single user accounts for a third of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.session import shuffle_partitions
from martwright.storage.scratch import materialize_counted

# Number of sampled rows per slice. Sampling only determines slice boundaries and does not affect results.
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class PrecedingSum:
    """The sum of ``value`` over the preceding rows of the group, or 0 for the first row."""

    value: Column
    looks_ahead = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        return zeroifnull(within_slice) + zeroifnull(cross_slice)


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null ``value`` in the preceding rows of the group."""

    value: Column
    looks_ahead = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(window)

    def summary(self, sort_key: Column) -> Column:
        agg_func = min_by if self.looks_ahead else max_by
        return agg_func(self.value, when(self.value.isNotNull(), sort_key))

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        return coalesce(within_slice, cross_slice)


class NextValue(PreviousValue):
    """The first non-null ``value`` in the following rows of the group."""

    looks_ahead = True


Measure = PrecedingSum | PreviousValue


def with_running(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first)."""
    return OrderedGroups.of(rows, keys, order).with_running(**measures).rows


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame sliced for computing running measures. Chained operations share a single shuffle."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Materialize the rows and split large groups into slices. Rows that tie on ``order`` share a slice."""
        unsliced, row_count = materialize_counted(rows.withColumn("_slice", lit(0)))
        keyed_df = unsliced.withColumns(
            {"_group": xxhash64("_slice", *keys), "_position": struct(*order)}
        )
        boundaries, max_boundaries = _choose_slice_boundaries(keyed_df, row_count)
        sliced = (
            _assign_slices(keyed_df, boundaries, max_boundaries).select(
                unsliced.columns
            )
            if max_boundaries
            else unsliced
        )
        return cls(sliced, keys, order, is_cut=max_boundaries > 0)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def with_running(self, **measures: Measure) -> OrderedGroups:
        windowed = self.sliced.withColumns(
            {
                name: measure.over(
                    measure.value,
                    _window_spec([*self.keys, "_slice"], self.order, measure),
                )
                for name, measure in measures.items()
            }
        )
        cross_slice = dict.fromkeys(measures, lit(None))
        if self.is_cut:
            same_slice = when(isnotnull("_slice"), struct(*self.keys, "_slice")) == col(
                "_for_slice"
            )
            windowed = windowed.join(
                broadcast(self._from_other_slices(measures)), same_slice, "left"
            )
            cross_slice = {name: col("_outside")[name] for name in measures}
        combined = {
            name: measure.combine(col(name), cross_slice[name])
            for name, measure in measures.items()
        }
        return replace(
            self, sliced=windowed.withColumns(combined).drop("_for_slice", "_outside")
        )

    def _from_other_slices(self, measures: dict[str, Measure]) -> DataFrame:
        """Compute each slice's carry-over from the rest of its group. Returns at most two rows per boundary."""
        summary_exprs = [
            measure.summary(struct(*self.order)).alias(name)
            for name, measure in measures.items()
        ]
        cross_slice_exprs = [
            measure.over(col(name), _window_spec(self.keys, ["_slice"], measure)).alias(
                name
            )
            for name, measure in measures.items()
        ]
        slice_summaries = (
            self.sliced.dropna(subset="_slice")
            .groupBy("_slice", *self.keys)
            .agg(*summary_exprs)
        )
        return slice_summaries.select(
            struct(*self.keys, "_slice").alias("_for_slice"),
            struct(*cross_slice_exprs).alias("_outside"),
        )


def _choose_slice_boundaries(
    keyed_df: DataFrame, row_count: int
) -> tuple[DataFrame, int]:
    """Return the sorted boundaries (``_cuts``) of each large ``_group`` and the maximum boundary count per group.

    Regardless of row count, there is about one boundary per shuffle partition in total. Boundaries are collected to
    the driver so that all downstream reads and task retries see the same values.
    """
    spark = keyed_df.sparkSession
    sample_size = SAMPLES_PER_SLICE * shuffle_partitions(spark)
    boundaries = (
        keyed_df.select("_group", "_position")
        .sample(sample_size / max(row_count, sample_size), seed=0)
        .withColumn(
            "number",
            row_number().over(Window.partitionBy("_group").orderBy("_position")),
        )
        .where(col("number") % SAMPLES_PER_SLICE == 0)
        .groupBy("_group")
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
    )
    collected = boundaries.toArrow()
    return spark.createDataFrame(collected, boundaries.schema), max(
        map(len, collected["_cuts"]), default=0
    )


def _assign_slices(
    keyed_df: DataFrame, boundaries: DataFrame, max_boundaries: int
) -> DataFrame:
    """Set ``_slice`` to the number of group boundaries at or before each row (binary search), or null if unsplit."""
    sliced = keyed_df.join(broadcast(boundaries), "_group", "left").withColumn(
        "_slice", when(isnotnull("_cuts"), 0)
    )
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        boundary_reached = get("_cuts", col("_slice") + step - 1) <= col("_position")
        sliced = sliced.withColumn(
            "_slice", col("_slice") + when(boundary_reached, step).otherwise(0)
        )
    return sliced


def _window_spec(
    keys: Sequence[str], order: Sequence[str], measure: Measure
) -> WindowSpec:
    direction = desc if measure.looks_ahead else asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
