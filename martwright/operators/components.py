"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count is logarithmic in path length, and the edge count never grows. Each step is a per-node minimum
and a lookup join, so a node's neighbours never have to be collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from martwright.operators.joins import lookup_join
from martwright.storage.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    oriented_edges = edges.dropna().select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    checkpoint = ScratchTable(edges.sparkSession)
    edges = checkpoint.replace(
        oriented_edges.where(col("high") != col("low")).distinct()
    )
    steps_without_change = 0
    step, next_step = _small_star, _large_star
    while steps_without_change < 2:
        observation = Observation()
        updated_edges = step(edges).observe(
            observation, count_if("moved").alias("moved")
        )
        edges = checkpoint.replace(updated_edges.drop("moved"))
        steps_without_change = (
            0 if observation.get["moved"] else steps_without_change + 1
        )
        step, next_step = next_step, step
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest neighbour, if it is smaller."""
    joined = lookup_join(
        edges, _smallest_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return _deduplicate_edges(
        joined.select("high", coalesce("smallest", "low"), isnotnull("smallest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    is_moved = col("low") != col("smallest")
    joined = lookup_join(edges, _smallest_neighbours(edges), "high")
    return _deduplicate_edges(
        joined.select(
            when(is_moved, col("low")).otherwise(col("high")), "smallest", is_moved
        )
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("high", "low", "moved")
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
