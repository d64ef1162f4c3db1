"""Weighted PageRank on an undirected graph, iterated to convergence."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from martwright.operators.joins import lookup_join
from martwright.operators.reshape import explode_records, union_all
from martwright.storage.scratch import ScratchTable, materialize

STEPS_PER_CHECKPOINT = 6
MAX_CHECKPOINTS = 50


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank and return ``node``, ``link_count``, ``link_weight`` and ``score``.

    ``edges`` has one (source, target, weight) row per undirected edge. Iteration stops when no node's residual,
    relative to its score, exceeds ``tolerance``.
    """
    src, dst, weight = map(col, edges.columns)
    both_directions = [
        {"node": src, "target": dst, "weight": weight},
        {"node": dst, "target": src, "weight": weight},
    ]
    directed_edges = materialize(edges).select(explode_records(both_directions))
    degrees = directed_edges.groupBy("node").agg(
        count("*").alias("link_count"), F.sum("weight").alias("link_weight")
    )
    nodes = materialize(degrees)
    uniform_score = 1 / max(nodes.count(), 1)

    # Add a self-loop with a null share to each node to carry its previous two scores. Each step then reads
    # the scores only once, so several steps can be chained into one query plan.
    normalised_edges = lookup_join(directed_edges, nodes, "node").select(
        "node", "target", expr("weight / link_weight AS share")
    )
    transitions = materialize(
        union_all([normalised_edges, nodes.select("node", col("node").alias("target"))])
    )

    checkpoint = ScratchTable(edges.sparkSession)
    scores = nodes.select(
        "node", lit(uniform_score).alias("score"), lit(uniform_score).alias("earlier")
    )
    for _ in range(MAX_CHECKPOINTS):
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = _step(scores, transitions, damping, uniform_score)
        observation = Observation()
        exceeds_tolerance = F.abs("residual") > tolerance * col("score")
        scores = checkpoint.replace(
            scores.observe(observation, count_if(exceeds_tolerance).alias("off"))
        )
        if not observation.get["off"]:
            return nodes.join(scores.select("node", "score"), "node")
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}")


def _step(
    scores: DataFrame, transitions: DataFrame, damping: float, uniform_score: float
) -> DataFrame:
    """Run one step of second-order Richardson iteration (Golub and Varga, 1961).

    The eigenvalues of an undirected graph are real, which allows this over-relaxation. At a damping of 0.85, each
    step multiplies the error by 0.56, so convergence takes under a third of the shuffles of power iteration.
    """
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    is_self_loop = isnull("share")
    aggregated = (
        lookup_join(transitions, scores, "node", "inner")
        .groupBy("target")
        .agg(
            (
                (1 - damping) * uniform_score
                + damping * F.sum(col("share") * col("score"))
            ).alias("due"),
            F.max(when(is_self_loop, col("score"))).alias("last"),
            F.max(when(is_self_loop, col("earlier"))).alias("before_last"),
        )
    )
    return aggregated.select(
        col("target").alias("node"),
        (col("before_last") + relaxation * (col("due") - col("before_last"))).alias(
            "score"
        ),
        col("last").alias("earlier"),
        (col("due") - col("last")).alias("residual"),
    )
