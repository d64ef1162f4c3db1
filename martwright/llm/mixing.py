"""Mix sources to target weights using a hierarchical token budget.

The budget is allocated top-down over a tree, such as domain, language and source. Each node splits its budget among
its children by weight. A child's shortfall is redistributed to its siblings, and only what they cannot cover together
goes to the parent's siblings. Each leaf then samples its documents epoch by epoch, with a different seeded order per
epoch, until it meets its quota. Everything runs as built-in functions on ids and counts, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from martwright.llm.corpus import (
    WORD_PATTERN,
    Workspace,
    deduplicate_by_id,
    with_join_hint,
    text_or_empty,
)
from martwright.operators.joins import lookup_join

MAX_SAMPLING_KEY = 2**63 - 1


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree: a SQL expression that groups the documents, and the relative weight of each value.

    Unlisted values, including null, get the default weight. A weight of 0 excludes the subtree.
    """

    name: str
    value: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def weight_of(self, value: Column) -> Column:
        weight_cases = (
            when(value == name, float(weight)) for name, weight in self.weights.items()
        )
        return coalesce(*weight_cases, lit(float(self.default_weight)))


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: tree levels, budget as a multiple of the corpus token count, and maximum epochs per document.

    ``tokens`` is a SQL expression for a document's token count. The word count is used by default.
    """

    levels: Sequence[MixLevel]
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    tokens: str | None = None

    def __post_init__(self) -> None:
        weights = [
            weight
            for level in self.levels
            for weight in (level.default_weight, *level.weights.values())
        ]
        if (
            not self.levels
            or min(*weights, self.budget_share) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "A recipe needs a level and an epoch, and neither weights nor budget may be negative"
            )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled document and epoch: ``doc_id``, zero-based ``epoch``, ``n_tokens`` and tree ``path``.

    Documents are never truncated, so a leaf can exceed its quota by less than one document. If the whole tree cannot
    fill the budget, every document is used ``max_epochs`` times. The sampling order depends only on the seed and the
    ids, with ties going to the smaller id. Null is treated as a regular branch value. Null and empty texts have no
    tokens, so a leaf with only such texts produces no rows, and neither does an empty table. The input is first passed
    through ``deduplicate_by_id``.
    """
    token_count = (
        expr(config.tokens)
        if config.tokens
        else regexp_count(text_or_empty(), lit(WORD_PATTERN))
    )
    path = array([expr(level.value).cast("string") for level in config.levels])
    columns = [
        "doc_id",
        greatest(token_count, lit(0)).cast("long").alias("n_tokens"),
        path.alias("path"),
    ]
    with Workspace() as workspace:
        doc_sizes = workspace.store(deduplicate_by_id(docs).select(columns))
        leaves = workspace.store(
            doc_sizes.groupBy("path").agg(
                count("*").alias("docs"), F.sum("n_tokens").alias("tokens")
            )
        )
        quotas = workspace.store(
            allocate_leaf_quotas(leaves, config).where("quota > 0")
        )
        return workspace.result(
            _expand_epochs(
                workspace.store(_assign_sampling_order(doc_sizes, quotas, config.seed))
            )
        )


def get_mixed_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Deduplicate documents by id and return each one, with all columns, as often as ``mix_sources`` samples it."""
    docs = deduplicate_by_id(docs)
    sampled_ids = with_join_hint(mix_sources(docs, config).select("doc_id"))
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(sampled_ids, "doc_id")
        .select("row.*")
    )


def allocate_leaf_quotas(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add a token ``quota`` to each leaf, given its ``path`` and ``tokens``. Excluded leaves are dropped."""
    budget = config.budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    weights = [
        level.weight_of(col("path")[depth]) for depth, level in enumerate(config.levels)
    ]
    eligible_leaves = leaves.where(least("tokens", *weights) > 0)
    allocations = None
    for depth, weight in enumerate(weights):
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg((F.sum("tokens") * config.max_epochs).alias("capacity"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        if depth:
            allocations = _allocate_sibling_quotas(
                nodes.join(allocations.toDF("parent", "budget"), "parent")
            )
        else:
            allocations = _allocate_sibling_quotas(
                nodes.withColumn("budget", lit(budget))
            )
    return eligible_leaves.join(
        allocations.select("path", F.round("share").cast("long").alias("quota")), "path"
    )


def _allocate_sibling_quotas(nodes: DataFrame) -> DataFrame:
    """Allocate budget by water-filling: siblings get equal tokens per unit of weight, capped at their capacity.

    Siblings are ordered by capacity per unit of weight, and each gets a candidate rate that assumes only the preceding
    ones are exhausted. The actual rate is the maximum of these. Since a node's capacity covers its whole subtree, any
    shortfall is absorbed within the subtree as long as it has tokens left.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    preceding_capacity = F.sum("capacity").over(ordered_window) - col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(desc(col("capacity") / col("weight")), desc("path"))
    )
    node_rates = nodes.withColumn(
        "rate", (col("budget") - preceding_capacity) / remaining_weight
    )
    return node_rates.select(
        "path",
        least("capacity", F.max("rate").over(sibling_window) * col("weight")).alias(
            "share"
        ),
    )


def _assign_sampling_order(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Add ``draw``, each document's sort key in its leaf's final epoch, and ``slice``, the range bucket of that key.

    A leaf with n documents is split into about sqrt(n) buckets, which keeps both bucket size and bucket count small.
    """
    leaf_plans = quotas.select(
        to_json("path").alias("leaf"),
        expr("quota div tokens").alias("whole_epochs"),
        (col("quota") % col("tokens")).alias("rest"),
        expr(f"{MAX_SAMPLING_KEY} div ceil(sqrt(docs))").alias("slice_width"),
    )
    sampling_key = shiftrightunsigned(
        xxhash64(lit(seed), "whole_epochs", col("doc_id").cast("long")), 1
    )
    docs_with_plan = lookup_join(
        doc_sizes.withColumn("leaf", to_json("path")), leaf_plans, "leaf", "inner"
    )
    return docs_with_plan.withColumn("draw", sampling_key).withColumn(
        "slice", expr("draw div slice_width")
    )


def _expand_epochs(docs: DataFrame) -> DataFrame:
    """Emit a row per document for each full epoch, and for the final epoch if it starts before the quota is met."""
    bucket_totals = docs.groupBy("leaf", "slice").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    offsets = bucket_totals.select(
        "leaf", "slice", _sum_preceding_tokens(["leaf"], ["slice"]).alias("offset")
    )
    start_offset = col("offset") + _sum_preceding_tokens(
        ["leaf", "slice"], ["draw", "doc_id"]
    )
    n_epochs = col("whole_epochs") + (start_offset < col("rest")).cast("int")
    sampled = (
        docs.join(offsets, ["leaf", "slice"])
        .withColumn("epochs", n_epochs.cast("int"))
        .where("epochs > 0")
    )
    return sampled.select(
        "doc_id",
        explode(expr("sequence(0, epochs - 1)")).alias("epoch"),
        "n_tokens",
        "path",
    )


def _sum_preceding_tokens(partition_cols: list[str], order_cols: list[str]) -> Column:
    return F.sum("n_tokens").over(
        Window.partitionBy(partition_cols).orderBy(order_cols)
    ) - col("n_tokens")
