"""Joins that let adaptive query execution (AQE) split skewed partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col
from pyspark.sql.types import DataType, StringType


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key.

    AQE splits a skewed partition only if no other operator depends on the join's two shuffles. It silently skips this
    when one side is already partitioned by the key, such as a freshly deduplicated dimension, or when a downstream
    step reuses the join's partitioning. Joining on a one-to-one encoding of the key prevents both. The decision to
    broadcast ``lookup`` is left to Spark, which knows its size.

    Join keys must be integers or strings; null keys never match.
    """
    aliases = {
        key: f"_looked_up_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    key_types = {key: df.schema[key].dataType for key in aliases}
    conditions = [
        _encode_join_key(key, key_types[key]) == _encode_join_key(alias, key_types[key])
        for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _encode_join_key(name: str, data_type: DataType) -> Column:
    return (
        col(name).cast("binary")
        if isinstance(data_type, StringType)
        else bitwise_not(name)
    )
