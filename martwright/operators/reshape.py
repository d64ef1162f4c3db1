"""Helpers for combining and reshaping report DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

Record = Mapping[str, object]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def record_array(records: Iterable[Record]) -> Column:
    """Build an array of structs. Each record maps field names to columns or literals."""
    return array(
        *[
            struct(*[lit(value).alias(name) for name, value in record.items()])
            for record in records
        ]
    )


def explode_records(records: Iterable[Record]) -> Column:
    """Return a generator expression that explodes each input row into one row per record."""
    return inline(record_array(records))


def constant_rows(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame from literal records without starting Python workers."""
    return spark.range(1, numPartitions=1).select(explode_records(records))
