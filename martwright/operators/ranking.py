"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, asc_nulls_last, col, desc_nulls_last, row_number


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Spark plans a filtered ``row_number`` as a window group limit on both sides of the shuffle, so each map task
    emits at most ``n`` rows per group, regardless of group size.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank_no).where(col("rank_no") <= n)


def latest_versions(
    df: DataFrame, keys: Sequence[str], versioned_by: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``versioned_by`` (nulls last). Null is a valid key.

    Ties are broken by the remaining columns in order (ascending, nulls last), so the result is deterministic.
    """
    version_order = [desc_nulls_last(versioned_by)] if versioned_by else []
    tiebreakers = [
        asc_nulls_last(name) for name in df.columns if name not in (*keys, versioned_by)
    ]
    return top_n_per_group(
        df, keys, version_order + tiebreakers or [asc(keys[0])], 1
    ).drop("rank_no")
