"""Date gap filling for daily aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence

from martwright.storage.scratch import materialize


def fill_calendar(
    df: DataFrame, date_column: str, keys: Sequence[str] = (), shared_span: bool = False
) -> DataFrame:
    """Add a null-filled row for each missing date between the first and last date of each ``keys`` group.

    With ``shared_span``, every group covers the date range of the whole table. ``df`` must already be aggregated
    by day; it is materialized so that its source is scanned only once.
    """
    df = materialize(df)
    spans = df.groupBy(*keys).agg(
        F.min(date_column).alias("first"), F.max(date_column).alias("last")
    )
    if shared_span:
        spans = spans.withColumns(
            {
                "first": df.agg(F.min(date_column)).scalar(),
                "last": df.agg(F.max(date_column)).scalar(),
            }
        )
    date_spine = spans.select(
        *keys, explode(sequence("first", "last")).alias(date_column)
    )
    return df.unionByName(
        date_spine.subtract(df.select(*keys, date_column)), allowMissingColumns=True
    )
