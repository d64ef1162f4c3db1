"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from martwright.operators.reshape import union_all
from martwright.operators.running import PreviousValue, with_running


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    *,
    row_order: tuple[str, str],
    history_order: tuple[str, str],
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key, at or before its timestamp.

    ``row_order`` and ``history_order`` each name a time column and an integer tie-breaker. Among tied history rows,
    the highest tie-breaker wins, nulls last. Unmatched rows get nulls, and a null key or timestamp never matches.

    Both sides are unioned into one timeline and the history is forward-filled. The cost is therefore linear,
    whereas a range join would pair every row of a key with all of its history.
    """
    history_columns = [name for name in history.columns if name != key]
    valid_history = history.dropna(subset=[key, history_order[0]])
    timeline = union_all(
        [
            df.select("*", *_sort_columns(row_order, side=1)),
            valid_history.select(
                key,
                *_sort_columns(history_order, side=0),
                struct(*history_columns).alias("_entry"),
            ),
        ]
    )
    matched = with_running(
        timeline, [key], ["_time", "_side", "_tie"], _match=PreviousValue(col("_entry"))
    )
    return matched.where(col("_side") == 1).select(*df.columns, "_match.*")


def _sort_columns(order: tuple[str, str], side: int) -> list:
    time_column, tie_breaker = order
    return [
        col(time_column).alias("_time"),
        lit(side).alias("_side"),
        col(tie_breaker).cast("bigint").alias("_tie"),
    ]
