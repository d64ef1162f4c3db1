"""Deterministic sums of dollar amounts, independent of row order.

The last digits of a plain floating-point sum vary with partitioning, which changes ties and rounding between runs.
Amounts are therefore summed in two parts: whole dollars as a double, and the remainder in micros (millionths of a
dollar) as a long. Both stay exact up to nine quadrillion dollars, infinity and NaN propagate as usual, and this is
much cheaper than decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, rint, when

MICROS_PER_DOLLAR = 1_000_000
# Up to this dollar amount, a double can represent the total in micros exactly.
MAX_EXACT_DOLLARS = 9_000_000_000


def split_money(dollars: Column | str) -> tuple[Column, Column]:
    """Split an amount into whole dollars and a remainder in micros, to be summed separately."""
    amount = col(dollars) if isinstance(dollars, str) else dollars
    remainder = nanvl(amount - rint(amount), lit(0.0))
    return rint(amount), rint(remainder * MICROS_PER_DOLLAR).cast("bigint")


def combine_money_parts(dollars: Column, micros: Column) -> Column:
    exact_total = (dollars * MICROS_PER_DOLLAR + micros) / MICROS_PER_DOLLAR
    return when(F.abs(dollars) < MAX_EXACT_DOLLARS, exact_total).otherwise(
        dollars + micros / MICROS_PER_DOLLAR
    )


def money_sum(dollars: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts, optionally only for rows matching ``where``. Return 0 if there are none."""
    parts = (
        part if where is None else when(where, part) for part in split_money(dollars)
    )
    return coalesce(combine_money_parts(*map(F.sum, parts)), lit(0.0))


def money_sum_sql(dollars: str, over_clause: str = "") -> str:
    """Return the deterministic sum as a SQL expression for view definitions, optionally over a window."""
    whole_dollars = f"sum(rint({dollars})) {over_clause}"
    micros = f"sum(CAST(rint(nanvl({dollars} - rint({dollars}), 0) * {MICROS_PER_DOLLAR}) AS BIGINT)) {over_clause}"
    exact_total = (
        f"({whole_dollars} * {MICROS_PER_DOLLAR} + {micros}) / {MICROS_PER_DOLLAR}"
    )
    return f"if(abs({whole_dollars}) < {MAX_EXACT_DOLLARS}, {exact_total}, {whole_dollars} + {micros} / {MICROS_PER_DOLLAR})"


def round_to_cents(dollars: Column | str) -> Column:
    """Round an amount to the nearest cent, with ties rounded away from zero."""
    return F.round(dollars, 2)
