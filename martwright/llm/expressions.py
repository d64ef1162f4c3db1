"""Helpers for array expressions that must run in near-linear time in the length of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Used directly in a lambda, it is re-evaluated per element."""
    return transform(array(value), body)[0]


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array, doubling the stride on each pass."""
    exponents = sequence(lit(0), log2(size(numbers) + 1).cast("int"))

    def add_shifted_sums(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(exponents, numbers, add_shifted_sums)
