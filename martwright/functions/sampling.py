"""Deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def hash_to_uniform(key: str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), independent of other rows and row order."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), key), 11) / 2**53
