"""A Bloom filter, stored as a small table, that prunes most rows of a large table before a shuffle join.

Use it when the key set is too large to broadcast. A key's hash selects one of ``SLOTS`` rows and one bit in each of
that row's three words, so the filter's size is bounded regardless of key count. There are no false negatives, even
for null keys. The false positive rate grows as the filter fills up, so an exact join must follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

SLOTS = 2**20
# Maps each word column to the offset of the six hash bits that select its bit.
BLOOM_WORD_SHIFTS = {"_first_word": 40, "_second_word": 46, "_third_word": 52}


def apply_bloom_filter(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose integer ``key`` might be in the single-column ``keys_df``, without shuffling ``df``."""
    bloom_filter = keys_df.sparkSession.sql(
        bloom_filter_sql("{keys}", "key"), keys=keys_df.toDF("key")
    )
    return df.join(broadcast(bloom_filter), expr(might_contain_sql(key)), "left_semi")


def bloom_filter_sql(table: str, key: str) -> str:
    """Return the query that builds a Bloom filter from a table's keys."""
    word_exprs = ", ".join(
        f"bit_or({_bit_mask_sql(key, shift)}) AS {word}"
        for word, shift in BLOOM_WORD_SHIFTS.items()
    )
    return f"SELECT {_slot_sql(key)} AS _slot, {word_exprs} FROM {table} GROUP BY {_slot_sql(key)}"


def might_contain_sql(key: str) -> str:
    """Return the join condition that tests ``key`` against a Bloom filter."""
    bit_checks = (
        f"({word} & {_bit_mask_sql(key, shift)}) != 0"
        for word, shift in BLOOM_WORD_SHIFTS.items()
    )
    return " AND ".join([f"_slot = {_slot_sql(key)}", *bit_checks])


def _slot_sql(key: str) -> str:
    return f"({_hash_sql(key)} & {SLOTS - 1})"


def _bit_mask_sql(key: str, shift: int) -> str:
    return f"shiftleft(1L, CAST(shiftright({_hash_sql(key)}, {shift}) & 63 AS INT))"


def _hash_sql(key: str) -> str:
    return f"xxhash64(CAST({key} AS BIGINT))"
