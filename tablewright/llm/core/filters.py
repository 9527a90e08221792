"""Bloom filtering to avoid shuffling wide rows that cannot match in a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.core.workers import temp_column_name

# Maximum size of the broadcast bitmap in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 2**20


def split_by_bloom_filter(
    rows: DataFrame, key: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in the single-column ``keys_df`` and definite non-matches.

    Each key in ``keys_df``, including null, sets one bit of a bitmap. The false positive rate grows with the number
    of keys: about 1 in 70 for a million keys, and nearly 100% for a billion.
    """
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bitmap_df = keys_df.groupBy(_word_index(keys_df.columns[0]).alias(index_col)).agg(
        F.bit_or(_bit_mask(keys_df.columns[0])).alias(bits_col)
    )
    is_bit_set = (_word_index(key) == F.col(index_col)) & (
        _bit_mask(key).bitwiseAND(F.col(bits_col)) != 0
    )
    return rows.join(F.broadcast(bitmap_df), is_bit_set, "left_semi"), rows.join(
        F.broadcast(bitmap_df), is_bit_set, "left_anti"
    )


def _word_index(key: str) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(BITMAP_WORDS))


def _bit_mask(key: str) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(F.xxhash64(key), F.lit(64)).cast("int"),
    )
