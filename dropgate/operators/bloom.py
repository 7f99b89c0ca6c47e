"""Bloom filter that prunes a large table by a small table's keys without shuffling the large one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# The filter has at most this many rows of two longs, which bounds the broadcast size. The false
# positive rate is 0.1% with one million keys and 6% with ten million.
_NUM_WORDS = 2**20
_BITS_PER_KEY = 4


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in ``keys_df``, using a blocked Bloom filter.

    The result may include false positives.
    """
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(_NUM_WORDS)).alias("_word")
    filter_df = keys_df.groupBy(word_index).agg(
        bit_or(_build_bit_mask(key_hash)).alias("_bits")
    )
    joined_df = df.select("*", word_index).join(broadcast(filter_df), "_word")
    has_all_bits = col("_bits").bitwiseAND(
        _build_bit_mask(key_hash)
    ) == _build_bit_mask(key_hash)
    return joined_df.filter(has_all_bits).drop("_word", "_bits")


def _build_bit_mask(key_hash: Column) -> Column:
    mask = lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_position = shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    return mask
