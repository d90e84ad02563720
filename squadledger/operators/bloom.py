"""A blocked Bloom filter stored as a DataFrame, so it can scale beyond one machine's memory.

All bits for a key fall in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Building the filter is therefore one aggregation, and probing
it is one equi-join on the word index. At 16 bits per key, the false positive rate is about 0.4%.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import columns

_BITS_PER_ROW = 16
_BITS_SET_PER_ROW = 6
_BITS_PER_WORD = 64


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter on ``keys``, with columns ``word_no``, ``bits`` and ``word_count``."""
    distinct_count = df.agg(F.approx_count_distinct(_key_hash(keys), rsd=0.02)).first()[
        0
    ]
    word_count = max(1, math.ceil(distinct_count * _BITS_PER_ROW / _BITS_PER_WORD))
    grouped = df.groupBy(_word_index(keys, word_count).alias("word_no"))
    return grouped.agg(
        F.bit_or(_bit_mask(keys)).alias("bits"),
        F.lit(word_count).cast("bigint").alias("word_count"),
    )


def probe_bloom_filter(
    df: DataFrame, bloom_df: DataFrame, keys: Sequence[str], into: str
) -> DataFrame:
    """Add a membership flag named ``into``, with rare false positives and no false negatives.

    The key columns must have the same order and types as when the filter was built.
    """
    first_row = bloom_df.first()
    word_index = _word_index(keys, first_row.word_count if first_row else 1)
    joined_df = df.join(
        bloom_df.drop("word_count"), word_index == F.col("word_no"), "left"
    )
    might_contain = (
        F.col("bits").bitwiseAND(_bit_mask(keys)).eqNullSafe(_bit_mask(keys))
    )
    return joined_df.select(*columns(df.columns), might_contain.alias(into))


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*columns(keys))


def _word_index(keys: Sequence[str], word_count: int) -> Column:
    return F.pmod(_key_hash(keys), F.lit(word_count))


def _bit_mask(keys: Sequence[str]) -> Column:
    """Return the key's 64-bit mask. Each bit position comes from six bits of a secondary hash."""
    secondary_hash = F.xxhash64(_key_hash(keys))
    mask = F.lit(0).cast("bigint")
    for i in range(_BITS_SET_PER_ROW):
        position = (
            F.shiftright(secondary_hash, 6 * i)
            .bitwiseAND(_BITS_PER_WORD - 1)
            .cast("int")
        )
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )
    return mask
