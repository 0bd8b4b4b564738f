"""A split-block Bloom filter stored as a DataFrame, so it need not fit on a single machine.

A key sets one bit in each of the eight 64-bit words of a single block (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Building is an aggregation and probing is
a join, both on a hashed block number, which avoids skew from large accounts. At 32 keys per block
the filter uses about two bytes per key and has a false positive rate of about 1 in 800.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.text import any_of
from clipkeep.operators.joins import lookup_join

KEYS_PER_BLOCK = 32
# A broadcast filter holds two keys per 64-bit word and is capped at 16 MB.
MAX_BROADCAST_WORDS = 2**21
_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter over the rows of ``keys`` and return its non-empty blocks."""
    block_count = keys.distinct().count() // KEYS_PER_BLOCK + 1
    return (
        keys.groupBy(_block_index(keys.columns, block_count).alias("block_no"))
        .agg(
            *(
                F.bit_or(mask).alias(word)
                for word, mask in _bit_masks(keys.columns).items()
            )
        )
        .withColumn("block_count", F.lit(block_count).cast("long"))
    )


def probe_bloom_filter(
    rows: DataFrame, key_cols: Sequence[str], blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is false if the key is definitely not in the filter."""
    first_block = blocks.select("block_count").first()
    with_block_no = rows.withColumn(
        "block_no", _block_index(key_cols, first_block[0] if first_block else 1)
    )
    has_unset_bit = any_of(
        F.col(word).bitwiseAND(mask) == 0 for word, mask in _bit_masks(key_cols).items()
    )
    return lookup_join(with_block_no, blocks, ["block_no"], "left").select(
        *rows.columns, F.coalesce(~has_unset_bit, F.lit(False)).alias(output_col)
    )


def keep_possible(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the ``rows`` that may match a row of ``keys``, without shuffling them.

    All matching rows are kept, with a false positive rate of about 1 in 500. The filter is
    broadcast to every task, so its size is capped and the rate rises above about four million keys.
    """
    word_count = min(keys.count() // 2 + 1, MAX_BROADCAST_WORDS)
    word_index = _block_index(keys.columns, word_count)
    mask = reduce(
        lambda acc, x: acc.bitwiseOR(x), list(_bit_masks(keys.columns).values())[:3]
    )
    zero_words = keys.sparkSession.range(word_count).select("id", F.lit(0).cast("long"))
    words = keys.select(word_index.alias("place"), mask.alias("bits")).union(zero_words)
    merged_words = words.groupBy("place").agg(F.bit_or("bits").alias("bits"))
    bitset = merged_words.agg(
        F.sort_array(F.collect_list(F.struct("place", "bits")))["bits"]
    )
    return rows.where(
        F.get(bitset.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask
    )


def _block_index(key_cols: Sequence[str], block_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), *key_cols), block_count)


def _bit_masks(key_cols: Sequence[str]) -> dict[str, Column]:
    key_hash = F.xxhash64(F.lit("bits"), *key_cols)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(len(_WORD_COLUMNS))
    )
    return {
        word: F.call_function("shiftleft", one, position.cast("int"))
        for word, position in zip(_WORD_COLUMNS, positions)
    }
