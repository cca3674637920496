"""A Bloom filter stored as a table, so it can be built and probed without being collected.

This is a blocked Bloom filter: all bits of a key are in one 64-bit word, so a probe is a join on
``word_no``. It uses about 3.5 bytes per key and has a false positive rate of about 0.3%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from footfall.operators.joins import broadcast_if_small

SCHEMA = "word_no int, bits bigint"

_KEYS_PER_WORD = 3.5
_SPARE_WORDS = 16
_BITS_PER_KEY = 6


def _word_index(key: Column, n_words: int) -> Column:
    return pmod(xxhash64(key), lit(n_words)).cast("int")


def _bit_mask(key: Column) -> Column:
    """Return a key's bit mask within its word, using six bits of a second hash per position."""
    second_hash = xxhash64(key, lit(1))
    mask = lit(0)
    for index in range(_BITS_PER_KEY):
        position = shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), position)
        )
    return mask


def build_bloom_filter(df: DataFrame, key: Column) -> DataFrame:
    """Build a Bloom filter on ``key``. Empty words are kept, so the row count gives its size."""
    n_words = int(df.count() / _KEYS_PER_WORD) + _SPARE_WORDS
    key_masks = df.select(
        _word_index(key, n_words).alias("word_no"), _bit_mask(key).alias("bits")
    )
    empty_words = df.sparkSession.range(n_words).select(col("id").cast("int"), lit(0))
    return (
        key_masks.union(empty_words)
        .groupBy("word_no")
        .agg(bit_or("bits").alias("bits"))
    )


def probe_bloom_filter(
    df: DataFrame, key: Column, bloom: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is true for all members and for rare false positives."""
    mask = col("mask")
    return (
        df.withColumns(
            {"word_no": _word_index(key, bloom.count()), "mask": _bit_mask(key)}
        )
        .join(broadcast_if_small(bloom), "word_no")
        .select(*df.columns, (col("bits").bitwiseAND(mask) == mask).alias(output_col))
    )
