"""Lookup joins that handle key skew and lookup tables too large to broadcast."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from footfall.storage.scratch import materialize

# These limits depend on executor size, so they are configurable per Spark session.
BROADCAST_BYTES_CONF = "spark.footfall.broadcastBytes"
ROWS_PER_SLICE_CONF = "spark.footfall.rowsPerSlice"
_DEFAULT_LIMITS = {BROADCAST_BYTES_CONF: 128 * 2**20, ROWS_PER_SLICE_CONF: 5_000_000}

MAX_HOT_KEYS = 100_000

# Hash table overhead per row and per column, excluding variable-length data (strings and arrays).
_BYTES_PER_ROW = 48
_BYTES_PER_COLUMN = 8


def _get_limit(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the broadcast size of ``df``. File sizes are misleading as Parquet is compressed."""
    variable_sizes = [
        coalesce(octet_length(df[field.name].cast("string")), lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    fixed_size = lit(_BYTES_PER_ROW + _BYTES_PER_COLUMN * len(df.columns))
    return df.agg(F.sum(sum(variable_sizes, fixed_size))).first()[0] or 0


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the configured broadcast limit."""
    return estimate_size_bytes(df) <= _get_limit(df, BROADCAST_BYTES_CONF)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it fits. Use when join keys are evenly distributed once it is large."""
    return broadcast(df) if can_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``lookup``; ``how`` is inner, left, semi or anti.

    The lookup is scanned first to estimate its size, so materialize it if it is costly to compute.
    A small lookup is broadcast, which avoids shuffling ``df``. Otherwise both sides are shuffled,
    with the hot keys of ``df`` salted.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df`` into slices of roughly equal size.

    Only the lookup rows of hot keys are replicated. The top ``MAX_HOT_KEYS`` hot keys are salted
    and identified by hash, which bounds the broadcast size; all others are joined unsalted, with
    the same result.
    """
    key_hash = xxhash64(*on).alias("key_hash")
    hot_keys = materialize(
        df.groupBy(key_hash)
        .agg(ceil(count("*") / _get_limit(df, ROWS_PER_SLICE_CONF)).alias("slices"))
        .filter(col("slices") > 1)
        .orderBy(desc("slices"))
        .limit(MAX_HOT_KEYS)
    )

    def with_slice_count(side: DataFrame) -> DataFrame:
        # Cast the join keys first, since equal values only hash equally if their types match.
        aligned = side.withColumns(
            {key: side[key].try_cast(df.schema[key].dataType) for key in on}
        )
        hashed = aligned.select("*", key_hash).join(
            broadcast(hot_keys), "key_hash", "left"
        )
        return hashed.drop("key_hash").fillna(1, "slices")

    # Salting by row ID also distributes duplicate rows. Sort first so that the salt is
    # deterministic and a retried task sends every row to the same partition.
    row_id_hash = col("lot")
    has_null_key = reduce(or_, map(isnull, on))
    left = (
        with_slice_count(df)
        .sortWithinPartitions(F.hash(*df.columns), *df.columns)
        .withColumn("lot", F.hash(monotonically_increasing_id()))
        .withColumn(
            "salt",
            when(has_null_key, row_id_hash).otherwise(pmod(row_id_hash, "slices")),
        )
        .drop("lot", "slices")
    )
    salt_values = explode(sequence(lit(0), col("slices") - 1))
    right = with_slice_count(lookup).withColumn("salt", salt_values).drop("slices")
    return left.join(right, [*on, "salt"], how).drop("salt")
