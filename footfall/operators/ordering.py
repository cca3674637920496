"""Order-dependent computations that never sort a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    row_number,
    shiftright,
    when,
)

from footfall.functions.epoch import floor_to
from footfall.operators.joins import lookup_join
from footfall.settings import MINUTE_MS
from footfall.storage.scratch import materialize

# A first-level block spans 2**16 positions; a second-level block spans 2**16 first-level blocks.
BLOCK_BITS = (16, 16)
PERCENTILE_BAND_BITS = 14


def top_n_per_group(
    df: DataFrame, order_by: Sequence[Column], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered in ``rank``.

    Spark applies both the global limit and the rank filter within each task before the shuffle.
    """
    if not by:
        df = df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _with_prefix_aggregate(
    df: DataFrame,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    value: str,
    by: str,
    position: str,
    block_bits: Sequence[int],
) -> DataFrame:
    """Add ``so_far``: the exclusive prefix aggregate of ``value`` by ``position`` in each group.

    Positions are integers, and ties are ordered arbitrarily. Positions are split into blocks that
    are scanned independently. The carry-in from preceding blocks is computed recursively from the
    per-block aggregates.
    """

    def aggregate_preceding(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(position)
        return aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    if not block_bits:
        return df.withColumn("so_far", aggregate_preceding(by))
    df = df.withColumn("block", shiftright(position, block_bits[0]))
    blocks = df.groupBy(by, col("block").alias(position)).agg(
        aggregate(value).alias(value)
    )
    if block_bits[1:]:
        blocks = materialize(blocks)
    block_prefixes = _with_prefix_aggregate(
        blocks, aggregate, combine, value, by, position, block_bits[1:]
    ).select(by, col(position).alias("block"), col("so_far").alias("inherited"))
    return (
        df.join(block_prefixes, [by, "block"])
        .withColumn(
            "so_far", combine(col("inherited"), aggregate_preceding(by, "block"))
        )
        .drop("block", "inherited")
    )


def with_prefix_max(
    df: DataFrame,
    value: str,
    by: str,
    position: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add ``max_before``: the maximum ``value`` at any lower ``position`` in the row's group."""
    result = _with_prefix_aggregate(
        df, F.max, greatest, value, by, position, block_bits
    )
    return result.withColumnRenamed("so_far", "max_before")


def with_prefix_sum(
    df: DataFrame,
    value: str,
    by: str,
    position: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add ``sum_before``: the sum of ``value`` at all lower positions in the row's group, or 0."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)

    result = _with_prefix_aggregate(
        df, F.sum, null_safe_add, value, by, position, block_bits
    )
    return result.withColumnRenamed("so_far", "sum_before").fillna(0, "sum_before")


def exact_percentiles(
    histogram: DataFrame, by: str, value: str, weight: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, in columns such as ``p50``.

    ``histogram`` has one row per group and integer value. Counts per band of values locate the
    band containing each rank, ``ceil(total * percent / 100)``, and only those bands are sorted.
    """
    banded = histogram.select(by, value, weight).withColumn(
        "band", shiftright(value, PERCENTILE_BAND_BITS)
    )
    cumulative_size = F.sum("size").over(Window.partitionBy(by).orderBy("band"))
    total = F.sum("size").over(Window.partitionBy(by))
    target_rank = call_function("div", col("total") * col("percent") + 99, lit(100))
    target_bands = (
        banded.groupBy(by, "band")
        .agg(F.sum(weight).alias("size"))
        .withColumns({"below": cumulative_size - col("size"), "total": total})
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("place", target_rank - col("below"))
        .filter(col("place").between(1, col("size")))
    )
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy(by, "percent").orderBy(value)
    )
    return (
        banded.join(target_bands, [by, "band"])
        .withColumn("reached", cumulative_weight)
        .filter(col("reached") >= col("place"))
        .groupBy(by)
        .agg(
            *[
                F.min(when(col("percent") == p, col(value))).alias(f"p{p}")
                for p in percentiles
            ]
        )
    )


def asof_join(
    left: DataFrame,
    time: str,
    right: DataFrame,
    right_time: str,
    bucket_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Add the latest ``right[right_time]`` at or before ``left[time]`` (a backward as-of join).

    This runs as an equi-join on time buckets. Each bucket holds its own ``right`` timestamps and
    the latest earlier one. Only the bucket list is sorted globally, about 50,000 rows per year.
    ``left`` is scanned twice.
    """
    left = left.withColumn("bucket", floor_to(time, bucket_ms))
    right_buckets = right.groupBy(floor_to(right_time, bucket_ms).alias("bucket")).agg(
        collect_set(right_time).alias("own"), F.max(right_time).alias("last")
    )
    preceding_frame = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_lookup = materialize(
        left.select("bucket")
        .distinct()
        .join(right_buckets.drop("own"), "bucket", "full")
        .select("bucket", F.max("last").over(preceding_frame).alias("inherited"))
        .join(right_buckets.drop("last"), "bucket", "left")
    )
    latest_in_bucket = array_max(F.filter("own", lambda ts: ts <= col(time)))
    return (
        lookup_join(left, bucket_lookup, ["bucket"])
        .withColumn(right_time, coalesce(latest_in_bucket, "inherited"))
        .drop("bucket", "own", "inherited")
    )
