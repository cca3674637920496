"""Mergeable quantile sketches with a relative error bound, stored as DataFrame rows.

Implements DDSketch (Masson, Rim and Lee, 2019), which counts values in logarithmic buckets.
Merging only adds counts, so a sketch is independent of row order and partitioning, and its
quantiles are deterministic. Values from 1e-9 to 1e9 span about 2,100 buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column per group. Zeros go to the null ``bucket``."""
    bucket = ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, bucket)
        .agg(count("*").alias("n"))
    )


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer-grained groups or combine several loads."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count, ``n``, and a quantile column per named probability."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_centre = coalesce(
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    quantile_aggs = (
        F.min(when(col("reached") >= probability, bucket_centre)).alias(name)
        for name, probability in probabilities.items()
    )
    cumulative_df = sketches_df.withColumn("reached", cdf)
    return cumulative_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_aggs)
