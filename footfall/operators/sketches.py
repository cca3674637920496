"""Approximate aggregations using bounded-size sketches that are merged map-side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from footfall.functions.epoch import floor_to, to_epoch_ms, utc_date
from footfall.settings import DAY_MS, HOUR_MS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 10_000


def build_hourly_user_sketches(clicks: DataFrame) -> DataFrame:
    """Return the exact ``visits`` count and a HyperLogLog ``sketch`` of user IDs per hour."""
    return clicks.groupBy(floor_to("event_ms", HOUR_MS).alias("hour_ms")).agg(
        count("*").alias("visits"),
        hll_sketch_agg("user_id", HLL_LOG_REGISTERS).alias("sketch"),
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per hour and over the trailing 24 hours from hourly sketches."""
    is_current_hour = col("age_ms") == 0
    return (
        sketches.withColumn("age_ms", explode(lit(list(range(0, DAY_MS, HOUR_MS)))))
        .groupBy((col("hour_ms") + col("age_ms")).alias("hour_ms"))
        .agg(
            F.sum(when(is_current_hour, col("visits"))).alias("visits"),
            F.max(when(is_current_hour, hll_sketch_estimate("sketch"))).alias(
                "users_hour"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users_day"),
        )
        .filter(col("visits").isNotNull())
    )


def estimate_duration_percentiles(
    sessions: DataFrame, group_col: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles, with one row per group and percentile (``pct``)."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = sessions.groupBy(group_col).agg(
        count("*").alias("sessions"),
        percentile_approx("duration_ms", fractions, PERCENTILE_ACCURACY).alias(
            "duration_ms"
        ),
        lit(list(percentiles)).alias("pct"),
    )
    exploded = estimates.select(
        group_col, "sessions", inline(arrays_zip("pct", "duration_ms"))
    )
    return exploded.select(group_col, "pct", "sessions", "duration_ms")


def find_heavy_hitters(lines: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find the most frequent message keys per load date, ignoring null keys.

    The result includes every key with a relative frequency of at least ``min_support``, and none
    below half of it. A frequent-items sketch tracking m keys has a count error of at most 3.5 / m
    of the rows. It is sized to keep that error within a quarter of ``min_support``, and the cutoff
    is the midpoint of the two bounds.
    """
    top_k = call_function(
        "approx_top_k",
        col("msg_key"),
        lit(int(2 / min_support)),
        lit(int(14 / min_support)),
    )
    return (
        lines.filter(col("msg_key").isNotNull())
        .groupBy(utc_date(to_epoch_ms("appended_at")).alias("load_date"))
        .agg(count("*").alias("day_records"), top_k.alias("top"))
        .select(
            "load_date", "day_records", inline("top").alias("msg_key", "est_records")
        )
        .filter(col("est_records") >= 0.75 * min_support * col("day_records"))
        .select("load_date", "msg_key", "day_records", "est_records")
    )
