"""Event-time watermarks and lag for each topic partition.

A partition's *watermark* is its maximum event time so far. To avoid losing data from a lagging
partition, a consumer may close a window only once every watermark has reached the window's end.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    nullif,
    try_subtract,
    when,
)

from footfall.functions.epoch import (
    MIN_EPOCH_MS,
    floor_to,
    try_add_ms,
    period_index,
    to_epoch_ms,
)
from footfall.operators.clicks import parse_records
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import asof_join, with_prefix_max
from footfall.operators.windows import window_start
from footfall.settings import DEFAULTS, HOUR_MS, Settings
from footfall.storage.scratch import materialize

_NEVER = 2**63 - 1
# A block spans 45 days of one-minute windows, so the blocks of any history fit in one task.
_WINDOW_BLOCK_BITS = (16,)


def _with_first_later_arrival(arrivals: DataFrame, by: str) -> DataFrame:
    """Add ``passed_us``: the first arrival in any later window of the row's group."""
    negated = arrivals.withColumns(
        {"back": -col("number"), "early": -col("arrival_us")}
    )
    result = with_prefix_max(negated, "early", by, "back", _WINDOW_BLOCK_BITS)
    return result.select(*arrivals.columns, (-col("max_before")).alias("passed_us"))


def compute_window_close_times(
    arrivals: DataFrame, partitions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute when the first (``passed_us``) and last (``closed_us``) watermarks pass each window.

    ``arrivals`` has the first ``arrival_us`` per ``partition_no`` and ``win_start``. A watermark
    passes a window at the partition's first click in a later window. That time is non-decreasing
    across windows, so a running maximum finds the slowest partition without a cross join.
    """
    indexed_arrivals = arrivals.withColumn(
        "number", period_index("win_start", settings.window_ms)
    )
    sentinels = partitions.select(
        "partition_no",
        lit(MIN_EPOCH_MS // max(2, settings.window_ms) - 1).alias("number"),
    )
    watermark_advances = _with_first_later_arrival(
        indexed_arrivals.unionByName(sentinels, allowMissingColumns=True),
        "partition_no",
    )
    windows = materialize(
        watermark_advances.groupBy(lit(0).alias("topic"), "number", "win_start").agg(
            F.min("arrival_us").alias("arrival_us"),
            F.max(coalesce("passed_us", lit(_NEVER))).alias("slowest_us"),
        )
    )
    closed_us = nullif(greatest("max_before", "slowest_us"), lit(_NEVER)).alias(
        "closed_us"
    )
    close_times = with_prefix_max(
        windows, "slowest_us", "topic", "number", _WINDOW_BLOCK_BITS
    )
    pass_times = _with_first_later_arrival(windows, "topic").select(
        "win_start", "passed_us"
    )
    return close_times.select("win_start", closed_us).join(pass_times, "win_start")


def _compute_hourly_watermarks(window_stats: DataFrame) -> DataFrame:
    """Compute each partition's end-of-hour watermark (``mark_ms``) and the hourly min and max."""
    partitions = window_stats.agg(collect_set("partition_no")).scalar()
    partition_hours = (
        window_stats.select("hour_ms")
        .distinct()
        .withColumn("partitions", partitions)
        .select("hour_ms", explode("partitions").alias("partition_no"))
    )
    hour_window = Window.partitionBy("hour_ms")
    all_have_watermarks = bool_and(isnotnull("mark_ms")).over(hour_window)
    return (
        partition_hours.unionByName(window_stats, allowMissingColumns=True)
        .groupBy("partition_no", "hour_ms")
        .agg(F.max("latest_ms").alias("latest_ms"))
        .withColumn("mark_ms", F.max("latest_ms").over(_partition_hour_window()))
        .select(
            "partition_no",
            "hour_ms",
            "mark_ms",
            F.max("mark_ms").over(hour_window).alias("fastest_ms"),
            when(all_have_watermarks, F.min("mark_ms").over(hour_window)).alias(
                "slowest_ms"
            ),
        )
    )


def _partition_hour_window() -> WindowSpec:
    return Window.partitionBy("partition_no").orderBy("hour_ms")


def _compute_backlog_deltas(
    window_stats: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Add clicks to the backlog on arrival; subtract them when the min watermark closes their window."""
    # Bitwise NOT reverses the order, so the backward as-of join finds the earliest watermark >= close_ms.
    releases = materialize(
        watermarks.filter(isnotnull("slowest_ms"))
        .groupBy(bitwise_not("slowest_ms").alias("level"))
        .agg(F.min("hour_ms").alias("release_ms"))
    )
    pending = window_stats.filter(col("clicks") > 0)
    closable = pending.withColumn("flipped", bitwise_not("close_ms")).dropna(
        subset="flipped"
    )
    matched = asof_join(closable, "flipped", releases, "level")
    released = lookup_join(matched, releases, ["level"])
    return pending.select(
        "partition_no", "hour_ms", col("clicks").alias("change")
    ).union(
        released.select(
            "partition_no", greatest("hour_ms", "release_ms"), -col("clicks")
        )
    )


def compute_hourly_lag(
    raw_records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each partition's hourly watermark, lag behind the fastest partition, and backlog.

    A click stays in the backlog while its window ends after the minimum watermark. A partition
    with no watermark counts as the slowest and keeps every click in the backlog.
    """
    arrival_hour = floor_to(to_epoch_ms("appended_at"), HOUR_MS).alias("hour_ms")
    window_end = try_add_ms(window_start(settings), settings.window_ms).alias(
        "close_ms"
    )
    window_stats = materialize(
        parse_records(raw_records, "partition_no", arrival_hour)
        .groupBy("partition_no", "hour_ms", window_end)
        .agg(count("event_ms").alias("clicks"), F.max("event_ms").alias("latest_ms"))
    )
    watermarks = materialize(_compute_hourly_watermarks(window_stats))
    join_keys = ["partition_no", "hour_ms"]
    deltas = (
        _compute_backlog_deltas(window_stats, watermarks)
        .groupBy(join_keys)
        .agg(F.sum("change").alias("change"))
    )
    return watermarks.join(deltas, join_keys, "left").select(
        *join_keys,
        "mark_ms",
        try_subtract("fastest_ms", "mark_ms").alias("behind_ms"),
        col("mark_ms").eqNullSafe(col("slowest_ms")).alias("is_slowest"),
        coalesce(F.sum("change").over(_partition_hour_window()), lit(0)).alias(
            "waiting"
        ),
    )
