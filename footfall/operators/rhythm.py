"""Time gaps between a user's consecutive clicks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    when,
)

from footfall.functions.epoch import floor_to
from footfall.operators.sessions import session_pieces, user_time_window
from footfall.settings import DEFAULTS, MINUTE_MS, Settings


def compute_click_gaps(clicks: DataFrame) -> DataFrame:
    """Return all click gaps as rows of ``user_id``, ``pause_ms`` and occurrence count (``times``).

    Gaps within a minute come from that minute's distinct timestamps, of which there are at most
    60,000. Gaps across minutes come from each minute's first and last click.
    """
    minute_buckets = clicks.groupBy("user_id", floor_to("event_ms", MINUTE_MS)).agg(
        sort_array(collect_set("event_ms")).alias("at"), count("*").alias("visits")
    )
    # Use each minute's first element to emit the zero-length gaps from duplicate timestamps.
    is_first = col("slot") == 0
    intra_minute_gaps = minute_buckets.select(
        "*", posexplode("at").alias("slot", "event_ms")
    ).select(
        "user_id",
        when(is_first, 0).otherwise(col("event_ms") - get("at", col("slot") - 1)),
        when(is_first, col("visits") - size("at")).otherwise(1),
    )
    cross_minute_gaps = session_pieces(clicks, MINUTE_MS).select(
        "user_id", col("t_in") - lag("t_out").over(user_time_window()), lit(1)
    )
    all_gaps = intra_minute_gaps.union(cross_minute_gaps).toDF(
        "user_id", "pause_ms", "times"
    )
    return all_gaps.filter(col("pause_ms").isNotNull() & (col("times") > 0))


def compute_click_gap_stats(
    clicks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the count, mean, standard deviation and median of each user's in-session click gaps.

    The statistics are computed from a histogram, which has at most ``gap_ms + 1`` rows per user.
    """
    gap, frequency = col("pause_ms"), col("times")
    user_window = Window.partitionBy("user_id").orderBy("pause_ms")
    full_frame = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        compute_click_gaps(clicks)
        .filter(gap <= settings.gap_ms)
        .groupBy("user_id", "pause_ms")
        .agg(F.sum(frequency).alias("times"))
        .withColumns(
            {
                "gaps": F.sum(frequency).over(full_frame),
                "mean_ms": F.sum(gap * frequency).over(full_frame)
                / F.sum(frequency).over(full_frame),
                "reached": F.sum(frequency).over(user_window),
            }
        )
    )
    return histogram.groupBy("user_id", "gaps", "mean_ms").agg(
        sqrt(F.sum(frequency * (gap - col("mean_ms")) ** 2) / col("gaps")).alias(
            "sd_ms"
        ),
        F.min(when(2 * col("reached") >= col("gaps"), gap)).alias("median_ms"),
    )
