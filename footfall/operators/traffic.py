"""Page-level traffic metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from footfall.functions.epoch import floor_to, to_epoch_ms, utc_date
from footfall.operators.boards import SESSION, close_ms
from footfall.operators.bots import is_flagged, tag_windows
from footfall.operators.ordering import exact_percentiles
from footfall.operators.windows import tumbling_windows, window_start
from footfall.settings import DAY_MS, DEFAULTS, HOUR_MS, SECOND_MS, Settings
from footfall.storage.scratch import materialize


def traffic_per_window(visits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute visits, distinct users, bot traffic and peak visits per second for each window.

    Anonymous visits count as traffic but are never flagged as bot traffic. Two grouping sets
    compute the per-user and per-second counts in a single pass.
    """
    bucketed_visits = (
        visits.filter(col("visited_at").isNotNull())
        .withColumn("event_ms", to_epoch_ms("visited_at"))
        .select(
            "user_id",
            window_start(settings),
            floor_to("event_ms", SECOND_MS).alias("second"),
        )
    )
    counts = bucketed_visits.groupingSets(
        [["win_start", "user_id"], ["win_start", "second"]],
        "win_start",
        "user_id",
        "second",
    ).agg(F.count("*").alias("visits"))
    is_user_row = col("user_id").isNotNull()
    is_second_row = col("second").isNotNull()
    is_bot_row = is_user_row & is_flagged(settings)
    count = col("visits")
    return counts.groupBy("win_start").agg(
        F.sum(when(is_second_row, count)).alias("visits"),
        F.sum(when(~is_user_row & ~is_second_row, count).otherwise(0)).alias(
            "anonymous_visits"
        ),
        count_if(is_user_row).alias("users"),
        count_if(is_bot_row).alias("bot_users"),
        F.sum(when(is_bot_row, count).otherwise(0)).alias("bot_visits"),
        F.max(when(is_second_row, count)).alias("peak_second_visits"),
    )


def delays_by_day(visits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute ingestion latency statistics, with exact percentiles, per UTC arrival date.

    ``overdue_visits`` counts late visits, received at or after window end plus the allowed delay.
    """
    late_cutoff = (
        window_start(settings) + settings.window_ms + settings.allowed_delay_ms
    )
    arrival_ms = to_epoch_ms("received_at")
    delay_ms = col("delay_ms")
    histogram = materialize(
        visits.filter(col("visited_at").isNotNull())
        .withColumn("event_ms", to_epoch_ms("visited_at"))
        .withColumn("delay_ms", arrival_ms - col("event_ms"))
        .groupBy(utc_date(arrival_ms).alias("load_date"), delay_ms)
        .agg(
            F.count("*").alias("visits"),
            count_if(arrival_ms >= late_cutoff).alias("overdue"),
        )
    )
    totals = histogram.groupBy("load_date").agg(
        F.sum("visits").alias("visits"),
        F.sum("overdue").alias("overdue_visits"),
        F.max(delay_ms).alias("longest_ms"),
    )
    percentiles = exact_percentiles(
        histogram, "load_date", "delay_ms", "visits", (50, 95, 99)
    )
    return totals.join(
        percentiles.toDF("load_date", "p50_ms", "p95_ms", "p99_ms"), "load_date"
    )


def roll_up_traffic(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Roll up clicks and exact distinct users by hour, day and total, per tag and for 'all'."""
    hour, day = col("hour"), col("day")
    user_totals = (
        tag_windows(tumbling_windows(clicks, settings), settings)
        .groupBy("user_id", "tag", floor_to("win_start", HOUR_MS).alias("hour"))
        .agg(F.sum("visits").alias("visits"))
        .withColumn("day", floor_to(hour, DAY_MS))
        # A user has at most two rows per hour, and all six grouping sets can share this shuffle.
        .repartition("user_id")
        .withColumn("tag", explode(array("tag", lit("all"))))
        .select(
            "user_id",
            "tag",
            "visits",
            explode(
                create_map(lit("hour"), hour, lit("day"), day, lit("total"), lit(0))
            ).alias("grain", "period_ms"),
        )
        .groupBy("user_id", "grain", "period_ms", "tag")
        .agg(F.sum("visits").alias("visits"))
    )
    return user_totals.groupBy("grain", "period_ms", "tag").agg(
        F.sum("visits").alias("visits"), F.count("*").alias("users")
    )


def open_sessions_per_window(
    sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count open, newly started and peak concurrent sessions per window.

    A session emits a +1 event in every window it overlaps and a -1 event in the window where it
    closes. A sweep line then runs over each window independently, avoiding a global running total.
    """
    size_ms = settings.window_ms
    end_ms = close_ms(SESSION, settings)
    starts = sequence(
        floor_to("t_in", size_ms), floor_to(end_ms - 1, size_ms), lit(size_ms)
    )
    is_entry = col("step") > 0
    win_start = col("win_start")
    at_ms = when(is_entry, greatest("t_in", win_start)).otherwise(end_ms)
    return (
        sessions.withColumn("win_start", explode(starts))
        .withColumn("step", explode(lit([1, -1])))
        .filter(at_ms < win_start + size_ms)
        .groupBy("win_start", at_ms.alias("at_ms"))
        .agg(
            F.sum("step").alias("step"),
            count_if(is_entry).alias("entered"),
            count_if(is_entry & (col("t_in") >= win_start)).alias("started"),
        )
        .withColumn(
            "open", F.sum("step").over(Window.partitionBy("win_start").orderBy("at_ms"))
        )
        .groupBy("win_start")
        .agg(
            F.sum("entered").alias("open_sessions"),
            F.sum("started").alias("started"),
            F.max("open").alias("peak_open"),
        )
    )
