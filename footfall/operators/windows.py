"""Per-user click counts over fixed-size event-time windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, try_subtract

from footfall.functions.epoch import floor_to
from footfall.settings import DEFAULTS, Settings


def click_span_aggregates() -> list[Column]:
    """Return aggregates that summarize clicks as a span: start time, end time and click count."""
    return [
        F.min("event_ms").alias("t_in"),
        F.max("event_ms").alias("t_out"),
        count("*").alias("visits"),
    ]


def merged_span_aggregates() -> list[Column]:
    """Return aggregates that merge multiple spans into one."""
    return [
        F.min("t_in").alias("t_in"),
        F.max("t_out").alias("t_out"),
        F.sum("visits").alias("visits"),
    ]


def duration_ms() -> Column:
    """Return the milliseconds between a span's first and last click."""
    return col("t_out") - col("t_in")


def window_start(settings: Settings, time: str = "event_ms") -> Column:
    """Return the start of the half-open, epoch-aligned window containing ``time``."""
    return floor_to(time, settings.window_ms).alias("win_start")


def tumbling_windows(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate clicks into one span per user and tumbling window, identified by ``win_start``."""
    return clicks.groupBy("user_id", window_start(settings)).agg(
        *click_span_aggregates()
    )


def sliding_windows(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate clicks per user into sliding windows starting at every multiple of ``slide_ms``."""
    slide_offset = explode(lit(list(range(0, settings.window_ms, settings.slide_ms))))
    offset_in_window = pmod("event_ms", lit(settings.slide_ms)) + col("step")
    return (
        clicks.withColumn("step", slide_offset)
        .filter(offset_in_window < settings.window_ms)
        .groupBy(
            "user_id", try_subtract("event_ms", offset_in_window).alias("win_start")
        )
        .agg(*click_span_aggregates())
    )


def build_activity_cells(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pre-aggregate clicks into cells: spans contained in a single window and a single session.

    Windows, sessions and blocks can all be derived from cells, so a report that needs several of
    them scans the clicks only once. Each cell includes its window's start (``win_start``) and total
    click count (``window_visits``). If the window size does not exceed the session gap, cells are
    equivalent to tumbling windows.
    """
    if settings.window_ms <= settings.gap_ms:
        return tumbling_windows(clicks, settings).withColumn(
            "window_visits", col("visits")
        )
    same_window = Window.partitionBy("user_id").orderBy("win_start").rangeBetween(0, 0)
    time_bucket = floor_to("event_ms", settings.gap_ms).alias("part")
    return (
        clicks.groupBy("user_id", window_start(settings), time_bucket)
        .agg(*click_span_aggregates())
        .withColumn("window_visits", F.sum("visits").over(same_window))
        .drop("part")
    )
