"""Streaming window and session aggregates, each emitted once when the watermark passes its end.

The watermark is the maximum event time seen minus ``allowed_delay_ms``. Spark tracks it on the
``clock`` timestamp column, which is used only for grouping and watermarking. Results are computed
from ``event_ms``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    raise_error,
    session_window,
    timestamp_millis,
    try_subtract,
    unix_millis,
    when,
)

from footfall.operators.boards import SESSION, WINDOW, normalise_spans
from footfall.operators.windows import click_span_aggregates
from footfall.settings import Settings
from footfall.streaming.clock import CLOCK_LEAD_MS


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def with_clock(clicks: DataFrame, settings: Settings) -> DataFrame:
    """Add the watermarked ``clock`` column from ``clock_ms``, falling back to ``event_ms``."""
    clock_ms = coalesce(
        *(name for name in ("clock_ms", "event_ms") if name in clicks.columns)
    )
    range_error = raise_error("an event time lies more than 120,000 years before 1970")
    shifted_ms = when(clock_ms >= -CLOCK_LEAD_MS, clock_ms + CLOCK_LEAD_MS).otherwise(
        range_error
    )
    timestamped = clicks.withColumn("clock", timestamp_millis(shifted_ms))
    return timestamped.withWatermark("clock", _interval(settings.allowed_delay_ms))


def clock_window(window_ms: int, slide_ms: int) -> Column:
    """Return the ``window`` grouping column, aligned to the event-time epoch."""
    start_offset = _interval(CLOCK_LEAD_MS % slide_ms)
    return F.window("clock", _interval(window_ms), _interval(slide_ms), start_offset)


def aggregate_closed_windows(
    clicks: DataFrame, settings: Settings, slide_ms: int | None = None
) -> DataFrame:
    """Aggregate clicks per user into tumbling windows, or sliding ones if ``slide_ms`` is given."""
    window = clock_window(settings.window_ms, slide_ms or settings.window_ms)
    min_clock_ms = F.min(unix_millis("clock")).alias("first_reading")
    grouped = with_clock(clicks, settings).groupBy("user_id", window)
    window_offset_ms = col("first_reading") - unix_millis("window.start")
    win_start = try_subtract("t_in", window_offset_ms).alias("win_start")
    return grouped.agg(*click_span_aggregates(), min_clock_ms).select(
        "user_id", win_start, "t_in", "t_out", "visits"
    )


def aggregate_closed_sessions(clicks: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate clicks per user into sessions that close after ``gap_ms`` of inactivity."""
    session = session_window("clock", _interval(settings.gap_ms))
    spans = (
        with_clock(clicks, settings)
        .groupBy("user_id", session)
        .agg(*click_span_aggregates())
    )
    return spans.drop("session_window")


def aggregate_closed_spans(clicks: DataFrame, settings: Settings) -> DataFrame:
    """Union windows and sessions into one stream so they share source offsets and a watermark."""
    windows = normalise_spans(
        aggregate_closed_windows(clicks, settings), WINDOW, settings
    )
    return windows.unionByName(
        normalise_spans(aggregate_closed_sessions(clicks, settings), SESSION, settings)
    )
