"""Sessionization: split each user's clicks wherever inactivity exceeds the session gap.

Spark's batch ``session_window`` sorts all of a user's clicks in one task. This module first
pre-aggregates clicks map-side into one partial session per gap-sized time bucket, then merges only
the partial sessions per user.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from footfall.functions.epoch import floor_to, try_add_ms
from footfall.operators.windows import (
    duration_ms,
    click_span_aggregates,
    merged_span_aggregates,
)
from footfall.settings import DEFAULTS, Settings


def user_time_window() -> WindowSpec:
    """Return a window spec partitioned by user and ordered by span start time."""
    return Window.partitionBy("user_id").orderBy("t_in")


def preceding_spans_window() -> WindowSpec:
    """Return a window spec over the user's preceding spans, excluding the current row."""
    return user_time_window().rowsBetween(Window.unboundedPreceding, -1)


def session_pieces(
    clicks: DataFrame, gap_ms: int, *extra_keys: Column | str
) -> DataFrame:
    """Aggregate clicks per user into time buckets too short to contain a session boundary."""
    time_bucket = floor_to("event_ms", gap_ms).alias("stretch")
    return clicks.groupBy("user_id", time_bucket, *extra_keys).agg(
        *click_span_aggregates()
    )


def number_sessions(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Add a 1-based ``session_no`` per user. Input spans may overlap or be nested."""
    session_timeout_at = try_add_ms(
        F.max("t_out").over(preceding_spans_window()), gap_ms
    )
    return (
        spans.withColumn("after_break", col("t_in") > session_timeout_at)
        .withColumn("session_no", count_if("after_break").over(user_time_window()) + 1)
        .drop("after_break")
    )


def merge_spans(spans: DataFrame, gap_ms: int, *extra_aggs: Column) -> DataFrame:
    """Merge spans at most ``gap_ms`` apart into sessions, computing any extra aggregates."""
    numbered = number_sessions(spans, gap_ms)
    return numbered.groupBy("user_id", "session_no").agg(
        *merged_span_aggregates(), *extra_aggs
    )


def build_sessions(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sessionize clicks into one span per session, with ``session_no`` and ``duration_ms``."""
    merged = merge_spans(session_pieces(clicks, settings.gap_ms), settings.gap_ms)
    return merged.withColumn("duration_ms", duration_ms())


def merge_partial_sessions(
    partial_sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge partial sessions from multiple workers, recording their count in ``pieces``.

    Workers record timestamps in arrival order, so ``t_in`` and ``t_out`` may be swapped. Rows with
    nulls are dropped. Partial sessions that start in the same gap-sized bucket belong to the same
    session regardless of duration, so they can be pre-aggregated before the shuffle.
    """
    cleaned = partial_sessions.dropna().withColumns(
        {"t_in": least("t_in", "t_out"), "t_out": greatest("t_in", "t_out")}
    )
    premerged = cleaned.groupBy(
        "user_id", floor_to("t_in", settings.gap_ms).alias("stretch")
    ).agg(*merged_span_aggregates(), count("*").alias("pieces"))
    merged = merge_spans(premerged, settings.gap_ms, F.sum("pieces").alias("pieces"))
    return merged.drop("session_no")
