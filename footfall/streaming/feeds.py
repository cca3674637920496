"""Streaming jobs that append closed windows and sessions to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, shiftright, size
from pyspark.sql.streaming import DataStreamWriter

from footfall.operators.bots import is_flagged
from footfall.operators.clicks import visits_to_clicks
from footfall.operators.delivery import RECORD_ID, required_offset
from footfall.operators.windows import duration_ms, window_start
from footfall.settings import DEFAULTS, Settings
from footfall.storage.batch_table import BatchTable
from footfall.storage.folder import Folder
from footfall.storage.scratch import materialize
from footfall.streaming.closing import (
    clock_window,
    aggregate_closed_sessions,
    aggregate_closed_spans,
    aggregate_closed_windows,
    with_clock,
)
from footfall.streaming.job import AppendJob, LineJob
from footfall.streaming.sinks import batch_sink

_OFFSET_SET_BITS = 16


class WindowCountJob(AppendJob):
    """Aggregates visits into click counts per user and closed window."""

    schema = (
        "user_id bigint, win_start bigint, t_in bigint, t_out bigint, visits bigint"
    )

    def transform(self, df: DataFrame) -> DataFrame:
        return aggregate_closed_windows(visits_to_clicks(df), self.settings)


class SessionizationJob(AppendJob):
    """Sessionizes visits, emitting each session once its inactivity gap has elapsed."""

    schema = (
        "user_id bigint, t_in bigint, t_out bigint, duration_ms bigint, visits bigint"
    )

    def transform(self, df: DataFrame) -> DataFrame:
        sessions = aggregate_closed_sessions(visits_to_clicks(df), self.settings)
        return sessions.withColumn("duration_ms", duration_ms())


class SpanArchiveJob(AppendJob, LineJob):
    """Archives every closed window and session from topic lines, partitioned by ``kind``."""

    schema = "kind string, user_key string, t_in bigint, t_out bigint, visits bigint, close_ms bigint"
    partition_by = ("kind",)

    def transform(self, df: DataFrame) -> DataFrame:
        spans = aggregate_closed_spans(df, self.settings)
        return spans.withColumnRenamed("user_id", "user_key")


class BurstDetectionJob(AppendJob, LineJob):
    """Emits flagged sliding windows from topic lines to detect bursts across window boundaries."""

    schema = "user_key string, win_start bigint, visits bigint, t_out bigint"

    def transform(self, df: DataFrame) -> DataFrame:
        # Cap the slide at the window length so that no clicks fall between windows.
        slide_ms = min(self.settings.slide_ms, self.settings.window_ms)
        windows = aggregate_closed_windows(df, self.settings, slide_ms)
        return windows.filter(is_flagged(self.settings)).withColumnRenamed(
            "user_id", "user_key"
        )


class SiteRateJob(LineJob):
    """Computes site-wide totals per closed window from topic lines, deduplicating redeliveries.

    Duplicates share a user and window, so the state holds a set of offsets per user and window
    instead of a row per record. Sets are bucketed by offset range to bound their size. All sets for
    a window are evicted in the same micro-batch, where their counts are summed.
    """

    record_columns = RECORD_ID

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS) -> None:
        super().__init__(folder, settings)
        self._totals = BatchTable(
            folder / "output",
            "win_start bigint, visits bigint, users bigint, bot_users bigint, "
            "peak_user_visits bigint",
        )

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        window = clock_window(self.settings.window_ms, self.settings.window_ms)
        offset_bucket = shiftright("log_offset", _OFFSET_SET_BITS)
        counts = (
            with_clock(df, self.settings)
            .groupBy("user_id", window, "partition_no", offset_bucket)
            .agg(
                size(collect_set(required_offset())).alias("visits"),
                F.min("event_ms").alias("t_in"),
            )
            .select("user_id", window_start(self.settings, "t_in"), "visits")
        )
        return {"output": batch_sink(counts, self._add_up)}

    def output(self) -> DataFrame:
        """Return all rows emitted so far."""
        return self._totals.read()

    def _add_up(self, counts: DataFrame, batch_id: int) -> None:
        totals = (
            counts.groupBy("win_start", "user_id")
            .agg(F.sum("visits").alias("visits"))
            .groupBy("win_start")
            .agg(
                F.sum("visits").alias("visits"),
                count("*").alias("users"),
                count_if(is_flagged(self.settings)).alias("bot_users"),
                F.max("visits").alias("peak_user_visits"),
            )
        )
        # Spark commits state when the batch is evaluated, so evaluate it even if already written.
        self._totals.append(materialize(totals), batch_id)
