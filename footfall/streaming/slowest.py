"""Windowed click counts aligned to the topic's slowest partition.

Spark's watermark follows the fastest partition, so it drops clicks from lagging partitions.
This job keeps a window open until every partition has advanced past its end.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.epoch import period_index
from footfall.operators.clicks import lines_to_clicks
from footfall.operators.joins import lookup_join
from footfall.operators.partitions import compute_window_close_times
from footfall.operators.windows import window_start
from footfall.settings import DEFAULTS, Settings
from footfall.sources.replay import append_time
from footfall.sources.tables import TOPIC_LINES
from footfall.storage.batch_table import BatchTable, BatchStateTable
from footfall.storage.folder import Folder
from footfall.storage.scratch import materialize
from footfall.streaming.intake import InputStager
from footfall.streaming.job import StreamJob
from footfall.streaming.sinks import batch_sink

_COUNTS_SCHEMA = (
    "user_key string, win_start bigint, kept bigint, dropped bigint, saved bigint"
)
_ARRIVALS_SCHEMA = "partition_no int, win_start bigint, arrival_us bigint"


def _add_up(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("kept", "dropped", "saved"))
    return counts.groupBy("user_key", "win_start").agg(*sums)


def _get_first_arrivals(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("partition_no", "win_start").agg(
        F.min("arrival_us").alias("arrival_us")
    )


class PartitionAlignedCountJob(StreamJob):
    """Counts each user's clicks per window, waiting for every ``partition_no`` in ``partitions``.

    Window closing and lateness depend only on append times, not on micro-batch boundaries.
    """

    def __init__(
        self, folder: Folder, partitions: DataFrame, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(folder, settings)
        self._partitions = partitions
        self._closed = BatchTable(folder / "output", _COUNTS_SCHEMA)
        self._arrivals = BatchTable(folder / "arrivals", _ARRIVALS_SCHEMA)
        self._open = BatchStateTable(folder / "open", _COUNTS_SCHEMA)
        # A partition's latest window is always open, so this also tracks its watermark.
        self._open_arrivals = BatchStateTable(folder / "marks", _ARRIVALS_SCHEMA)

    @cached_property
    def intake(self) -> InputStager:
        return InputStager(
            self.folder / "intake", TOPIC_LINES, append_time(), self.settings
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        clicks = lines_to_clicks(stream, "partition_no", "appended_at").select(
            col("user_id").alias("user_key"),
            "partition_no",
            window_start(self.settings),
            unix_micros("appended_at").alias("arrival_us"),
        )
        return {"counts": batch_sink(clicks, self._count)}

    def output(self) -> DataFrame:
        """Return the ``kept`` click count per user and closed window. Each is appended once."""
        return (
            self._closed.read()
            .filter(col("kept") > 0)
            .select("user_key", "win_start", "kept")
        )

    def report(self) -> DataFrame:
        """Return the close time and the kept, dropped and saved counts per user and closed window.

        ``saved`` counts clicks that were kept although the fastest partition was past their window.
        """
        close_times = self._closings(
            materialize(_get_first_arrivals(self._arrivals.read()))
        )
        closed_ms = period_index("closed_us", 1000).alias("closed_ms")
        return lookup_join(
            _add_up(self._closed.read()), close_times, ["win_start"]
        ).select("user_key", "win_start", closed_ms, "kept", "dropped", "saved")

    def _closings(self, arrivals: DataFrame) -> DataFrame:
        return materialize(
            compute_window_close_times(arrivals, self._partitions, self.settings)
        )

    def _count(self, clicks: DataFrame, batch_id: int) -> None:
        clicks = materialize(clicks)
        self._arrivals.append(_get_first_arrivals(clicks), batch_id)
        prev_arrivals = self._open_arrivals.read_batch(batch_id - 1)
        arrivals = materialize(
            _get_first_arrivals(
                prev_arrivals.union(self._arrivals.read_batch(batch_id))
            )
        )
        close_times = self._closings(arrivals)

        is_late = coalesce(col("arrival_us") > col("closed_us"), lit(False))
        is_saved = ~is_late & (col("arrival_us") > col("passed_us"))
        click_flags = lookup_join(clicks, close_times, ["win_start"]).select(
            "user_key",
            "win_start",
            *(when(flag, 1).otherwise(0) for flag in (~is_late, is_late, is_saved)),
        )
        counts = materialize(
            _add_up(self._open.read_batch(batch_id - 1).union(click_flags))
        )
        open_windows = close_times.filter(isnull("closed_us")).select("win_start")
        self._closed.append(
            lookup_join(counts, open_windows, ["win_start"], "anti"), batch_id
        )
        self._open.append(
            lookup_join(counts, open_windows, ["win_start"], "semi"), batch_id
        )
        self._open_arrivals.append(
            arrivals.join(open_windows, "win_start", "semi"), batch_id
        )
