"""Window and session state for jobs that need more than Spark's built-in operators expose.

The built-in operators emit only closed spans. They do not expose open spans, count late input only
after merging it, and drop a late click even if it would merge into an open session.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from footfall.operators.boards import WINDOW, normalise_spans
from footfall.operators.sessions import merge_spans, session_pieces
from footfall.operators.windows import merged_span_aggregates, window_start
from footfall.settings import Settings
from footfall.storage.batch_table import BatchTable, BatchStateTable
from footfall.storage.folder import Folder

OPEN = "open"
CLOSED = "closed"
LATE = "late"

_SPAN_COLUMNS = ["user_id", "t_in", "t_out", "visits"]


class Watermarks(NamedTuple):
    """The watermarks before and after a micro-batch. Each is None until a click has been seen."""

    before: int | None
    after: int | None


def filter_by_status(spans: DataFrame, status: str) -> DataFrame:
    """Return the spans with the given ``status``: open, closed or late."""
    return spans.filter(col("status") == status)


class SpanLedger:
    """Merges each micro-batch with the open spans and writes the result partitioned by ``status``.

    A span is late if it ends at or before the previous watermark, closed if it ends at or before
    the new watermark, and open otherwise. Only open spans are read back, so spans from earlier
    micro-batches are retained only if ``keep_history`` is set.
    """

    def __init__(
        self,
        folder: Folder,
        kinds: Sequence[str],
        settings: Settings,
        keep_history: bool = False,
    ) -> None:
        self.kinds = kinds
        self.settings = settings
        table_type = BatchTable if keep_history else BatchStateTable
        self.table = table_type(
            folder,
            "kind string, user_id bigint, t_in bigint, t_out bigint, visits bigint, "
            "close_ms bigint, status string",
            partition_by=["status"],
        )

    def advance(self, clicks: DataFrame, batch_id: int) -> Watermarks:
        """Write the spans for one micro-batch idempotently and return its watermarks."""
        open_spans = filter_by_status(self.table.read_batch(batch_id - 1), OPEN)
        watermarks = self._watermarks(open_spans, clicks)
        close_ms = col("close_ms")
        status = when(close_ms <= watermarks.before, LATE).when(
            close_ms <= watermarks.after, CLOSED
        )
        merged = reduce(
            DataFrame.union,
            [self._pool(kind, open_spans, clicks) for kind in self.kinds],
        )
        self.table.append(merged.withColumn("status", status.otherwise(OPEN)), batch_id)
        return watermarks

    def _watermarks(self, open_spans: DataFrame, clicks: DataFrame) -> Watermarks:
        # The span with the maximum event time is always open, so it is in open_spans.
        event_times = open_spans.unionByName(clicks, allowMissingColumns=True)
        prev_max_ms = F.max("t_out")
        delay_ms = self.settings.allowed_delay_ms
        new_max_ms = greatest(prev_max_ms, F.max("event_ms"))
        return Watermarks(
            *event_times.agg(prev_max_ms - delay_ms, new_max_ms - delay_ms).first()
        )

    def _pool(self, kind: str, open_spans: DataFrame, clicks: DataFrame) -> DataFrame:
        settings = self.settings
        open_spans = open_spans.filter(col("kind") == kind).select(_SPAN_COLUMNS)
        if kind == WINDOW:
            partial_spans = open_spans.union(
                clicks.select("user_id", "event_ms", "event_ms", lit(1))
            )
            spans = partial_spans.groupBy(
                "user_id", window_start(settings, "t_in")
            ).agg(*merged_span_aggregates())
        else:
            partial_spans = open_spans.union(
                session_pieces(clicks, settings.gap_ms).select(_SPAN_COLUMNS)
            )
            spans = merge_spans(partial_spans, settings.gap_ms)
        return normalise_spans(spans, kind, settings)
