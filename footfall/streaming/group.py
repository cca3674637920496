"""Lifecycle management and progress logging for related streaming queries."""

import logging
import time
from typing import Self

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

LOG_INTERVAL_SECONDS = 20

_BUSY_TIMEOUT_SECONDS = 1
_POLL_SECONDS = 0.005
_log = logging.getLogger(__name__)


class QueryGroup:
    """A context manager that stops all of its streaming queries on exit, including on error."""

    def __init__(self) -> None:
        self._queries: list[StreamingQuery] = []
        self._last_logged_batch: dict[str, int] = {}
        self._logged_at = time.monotonic()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for query in self._queries:
            query.stop()
        self._log_progress()

    def add(self, query: StreamingQuery) -> None:
        """Register a newly started query with the group."""
        self._queries.append(query)
        self._last_logged_batch[query.id] = -1

    def wait(self) -> None:
        """Block until all queries terminate, or raise the error of the first to fail."""
        running = self._queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
            self._log_progress(unless_within=LOG_INTERVAL_SECONDS)

    def is_running(self) -> bool:
        """Return whether all queries are active, or raise the error of a failed query."""
        self._log_progress(unless_within=LOG_INTERVAL_SECONDS)
        terminated = [query for query in self._queries if not query.isActive]
        for query in terminated:
            query.awaitTermination()
        return not terminated

    def becomes_busy(self) -> bool:
        """Poll briefly until all queries are processing a micro-batch. Return False on timeout."""
        deadline = time.monotonic() + _BUSY_TIMEOUT_SECONDS
        while time.monotonic() < deadline:
            if all(query.status["isDataAvailable"] for query in self._queries):
                return True
            time.sleep(_POLL_SECONDS)
        return False

    def catch_up(self) -> None:
        """Block until each query, in order, has processed all available data."""
        for query in self._queries:
            query.processAllAvailable()
        if not self.is_running():
            raise InterruptedError("a query was stopped before it had caught up")

    def _log_progress(self, unless_within: float = 0) -> None:
        if time.monotonic() - self._logged_at < unless_within:
            return
        self._logged_at = time.monotonic()
        for query in self._queries:
            for progress in query.recentProgress:
                was_idle = "addBatch" not in progress.durationMs
                if (
                    not was_idle
                    and progress.batchId > self._last_logged_batch[query.id]
                ):
                    self._last_logged_batch[query.id] = progress.batchId
                    _log_batch(progress)


def _log_batch(progress: StreamingQueryProgress) -> None:
    label = f"{progress.name}: batch {progress.batchId}"
    _log.info(
        "%s scanned %d rows in %d ms",
        label,
        progress.numInputRows,
        progress.batchDuration,
    )
    # Spark counts late rows after pre-aggregating clicks by user and window.
    num_late = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    if num_late:
        _log.warning(
            "%s dropped %d late spans; consider a longer allowed delay", label, num_late
        )
