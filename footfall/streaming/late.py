"""Window and session aggregation with exact tracking of visits dropped as late."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.operators.clicks import visits_to_clicks
from footfall.settings import DEFAULTS, Settings
from footfall.storage.folder import Folder
from footfall.streaming.job import StreamJob
from footfall.streaming.ledger import CLOSED, LATE, SpanLedger, filter_by_status
from footfall.streaming.sinks import batch_sink

_log = logging.getLogger(__name__)


class LateAwareSpanJob(StreamJob):
    """Emits each closed span of the given ``kind`` once, recording dropped data in a side table.

    A late visit still counts if it merges into an open session, directly or through other visits.
    """

    def __init__(
        self, folder: Folder, kind: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(folder, settings)
        self._ledger = SpanLedger(folder / "spans", [kind], settings, keep_history=True)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"spans": batch_sink(visits_to_clicks(stream), self._ledger.advance)}

    def emitted(self) -> DataFrame:
        """Return the spans that have closed so far. Closed spans are immutable."""
        return filter_by_status(self._ledger.table.read(), CLOSED)

    def dropped(self) -> DataFrame:
        """Return the spans that the dropped late visits would have formed."""
        return filter_by_status(self._ledger.table.read(), LATE)

    def report_dropped(self) -> int:
        """Log and return the number of visits that have been dropped as late."""
        count = self.dropped().agg(F.sum("visits")).first()[0] or 0
        _log.log(
            logging.WARNING if count else logging.INFO,
            "%d visits dropped as late",
            count,
        )
        return count
