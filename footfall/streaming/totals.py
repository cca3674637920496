"""Maintain a live table of each user's closed-session totals and currently open sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from footfall.operators.boards import SESSION
from footfall.operators.clicks import visits_to_clicks
from footfall.operators.windows import duration_ms
from footfall.settings import DEFAULTS, Settings
from footfall.storage.folder import Folder
from footfall.storage.keyed_table import KeyedTable
from footfall.streaming.job import StreamJob
from footfall.streaming.ledger import CLOSED, LATE, OPEN, SpanLedger
from footfall.streaming.sinks import batch_sink


class UserTotalsJob(StreamJob):
    """Upserts the totals of users with an open or newly closed session."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS) -> None:
        super().__init__(folder, settings)
        self._ledger = SpanLedger(folder / "spans", [SESSION], settings)
        self.totals = KeyedTable(
            folder / "totals",
            "user_id bigint, first_ms bigint, closed_sessions bigint, closed_visits bigint, "
            "active_ms bigint, open_since_ms bigint, open_visits bigint",
            key=["user_id"],
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"totals": batch_sink(visits_to_clicks(stream), self._update)}

    def _update(self, clicks: DataFrame, batch_id: int) -> None:
        def when_status(status: str, value: Column) -> Column:
            return when(col("status") == status, value)

        self._ledger.advance(clicks, batch_id)
        sessions = self._ledger.table.read_batch(batch_id).filter(col("status") != LATE)
        session_metrics = sessions.select(
            "user_id",
            col("t_in").alias("first_ms"),
            when_status(CLOSED, lit(1)).alias("closed_sessions"),
            when_status(CLOSED, col("visits")).alias("closed_visits"),
            when_status(CLOSED, duration_ms()).alias("active_ms"),
            when_status(OPEN, col("t_in")).alias("open_since_ms"),
            when_status(OPEN, col("visits")).alias("open_visits"),
        )
        existing_totals = self.totals.read().join(sessions, "user_id", "semi")
        counters = ["closed_sessions", "closed_visits", "active_ms", "open_visits"]
        updated_totals = (
            existing_totals.drop("open_since_ms", "open_visits")
            .unionByName(session_metrics, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                F.min("first_ms").alias("first_ms"),
                F.min("open_since_ms").alias("open_since_ms"),
                *[F.sum(counter).alias(counter) for counter in counters],
            )
        )
        self.totals.upsert(updated_totals.fillna(0, counters), position=batch_id)
