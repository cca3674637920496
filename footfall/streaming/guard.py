"""Streaming jobs for real-time bot filtering and alerting."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.epoch import MIN_EPOCH_MS
from footfall.functions.lines import user_key
from footfall.operators.boards import WINDOW
from footfall.operators.bots import (
    BOT_FLAG,
    get_block_starts,
    is_blocked,
    is_flagged,
    get_blocked_keys,
    with_threshold_crossing,
)
from footfall.operators.clicks import visits_to_clicks
from footfall.operators.joins import lookup_join
from footfall.operators.windows import window_start
from footfall.settings import DEFAULTS, Settings
from footfall.storage.batch_table import BatchTable, BatchStateTable
from footfall.storage.folder import Folder
from footfall.storage.keyed_table import KeyedTable
from footfall.streaming.job import StreamJob
from footfall.streaming.ledger import SpanLedger
from footfall.streaming.sinks import batch_sink


class BotFilterJob(StreamJob):
    """Detects and blocks bots, and filters out visits from blocked users.

    Known bots are always blocked, and detected bots from the end of their first flagged window.
    Filtering uses event time: a visit is buffered until all earlier windows have closed, which is
    immediate if there is no allowed delay. ``publish`` is called with newly detected bots.
    """

    def __init__(
        self,
        folder: Folder,
        known_bots: Callable[[], DataFrame],
        settings: Settings = DEFAULTS,
        publish: Callable[[DataFrame], None] | None = None,
    ) -> None:
        super().__init__(folder, settings)
        self._known_bots = known_bots
        self._publish = publish
        self._ledger = SpanLedger(folder / "windows", [WINDOW], settings)
        self._clicks = BatchTable(
            folder / "clicks",
            "user_id bigint, event_ms bigint, passed boolean",
            ["passed"],
        )
        self.detected = KeyedTable(
            folder / "detected",
            "user_key string, blocked_from_ms bigint",
            key=["user_key"],
        )

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"filter": batch_sink(visits_to_clicks(df), self._filter)}

    def passed(self) -> DataFrame:
        """Return the clicks that have passed the filter so far."""
        return self._clicks.read().filter("passed").drop("passed")

    def bot_set(self) -> DataFrame:
        """Return known and detected bots, each with its ``blocked_from_ms``.

        A detected bot keeps its block start time if it later appears in the known bots.
        """
        known = get_blocked_keys(self._known_bots()).withColumn(
            "blocked_from_ms", lit(MIN_EPOCH_MS)
        )
        all_bots = known.unionByName(self.detected.read())
        return all_bots.groupBy("user_key").agg(
            F.max("blocked_from_ms").alias("blocked_from_ms")
        )

    def _filter(self, clicks: DataFrame, batch_id: int) -> None:
        watermarks = self._ledger.advance(clicks, batch_id)
        spans = self._ledger.table.read_batch(batch_id)
        bots = get_block_starts(
            spans.select("*", window_start(self.settings, "t_in")), self.settings
        )
        new_bots = bots.withColumn("user_key", user_key()).join(
            self.bot_set(), "user_key", "anti"
        )
        self.detected.upsert(new_bots, position=batch_id)
        if self._publish is not None:
            self._publish(
                bots.select(user_key().alias("user_key"), lit(BOT_FLAG).alias("flag"))
            )

        buffered = (
            self._clicks.read_batch(batch_id - 1).filter(~col("passed")).drop("passed")
        )
        pending = buffered.unionByName(clicks).withColumn("user_key", user_key())
        joined = lookup_join(pending, self.bot_set(), ["user_key"], "left")
        is_final = window_start(self.settings) <= watermarks.after
        unblocked = joined.filter(~is_blocked("event_ms"))
        self._clicks.append(unblocked.withColumn("passed", is_final), batch_id)


class EarlyAlertJob(StreamJob):
    """Emits one alert per bot, in the micro-batch of the click that crosses the threshold.

    The state holds click counts per user and millisecond for windows that are still open.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS) -> None:
        super().__init__(folder, settings)
        self._open = BatchStateTable(
            folder / "open", "user_id bigint, event_ms bigint, visits bigint"
        )
        self.alerts = KeyedTable(
            folder / "alerts",
            "user_id bigint, win_start bigint, alert_ms bigint, lead_ms bigint",
            key=["user_id"],
        )

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"alerts": batch_sink(visits_to_clicks(df), self._watch)}

    def _watch(self, clicks: DataFrame, batch_id: int) -> None:
        settings = self.settings
        counts = self._open.read_batch(batch_id - 1).union(
            clicks.withColumn("visits", lit(1))
        )
        watermark = counts.agg(F.max("event_ms") - settings.allowed_delay_ms).first()[0]
        if watermark is None:
            return
        final_counts = counts.filter(col("event_ms") <= watermark)
        self.alerts.upsert(self._new_alerts(final_counts), position=batch_id)
        open_counts = counts.filter(
            window_start(settings) + settings.window_ms > watermark
        )
        merged = open_counts.groupBy("user_id", "event_ms").agg(
            F.sum("visits").alias("visits")
        )
        self._open.append(merged, batch_id)

    def _new_alerts(self, counts: DataFrame) -> DataFrame:
        settings = self.settings
        first_flagged_windows = (
            counts.groupBy("user_id", window_start(settings))
            .agg(F.sum("visits").alias("visits"))
            .filter(is_flagged(settings))
            .groupBy("user_id")
            .agg(F.min("win_start").alias("win_start"))
        )
        new_bots = first_flagged_windows.join(self.alerts.read(), "user_id", "anti")
        return with_threshold_crossing(new_bots, counts, settings).withColumns(
            {
                "alert_ms": col("crossed_ms"),
                "lead_ms": col("win_start") + settings.window_ms - col("crossed_ms"),
            }
        )
