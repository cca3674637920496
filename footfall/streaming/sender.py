"""Publish visits to a topic as keyed lines, filtering out known bots."""

import time
from collections.abc import Callable, Hashable, Iterator
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.epoch import to_epoch_ms
from footfall.operators.bots import get_blocked_user_ids
from footfall.operators.clicks import encode_topic_records, visits_to_clicks
from footfall.operators.expiry import EXPIRE
from footfall.operators.joins import lookup_join
from footfall.settings import DEFAULTS, SECOND_MS, Settings
from footfall.sources.replay import arrival_time
from footfall.sources.tables import PAGE_VISITS, STORE_COMMANDS
from footfall.sources.topic import Topic
from footfall.storage.batch_table import BatchTable
from footfall.storage.call_log import CommandLog
from footfall.storage.folder import Folder
from footfall.storage.scratch import VersionedCache
from footfall.streaming.intake import InputStager
from footfall.streaming.job import StreamJob
from footfall.streaming.sinks import batch_sink

REJECTED = "rejected"
WITHHELD = "withheld"
PASSED = "passed"

_SEND_ORDER_COLUMNS = ("received_at", "visited_at")


class VisitProducer(StreamJob):
    """Publishes each visit to the topic in arrival order or routes it to a side table, never both.

    A visit is rejected if its user ID or timestamp is null, and withheld if its user is a bot.
    ``bot_set`` returns one row per key. It is reloaded whenever ``get_bot_set_version`` returns a
    new value, which by default happens on every micro-batch.
    """

    def __init__(
        self,
        folder: Folder,
        topic: Topic,
        bot_set: Callable[[], DataFrame],
        settings: Settings = DEFAULTS,
        get_bot_set_version: Callable[[], Hashable] = object,
    ) -> None:
        super().__init__(folder, settings)
        topic.create()
        self.topic = topic
        # Snapshot the bot set, since the consumer may replace its files during a long batch.
        self._bots = VersionedCache(
            lambda: get_blocked_user_ids(bot_set()), get_bot_set_version
        )
        self._screened = BatchTable(
            folder / "set_aside", f"{PAGE_VISITS.schema}, reason string", ["reason"]
        )

    @cached_property
    def intake(self) -> InputStager:
        return InputStager(
            self.folder / "arrivals", PAGE_VISITS, arrival_time(), self.settings
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"sender": batch_sink(stream, self._send)}

    def set_aside(self) -> DataFrame:
        """Return the visits that were not published, each with its ``reason``."""
        return self._screened.read().filter(col("reason") != PASSED)

    def _send(self, visits: DataFrame, batch_id: int) -> None:
        """Classify visits and publish those that pass. Retries reuse the stored classification."""
        batch_dir = None
        if not self._screened.has(batch_id):
            bots = self._bots.read().withColumn("is_bot", lit(True))
            is_incomplete = col("user_id").isNull() | col("visited_at").isNull()
            reason = when(is_incomplete, REJECTED).when(col("is_bot"), WITHHELD)
            enriched_visits = lookup_join(visits, bots, ["user_id"], "left")
            batch_dir = self._screened.append(
                enriched_visits.withColumn("reason", reason.otherwise(PASSED)), batch_id
            )
        valid_visits = self._screened.read_batch(batch_id).filter(
            col("reason") == PASSED
        )
        clicks = visits_to_clicks(valid_visits, *_SEND_ORDER_COLUMNS)
        lines = encode_topic_records(
            clicks, self.settings.topic_partitions, *_SEND_ORDER_COLUMNS
        )
        self.topic.send(lines, batch_id, _SEND_ORDER_COLUMNS)
        if batch_dir is not None:
            batch_dir.remove_child(f"reason={PASSED}")


class CommandProducer(StreamJob):
    """Writes a stream of recorded flush and expire commands to a store's command log."""

    def __init__(
        self, folder: Folder, calls: CommandLog, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(folder, settings)
        self.calls = calls

    @cached_property
    def intake(self) -> InputStager:
        issued_ms = to_epoch_ms("issued_at")
        return InputStager(
            self.folder / "recorded", STORE_COMMANDS, issued_ms, self.settings
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "calls": batch_sink(stream, lambda batch_df, _: self.calls.file(batch_df))
        }


def run_with_expiry_renewal(
    steps: Iterator[None],
    calls: CommandLog,
    settings: Settings = DEFAULTS,
    clock: Callable[[], float] = time.monotonic,
) -> None:
    """Run a job's steps, issuing an expire command after the first and whenever its TTL elapses."""
    last_renewed_at = None
    for _ in steps:
        if (
            last_renewed_at is None
            or clock() - last_renewed_at >= settings.expiry_ms / SECOND_MS
        ):
            calls.call(EXPIRE)
            last_renewed_at = clock()
