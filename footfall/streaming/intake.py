"""Stage a stream with an arbitrarily large backlog as size-bounded, time-ordered deliveries.

Limiting the micro-batch size would split a backlog by file or offset, and the watermark would then
drop most of it as late. Instead, a stateless query first stages all available input and splits it
by time if it is too large. Results do not depend on the split boundaries.
"""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from footfall.functions.lines import get_parse_error
from footfall.operators.clicks import parse_records
from footfall.settings import Settings
from footfall.sources import replay
from footfall.sources.shares import small_file_write_options
from footfall.sources.tables import TOPIC_LINES, Table
from footfall.storage.folder import Folder, OwnedFolder
from footfall.streaming.clock import NEAR_MS, Clock
from footfall.streaming.group import QueryGroup
from footfall.streaming.sinks import batch_sink, start_queries

POLL_SECONDS = 0.2
IDLE_SECONDS = 2


class InputStager:
    """Stages the rows of ``table`` and delivers them in slices ordered by ``order``, a time in ms.

    If ``step_ms`` is set, deliveries are also split at its multiples; ``step`` is the current step.
    """

    def __init__(
        self,
        folder: Folder,
        table: Table,
        order: Column,
        settings: Settings,
        step_ms: int | None = None,
    ) -> None:
        self.folder = folder
        self.table = table
        self.order = order
        self.settings = settings
        self.step_ms = step_ms
        self.step: tuple[str, int] | None = None
        self._landed = folder / "landed"
        self._inbox = folder / "inbox"
        self._own: dict[str, OwnedFolder] = {}
        self._consumed: list[OwnedFolder] = []
        self._is_delivering = False

    def deliveries(
        self, stream: DataFrame, trigger_interval: str | None = None, at_least: int = 1
    ) -> Iterator[DataFrame]:
        """Yield the job's input stream after each delivery, and periodically while idle.

        Without ``trigger_interval``, stop after delivering all available input, with ``at_least``
        as the minimum slice count. With it, the caller must close the generator to stop the
        staging query.
        """
        sink = batch_sink(stream, partial(self._land, at_least=at_least))
        with QueryGroup() as staging_queries:
            start_queries(
                {"landing": sink}, self.folder, staging_queries, trigger_interval
            )
            if trigger_interval is not None:
                yield from self._streams(staging_queries.is_running)
                return
            staging_queries.wait()
        yield from self._streams(lambda: False)

    def has_overtaken_deliveries(self) -> bool:
        """Return whether the inbox holds both a new delivery and consumed ones to clean up."""
        return self._is_delivering and bool(self._consumed)

    def remove_consumed(self) -> None:
        """Delete the deliveries staged by this run that the job has already processed."""
        while self._consumed:
            self._consumed.pop().remove()

    def _streams(self, is_staging_active: Callable[[], bool]) -> Iterator[DataFrame]:
        # Spark tolerates a deleted glob match, but not a deleted subdirectory.
        stream = self.table.stream(self._inbox.create() / "*")
        last_yield_time = -math.inf
        # The job must finish an interrupted delivery before it receives the next one.
        if self._inbox.count():
            yield stream
            last_yield_time = time.monotonic()
        while True:
            is_final_poll = not is_staging_active()
            for _ in self._hand_on():
                yield stream
                last_yield_time = time.monotonic()
            if time.monotonic() - last_yield_time > IDLE_SECONDS:
                yield stream
                last_yield_time = time.monotonic()
            if is_final_poll:
                return
            time.sleep(POLL_SECONDS)

    def _store(self, batch_df: DataFrame, batch_id: int, work_dir: Folder) -> Folder:
        """Write a micro-batch under ``work_dir`` in the job's input format; return its folder."""
        batch_df.write.options(**small_file_write_options()).parquet(
            (work_dir / "rows").path
        )
        return work_dir / "rows"

    def _land(self, batch_df: DataFrame, batch_id: int, at_least: int) -> None:
        target_dir = self._landed / f"{batch_id:012d}"
        if target_dir.exists():
            return
        with self._landed.draft() as work_dir:
            data_dir = self._store(batch_df, batch_id, work_dir)
            pending_dir = work_dir / "waiting"
            num_slices = replay.slice_count(data_dir, self.settings, at_least)
            if num_slices == 1 and self.step_ms is None:
                data_dir.move_to(pending_dir / "delivery=0_0")
            else:
                replay.cut(
                    self.table,
                    data_dir,
                    pending_dir,
                    self.order,
                    num_slices,
                    self.step_ms,
                )
            self._own[target_dir.name] = OwnedFolder(target_dir.spark, target_dir.path)
            pending_dir.move_to(target_dir)

    def _hand_on(self) -> Iterator[None]:
        batches = self._landed.names("[0-9]")
        for batch in batches:
            for step, _, name in replay.list_pending_deliveries(self._landed / batch):
                delivery_dir = self._inbox / f"{batch}-{name.partition('=')[2]}"
                self.step, self._is_delivering = (batch, step), True
                (self._landed / batch / name).move_to(delivery_dir)
                yield
                self._is_delivering = False
                if batch in self._own:
                    self._consumed.append(
                        OwnedFolder(delivery_dir.spark, delivery_dir.path)
                    )
            # Keep the last folder to mark its micro-batch as staged in case Spark retries it.
            if batch in self._own and batch != batches[-1]:
                self._own.pop(batch).remove()


class LineStager(InputStager):
    """Parses each topic line once, delivering clicks and quarantining malformed records.

    Each click also includes ``clock_ms`` and the requested ``columns`` of its source record.
    """

    def __init__(
        self,
        folder: Folder,
        settings: Settings,
        columns: Sequence[str] = (),
        strict: bool = False,
    ) -> None:
        record_schema = StructType.fromDDL(TOPIC_LINES.schema)
        fields = ["user_id string", "event_ms bigint", "clock_ms bigint"]
        fields += [
            f"{name} {record_schema[name].dataType.simpleString()}" for name in columns
        ]
        super().__init__(
            folder, Table("clicks", ", ".join(fields)), col("event_ms"), settings
        )
        self._columns = columns
        self._strict = strict
        self._clock = Clock(folder / "clock", settings)
        self._quarantine = (folder / "quarantine").create()

    def quarantine(self) -> DataFrame:
        """Return the raw malformed records seen so far, each with its ``reason``."""
        records = self._quarantine.read(f"record struct<{TOPIC_LINES.schema}>").select(
            "record.*"
        )
        return records.withColumn("reason", get_parse_error("line"))

    def _store(self, batch_df: DataFrame, batch_id: int, work_dir: Folder) -> Folder:
        event_ms = col("event_ms")
        routed_dir = work_dir / "routed"
        route = when(event_ms.isNull(), "malformed").when(
            event_ms.between(-NEAR_MS, NEAR_MS), "near"
        )
        parse_records(batch_df, *batch_df.columns, strict=self._strict).select(
            "user_id",
            "event_ms",
            *self._columns,
            when(event_ms.isNull(), struct(*batch_df.columns)).alias("record"),
            route.otherwise("distant").alias("route"),
        ).write.options(**small_file_write_options()).partitionBy("route").parquet(
            routed_dir.path
        )

        malformed_dir = routed_dir / "route=malformed"
        quarantine_dir = self._quarantine / f"batch={batch_id}"
        if malformed_dir.exists() and not quarantine_dir.exists():
            malformed_dir.move_to(quarantine_dir)
        near_dir = routed_dir / "route=near"
        distant_dir = routed_dir / "route=distant"
        if distant_dir.exists() or (
            near_dir.exists() and not self._clock.follows_event_time(batch_id)
        ):
            clicks = self.table.read_below(routed_dir).filter(event_ms.isNotNull())
            return super()._store(
                self._clock.with_readings(clicks, batch_id), batch_id, work_dir
            )
        if near_dir.exists():
            self._clock.start(batch_id)
        return near_dir.create()
