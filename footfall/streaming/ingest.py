"""Ingest raw topic records into a click table."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.epoch import to_epoch_ms, utc_date
from footfall.operators.clicks import lines_to_clicks, filter_malformed
from footfall.operators.delivery import RECORD_ID, required_offset
from footfall.settings import DEFAULTS, Settings
from footfall.sources.replay import append_time
from footfall.sources.tables import TOPIC_LINES
from footfall.storage.dated_table import DatePartitionedTable
from footfall.storage.folder import Folder
from footfall.storage.scratch import materialize
from footfall.streaming.intake import InputStager
from footfall.streaming.job import StreamJob
from footfall.streaming.sinks import batch_sink

# A finished load date with at least this many parts is compacted into one.
COMPACT_PARTS = 8

_LOAD_PARTITION_COLUMNS = ("load_date", "partition_no")


def _add_up(load_stats: DataFrame) -> DataFrame:
    """Aggregate partial counts into one report row per load date and partition."""
    delivered, stored, quarantined = (
        coalesce(F.sum(name), lit(0)) for name in ("delivered", "stored", "quarantined")
    )
    return load_stats.groupBy(*_LOAD_PARTITION_COLUMNS).agg(
        delivered.alias("delivered"),
        stored.alias("stored"),
        quarantined.alias("quarantined"),
        (delivered - stored - quarantined).alias("redelivered"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


class IngestJob(StreamJob):
    """Writes each record exactly once: parsed to ``clicks``, or unchanged to ``quarantine``.

    A record can be redelivered at any time, so a watermark cannot bound the deduplication state.
    Records are deduplicated against the two tables instead. A duplicate has the same append time
    as its original, so reads are pruned to the micro-batch's load dates and append time range.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS) -> None:
        super().__init__(folder, settings)
        self.clicks = DatePartitionedTable(
            folder / "clicks",
            "partition_no int, log_offset bigint, user_key string, event_ms bigint, "
            "appended_at timestamp, load_date date",
            "load_date",
        )
        self.quarantine = DatePartitionedTable(
            folder / "quarantine",
            f"{TOPIC_LINES.schema}, reason string, load_date date",
            "load_date",
        )
        self._loads = DatePartitionedTable(
            folder / "loads",
            "load_date date, partition_no int, delivered bigint, stored bigint, "
            "quarantined bigint, redelivered bigint, first_offset bigint, last_offset bigint",
            "load_date",
        )
        self._recent_dates: set[str] = set()

    @cached_property
    def intake(self) -> InputStager:
        return InputStager(
            self.folder / "records", TOPIC_LINES, append_time(), self.settings
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        dated_lines = stream.withColumns(
            {
                "log_offset": required_offset(),
                "load_date": utc_date(to_epoch_ms("appended_at")),
            }
        )
        return {"ingest": batch_sink(dated_lines, self._load)}

    def report(self) -> DataFrame:
        """Return record counts by outcome and the offset range per load date and partition."""
        return _add_up(self._loads.read())

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        input_stats = materialize(
            lines.groupBy(*_LOAD_PARTITION_COLUMNS).agg(
                count("*").alias("delivered"),
                F.min("log_offset").alias("first_offset"),
                F.max("log_offset").alias("last_offset"),
                F.min("appended_at").alias("first_append"),
                F.max("appended_at").alias("last_append"),
            )
        )
        dates, *bounds = input_stats.agg(
            collect_set(col("load_date").cast("string")),
            unix_micros(F.min("first_append")),
            unix_micros(F.max("last_append")),
        ).first()
        self._compact(self._recent_dates - set(dates), batch_id)
        self._recent_dates = set(dates)
        in_range = col("appended_at").between(
            *(timestamp_micros(lit(ts)) for ts in bounds)
        )

        def append_deduplicated(
            table: DatePartitionedTable, records: DataFrame, count_column: str
        ) -> DataFrame:
            existing = table.read(dates, before=batch_id).filter(in_range)
            table.append(
                records.distinct().join(existing, list(RECORD_ID), "anti"), batch_id
            )
            return table.read_added(dates, batch_id).select(
                *_LOAD_PARTITION_COLUMNS, lit(1).alias(count_column)
            )

        clicks = lines_to_clicks(lines, *RECORD_ID, "appended_at", "load_date")
        stored = append_deduplicated(
            self.clicks, clicks.withColumnRenamed("user_id", "user_key"), "stored"
        )
        quarantined = append_deduplicated(
            self.quarantine, filter_malformed(lines), "quarantined"
        )
        # Base the report on the rows that were actually written.
        written = stored.unionByName(quarantined, allowMissingColumns=True)
        load_stats = _add_up(input_stats.unionByName(written, allowMissingColumns=True))
        self._loads.append(load_stats, batch_id)

    def _compact(self, finished_dates: set[str], batch_id: int) -> None:
        for table in (self.clicks, self.quarantine, self._loads):
            for date in finished_dates:
                if len(table.parts(date)) >= COMPACT_PARTS:
                    table.compact(date, batch_id)
