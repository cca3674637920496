"""Base classes for streaming jobs: input staging, shutdown and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.settings import DEFAULTS, Settings
from footfall.sources.replay import visit_time
from footfall.sources.shares import limit_split_size
from footfall.sources.tables import PAGE_VISITS
from footfall.storage.folder import Folder
from footfall.streaming.group import QueryGroup
from footfall.streaming.intake import InputStager, LineStager
from footfall.streaming.sinks import parquet_sink, start_queries

NO_DELAY_INTERVAL = "0 seconds"


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and tables in one folder and resumes from it."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS) -> None:
        self.folder = folder
        self.settings = settings

    @abstractmethod
    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's writers for the staged input stream, keyed by query name."""

    @cached_property
    def intake(self) -> InputStager:
        """The stager that splits input into deliveries. Defaults to visits in event-time order."""
        return InputStager(
            self.folder / "intake", PAGE_VISITS, visit_time(), self.settings
        )

    def run(self, stream: DataFrame, every: str | None = None) -> Self:
        """Process a stream at interval ``every`` (e.g. '2 seconds'), or until caught up if None."""
        with closing(self.intake.deliveries(stream, every)) as deliveries:
            return self.replay(deliveries)

    def replay(self, deliveries: Iterator[DataFrame]) -> Self:
        """Process each delivery in order, then stop."""
        for _ in self.steps(deliveries):
            pass
        return self

    def steps(self, deliveries: Iterator[DataFrame]) -> Iterator[None]:
        """Process deliveries like ``replay``, yielding each time the job catches up."""
        sinks = self.sinks(next(deliveries))
        # A file stream reads its split settings from the caller's session, not the query's clone.
        with limit_split_size(self.folder.spark), QueryGroup() as group:
            start_queries(sinks, self.folder, group, NO_DELAY_INTERVAL)
            while True:
                group.catch_up()
                yield
                if next(deliveries, None) is None:
                    break
                # An idle query keeps listing its inbox, which could race with a deletion.
                if self.intake.has_overtaken_deliveries() and group.becomes_busy():
                    self.intake.remove_consumed()
        self.intake.remove_consumed()


class LineJob(StreamJob):
    """A job whose stager parses topic lines into clicks before they reach its queries."""

    strict = False
    record_columns: Sequence[str] = ()

    @cached_property
    def intake(self) -> LineStager:
        return LineStager(
            self.folder / "lines", self.settings, self.record_columns, self.strict
        )

    def quarantine(self) -> DataFrame:
        """Return the raw malformed records seen so far, each with its ``reason``."""
        return self.intake.quarantine()


class AppendJob(StreamJob):
    """A job that appends each result row to a Parquet table exactly once."""

    schema: str
    partition_by: Sequence[str] = ()

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into a stream of result rows."""

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        results = self.transform(stream).select(self._columns())
        sink = parquet_sink(results, self.folder / "output")
        return {"output": sink.partitionBy(*self.partition_by)}

    def output(self) -> DataFrame:
        """Return all rows emitted so far."""
        return (self.folder / "output").read(self.schema).select(self._columns())

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
