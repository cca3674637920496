"""A log of commands submitted by other processes for the store's single writer to apply."""

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_micros

from footfall.sources.tables import STORE_COMMANDS
from footfall.storage.folder import Folder


class CommandLog:
    """A log of flush and expire commands. Multiple processes may append concurrently."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def file(self, commands_df: DataFrame) -> None:
        """Append commands (command_id, issued_at, command). They are deduplicated on read."""
        (self.folder / f"filed-{uuid.uuid4().hex}").publish(commands_df)

    def call(self, command: str) -> None:
        """Append a single command with the current timestamp."""
        now_ns = time.time_ns()
        self.file(
            self.folder.spark.range(0, 1, numPartitions=1).select(
                lit(now_ns).alias("command_id"),
                timestamp_micros(lit(now_ns // 1000)).alias("issued_at"),
                lit(command).alias("command"),
            )
        )

    def version(self) -> int:
        """Return the number of appends so far, without running a Spark job."""
        return self.folder.count("filed-")

    def read(self) -> DataFrame:
        """Read all commands, dropping duplicates."""
        return STORE_COMMANDS.read_below(self.folder.create()).distinct()
