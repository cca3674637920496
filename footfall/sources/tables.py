"""Input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.storage.folder import Folder


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as the file or directory ``NAME.parquet`` in a data directory."""

    name: str
    schema: str

    def locate(self, spark: SparkSession, data_dir: str) -> Folder:
        """Return the table's location under ``data_dir``."""
        return Folder(spark, f"{data_dir}/{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.locate(spark, data_dir).read(self.schema)

    def read_below(self, source: Folder) -> DataFrame:
        """Read a single file, or recursively read all files under a directory."""
        reader = source.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(source.path)

    def stream(self, source: Folder, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream a single file, or recursively stream files as they appear under a directory."""
        reader = source.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # The file stream source only accepts directories and globs, so pass a file as a glob.
        path = (
            f"{source.parent.path}/{{{source.name}}}"
            if source.is_file()
            else source.path
        )
        return reader.parquet(path)


TOPIC_LINES = Table(
    "topic_lines",
    "log_offset bigint, partition_no int, msg_key string, line string, appended_at timestamp",
)
PAGE_VISITS = Table(
    "page_visits", "user_id bigint, visited_at timestamp, received_at timestamp"
)
SESSION_PIECES = Table(
    "session_pieces", "user_key string, t_in bigint, t_out bigint, visits int"
)
KNOWN_BOTS = Table("known_bots", "user_key string, flag string")
BOARD_ENTRIES = Table("board_entries", "user_key string, board string, score double")
USER_LABELS = Table("user_labels", "user_id bigint, is_bot boolean")
STORE_COMMANDS = Table(
    "store_commands", "command_id bigint, issued_at timestamp, command string"
)
ID_COHORTS = Table(
    "id_cohorts",
    "cohort string, id_lo bigint, id_hi bigint, visits_per_user int, users_per_window int",
)
# The files store ``ts`` without a time zone. Declaring it as ``timestamp`` reads it as UTC.
EVENTS = Table(
    "events", "event_id bigint, ts timestamp, user_id bigint, event_type string"
)
