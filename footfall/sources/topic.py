"""The click topic, backed by Kafka or by a directory that emulates it."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, monotonically_increasing_id

from footfall.sources.tables import TOPIC_LINES
from footfall.storage.batch_table import BatchTable
from footfall.storage.folder import Folder

KAFKA_SCHEME = "kafka://"
# How long the Kafka producer waits to batch records into one request.
LINGER_MS = 200


@dataclass(frozen=True)
class FolderTopic:
    """A single-producer topic backed by Parquet files."""

    folder: Folder

    def create(self) -> None:
        """Create the directory so that a consumer can start before any records are produced."""
        self.folder.create()

    def read(self) -> DataFrame:
        """Read all retained records."""
        return TOPIC_LINES.read_below(self.folder)

    def stream(self) -> DataFrame:
        """Stream all retained records, followed by new ones."""
        return TOPIC_LINES.stream(self.folder)

    def send(self, df: DataFrame, batch_id: int, order_by: Sequence[str] = ()) -> None:
        """Append a batch of keyed lines exactly once, with one subdirectory per partition.

        Offsets are not contiguous. They exceed those of earlier batches and increase with the
        ``order_by`` columns. Both range partitioning and rebalancing spread a skewed partition
        across tasks. If ``order_by`` is set, ``df`` must be file-backed so that task retries
        read it deterministically.
        """
        table = BatchTable(self.folder, f"{TOPIC_LINES.schema}, part int", ["part"])
        if table.has(batch_id):
            return
        df = df.withColumn("part", col("partition_no"))
        if order_by:
            sort_cols = ["part", *order_by, "tie"]
            df = df.withColumn("tie", monotonically_increasing_id())
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        else:
            df = df.hint("rebalance", "part")
        offset = monotonically_increasing_id() + self._next_offset(table, batch_id)
        metadata_cols = {"log_offset": offset, "appended_at": current_timestamp()}
        table.append(df.withColumns(metadata_cols), batch_id)

    @staticmethod
    def _next_offset(table: BatchTable, batch_id: int) -> int:
        for prev_batch_id in reversed(range(batch_id)):
            if table.has(prev_batch_id):
                max_offset = (
                    table.read_batch(prev_batch_id).agg(F.max("log_offset")).first()[0]
                )
                if max_offset is not None:
                    return max_offset + 1
        return 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def create(self) -> None:
        """Do nothing, as Kafka topics are provisioned on the brokers."""

    def read(self) -> DataFrame:
        """Read all retained records."""
        return from_kafka(self.spark.read.load(format="kafka", **self.source_options))

    def stream(self) -> DataFrame:
        """Stream all retained records, followed by new ones."""
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.source_options)
        )

    def send(self, df: DataFrame, batch_id: int, order_by: Sequence[str] = ()) -> None:
        """Produce a batch of keyed lines at least once. A retry after a failure may duplicate it.

        The brokers assign offsets, so ``order_by`` only guarantees ordering within a task.
        """
        if order_by:
            df = df.sortWithinPartitions(*order_by)
        to_kafka(df).write.save(format="kafka", **self.sink_options)

    @property
    def source_options(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
        } | self._shared_options

    @property
    def sink_options(self) -> dict[str, str]:
        return {
            "topic": self.name,
            "kafka.linger.ms": str(LINGER_MS),
        } | self._shared_options

    @property
    def _shared_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | self.options


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return the topic at ``kafka://host:port[,host:port]/name`` or at a file system path.

    Extra Kafka connector options go in the query string, e.g. ``?maxOffsetsPerTrigger=1000000``.
    """
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(Folder(spark, location))
    address, _, query_string = location.removeprefix(KAFKA_SCHEME).partition("?")
    servers, _, topic_name = address.partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/name, not {location}")
    return KafkaTopic(spark, servers, topic_name, dict(parse_qsl(query_string)))


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename and decode the columns of Spark's Kafka source."""
    return df.select(
        col("offset").alias("log_offset"),
        col("partition").alias("partition_no"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("line"),
        col("timestamp").alias("appended_at"),
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Map keyed lines to the columns expected by Spark's Kafka sink."""
    return df.select("partition_no", "msg_key", "line").toDF(
        "partition", "key", "value"
    )
