"""Streaming query setup: sinks, checkpoints, triggers and state store options."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from footfall.session import default_options, is_local
from footfall.storage.folder import Folder
from footfall.storage.scratch import scratch_scope
from footfall.streaming.group import QueryGroup

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_MIN_CLUSTER_PARTITIONS = 200

STATE_OPTIONS = {
    # Keep state off-heap and upload only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Looking up a user's sessions scans every tombstone up to the next open session, and a backlog
    # deletes nearly all keys. Compaction removes tombstones, but runs only with a snapshot.
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
    # Merge clicks into sessions before the shuffle to reduce skew from hot user keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Concurrent writers let a task skip the sort when it writes to only a few output partitions.
WRITE_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
MOUNTED_FOLDER_OPTIONS = {
    # Hadoop's local file system already writes a checksum alongside every file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # The default manager would spawn subprocesses for every file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_stream_options(folder: Folder) -> dict[str, str]:
    """Return default options for a job stored in ``folder``. Session settings take precedence."""
    # Spark never coalesces state partitions, and commits each one in every micro-batch.
    cores = folder.spark.sparkContext.defaultParallelism
    num_partitions = (
        cores if is_local(folder.spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    )
    options = (
        STATE_OPTIONS
        | WRITE_OPTIONS
        | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
    return options | MOUNTED_FOLDER_OPTIONS if folder.scheme == "file" else options


def start_queries(
    sinks: Mapping[str, DataStreamWriter],
    folder: Folder,
    group: QueryGroup,
    trigger_interval: str | None,
) -> None:
    """Start each query with ``trigger_interval`` (e.g. '2 seconds'), or availableNow if None."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    with default_options(folder.spark, get_stream_options(folder)):
        for name, sink in sinks.items():
            writer = sink.queryName(f"{name} in {folder.path}").trigger(**trigger)
            group.add(
                writer.start(checkpointLocation=f"{folder.path}/checkpoints/{name}")
            )


def parquet_sink(stream: DataFrame, table_dir: Folder) -> DataStreamWriter:
    """Build a Parquet append sink. Spark's file metadata log provides exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", table_dir.path)


def batch_sink(
    stream: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` sink that calls ``handler`` and cleans up its scratch folders."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)
