"""Append-only tables for ``foreachBatch`` sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from footfall.storage.folder import Folder, OwnedFolder


class BatchTable:
    """A Parquet table with one ``batch=N`` partition per micro-batch.

    After a failure, Spark retries the last micro-batch with the same batch ID. Its partition is
    either missing or complete at that point, so every row is written exactly once.
    """

    def __init__(
        self, folder: Folder, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.folder = folder.create()
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by

    def has(self, batch_id: int) -> bool:
        """Return whether a micro-batch has been committed."""
        return self._batch(batch_id).exists()

    def append(self, df: DataFrame, batch_id: int) -> OwnedFolder | None:
        """Write a micro-batch to a new partition, unless it has already been committed."""
        return None if self.has(batch_id) else self._write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than ``before``."""
        df = self.folder.read(StructType(list(self.schema)).add("batch", "long"))
        if before is not None:
            df = df.filter(col("batch") < before)
        return df.select(*self.schema.names)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one micro-batch, returning an empty DataFrame if it has not been committed."""
        if not self.has(batch_id):
            return create_empty_df(self.folder, self.schema)
        return self._batch(batch_id).read(self.schema).select(*self.schema.names)

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def _write(self, df: DataFrame, batch_id: int) -> OwnedFolder:
        return self._batch(batch_id).publish(df.to(self.schema), self.partition_by)


class BatchStateTable(BatchTable):
    """State carried over from one micro-batch to the next.

    Only the latest two batches can still be needed, so older ones written by this run are deleted.
    """

    def __init__(
        self, folder: Folder, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        super().__init__(folder, schema, partition_by)
        self._written: list[OwnedFolder] = []

    def _write(self, df: DataFrame, batch_id: int) -> OwnedFolder:
        self._written.append(super()._write(df, batch_id))
        if len(self._written) > 2:
            self._written.pop(0).remove()
        return self._written[-1]


def create_empty_df(folder: Folder, schema: StructType) -> DataFrame:
    """Create an empty DataFrame, using ``limit(0)`` so that the optimizer knows it is empty."""
    return folder.spark.createDataFrame([], schema).limit(0)
