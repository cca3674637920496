"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Object stores that rename a folder file by file, which could expose partial data to readers.
_NON_ATOMIC_RENAME_SCHEMES = {
    "cos",
    "cosn",
    "gs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
}


class Folder:
    """A Hadoop path wrapper for the file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    @property
    def scheme(self) -> str:
        """The URI scheme of the file system, such as 'hdfs' or 'file'."""
        return self._files.getUri().getScheme()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size_bytes(self) -> int:
        """Return the total size of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        statuses = self._files.globStatus(self._path.suffix(f"/{prefix}*")) or []
        return sorted(status.getPath().getName() for status in statuses)

    def count(self, prefix: str = "") -> int:
        """Count the entries that start with ``prefix``."""
        return len(self._files.globStatus(self._path.suffix(f"/{prefix}*")) or [])

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def move_to(self, target: Folder) -> None:
        """Atomically rename this folder. Fails if the target already exists."""
        self._require_atomic_rename()
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet table at this path."""
        return self.spark.read.schema(schema).parquet(self.path)

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> OwnedFolder:
        """Atomically write ``df`` as a new Parquet table.

        Files are written to a hidden sibling staging folder, which is then renamed. A failed write
        leaves no partial output visible to readers, and existing data is never overwritten.
        ``options`` are passed to the Parquet writer.
        """
        if self.exists():
            raise FileExistsError(self.path)
        with self.parent.draft() as staging:
            df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
                staging.path
            )
            staging.move_to(self)
        return OwnedFolder(self.spark, self.path)

    @contextmanager
    def draft(self) -> Iterator[OwnedFolder]:
        """Yield a hidden staging path in this folder, and delete anything left there on exit."""
        self._require_atomic_rename()
        staging = OwnedFolder(self.spark, f"{self.path}/_draft-{uuid.uuid4().hex}")
        try:
            yield staging
        finally:
            staging.remove()

    def new_child(self, prefix: str) -> OwnedFolder:
        """Create an empty subfolder with a unique name."""
        child = OwnedFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        child.create()
        return child

    def _require_atomic_rename(self) -> None:
        if self.scheme in _NON_ATOMIC_RENAME_SCHEMES:
            raise ValueError(
                f"{self.path} needs a file system that renames folders in one step"
            )


class OwnedFolder(Folder):
    """A folder created by the current run, and therefore safe to delete."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_child(self, name: str) -> None:
        """Delete a child entry if it exists."""
        OwnedFolder(self.spark, f"{self.path}/{name}").remove()

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._files.deleteOnExit(self._path)
