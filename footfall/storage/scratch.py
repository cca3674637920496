"""Temporary storage under the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Hashable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from footfall.session import is_local
from footfall.storage.folder import Folder, OwnedFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Required for long-running jobs."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty shared folder, deleted on scope exit or, if unscoped, on application exit."""
    folder = shared_root(spark).new_child(f"footfall-{purpose}")
    exit_stack = _scope.get()
    if exit_stack is None:
        folder.remove_at_exit()
    else:
        exit_stack.callback(folder.remove)
    return folder


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Checkpoint ``df`` to Parquet to compute it once and truncate its lineage.

    The result survives executor loss, gives the optimiser accurate size statistics and supports
    column pruning. ``options`` are passed to the Parquet writer.
    """
    folder = create_scratch_folder(df.sparkSession, "step")
    df.write.options(**(options or {})).mode("append").parquet(folder.path)
    return folder.read(df.schema)


class VersionedCache:
    """A materialized result of ``compute()``, refreshed only when ``version()`` changes."""

    def __init__(
        self, compute: Callable[[], DataFrame], version: Callable[[], Hashable]
    ) -> None:
        self._compute = compute
        self._version = version
        self._copied: tuple[Hashable, OwnedFolder, DataFrame] | None = None

    def read(self) -> DataFrame:
        """Return the cached result, refreshing it if stale. It stays valid until the next call."""
        version = self._version()
        if self._copied is None or self._copied[0] != version:
            df = self._compute()
            folder = shared_root(df.sparkSession).new_child("footfall-copy")
            folder.remove_at_exit()
            df.write.mode("append").parquet(folder.path)
            if self._copied is not None:
                self._copied[1].remove()
            self._copied = version, folder, folder.read(df.schema)
        return self._copied[2]
