"""Serving tables for the dashboard page."""

import threading
import time
from collections.abc import Callable, Iterator
from concurrent import futures
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from footfall.operators.boards import BOTS, ENGAGEMENT, PANELS, board_sort_order, panels
from footfall.operators.ordering import top_n_per_group
from footfall.settings import DEFAULTS, Settings
from footfall.storage.board_store import EXPIRING, PERSISTENT, BoardStore
from footfall.storage.folder import Folder
from footfall.storage.keyed_table import TOMBSTONE_COLUMN, KeyedTable

REFRESH_SECONDS = 2

# The column headings of the two tables on the page.
HEADINGS = {
    PANELS[BOTS]: ("Bot ID", "Blocked at"),
    PANELS[ENGAGEMENT]: ("User ID", "Session Time"),
}


@contextmanager
def in_background(
    spark: SparkSession, tick: Callable[[], object], seconds: float
) -> Iterator[Callable[[], None]]:
    """Call ``tick`` periodically on a background thread while the context is open.

    Yields a function that re-raises any exception from that thread.
    """
    stop = threading.Event()
    with futures.ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inheritable_thread_target(spark)(repeat), tick, seconds, stop
        )
        try:
            yield lambda: future.result() if future.done() else None
        finally:
            stop.set()
        future.result()


def repeat(tick: Callable[[], object], seconds: float, stop: threading.Event) -> None:
    """Call ``tick`` immediately, then at a fixed interval until ``stop`` is set."""
    while True:
        start_time = time.monotonic()
        tick()
        if stop.wait(max(0, seconds - (time.monotonic() - start_time))):
            return


class _TopNCache:
    """In-memory cache of the ``top_n`` entries of each displayed leaderboard in one table."""

    def __init__(self, top_n: int) -> None:
        self.top_n = top_n
        self.version: str | None = None
        self.entries: DataFrame | None = None

    def update(self, table: KeyedTable) -> None:
        """Refresh the cache from ``table``, incrementally when possible.

        Unless a cached entry was deleted or its score decreased, the new top N can be computed
        from the cached entries and the changed rows alone.
        """
        version = table.version()
        if version == self.version:
            return
        key_cols = ["board", "user_key"]
        changes = table.changes_after(self.version)
        if changes is None or self._has_fallen(changes):
            candidates = table.read()
        else:
            upserts = changes.filter(~col(TOMBSTONE_COLUMN)).select(*key_cols, "score")
            candidates = (
                self.entries.union(upserts)
                .groupBy(key_cols)
                .agg(F.max("score").alias("score"))
            )
        panel_entries = candidates.filter(col("board").isin(*PANELS)).select(
            *key_cols, "score"
        )
        top_entries = top_n_per_group(
            panel_entries, board_sort_order(), self.top_n, ["board"]
        ).drop("rank")
        self.entries = top_entries.sparkSession.createDataFrame(
            top_entries.toArrow(), top_entries.schema
        )
        self.version = version

    def _has_fallen(self, changes: DataFrame) -> bool:
        cached_entries = broadcast(self.entries.withColumnRenamed("score", "before"))
        changed = changes.join(cached_entries, ["board", "user_key"])
        return not changed.filter(
            col(TOMBSTONE_COLUMN) | (col("score") < col("before"))
        ).isEmpty()


class Dashboard:
    """Publishes all leaderboard rankings to ``panels`` and the page's tables to ``tables``."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS) -> None:
        self.settings = settings
        self.panels = KeyedTable(
            folder / "panels",
            "panel string, rank int, name string, description string",
            key=["panel", "rank"],
        )
        self.tables = {
            panel: KeyedTable(
                folder / panel,
                f"rank int, `{id_col}` string, `{value_col}` string",
                key=["rank"],
            )
            for panel, (id_col, value_col) in HEADINGS.items()
        }
        self._leaders = {
            name: _TopNCache(settings.top_n) for name in (EXPIRING, PERSISTENT)
        }
        self._shown: list[str | None] = []

    def is_current(self, store: BoardStore) -> bool:
        """Return whether the published tables are up to date, without triggering a Spark job."""
        return self._shown == [store.table(name).version() for name in self._leaders]

    def update(self, store: BoardStore) -> bool:
        """Refresh if the store has changed, and return whether it had. The store is only read."""
        if self.is_current(store):
            return False
        for name, cache in self._leaders.items():
            cache.update(store.table(name))
        self.refresh(
            self._leaders[EXPIRING].entries.union(self._leaders[PERSISTENT].entries)
        )
        self._shown = [cache.version for cache in self._leaders.values()]
        return True

    def refresh(self, boards: DataFrame) -> None:
        """Rank the leaderboards once and overwrite every table."""
        self.panels.replace(panels(boards, self.settings))
        ranked = self.panels.read()
        for panel, table in self.tables.items():
            panel_rows = ranked.filter(col("panel") == panel).drop("panel")
            table.replace(panel_rows.toDF(*table.schema.names))
