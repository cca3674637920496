"""Tiered click storage: recent clicks stay raw, and older ones are rolled up into sessions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_date

from footfall.functions.epoch import utc_date
from footfall.operators.joins import lookup_join
from footfall.operators.sessions import build_sessions
from footfall.settings import DAY_MS, DEFAULTS, Settings
from footfall.storage.dated_table import ADDED, WHOLE, DatePartitionedTable
from footfall.storage.folder import Folder
from footfall.storage.scratch import materialize, scratch_scope

RETENTION_DAYS = 7

_SESSION_SCHEMA = "user_id bigint, t_in bigint, t_out bigint, visits bigint"


def to_epoch_day(day: date) -> int:
    """Convert a date to days since the Unix epoch."""
    return (day - date(1970, 1, 1)).days


class ClickArchive:
    """A click table partitioned by UTC date, plus an archive of rolled-up sessions.

    Each change to the two tables is committed atomically to a write-ahead journal, then moved into
    place. Every method first completes any interrupted change, so changes are applied exactly once.
    """

    def __init__(
        self, clicks: Folder, archive: Folder, settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        self.clicks = DatePartitionedTable(
            clicks, "user_id bigint, event_ms bigint, visit_date date", "visit_date"
        )
        self._archive = archive.create()
        self._journal = clicks / "_journal"
        self._own_changes: set[str] = set()

    def add(self, clicks: DataFrame) -> None:
        """Append clicks. A late click whose session is already archived starts a new session."""
        self._finish_change()
        dated_clicks = clicks.withColumn("visit_date", utc_date("event_ms"))
        with self._journal.draft() as change_dir:
            self.clicks.stage(
                dated_clicks.hint("rebalance", "visit_date"), change_dir / ADDED
            )
            self._commit(change_dir)

    def archive(self, cut_day: int) -> None:
        """Roll up each session that closed before ``cut_day`` (an epoch day) into a single row.

        Sessions that may continue past the cutoff keep their clicks. Later partitions are not read.
        """
        self._finish_change()
        partition_dates = self.clicks.folder.spark.createDataFrame(
            self.clicks.dates(), "string"
        )
        is_before_cutoff = unix_date(col("value").cast("date")) < cut_day
        dates = [
            row.value for row in partition_dates.filter(is_before_cutoff).collect()
        ]
        old_clicks = self.clicks.read(dates)
        with scratch_scope(), self._journal.draft() as change_dir:
            sessions = materialize(
                build_sessions(old_clicks, self.settings).drop(
                    "session_no", "duration_ms"
                )
            )
            is_closed = col("t_out") < cut_day * DAY_MS - self.settings.gap_ms
            if sessions.filter(is_closed).isEmpty():
                return
            open_sessions = sessions.filter(~is_closed).select("user_id", "t_in")
            in_open_session = col("event_ms") >= col("t_in")
            retained = lookup_join(old_clicks, open_sessions, ["user_id"]).filter(
                in_open_session
            )
            (change_dir / "sessions").publish(sessions.filter(is_closed))
            self.clicks.stage(
                retained.hint("rebalance", "visit_date"), change_dir / WHOLE, dates
            )
            self._commit(change_dir)

    def records(self) -> DataFrame:
        """Return all stored records as spans whose ``tier`` is 'session' or 'click'."""
        self._finish_change()
        archived = self._archive.read(_SESSION_SCHEMA).select(
            lit("session").alias("tier"), "user_id", "t_in", "t_out", "visits"
        )
        span_cols = [lit("click"), "user_id", "event_ms", "event_ms", lit(1)]
        return archived.union(self.clicks.read().select(span_cols))

    def _commit(self, change_dir: Folder) -> None:
        name = f"change-{self._journal.count('change-'):09d}"
        change_dir.move_to(self._journal / name)
        self._own_changes.add(name)
        self._finish_change()

    def _finish_change(self) -> None:
        change_id = self._journal.count("change-") - 1
        change_dir = self._journal / f"change-{change_id:09d}"
        if (change_dir / "sessions").exists():
            (change_dir / "sessions").move_to(self._archive / f"change={change_id}")
        for kind in (ADDED, WHOLE):
            self.clicks.adopt(
                change_dir / kind,
                change_id,
                kind,
                is_own=change_dir.name in self._own_changes,
            )
