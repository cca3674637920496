"""A persistent table of all sessions, maintained incrementally from daily loads."""

from collections import defaultdict
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    lit,
    log2,
    signum,
    struct,
    timestamp_millis,
    when,
)

from footfall.functions.epoch import period_index, to_epoch_ms
from footfall.operators.clicks import visits_to_clicks
from footfall.operators.sessions import merge_spans, session_pieces
from footfall.settings import DAY_MS, DEFAULTS, Settings
from footfall.storage.folder import Folder
from footfall.storage.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from footfall.storage.scratch import create_scratch_folder, scratch_scope

_EPOCH = date(1970, 1, 1)


def _build_overlap_filters(
    partial_sessions: DataFrame, gap_ms: int
) -> dict[int, Column]:
    """Build a filter per load, oldest first, that matches every stored session it could merge with.

    With a single time range, one timestamp from an unset clock would widen the scan to the entire
    history. Partial sessions are therefore bucketed by age on a log scale, which gives at most
    sixty ranges per load.
    """
    age_days = col("day") - period_index("t_in", DAY_MS)
    ranges = partial_sessions.groupBy(
        "day", signum(age_days) * ceil(log2(F.abs(age_days) + 1))
    ).agg(
        (F.min("t_in") - gap_ms).alias("first"), (F.max("t_out") + gap_ms).alias("last")
    )
    conditions_by_day = defaultdict(list)
    for day, start_ms, end_ms in sorted(
        ranges.select("day", "first", "last").collect()
    ):
        conditions_by_day[day].append(
            (col("t_out") >= start_ms) & (col("t_in") <= end_ms)
        )
    return {
        day: reduce(or_, conditions) for day, conditions in conditions_by_day.items()
    }


class SessionTable:
    """A table of sessions that late-arriving visits can extend or merge, with no lateness limit.

    A load contains the visits received on one UTC date. It is committed atomically with its date,
    so completed loads are skipped and an interrupted run resumes at the first pending load.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS) -> None:
        self.settings = settings
        # Keying on both session bounds lets time filters push down to the files of every version.
        self.table = KeyedTable(
            folder,
            "user_id bigint, t_in bigint, t_out bigint, visits bigint, "
            "first_load date, last_load date",
            key=["user_id", "t_in", "t_out"],
            sort_by=["t_in"],
        )

    def unfinished(self, visits: DataFrame) -> DataFrame:
        """Return the visits received after the last completed load, using predicate pushdown."""
        last_loaded_day = self.table.position()
        if last_loaded_day is None:
            return visits
        return visits.filter(
            col("received_at") >= timestamp_millis(lit((last_loaded_day + 1) * DAY_MS))
        )

    def load(self, visits: DataFrame) -> list[date]:
        """Apply the pending loads in ``visits``, oldest first, and return their dates.

        ``visits`` must contain complete days. It is read once and staged as partial sessions.
        """
        day_col = period_index(to_epoch_ms("received_at"), DAY_MS).alias("day")
        clicks = visits_to_clicks(self.unfinished(visits), day_col)
        partial_sessions = session_pieces(clicks, self.settings.gap_ms, "day").drop(
            "stretch"
        )
        with scratch_scope():
            staging_dir = create_scratch_folder(visits.sparkSession, "loads") / "pieces"
            staging_dir.publish(partial_sessions.hint("rebalance", "day"), ["day"])
            overlap_filters = _build_overlap_filters(
                staging_dir.read(partial_sessions.schema), self.settings.gap_ms
            )
            for day, overlap_filter in overlap_filters.items():
                batch = (staging_dir / f"day={day}").read(
                    partial_sessions.drop("day").schema
                )
                load_date = date_from_unix_date(lit(day))
                batch = batch.withColumns(
                    {"first_load": load_date, "last_load": load_date}
                )
                self.table.upsert(self._changes(batch, overlap_filter), position=day)
        return [_EPOCH + timedelta(days=day) for day in overlap_filters]

    def _changes(
        self, partial_sessions: DataFrame, overlap_filter: Column
    ) -> DataFrame:
        """Return new and extended sessions, plus tombstones for the stored ones they replace."""
        existing = (
            self.table.read()
            .filter(overlap_filter)
            .join(partial_sessions, "user_id", "semi")
        )
        combined = existing.withColumn("is_new", lit(False)).unionByName(
            partial_sessions.withColumn("is_new", lit(True))
        )
        bounds = struct("t_in", "t_out")
        merged = merge_spans(
            combined,
            self.settings.gap_ms,
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            bool_or("is_new").alias("has_changed"),
            collect_list(when(~col("is_new"), bounds)).alias("absorbed"),
        )
        return (
            merged.filter("has_changed")
            .withColumn("key", explode(array_union(array(bounds), "absorbed")))
            .withColumn(TOMBSTONE_COLUMN, col("key") != bounds)
            .select(
                "user_id",
                "key.*",
                "visits",
                "first_load",
                "last_load",
                TOMBSTONE_COLUMN,
            )
        )
