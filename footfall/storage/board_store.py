"""The dashboard's backing store: three leaderboards and the bot set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from footfall.operators.boards import BOTS, EXPIRING_BOARDS, get_latest_writes
from footfall.operators.bots import BOT_FLAG
from footfall.storage.call_log import CommandLog
from footfall.storage.folder import Folder
from footfall.storage.keyed_table import TOMBSTONE_COLUMN, KeyedTable

# Table names for the expiring boards, the persistent boards and the bot set.
EXPIRING = "expiring"
PERSISTENT = "lasting"
BOT_SET = "bot_set"

_SCHEMA = "board string, user_key string, score double, flag string, written_ms bigint"
_FIRST_RUN = f"run={0:09d}"


def _table_for_board() -> Column:
    return when(col("board").isin(*EXPIRING_BOARDS), EXPIRING).otherwise(PERSISTENT)


class BoardStore:
    """A store split into three keyed tables, so each can be read or cleared independently.

    The tables live in one directory per *run*, the period between two resets. A reset only creates
    the next directory, which empties all tables atomically and retains earlier runs as history.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.calls = CommandLog(folder / "calls")
        self._tables: dict[tuple[str, str], KeyedTable] = {}

    def table(self, name: str, run_index: int = -1) -> KeyedTable:
        """Return the named table for a run, defaulting to the current run."""
        return self._table(self._runs()[run_index], name)

    def entries(self) -> DataFrame:
        """Return all board entries (with a ``score``) and bot set members (with a ``flag``)."""
        members_df = self.table(BOT_SET).read().drop("written_ms")
        return self.boards().unionByName(members_df, allowMissingColumns=True)

    def boards(self, run_index: int = -1) -> DataFrame:
        """Return each entry's ``board``, ``user_key`` and ``score``, now or at the end of a run."""
        run = self._runs()[run_index]
        entries_df = (
            self._table(run, EXPIRING).read().union(self._table(run, PERSISTENT).read())
        )
        return entries_df.select("board", "user_key", "score")

    def bot_set(self) -> DataFrame:
        """Return the ``user_key`` and ``flag`` of each bot set member."""
        return self.table(BOT_SET).read().select("user_key", "flag")

    def bot_set_version(self) -> str:
        """Return a version that changes whenever the bot set does, without running a Spark job."""
        return self.table(BOT_SET).version()

    def run_count(self) -> int:
        """Return the number of runs, which is the number of resets plus one."""
        return len(self._runs())

    def applied_flushes(self) -> set[int]:
        """Return the IDs of the flush commands that have been applied."""
        return {int(run.partition("_")[2]) for run in self._runs() if "_" in run}

    def record(self, writes_df: DataFrame) -> None:
        """Upsert the writes from closed spans, also adding bot board users to the bot set."""
        target_tables = when(col("board") == BOTS, lit([PERSISTENT, BOT_SET]))
        is_bot_set = col("table") == BOT_SET
        self._apply(
            get_latest_writes(writes_df)
            .withColumn(
                "table", explode(target_tables.otherwise(array(_table_for_board())))
            )
            .withColumns(
                {
                    "board": when(is_bot_set, BOT_SET).otherwise(col("board")),
                    "score": when(~is_bot_set, col("score")),
                    "flag": when(is_bot_set, BOT_FLAG),
                }
            )
        )

    def put_scores(self, df: DataFrame) -> None:
        """Upsert board entries."""
        self._apply(
            df.select("board", "user_key", "score", _table_for_board().alias("table"))
        )

    def put_flags(self, df: DataFrame) -> None:
        """Upsert bot set members."""
        routing_cols = {"board": lit(BOT_SET), "table": lit(BOT_SET)}
        self._apply(df.select("user_key", "flag").withColumns(routing_cols))

    def delete(self, df: DataFrame) -> None:
        """Delete board entries by ``board`` and ``user_key``."""
        keys_df = df.select("board", "user_key", _table_for_board().alias("table"))
        self._apply(keys_df, deleted=True)

    def expire(self, at_ms: int | None = None) -> None:
        """Clear the viewer and engagement boards; the bot board and the bot set never expire.

        If ``at_ms`` is given, entries written at or after that event time are retained.
        """
        if at_ms is None:
            self.table(EXPIRING).clear()
        else:
            self.table(EXPIRING).retain(col("written_ms") >= at_ms)

    def reset(self, command_id: int | None = None) -> None:
        """Atomically clear all boards and the bot set, recording the triggering command's ID."""
        suffix = "" if command_id is None else f"_{command_id}"
        (self.folder / f"run={self.run_count():09d}{suffix}").create()

    def _runs(self) -> list[str]:
        return sorted({_FIRST_RUN, *self.folder.names("run=")})

    def _table(self, run: str, name: str) -> KeyedTable:
        if (run, name) not in self._tables:
            table = KeyedTable(
                self.folder / f"{run}/{name}", _SCHEMA, ["board", "user_key"]
            )
            self._tables.setdefault((run, name), table)
        return self._tables[run, name]

    def _apply(self, df: DataFrame, deleted: bool = False) -> None:
        """Write the changes for all tables in one job. Unchanged tables get no commit."""
        run = self._runs()[-1]
        tables = {
            name: self._table(run, name) for name in (EXPIRING, PERSISTENT, BOT_SET)
        }
        aligned_cols = [
            (df[field.name] if field.name in df.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in tables[BOT_SET].schema
        ]
        changes_df = df.select(
            *aligned_cols, lit(deleted).alias(TOMBSTONE_COLUMN), "table"
        )
        with self.folder.draft() as staging_dir:
            changes_df.write.partitionBy("table").parquet(staging_dir.path)
            for partition in staging_dir.names("table="):
                tables[partition.removeprefix("table=")].adopt(staging_dir / partition)
