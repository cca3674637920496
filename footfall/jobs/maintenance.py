"""Idempotent batch jobs that maintain the leaderboard store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.operators.boards import (
    EXPIRING_BOARDS,
    build_leaderboard_updates,
    survives_expiry,
    build_windows_and_sessions,
    with_upsert_outcome,
)
from footfall.operators.bots import detect_bots, get_blocked_keys
from footfall.operators.clicks import lines_to_clicks, filter_malformed
from footfall.operators.expiry import (
    get_board_epoch_snapshots,
    get_clear_times,
    last_flush_ms,
    summarize_board_epochs,
)
from footfall.settings import DEFAULTS, Settings
from footfall.storage.board_store import BoardStore
from footfall.storage.folder import Folder
from footfall.storage.keyed_table import KeyedTable
from footfall.storage.scratch import materialize


def _writes(clicks: DataFrame, settings: Settings) -> DataFrame:
    return build_leaderboard_updates(
        build_windows_and_sessions(clicks, settings), settings
    )


def backfill(
    lines: DataFrame,
    store: BoardStore,
    quarantine: Folder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the scores of retained topic lines into the store, treating every span as closed.

    Malformed lines are written to a new table at ``quarantine``. Returns the leaderboards with
    each row's upsert ``outcome``.
    """
    quarantine.publish(filter_malformed(lines))
    previous_boards = store.boards()
    store.record(_writes(lines_to_clicks(lines), settings))
    return with_upsert_outcome(
        previous_boards, store.boards(), ["board", "user_key"], "score"
    )


def extend_bot_set(
    clicks: DataFrame, store: BoardStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert bots detected in ``clicks`` and return the bot set with each row's ``outcome``."""
    previous_bot_set = store.bot_set()
    store.put_flags(detect_bots(clicks, settings))
    return with_upsert_outcome(previous_bot_set, store.bot_set(), ["user_key"], "flag")


def purge_bots(
    clicks: DataFrame, store: BoardStore, settings: Settings = DEFAULTS
) -> None:
    """Delete known bots and bots in ``clicks`` from the viewer and engagement leaderboards."""
    bot_keys = get_blocked_keys(
        store.bot_set().unionByName(detect_bots(clicks, settings))
    )
    expiring_boards = store.boards().filter(col("board").isin(*EXPIRING_BOARDS))
    store.delete(expiring_boards.join(bot_keys, "user_key", "semi"))


def replay_flushes(
    clicks: DataFrame,
    commands: DataFrame,
    store: BoardStore,
    settings: Settings = DEFAULTS,
) -> None:
    """Replay ``clicks`` and the flushes in ``commands`` into the store.

    A flush clears the store but not open spans, which keep their earlier clicks and emit updates
    later. Updates written before the last flush would be cleared, so they are skipped.
    """
    updates = _writes(clicks, settings)
    flushed_ms = last_flush_ms(commands)
    if flushed_ms is not None:
        store.reset()
        updates = updates.filter(col("written_ms") >= flushed_ms)
    store.record(updates)


def replay_expiry(
    clicks: DataFrame,
    commands: DataFrame,
    store: BoardStore,
    history: Folder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay ``clicks`` and ``commands`` to bring the expiring leaderboards to their final state.

    A snapshot from before each clear is upserted into the keyed table at ``history``. Returns a
    summary of that table.
    """
    updates = materialize(_writes(clicks, settings))
    clear_times = materialize(get_clear_times(commands, settings))
    snapshot_table = KeyedTable(
        history,
        "board string, cleared_ms bigint, user_key string, score bigint",
        key=["board", "cleared_ms", "user_key"],
        partition_by=["board"],
    )
    snapshot_table.upsert(get_board_epoch_snapshots(updates, clear_times))
    last_cleared_ms = clear_times.agg(F.max("cleared_ms")).first()[0]
    if last_cleared_ms is not None:
        store.expire(last_cleared_ms)
        updates = updates.filter(survives_expiry(last_cleared_ms))
    store.record(updates)
    return summarize_board_epochs(snapshot_table.read())
