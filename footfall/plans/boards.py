"""Leaderboard queries and batch maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import maintenance
from footfall.jobs.dashboard import Dashboard
from footfall.operators import boards
from footfall.operators.board_history import compute_hourly_top_engagement
from footfall.operators.boards import BOTS, ENGAGEMENT, SESSION, VIEWERS, WINDOW
from footfall.operators.bots import get_flagged_windows, get_unblocked_sessions
from footfall.operators.clicks import visits_to_clicks
from footfall.operators.sessions import build_sessions
from footfall.operators.windows import tumbling_windows
from footfall.plans.inputs import (
    SPARSE_EVENT_SETTINGS,
    boards_by_user_id,
    create_empty_store,
    read_page_clicks,
)
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import (
    BOARD_ENTRIES,
    EVENTS,
    KNOWN_BOTS,
    STORE_COMMANDS,
    TOPIC_LINES,
)
from footfall.storage.scratch import create_scratch_folder


def viewer_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full viewer leaderboard: each user's click count in their latest window."""
    return boards.build_viewer_board(
        tumbling_windows(read_page_clicks(spark, data_dir), settings)
    )


def engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full engagement leaderboard: the duration of each user's latest session."""
    return boards.build_engagement_board(
        build_sessions(read_page_clicks(spark, data_dir), settings)
    )


def bot_last_seen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full bot leaderboard: each bot's last click time in its latest flagged window."""
    return boards.build_bot_board(
        get_flagged_windows(read_page_clicks(spark, data_dir), settings)
    )


def top_viewed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 10 users by click count in their latest window."""
    return boards.rank_board(viewer_count(spark, data_dir, settings), VIEWERS, settings)


def top_engaged(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 10 users by latest session duration."""
    return boards.rank_board(
        engagement(spark, data_dir, settings), ENGAGEMENT, settings
    )


def recent_bots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 10 bots that most recently exceeded the click threshold."""
    return boards.rank_board(bot_last_seen(spark, data_dir, settings), BOTS, settings)


def _top_engaged_after_blocking(clicks: DataFrame, settings: Settings) -> DataFrame:
    board = boards.build_engagement_board(get_unblocked_sessions(clicks, settings))
    return boards.rank_board(board, ENGAGEMENT, settings)


def unblocked_top_engaged(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 10 users by engagement after bot blocking (the page's main table)."""
    return _top_engaged_after_blocking(read_page_clicks(spark, data_dir), settings)


def events_top_engaged(
    spark: SparkSession, data_dir: str, settings: Settings = SPARSE_EVENT_SETTINGS
) -> DataFrame:
    """Return the top 10 users by engagement after bot blocking, from the sparse events table."""
    clicks = visits_to_clicks(EVENTS.read(spark, data_dir), time="ts")
    return _top_engaged_after_blocking(clicks, settings)


def epoch_top_viewed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 10 viewers per epoch (the leaderboard's two-minute TTL period)."""
    windows = tumbling_windows(read_page_clicks(spark, data_dir), settings)
    board = boards.build_viewer_board(
        boards.with_epoch(windows, WINDOW, settings), "epoch_start"
    )
    return boards.rank_board(board, VIEWERS, settings, ["epoch_start"])


def epoch_top_engaged(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 10 users by engagement per epoch (the leaderboard's two-minute TTL period)."""
    sessions = build_sessions(read_page_clicks(spark, data_dir), settings)
    board = boards.build_engagement_board(
        boards.with_epoch(sessions, SESSION, settings), "epoch_start"
    )
    return boards.rank_board(board, ENGAGEMENT, settings, ["epoch_start"])


def hourly_board_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return end-of-hour top 10 snapshots of an engagement leaderboard with no TTL."""
    return compute_hourly_top_engagement(
        build_sessions(read_page_clicks(spark, data_dir), settings), settings
    )


def dashboard_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the dashboard from the stored leaderboards and return its three rankings."""
    dashboard = Dashboard(create_scratch_folder(spark, "dashboard"), settings)
    dashboard.refresh(BOARD_ENTRIES.read(spark, data_dir))
    return dashboard.panels.read()


def backfill_boards_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the stored leaderboards from retained topic records in one batch and return them."""
    store = create_empty_store(spark)
    quarantine = create_scratch_folder(spark, "backfill") / "quarantine"
    store.put_scores(BOARD_ENTRIES.read(spark, data_dir))
    return maintenance.backfill(
        TOPIC_LINES.read(spark, data_dir), store, quarantine, settings
    )


def purge_bots_from_boards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Delete bots from the viewer and engagement leaderboards and return all leaderboards."""
    store = create_empty_store(spark)
    store.put_scores(BOARD_ENTRIES.read(spark, data_dir))
    store.put_flags(KNOWN_BOTS.read(spark, data_dir))
    maintenance.purge_bots(read_page_clicks(spark, data_dir), store, settings)
    return store.boards()


def expire_boards_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the viewer and engagement leaderboards between producer-triggered resets."""
    clicks = read_page_clicks(spark, data_dir)
    commands = STORE_COMMANDS.read(spark, data_dir)
    history = create_scratch_folder(spark, "board-lives")
    return maintenance.replay_expiry(
        clicks, commands, create_empty_store(spark), history, settings
    )


def reset_store_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the final leaderboards when every producer restart flushes the store."""
    store = create_empty_store(spark)
    commands = STORE_COMMANDS.read(spark, data_dir)
    maintenance.replay_flushes(
        read_page_clicks(spark, data_dir), commands, store, settings
    )
    return boards_by_user_id(store)
