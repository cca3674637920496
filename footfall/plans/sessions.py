"""Queries on sessions and in-session user activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from footfall.functions.epoch import period_index, to_epoch_ms
from footfall.jobs.archive import RETENTION_DAYS, ClickArchive
from footfall.jobs.session_table import SessionTable
from footfall.operators import engagement, history, journeys
from footfall.operators.bots import get_human_sessions
from footfall.operators.clicks import visits_to_clicks
from footfall.operators.rhythm import compute_click_gap_stats
from footfall.operators.sessions import merge_partial_sessions, build_sessions
from footfall.operators.tuning import compare_gaps
from footfall.plans.inputs import SPARSE_EVENT_SETTINGS, read_page_clicks
from footfall.settings import DAY_MS, DEFAULTS, Settings
from footfall.sources.tables import EVENTS, PAGE_VISITS, SESSION_PIECES
from footfall.storage.scratch import create_scratch_folder


def session_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Persist and return all sessions with their start, end, duration and visit count."""
    summary_df = build_sessions(read_page_clicks(spark, data_dir), settings).select(
        "user_id", "t_in", "t_out", "duration_ms", "visits"
    )
    return (
        (create_scratch_folder(spark, "summary") / "sessions")
        .publish(summary_df)
        .read(summary_df.schema)
    )


def daily_session_upsert_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert daily loads into the session table; late visits extend or merge existing sessions."""
    session_table = SessionTable(create_scratch_folder(spark, "sessions"), settings)
    session_table.load(PAGE_VISITS.read(spark, data_dir))
    return session_table.table.read()


def archive_clicks_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Retain a week of raw clicks, roll up older ones into complete sessions, and return both."""
    folder = create_scratch_folder(spark, "clicks")
    visits_df = PAGE_VISITS.read(spark, data_dir)
    click_archive = ClickArchive(folder / "clicks", folder / "archive", settings)
    clicks_df = visits_to_clicks(
        visits_df, period_index(to_epoch_ms("received_at"), DAY_MS).alias("day")
    )
    click_archive.add(clicks_df)
    latest_day = clicks_df.agg(F.max("day")).first()[0]
    if latest_day is not None:
        click_archive.archive(latest_day - RETENTION_DAYS + 1)
    return click_archive.records()


def merge_session_pieces(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge partial sessions from multiple workers into complete sessions."""
    partials_df = SESSION_PIECES.read(spark, data_dir).withColumnRenamed(
        "user_key", "user_id"
    )
    return merge_partial_sessions(partials_df, settings).withColumnRenamed(
        "user_id", "user_key"
    )


def session_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each session with metrics from the user's previous sessions."""
    return history.with_session_history(
        build_sessions(read_page_clicks(spark, data_dir), settings)
    )


def trailing_day_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the user's activity over the 24 hours before each session started."""
    return history.compute_trailing_activity(
        read_page_clicks(spark, data_dir), settings
    )


def visits_in_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each visit with its session and its sequence number within that session."""
    return history.sessionize_clicks(read_page_clicks(spark, data_dir), settings)


def user_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one behaviour profile per user for personalisation."""
    return history.build_user_profiles(read_page_clicks(spark, data_dir), settings)


def click_gap_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-user click gap statistics to detect steady crawlers below the bot threshold."""
    return compute_click_gap_stats(read_page_clicks(spark, data_dir), settings)


def daily_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily users, new users, bounce rate and session durations, excluding bots."""
    return engagement.engagement_by_day(
        get_human_sessions(read_page_clicks(spark, data_dir), settings)
    )


def retention_by_first_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute day-N retention by first visit date, excluding bots."""
    return engagement.compute_retention(
        get_human_sessions(read_page_clicks(spark, data_dir), settings)
    )


def longest_sessions_per_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each day's longest human sessions; the leaderboard only keeps each user's latest."""
    sessions_df = get_human_sessions(read_page_clicks(spark, data_dir), settings)
    return engagement.longest_sessions_by_day(sessions_df, settings)


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and durations across several inactivity gaps."""
    return compare_gaps(read_page_clicks(spark, data_dir))


def events_session_actions(
    spark: SparkSession, data_dir: str, settings: Settings = SPARSE_EVENT_SETTINGS
) -> DataFrame:
    """Aggregate generic events by session and action, counting prior sessions with that action."""
    action = coalesce("event_type", lit("unknown")).alias("action")
    clicks_df = visits_to_clicks(EVENTS.read(spark, data_dir), action, time="ts")
    return history.aggregate_session_actions(clicks_df, settings)


def events_session_funnel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPARSE_EVENT_SETTINGS,
    actions: Sequence[str] = journeys.PURCHASE_FUNNEL,
) -> DataFrame:
    """Compute a daily session funnel from generic events (by default view, click, purchase)."""
    action = col("event_type").alias("action")
    clicks_df = visits_to_clicks(EVENTS.read(spark, data_dir), action, time="ts")
    return journeys.compute_funnel(clicks_df, settings, actions)


def events_session_flows(
    spark: SparkSession, data_dir: str, settings: Settings = SPARSE_EVENT_SETTINGS
) -> DataFrame:
    """Compute session entries, action transitions and exits from generic events."""
    action = coalesce("event_type", lit("unknown")).alias("action")
    clicks_df = visits_to_clicks(
        EVENTS.read(spark, data_dir), "event_id", action, time="ts"
    )
    return journeys.compute_action_transitions(clicks_df, settings)
