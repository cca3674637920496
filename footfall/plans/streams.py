"""Queries that replay a stored table through a streaming job and return its final output."""

import time
from functools import reduce
from itertools import islice
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, date_from_unix_date, isnotnull, lit

from footfall.jobs.dashboard import Dashboard, in_background
from footfall.jobs.loop import LiveLoop, run_closed_loop
from footfall.operators.boards import BOTS, ENGAGEMENT, PANELS, SESSION, WINDOW, panels
from footfall.operators.bots import is_flagged
from footfall.operators.windows import tumbling_windows, window_start
from footfall.plans.inputs import boards_by_user_id, create_empty_store, replay_space
from footfall.settings import DEFAULTS, Settings
from footfall.sources import replay
from footfall.sources.tables import (
    BOARD_ENTRIES,
    KNOWN_BOTS,
    PAGE_VISITS,
    STORE_COMMANDS,
    TOPIC_LINES,
)
from footfall.sources.topic import FolderTopic
from footfall.storage.keyed_table import KeyedTable
from footfall.storage.scratch import materialize, create_scratch_folder
from footfall.streaming import feeds
from footfall.streaming.consumer import (
    LeaderboardConsumer,
    DailyLeaderboardJob,
    ExpiringLeaderboardJob,
    SharedStoreConsumer,
)
from footfall.streaming.guard import BotFilterJob, EarlyAlertJob
from footfall.streaming.job import StreamJob
from footfall.streaming.late import LateAwareSpanJob
from footfall.streaming.sender import CommandProducer
from footfall.streaming.slowest import PartitionAlignedCountJob
from footfall.streaming.totals import UserTotalsJob

Job = TypeVar("Job", bound=StreamJob)

# Replays run much faster than real time, so the dashboard polls the store more often.
_REPLAY_REFRESH_SECONDS = 0.05


def _run_on_visits(job: Job, data_dir: str) -> Job:
    source = PAGE_VISITS.locate(job.folder.spark, data_dir)
    with replay_space(source.spark) as staging_folder:
        return job.replay(
            replay.replay_visits_by_event_time(source, staging_folder, job.settings)
        )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return TOPIC_LINES.stream(TOPIC_LINES.locate(spark, data_dir))


def _run_on_lines(job: Job, data_dir: str) -> Job:
    return job.run(_lines(job.folder.spark, data_dir))


def stream_tumbling(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count clicks per user in one-minute tumbling windows, emitting each when it closes."""
    job = feeds.WindowCountJob(create_scratch_folder(spark, "windows"), settings)
    return _run_on_visits(job, data_dir).output()


def stream_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize visits, emitting each session once its inactivity gap has elapsed."""
    job = feeds.SessionizationJob(create_scratch_folder(spark, "sessions"), settings)
    return _run_on_visits(job, data_dir).output()


def stream_sliding_bots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect bursts on the topic, using sliding windows to catch those across minute boundaries."""
    return _run_on_lines(
        feeds.BurstDetectionJob(create_scratch_folder(spark, "floods"), settings),
        data_dir,
    ).output()


def stream_site_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute site-wide totals per closed one-minute window, deduplicating redelivered records."""
    return _run_on_lines(
        feeds.SiteRateJob(create_scratch_folder(spark, "rate"), settings), data_dir
    ).output()


def resume_after_stop_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stop and restart a job mid-stream, then return all closed windows and sessions."""
    initial_job = feeds.SpanArchiveJob(
        create_scratch_folder(spark, "archive"), settings
    )
    initial_job.replay(
        islice(initial_job.intake.deliveries(_lines(spark, data_dir), at_least=2), 1)
    )
    return _run_on_lines(
        feeds.SpanArchiveJob(initial_job.folder, settings), data_dir
    ).output()


def _replay_by_arrival(
    spark: SparkSession, data_dir: str, kind: str, settings: Settings
) -> DataFrame:
    folder = create_scratch_folder(spark, "late")
    source = PAGE_VISITS.locate(spark, data_dir)
    job = LateAwareSpanJob(folder, kind, settings)
    with replay_space(spark) as staging_folder:
        job.replay(replay.replay_visits_by_arrival_date(source, staging_folder))
    job.report_dropped()
    return job.emitted()


def stream_late_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate daily batches into windows, dropping late visits whose window has closed."""
    windows_df = _replay_by_arrival(spark, data_dir, WINDOW, settings)
    return windows_df.select(
        "user_id", window_start(settings, "t_in"), "t_in", "t_out", "visits"
    )


def stream_late_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize daily batches, keeping a late visit only if it merges into an open session."""
    sessions_df = _replay_by_arrival(spark, data_dir, SESSION, settings)
    return sessions_df.select("user_id", "t_in", "t_out", "visits")


def stream_user_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's closed-session totals and currently open session."""
    return _run_on_visits(
        UserTotalsJob(create_scratch_folder(spark, "totals"), settings), data_dir
    ).totals.read()


def stream_block_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count unblocked visits per user and minute, extending the blocklist as bots are detected."""
    folder = create_scratch_folder(spark, "filter")
    job = BotFilterJob(folder, lambda: KNOWN_BOTS.read(spark, data_dir), settings)
    return tumbling_windows(_run_on_visits(job, data_dir).passed(), settings).select(
        "user_id",
        "win_start",
        col("visits").alias("passed_visits"),
        is_flagged(settings).alias("starts_block"),
    )


def stream_early_bot_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit one alert per bot, on the first click that exceeds the threshold."""
    job = EarlyAlertJob(create_scratch_folder(spark, "alerts"), settings)
    return _run_on_visits(job, data_dir).alerts.read()


def stream_boards_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Consume the topic and return the final state of the three leaderboards and the bot set."""
    consumer = LeaderboardConsumer(
        create_scratch_folder(spark, "consumer"), create_empty_store(spark), settings
    )
    return _run_on_lines(consumer, data_dir).store.entries()


def stream_current_boards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return live leaderboards; all except ``bots`` expire every two minutes of event time."""
    job = ExpiringLeaderboardJob(
        create_scratch_folder(spark, "boards"), create_empty_store(spark), settings
    )
    return boards_by_user_id(_run_on_visits(job, data_dir).store)


def closed_loop_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the pipeline end to end, blocking bots at the source, and return the rankings."""
    visits_df = PAGE_VISITS.read(spark, data_dir)
    store = create_empty_store(spark)
    run_closed_loop(visits_df, create_scratch_folder(spark, "loop"), store, settings)
    return panels(store.boards(), settings)


def live_wall_clock_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a snapshot of the live dashboard after the last visit has been processed.

    The table is read as a single backlog, so new blocks apply every ``feedback_ms`` of event time.
    """
    folder = create_scratch_folder(spark, "live")
    source = PAGE_VISITS.locate(spark, data_dir)
    loop = LiveLoop(
        folder, FolderTopic(folder / "topic"), create_empty_store(spark), settings
    )
    loop.run(PAGE_VISITS.stream(source), every=None)
    return loop.dashboard.panels.read()


def shared_store_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply producer commands in the consumer and return the pre-flush and final leaderboards."""
    folder = create_scratch_folder(spark, "shared")
    store = create_empty_store(spark)
    commands_df = STORE_COMMANDS.stream(STORE_COMMANDS.locate(spark, data_dir))
    CommandProducer(folder / "sender", store.calls, settings).run(commands_df)
    _run_on_lines(SharedStoreConsumer(folder / "consumer", store, settings), data_dir)
    snapshot_dfs = (
        store.boards(run_no).select(lit(run_no).cast("bigint").alias("run_no"), "*")
        for run_no in range(store.run_count())
    )
    return reduce(DataFrame.union, snapshot_dfs)


def slowest_partition_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count clicks per minute under the slowest partition's watermark, reporting drops avoided."""
    partitions_df = materialize(
        TOPIC_LINES.read(spark, data_dir).select("partition_no").distinct()
    )
    job = PartitionAlignedCountJob(
        create_scratch_folder(spark, "slowest"), partitions_df, settings
    )
    with replay_space(spark) as staging_folder:
        source = TOPIC_LINES.locate(spark, data_dir)
        job.replay(replay.replay_lines_by_append_time(source, staging_folder, settings))
    return job.report()


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return snapshots of an auto-refreshing dashboard after each day of consumer writes."""
    folder = create_scratch_folder(spark, "refresh")
    store = create_empty_store(spark)
    store.put_scores(BOARD_ENTRIES.read(spark, data_dir))
    dashboard = Dashboard(folder / "dashboard", settings)
    snapshot_table = KeyedTable(
        folder / "pages",
        "shown_date date, board string, rank int, name string, description string",
        key=["shown_date", "board", "rank"],
    )
    panel_to_board = create_map(
        *map(lit, [PANELS[BOTS], BOTS, PANELS[ENGAGEMENT], ENGAGEMENT])
    )

    with in_background(
        spark, lambda: dashboard.update(store), _REPLAY_REFRESH_SECONDS
    ) as check_refresh:

        def save_snapshot(epoch_day: int) -> None:
            while not dashboard.is_current(store):
                check_refresh()
                time.sleep(_REPLAY_REFRESH_SECONDS)
            snapshot_df = dashboard.panels.read().withColumns(
                {
                    "shown_date": date_from_unix_date(lit(epoch_day)),
                    "board": panel_to_board[col("panel")],
                }
            )
            snapshot_table.upsert(snapshot_df.filter(isnotnull("board")))

        _run_on_visits(
            DailyLeaderboardJob(folder / "consumer", store, save_snapshot, settings),
            data_dir,
        )
    return snapshot_table.read()
