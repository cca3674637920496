"""Tests that jobs produce correct results despite repeated crashes between writes."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from footfall.jobs.session_table import SessionTable
from footfall.plans import bots_sql, sessions_sql, streams_sql, topic_sql
from footfall.plans.inputs import boards_by_user_id
from footfall.sources.replay import replay_visits_by_event_time
from footfall.sources.tables import PAGE_VISITS, STORE_COMMANDS, TOPIC_LINES
from footfall.sources.topic import FolderTopic
from footfall.storage.board_store import BoardStore
from footfall.storage.folder import Folder
from footfall.streaming.consumer import (
    LeaderboardConsumer,
    ExpiringLeaderboardJob,
    SharedStoreConsumer,
)
from footfall.streaming.feeds import SiteRateJob
from footfall.streaming.guard import BotFilterJob, EarlyAlertJob
from footfall.streaming.ingest import IngestJob
from footfall.streaming.sender import CommandProducer, VisitProducer
from footfall.streaming.slowest import PartitionAlignedCountJob
from footfall.streaming.totals import UserTotalsJob
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.test_shared_store import expected_runs

# Every write ends with a move. Irregular spacing makes the crashes hit different steps of a job.
CRASH_AFTER_MOVES = {1, 3, 4, 6, 9, 11, 14}


@pytest.fixture
def survive(monkeypatch):
    """Inject crashes after selected writes and return a runner that retries a job to completion."""
    original_move_to = Folder.move_to
    move_counter = count(1)

    def move_and_crash(self, target):
        original_move_to(self, target)
        if next(move_counter) in CRASH_AFTER_MOVES:
            raise OSError("simulated crash")

    def run_with_retries(job):
        for crash_count in range(20):
            try:
                result = job()
            except (OSError, StreamingQueryException) as error:
                assert "simulated crash" in str(error)
            else:
                assert crash_count >= 2
                return result
        pytest.fail("the job makes no progress")

    monkeypatch.setattr(Folder, "move_to", move_and_crash)
    return run_with_retries


@pytest.fixture
def visits(spark, folder, awkward_dir):
    source = PAGE_VISITS.locate(spark, awkward_dir)
    return lambda: replay_visits_by_event_time(source, folder / "replay", at_least=3)


@pytest.fixture
def on_lines(spark, awkward_dir):
    lines = TOPIC_LINES.stream(TOPIC_LINES.locate(spark, awkward_dir))
    return lambda job: job.replay(job.intake.deliveries(lines, at_least=3))


@pytest.fixture
def store(folder):
    return BoardStore(folder / "store")


def test_leaderboard_consumer_recovers(survive, folder, store, on_lines, awkward_dir):
    survive(lambda: on_lines(LeaderboardConsumer(folder, store)))
    assert_matches_sql(store.entries(), awkward_dir, streams_sql.CONSUMER_STORE)


def test_expiring_leaderboard_job_recovers(survive, folder, store, visits, awkward_dir):
    survive(lambda: ExpiringLeaderboardJob(folder, store).replay(visits()))
    assert_matches_sql(
        boards_by_user_id(store), awkward_dir, streams_sql.CURRENT_BOARDS
    )


def test_user_totals_job_recovers(survive, folder, visits, awkward_dir):
    job = survive(lambda: UserTotalsJob(folder).replay(visits()))
    assert_matches_sql(job.totals.read(), awkward_dir, streams_sql.USER_TOTALS)


def test_early_alert_job_recovers(survive, folder, visits, awkward_dir):
    job = survive(lambda: EarlyAlertJob(folder).replay(visits()))
    assert_matches_sql(job.alerts.read(), awkward_dir, streams_sql.EARLY_ALERTS)


def test_site_rate_job_recovers(survive, folder, on_lines, awkward_dir):
    job = survive(lambda: on_lines(SiteRateJob(folder)))
    assert_matches_sql(job.output(), awkward_dir, streams_sql.SITE_RATE)


def test_bot_filter_job_recovers(survive, folder, store, visits, awkward_dir):
    job = survive(lambda: BotFilterJob(folder, store.bot_set).replay(visits()))
    assert_matches_sql(job.passed(), awkward_dir, bots_sql.UNBLOCKED_VISITS)


def test_visit_producer_recovers(survive, folder, store, visits, awkward_dir):
    topic = FolderTopic(folder / "topic")
    survive(lambda: VisitProducer(folder, topic, store.bot_set).replay(visits()))
    assert_matches_sql(
        topic.read().select("msg_key", "line"), awkward_dir, topic_sql.ENCODE_LINES
    )
    assert topic.read().select("log_offset").distinct().count() == topic.read().count()


def test_ingest_job_recovers(survive, folder, on_lines, awkward_dir):
    job = survive(lambda: on_lines(IngestJob(folder)))
    assert_matches_sql(job.report(), awkward_dir, topic_sql.LOAD_REPORT)
    totals = job.report().groupBy().sum("stored", "quarantined").first()
    assert totals == (job.clicks.read().count(), job.quarantine.read().count())


def test_session_table_load_recovers(survive, spark, folder, awkward_dir):
    survive(lambda: SessionTable(folder).load(PAGE_VISITS.read(spark, awkward_dir)))
    stored_sessions = SessionTable(folder).table.read()
    assert_matches_sql(
        stored_sessions, awkward_dir, sessions_sql.SESSIONS_WITH_LOAD_DATES
    )


def test_partition_aligned_count_job_recovers(survive, spark, folder, small_dir):
    partitions = TOPIC_LINES.read(spark, small_dir).select("partition_no").distinct()
    lines = TOPIC_LINES.stream(TOPIC_LINES.locate(spark, small_dir))

    def run_job():
        job = PartitionAlignedCountJob(folder, partitions)
        return job.replay(job.intake.deliveries(lines, at_least=3))

    job = survive(run_job)
    assert_matches_sql(job.report(), small_dir, streams_sql.WINDOWS_AT_THE_SLOWEST_PACE)
    assert collect_sorted_rows(job.output()) == collect_sorted_rows(
        job.report().filter("kept > 0"), *job.output().columns
    )


def test_shared_store_recovers(survive, spark, folder, store, on_lines, awkward_dir):
    def run_producer_and_consumer():
        commands = STORE_COMMANDS.stream(STORE_COMMANDS.locate(spark, awkward_dir))
        CommandProducer(folder, store.calls).run(commands)
        on_lines(SharedStoreConsumer(folder, BoardStore(store.folder)))

    survive(run_producer_and_consumer)
    actual_runs = [
        (run, *row)
        for run in range(store.run_count())
        for row in collect_sorted_rows(store.boards(run))
    ]
    assert actual_runs == expected_runs(awkward_dir)
