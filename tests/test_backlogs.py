"""Tests that a larger backlog increases the task count rather than task size or duration."""

import pytest
from pyspark.sql.functions import col, floor, timestamp_millis, when

from footfall.plans import streams_sql
from footfall.plans.inputs import boards_by_user_id
from footfall.sources import shares
from footfall.sources.replay import replay_visits_by_event_time
from footfall.sources.tables import PAGE_VISITS
from footfall.storage.board_store import BoardStore
from footfall.storage.folder import Folder
from footfall.streaming.consumer import DailyLeaderboardJob, ExpiringLeaderboardJob
from footfall.streaming.feeds import SessionizationJob
from tests.helpers import (
    assert_matches_sql,
    collect_sorted_rows,
    make_visit,
    write_rows,
    write_tables,
)

MAX_PARTITION_BYTES_OPTION = "spark.sql.files.maxPartitionBytes"
NUM_FILES = 24
# Each session has ten visits, spread across ten files.
VISITS = [make_visit(i // 10 % 7, i * 5_000) for i in range(480)]


@pytest.fixture
def folder(spark, tmp_path):
    """Return a folder whose Spark session fills each input partition, as on a large dataset."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return Folder(session, str(tmp_path))


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "tables", page_visits=VISITS)


@pytest.fixture
def backlog(folder, tmp_path):
    for i in range(NUM_FILES):
        write_rows(tmp_path / f"backlog/{i}.parquet", PAGE_VISITS, VISITS[i::NUM_FILES])
    return replay_visits_by_event_time(folder / "backlog", folder / "replay")


def count_read_tasks(job, batches):
    """Run the job and return the number of tasks that read its first batch."""
    spark = job.folder.spark
    (run_id,) = {spark.streams.active[0].runId for _ in job.steps(batches)}
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(run_id)))
    return tracker.getStageInfo(min(first_job.stageIds)).numTasks


def test_expiring_leaderboards_split_backlog_into_small_tasks(
    folder, backlog, data_dir
):
    job = ExpiringLeaderboardJob(folder / "job", BoardStore(folder / "store"))
    assert count_read_tasks(job, backlog) == NUM_FILES // 4
    assert_matches_sql(
        boards_by_user_id(job.store), data_dir, streams_sql.CURRENT_BOARDS
    )


@pytest.mark.parametrize("chosen, tasks", [("1GB", NUM_FILES // 4), ("2m", NUM_FILES)])
def test_job_uses_caller_max_partition_bytes_only_if_smaller(
    folder, backlog, chosen, tasks
):
    folder.spark.conf.set(MAX_PARTITION_BYTES_OPTION, chosen)
    job = ExpiringLeaderboardJob(folder / "job", BoardStore(folder / "store"))
    assert count_read_tasks(job, backlog) == tasks
    assert folder.spark.conf.get(MAX_PARTITION_BYTES_OPTION) == chosen


@pytest.mark.parametrize("is_landed", [False, True])
def test_sessionization_splits_large_row_group_across_tasks(
    folder, data_dir, monkeypatch, is_landed
):
    monkeypatch.setattr(shares, "SHARE_ROWS", len(VISITS) // 3)
    job = SessionizationJob(folder / "job")
    source = PAGE_VISITS.locate(folder.spark, data_dir)
    if is_landed:
        batches = job.intake.deliveries(PAGE_VISITS.stream(source))
    else:
        batches = replay_visits_by_event_time(source, folder / "replay")
    assert count_read_tasks(job, batches) == 3
    assert_matches_sql(job.output(), data_dir, streams_sql.CLOSED_SESSIONS)


def test_sessionization_reads_small_files_in_small_tasks_without_copying(
    folder, backlog, data_dir
):
    job = SessionizationJob(folder / "job")
    assert count_read_tasks(job, backlog) == NUM_FILES // 4
    assert not (folder / "replay").exists()
    assert_matches_sql(job.output(), data_dir, streams_sql.CLOSED_SESSIONS)


def test_daily_leaderboards_split_backlog_into_small_tasks(folder, backlog):
    days = []
    job = DailyLeaderboardJob(folder / "job", BoardStore(folder / "store"), days.append)
    assert count_read_tasks(job, backlog) == NUM_FILES // 4
    assert days == [0]
    assert collect_sorted_rows(job.store.boards()) == [
        ("engagement", str(user), 45_000) for user in range(7)
    ]


def test_daily_leaderboards_split_highly_compressed_file_across_tasks(folder):
    row_id, last_id = col("id"), 3_000_000
    # Seven users send a 30-second burst, then a final visit closes their windows and sessions.
    event_ms = when(row_id < last_id, 1_000 + floor(row_id / 100)).otherwise(200_000)
    event_time = timestamp_millis(event_ms)
    visits_df = folder.spark.range(last_id + 1, numPartitions=1).select(
        row_id % 7, event_time, event_time
    )
    source = (folder / "flood").publish(
        visits_df.toDF("user_id", "visited_at", "received_at")
    )
    days = []
    job = DailyLeaderboardJob(folder / "job", BoardStore(folder / "store"), days.append)
    assert (
        count_read_tasks(job, replay_visits_by_event_time(source, folder / "replay"))
        == 3
    )
    assert days == [0]
    assert collect_sorted_rows(job.store.boards()) == [
        (board, str(user), score)
        for board, score in [("bots", 30_999), ("engagement", 29_999)]
        for user in range(7)
    ]


def test_closed_sessions_are_compacted_out_of_state_store(folder, tmp_path):
    visits = [make_visit(user, user) for user in range(5_000)] + [
        make_visit(0, 200_000)
    ]
    source = PAGE_VISITS.locate(
        folder.spark, write_tables(tmp_path / "day", page_visits=visits)
    )
    job = SessionizationJob(folder / "job")
    steps = job.steps(replay_visits_by_event_time(source, folder / "replay"))
    (recent_progress,) = [folder.spark.streams.active[0].recentProgress for _ in steps]
    sst_bytes_before, sst_bytes_after = (
        progress.stateOperators[0].customMetrics["rocksdbSstFileSize"]
        for progress in recent_progress[:2]
    )
    assert 0 < sst_bytes_after < sst_bytes_before / 10
    assert job.output().count() == 5_000
