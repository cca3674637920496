"""Incremental tests for streaming jobs. Each input batch restarts the job from its checkpoint."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice

import pytest
from pyspark.errors import StreamingQueryException

from footfall import DEFAULTS, Settings
from footfall.operators.boards import SESSION, WINDOW
from footfall.plans import inputs_sql, streams, streams_sql, topic
from footfall.settings import DAY_MS
from footfall.sources.replay import replay_visits_by_event_time
from footfall.sources.tables import KNOWN_BOTS, PAGE_VISITS, TOPIC_LINES
from footfall.sources.topic import FolderTopic, from_kafka, open_topic, to_kafka
from footfall.storage import scratch
from footfall.storage.board_store import BoardStore
from footfall.storage.folder import Folder
from footfall.streaming import ingest
from footfall.streaming.consumer import LeaderboardConsumer, ExpiringLeaderboardJob
from footfall.streaming.feeds import SiteRateJob, WindowCountJob
from footfall.streaming.guard import BotFilterJob, EarlyAlertJob
from footfall.streaming.ingest import IngestJob
from footfall.streaming.late import LateAwareSpanJob
from footfall.streaming.sender import VisitProducer
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    append_and_run,
    records,
    collect_sorted_rows,
    fetch_sql_rows,
    make_visit,
)

LOW_THRESHOLD_SETTINGS = Settings(bot_threshold=2)


def append_visits_and_run(job, *clicks):
    append_and_run(job, PAGE_VISITS, [make_visit(*click) for click in clicks])


def make_empty_bots_loader(spark):
    return lambda: spark.createDataFrame([], KNOWN_BOTS.schema)


def test_window_is_emitted_once_after_closing(folder):
    job = WindowCountJob(folder)
    append_visits_and_run(job, (1, 0), (1, 59_999))
    assert collect_sorted_rows(job.output()) == []
    append_visits_and_run(job, (1, 30_000), (2, 60_000))
    append_visits_and_run(job, (1, 40_000))
    assert collect_sorted_rows(job.output()) == [(1, 0, 0, 59_999, 3)]


def test_dropped_late_clicks_are_logged(folder, caplog):
    job = WindowCountJob(folder)
    append_visits_and_run(job, (1, 0), (2, 60_000))
    append_visits_and_run(job, (1, 5))
    assert "dropped 1 late spans" in caplog.text


def test_allowed_delay_keeps_custom_length_windows_open(folder):
    job = WindowCountJob(folder, Settings(window_ms=11_003, allowed_delay_ms=5_000))
    append_visits_and_run(job, (1, 0), (2, 16_002))
    append_visits_and_run(job, (1, 11_002), (2, 16_003))
    assert collect_sorted_rows(job.output()) == [(1, 0, 0, 11_002, 2)]


def test_dropped_late_visits_are_counted_individually(folder):
    job = LateAwareSpanJob(folder, WINDOW)
    append_visits_and_run(job, (1, 0), (2, 60_000))
    append_visits_and_run(job, (1, 5), (1, 5), (1, 6), (2, 60_001), (3, 120_000))
    assert collect_sorted_rows(job.emitted(), "user_id", "visits") == [(1, 1), (2, 2)]
    assert job.report_dropped() == 3


def test_late_visit_within_gap_merges_into_open_session(folder):
    job = LateAwareSpanJob(folder, SESSION)
    append_visits_and_run(job, (1, 100_000), (2, 155_000))
    append_visits_and_run(
        job, (1, 50_000), (1, -10_000), (1, -70_001), (3, 50_000), (2, 160_000)
    )
    assert collect_sorted_rows(job.emitted(), "user_id", "t_in", "t_out") == [
        (1, -10_000, 100_000)
    ]
    assert job.report_dropped() == 2


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_sessions_from_daily_deliveries_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    visits_by_day = defaultdict(list)
    for user, time, day in fetch_sql_rows(
        data_dir, f"FROM {inputs_sql.VISITS} ORDER BY load_date"
    ):
        visits_by_day[day].append((user, time))
    expected, _ = brute_force.sessionize_with_watermark(visits_by_day.values(), 60_000)
    assert (
        collect_sorted_rows(streams.stream_late_sessions(spark, data_dir)) == expected
    )


def test_alert_is_emitted_once_before_window_closes(folder):
    job = EarlyAlertJob(folder, LOW_THRESHOLD_SETTINGS)
    append_visits_and_run(job, (1, 10), (1, 20))
    assert collect_sorted_rows(job.alerts.read()) == []
    append_visits_and_run(job, (1, 20))
    assert collect_sorted_rows(job.alerts.read()) == [(1, 0, 20, 59_980)]
    append_visits_and_run(job, (1, 30), *[(1, 70_000)] * 3)
    assert collect_sorted_rows(job.alerts.read()) == [(1, 0, 20, 59_980)]


def test_alerts_use_event_time_order_within_allowed_delay(folder):
    job = EarlyAlertJob(folder, Settings(bot_threshold=2, allowed_delay_ms=100))
    append_visits_and_run(job, (1, 10), (1, 50), (1, 60))
    append_visits_and_run(job, (1, 20), (2, 200))
    assert collect_sorted_rows(job.alerts.read(), "alert_ms") == [(50,)]


def test_bot_filter_buffers_visits_until_earlier_windows_are_final(spark, folder):
    job = BotFilterJob(
        folder,
        make_empty_bots_loader(spark),
        Settings(bot_threshold=2, allowed_delay_ms=10_000),
    )
    append_visits_and_run(job, (1, 0), (1, 1), (1, 61_000), (2, 61_000))
    append_visits_and_run(job, (1, 59_000), (2, 70_000))
    assert collect_sorted_rows(job.passed()) == [
        (1, 0),
        (1, 1),
        (1, 59_000),
        (2, 61_000),
        (2, 70_000),
    ]
    assert collect_sorted_rows(job.detected.read()) == [("1", 60_000)]


def test_boards_expire_even_if_no_span_closes_in_new_epoch(folder):
    job = ExpiringLeaderboardJob(
        folder, BoardStore(folder / "store"), LOW_THRESHOLD_SETTINGS
    )
    append_visits_and_run(job, (1, 0), (1, 1), (1, 2), (2, 119_000))
    assert collect_sorted_rows(job.store.boards(), "board") == [
        ("bots",),
        ("engagement",),
        ("viewers",),
    ]
    append_visits_and_run(job, (3, 360_000))
    assert collect_sorted_rows(job.store.boards(), "board") == [("bots",)]


def test_consumer_quarantines_malformed_lines(folder):
    job = LeaderboardConsumer(folder, BoardStore(folder / "store"))
    # The second line is intentionally malformed.
    append_and_run(job, TOPIC_LINES, records(["a;0", "a;x", "b;60000"]))
    assert collect_sorted_rows(job.quarantine(), "log_offset", "line", "reason") == [
        (1, "a;x", "not_integer")
    ]
    assert collect_sorted_rows(job.store.boards()) == [
        ("engagement", "a", 0),
        ("viewers", "a", 1),
    ]


def test_strict_consumer_fails_on_malformed_line(spark, folder):
    job = LeaderboardConsumer(folder, BoardStore(folder / "store"), strict=True)
    with pytest.raises(StreamingQueryException, match="malformed line"):
        append_and_run(job, TOPIC_LINES, records(["a;0", None]))
    assert spark.streams.active == []


def test_ingest_deduplicates_across_runs(folder):
    job = IngestJob(folder)
    append_and_run(job, TOPIC_LINES, records(["a;1", None]) * 2)
    append_and_run(job, TOPIC_LINES, records(["a;1", None, "a;1"]))
    assert collect_sorted_rows(job.clicks.read(), "log_offset", "user_key") == [
        (0, "a"),
        (2, "a"),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "log_offset", "line") == [
        (1, None)
    ]
    assert collect_sorted_rows(job.report().drop("load_date")) == [
        (0, 7, 2, 1, 4, 0, 2)
    ]
    assert all(
        "load_date=1970-01-01" in path for path in job.clicks.read().inputFiles()
    )


def test_ingest_lists_only_batch_partitions_and_compacts_completed_dates(
    folder, monkeypatch
):
    def make_record(offset, day):
        return offset, 0, "a", "a;1", day * DAY_MS * 1000

    monkeypatch.setattr(ingest, "COMPACT_PARTS", 2)
    job = IngestJob(folder)
    for offset, day in enumerate([0, 0, 1]):
        append_and_run(job, TOPIC_LINES, [make_record(offset, day)])
    assert (folder / "clicks/load_date=1970-01-01").count() == 1

    listed_folders = set()
    original_names = Folder.names

    def names_spy(self, prefix=""):
        listed_folders.add(self.name)
        return original_names(self, prefix)

    monkeypatch.setattr(Folder, "names", names_spy)
    append_and_run(job, TOPIC_LINES, [make_record(2, 1), make_record(3, 1)])
    assert {name for name in listed_folders if "=" in name or name == "clicks"} == {
        "load_date=1970-01-02"
    }
    assert collect_sorted_rows(job.clicks.read(), "log_offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_consumer_scans_each_line_once_and_clears_inbox(folder, caplog):
    caplog.set_level("INFO", "footfall")
    job = LeaderboardConsumer(folder, BoardStore(folder / "store"))
    append_and_run(job, TOPIC_LINES, records(["a;0", None, "b;60000"]))
    assert re.findall(r"landing in .* scanned (\d+) rows", caplog.text) == ["3"]
    assert (job.intake.folder / "inbox").names() == []


def test_running_job_cleans_up_consumed_deliveries(spark, folder, awkward_dir):
    job = WindowCountJob(folder)
    visits_df = PAGE_VISITS.stream(PAGE_VISITS.locate(spark, awkward_dir))
    steps = job.steps(job.intake.deliveries(visits_df, at_least=6))
    inbox_sizes = [(job.intake.folder / "inbox").count() for _ in steps]
    assert max(inbox_sizes) < len(inbox_sizes) - 1
    assert_matches_sql(job.output(), awkward_dir, streams_sql.CLOSED_WINDOWS)


def test_producer_reloads_bot_set_only_on_version_change(spark, folder):
    store = BoardStore(folder / "store")
    loaded_versions = []

    def load_bot_set():
        loaded_versions.append(store.bot_set_version())
        return store.bot_set()

    job = VisitProducer(
        folder,
        FolderTopic(folder / "topic"),
        load_bot_set,
        DEFAULTS,
        store.bot_set_version,
    )
    append_visits_and_run(job, (1, 0))
    append_visits_and_run(job, (1, 1_000))
    store.put_flags(spark.createDataFrame([("1", "True")], KNOWN_BOTS.schema))
    append_visits_and_run(job, (1, 2_000))
    assert (len(loaded_versions), job.topic.read().count()) == (2, 2)


def test_ingest_rejects_records_without_offsets(folder):
    with pytest.raises(StreamingQueryException, match="without offsets"):
        append_and_run(IngestJob(folder), TOPIC_LINES, [(None, 0, "a", "a;1", 0)])


def test_producer_accounts_for_every_visit_and_filters_new_bots(spark, folder):
    store = BoardStore(folder / "store")
    output_topic = FolderTopic(folder / "topic")
    job = VisitProducer(folder, output_topic, store.bot_set)
    append_visits_and_run(job, (1, 1_999), (None, 5), (2, None))
    store.put_flags(
        spark.createDataFrame([("1", "True"), ("2", "true")], KNOWN_BOTS.schema)
    )
    append_visits_and_run(job, (1, 3_000), (1, None), (2, 3_000), (2, 3_000))
    assert collect_sorted_rows(output_topic.read(), "line") == [
        ("1;1000",),
        ("2;3000",),
        ("2;3000",),
    ]
    assert Counter(collect_sorted_rows(job.set_aside(), "reason")) == {
        ("rejected",): 3,
        ("withheld",): 1,
    }


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_publishes_all_visits_except_from_known_bots(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bot_keys = {
        key
        for key, flag in fetch_sql_rows(data_dir, "FROM known_bots")
        if flag == "True"
    }
    expected = [
        (str(user), f"{user};{time // 1000 * 1000}")
        for user, time, _ in fetch_sql_rows(data_dir, f"FROM {inputs_sql.VISITS}")
        if str(user) not in bot_keys
    ]
    published = collect_sorted_rows(topic.publish_visits_job(spark, data_dir))
    assert sorted(row[1:] for row in published) == sorted(expected)
    assert len({row[:2] for row in published}) == len({key for key, _ in expected})


def test_interrupted_replay_resumes_from_checkpoint(spark, folder, awkward_dir):
    def make_deliveries():
        source = PAGE_VISITS.locate(spark, awkward_dir)
        return replay_visits_by_event_time(source, folder / "replay", at_least=3)

    partial_count = (
        WindowCountJob(folder).replay(islice(make_deliveries(), 1)).output().count()
    )
    output_df = WindowCountJob(folder).replay(make_deliveries()).output()
    assert 0 < partial_count < output_df.count()
    assert_matches_sql(output_df, awkward_dir, streams_sql.CLOSED_WINDOWS)


def test_replay_raises_when_query_is_stopped_externally(spark, folder):
    stream_df = PAGE_VISITS.stream((folder / "inbox").create())

    def make_interrupted_deliveries():
        yield stream_df
        spark.streams.active[0].stop()
        yield stream_df

    with pytest.raises(InterruptedError):
        WindowCountJob(folder).replay(make_interrupted_deliveries())


def test_site_rate_deduplicates_redelivered_records(folder):
    job = SiteRateJob(folder, LOW_THRESHOLD_SETTINGS)
    append_and_run(
        job, TOPIC_LINES, records(["a;0", "a;0"]) + records(["a;0"], first_offset=2**40)
    )
    append_and_run(job, TOPIC_LINES, records(["a;0", "a;0", "b;5", "c;60000"]))
    assert collect_sorted_rows(job.output()) == [(0, 4, 2, 1, 3)]


def test_micro_batches_clean_up_scratch_folders(folder, monkeypatch):
    shared_folder = folder / "shared"
    monkeypatch.setattr(scratch, "shared_root", lambda _: shared_folder)
    append_visits_and_run(EarlyAlertJob(folder, LOW_THRESHOLD_SETTINGS), *[(1, 0)] * 3)
    assert shared_folder.exists() and shared_folder.names() == []


def test_jobs_preserve_spark_session_config(spark, folder):
    original_conf = spark.conf.getAll
    append_visits_and_run(WindowCountJob(folder), (1, 0))
    assert spark.conf.getAll == original_conf


def test_kafka_records_round_trip_through_topic_schema(spark):
    kafka_df = spark.createDataFrame(
        [("é".encode(), "é;1000".encode(), 3, 42, datetime(2025, 1, 1))],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert (
        from_kafka(kafka_df).dtypes
        == spark.createDataFrame([], TOPIC_LINES.schema).dtypes
    )
    assert collect_sorted_rows(
        to_kafka(from_kafka(kafka_df)), "partition", "key", "value"
    ) == [(3, "é", "é;1000")]


def test_kafka_uri_specifies_brokers_and_topic(spark):
    options = open_topic(
        spark, "kafka://a.example:9092,b.example:9092/clicks"
    ).source_options
    assert options["kafka.bootstrap.servers"] == "a.example:9092,b.example:9092"
    assert options["subscribe"] == "clicks"
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a.example:9092")


def test_kafka_uri_overrides_connector_options(spark):
    kafka_topic = open_topic(
        spark, "kafka://a.example:9092/c?startingOffsets=latest&kafka.acks=all"
    )
    assert (kafka_topic.name, kafka_topic.source_options["startingOffsets"]) == (
        "c",
        "latest",
    )
    assert kafka_topic.sink_options["kafka.acks"] == "all"
