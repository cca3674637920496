"""Tests for the jobs that maintain stored tables."""

from datetime import date

import pytest

from footfall import Settings
from footfall.jobs import maintenance
from footfall.jobs.dashboard import Dashboard
from footfall.jobs.loop import LiveLoop, run_closed_loop
from footfall.jobs.session_table import SessionTable
from footfall.operators.boards import panels
from footfall.plans import bots, streams
from footfall.plans.inputs import read_page_clicks
from footfall.settings import DAY_MS
from footfall.sources.tables import (
    BOARD_ENTRIES,
    KNOWN_BOTS,
    PAGE_VISITS,
    STORE_COMMANDS,
    TOPIC_LINES,
)
from footfall.sources.topic import FolderTopic
from footfall.storage.board_store import BoardStore
from tests.helpers import (
    create_clicks_df,
    collect_sorted_rows,
    make_visit,
    write_tables,
)

LOW_THRESHOLD_SETTINGS = Settings(bot_threshold=2)


@pytest.fixture
def store(spark, folder, awkward_dir):
    seeded_store = BoardStore(folder / "store")
    seeded_store.put_scores(BOARD_ENTRIES.read(spark, awkward_dir))
    seeded_store.put_flags(KNOWN_BOTS.read(spark, awkward_dir))
    return seeded_store


def outcomes(merged_df):
    return {outcome for (outcome,) in collect_sorted_rows(merged_df, "outcome")}


def test_backfill_is_idempotent(spark, folder, store, awkward_dir):
    lines = TOPIC_LINES.read(spark, awkward_dir)
    first_result = maintenance.backfill(lines, store, folder / "first")
    assert outcomes(first_result) == {"inserted", "updated", "kept"}
    assert outcomes(maintenance.backfill(lines, store, folder / "second")) == {"kept"}
    assert ("7;1e3",) in collect_sorted_rows((folder / "first").read("line string"))


def test_extend_bot_set_is_idempotent(spark, store, awkward_dir):
    clicks = read_page_clicks(spark, awkward_dir)
    assert outcomes(maintenance.extend_bot_set(clicks, store)) == {
        "inserted",
        "updated",
        "kept",
    }
    assert outcomes(maintenance.extend_bot_set(clicks, store)) == {"kept"}


def test_purge_bots_is_idempotent(spark, store, awkward_dir):
    entry_counts = [store.entries().count()]
    for _ in range(2):
        maintenance.purge_bots(read_page_clicks(spark, awkward_dir), store)
        entry_counts.append(store.entries().count())
    assert entry_counts[0] > entry_counts[1] == entry_counts[2]


def test_flush_clears_store_but_preserves_open_spans(spark, tmp_path, store):
    write_tables(tmp_path, store_commands=[(1, 90_000_000, "flush")])
    clicks = create_clicks_df(
        spark, [(1, 0), (1, 1), (1, 2), (2, 50_000), (2, 100_000)]
    )
    maintenance.replay_flushes(
        clicks, STORE_COMMANDS.read(spark, tmp_path), store, LOW_THRESHOLD_SETTINGS
    )
    assert collect_sorted_rows(store.entries()) == [
        ("engagement", "2", 50_000, None),
        ("viewers", "2", 1, None),
    ]


def test_expire_command_clears_two_leaderboards_and_preserves_bots(
    spark, tmp_path, folder
):
    write_tables(tmp_path, store_commands=[(1, 0, "expire")])
    clicks = create_clicks_df(spark, [(1, 0), (1, 1), (1, 2), (2, 100_000)])
    store = BoardStore(folder / "store")
    commands = STORE_COMMANDS.read(spark, tmp_path)
    store.put_scores(
        spark.createDataFrame([("old", "viewers", 1.0)], BOARD_ENTRIES.schema)
    )
    maintenance.replay_expiry(
        clicks, commands, store, folder / "history", LOW_THRESHOLD_SETTINGS
    )
    assert collect_sorted_rows(store.entries(), "board", "user_key") == [
        ("bot_set", "1"),
        ("bots", "1"),
        ("engagement", "2"),
        ("viewers", "2"),
    ]


def test_late_visit_merges_two_stored_sessions(spark, tmp_path, folder):
    first_day_visits = [make_visit(1, 0), make_visit(1, 120_000), make_visit(2, 7)]
    late_visits = [make_visit(1, 60_000, 400 * DAY_MS), make_visit(2, 7, 400 * DAY_MS)]
    initial_df = PAGE_VISITS.read(
        spark, write_tables(tmp_path / "a", page_visits=first_day_visits)
    )
    updated_df = PAGE_VISITS.read(
        spark, write_tables(tmp_path / "b", page_visits=first_day_visits + late_visits)
    )
    load_dates = [date(1970, 1, 1), date(1971, 2, 5)]
    session_table = SessionTable(folder / "sessions")
    assert [
        session_table.load(visits) for visits in (initial_df, updated_df, updated_df)
    ] == [load_dates[:1], load_dates[1:], []]
    assert collect_sorted_rows(session_table.table.read()) == [
        (1, 0, 120_000, 3, *load_dates),
        (2, 7, 7, 2, *load_dates),
    ]
    scan = (
        session_table.unfinished(updated_df)
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
    )
    assert "GreaterThanOrEqual(received_at" in scan.metadata().apply("PushedFilters")


def test_route_windows_partitions_output_by_tag(spark, awkward_dir):
    files = bots.route_windows(spark, awkward_dir).inputFiles()
    assert {path.split("/")[-2] for path in files} == {"tag=spider", "tag=legit"}


def test_refresh_overwrites_dashboard_tables(spark, folder):
    dashboard = Dashboard(folder)
    for entries in [
        [("1", "bots", 5e3), ("2", "engagement", 9e3)],
        [("3", "bots", 1999.0)],
    ]:
        dashboard.refresh(spark.createDataFrame(entries, BOARD_ENTRIES.schema))
    recent_bots, top_engaged = (
        dashboard.tables[name].read() for name in ("recent_bots", "top_engaged")
    )
    assert (recent_bots.columns, collect_sorted_rows(recent_bots)) == (
        ["rank", "Bot ID", "Blocked at"],
        [(1, "3", "1")],
    )
    assert (top_engaged.columns, collect_sorted_rows(top_engaged)) == (
        ["rank", "User ID", "Session Time"],
        [],
    )


def test_dashboard_reflects_score_upserts_and_deletes(spark, folder):
    settings = Settings(top_n=2)
    store = BoardStore(folder / "store")
    dashboard = Dashboard(folder, settings)

    def create_entries_df(**scores):
        rows = [(key, "bots", 1000.0 * score) for key, score in scores.items()]
        return spark.createDataFrame(rows, BOARD_ENTRIES.schema).coalesce(1)

    for apply_change, expected_leaders in [
        (lambda: store.put_scores(create_entries_df(a=1, b=2, c=3)), "cb"),
        (lambda: store.put_scores(create_entries_df(b=5, d=4)), "bd"),
        (lambda: store.put_scores(create_entries_df(b=0)), "dc"),
        (lambda: store.delete(create_entries_df(d=0)), "ca"),
        (store.reset, ""),
    ]:
        apply_change()
        assert dashboard.update(store)
        assert collect_sorted_rows(dashboard.panels.read()) == collect_sorted_rows(
            panels(store.boards(), settings)
        )
        assert (
            "".join(row[2] for row in collect_sorted_rows(dashboard.panels.read()))
            == expected_leaders
        )


def test_dashboard_runs_no_spark_jobs_when_store_is_unchanged(spark, folder, store):
    dashboard = Dashboard(folder)
    sc = spark.sparkContext
    for job_group in ("changed", "idle"):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        dashboard.update(store)
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert sc.statusTracker().getJobIdsForGroup("changed")
    assert not sc.statusTracker().getJobIdsForGroup("idle")


def test_closed_loop_starts_from_empty_store(spark, tmp_path, folder, store):
    write_tables(tmp_path, page_visits=[make_visit(4, 0), make_visit(5, 60_000)])
    run_closed_loop(PAGE_VISITS.read(spark, tmp_path), folder, store)
    assert collect_sorted_rows(store.entries()) == [
        ("engagement", "4", 0, None),
        ("viewers", "4", 1, None),
    ]


@pytest.mark.parametrize("delivery_bytes", [300, 2**40])
def test_live_blocking_starts_at_feedback_interval_regardless_of_batch_size(
    spark, tmp_path, folder, delivery_bytes
):
    timestamps = [0, 0, 0, 60_000, 70_000, 130_000, 199_999, 200_000, 250_000]
    write_tables(tmp_path, page_visits=[make_visit(1, ts) for ts in timestamps])
    settings = Settings(
        bot_threshold=2, feedback_ms=200_000, delivery_bytes=delivery_bytes
    )
    loop = LiveLoop(
        folder, FolderTopic(folder / "topic"), BoardStore(folder / "store"), settings
    )
    loop.run(PAGE_VISITS.stream(PAGE_VISITS.locate(spark, tmp_path)), every=None)
    withheld_df = loop.sender.set_aside().selectExpr(
        "unix_millis(visited_at)", "reason"
    )
    assert collect_sorted_rows(withheld_df) == [
        (200_000, "withheld"),
        (250_000, "withheld"),
    ]
    assert collect_sorted_rows(loop.dashboard.tables["recent_bots"].read()) == [
        (1, "1", "0")
    ]
    assert spark.streams.active == []


def test_live_leaderboards_expire_by_wall_clock_time(folder, store):
    clock_seconds = iter([0, 119, 120])
    loop = LiveLoop(
        folder, FolderTopic(folder / "topic"), store, clock=lambda: next(clock_seconds)
    )
    panels_per_tick = []
    for _ in range(2):
        loop.tick()
        panels_per_tick.append(
            {
                panel
                for (panel,) in collect_sorted_rows(
                    loop.dashboard.panels.read(), "panel"
                )
            }
        )
    assert panels_per_tick == [
        {"recent_bots", "top_engaged", "top_viewed"},
        {"recent_bots"},
    ]


def test_live_query_builds_leaderboards_from_unblocked_visits(spark, tmp_path):
    clicks = [(1, 0), (1, 1_000), (1, 2_000), (2, 30_000), (2, 75_000), (3, 200_000)]
    clicks += [(1, DAY_MS), (3, DAY_MS), (3, DAY_MS + 1_000), (4, DAY_MS + 61_000)]
    data_dir = write_tables(
        tmp_path, page_visits=[make_visit(*click) for click in clicks]
    )
    settings = Settings(bot_threshold=2, expiry_ms=DAY_MS)
    assert collect_sorted_rows(
        streams.live_wall_clock_job(spark, data_dir, settings)
    ) == [
        ("recent_bots", 1, "1", "2"),
        ("top_engaged", 1, "2", "45"),
        ("top_engaged", 2, "1", "2"),
        ("top_engaged", 3, "3", "1"),
        ("top_viewed", 1, "1", "3"),
        ("top_viewed", 2, "3", "2"),
        ("top_viewed", 3, "2", "1"),
    ]
