"""Tests for store commands and topic offsets when the producer and consumer run separately."""

from collections import defaultdict

import pytest

from footfall import Settings
from footfall.plans import inputs_sql, streams, topic
from footfall.sources.tables import STORE_COMMANDS, TOPIC_LINES
from footfall.storage.board_store import BoardStore
from footfall.streaming.consumer import SharedStoreConsumer
from footfall.streaming.sender import run_with_expiry_renewal
from tests import brute_force
from tests.helpers import (
    check_concurrently,
    append_and_run,
    records,
    collect_sorted_rows,
    fetch_sql_rows,
    write_rows,
    write_tables,
)


def expected_runs(data_dir):
    issued_ms_expr = inputs_sql.epoch_ms("issued_at")
    return brute_force.simulate_shared_store(
        fetch_sql_rows(data_dir, f"SELECT user_id, ms FROM {inputs_sql.CLICKS}"),
        fetch_sql_rows(
            data_dir,
            f"SELECT {issued_ms_expr}, command_id, command FROM store_commands",
        ),
    )


def test_shared_store_matches_event_by_event_simulation(
    spark, tmp_path, small_dir, awkward_dir, empty_dir
):
    # Edge cases: expiry coinciding with a flush, two simultaneous flushes, and expiry after
    # the last write.
    commands = [
        (0, "expire"),
        (120, "flush"),
        (120, "flush"),
        (120, "expire"),
        (300, "expire"),
    ]
    edge_cases_dir = write_tables(
        tmp_path,
        topic_lines=records(["a;0"] * 81 + ["b;60000", "c;180000", "d;420000"]),
        store_commands=[
            (command_id, at_sec * 10**6, command)
            for command_id, (at_sec, command) in enumerate(commands)
        ],
    )
    assert expected_runs(edge_cases_dir) == [(0, "bots", "a", 0)]

    def assert_matches_simulation(session, job_args):
        assert collect_sorted_rows(
            streams.shared_store_job(session, *job_args)
        ) == expected_runs(job_args[0])

    multi_delivery_args = awkward_dir, Settings(delivery_bytes=5_000)
    check_concurrently(
        spark,
        assert_matches_simulation,
        [(small_dir,), multi_delivery_args, (empty_dir,), (edge_cases_dir,)],
    )


def test_running_consumer_applies_flush_and_preserves_open_windows(
    spark, folder, tmp_path
):
    store = BoardStore(folder / "store")
    other_client = BoardStore(folder / "store")
    job = SharedStoreConsumer(folder, store, Settings(bot_threshold=2))
    deliveries = job.intake.deliveries(
        TOPIC_LINES.stream((folder / "topic").create()), "0 seconds"
    )
    steps = job.steps(deliveries)

    def send_and_wait_for(lines, user_key):
        write_rows(tmp_path / "next.parquet", TOPIC_LINES, records(lines))
        (tmp_path / "next.parquet").rename(tmp_path / f"topic/{user_key}.parquet")
        for _, _ in zip(range(20), steps):
            if (user_key,) in collect_sorted_rows(store.boards(), "user_key"):
                return
        pytest.fail("the lines never reached the store")

    try:
        send_and_wait_for(["a;0", "a;1", "a;2", "b;70000"], "a")
        flush_rows = [(1, "flush")]
        commands_df = spark.createDataFrame(
            flush_rows, "command_id bigint, command string"
        )
        other_client.calls.file(
            commands_df.selectExpr("*", "timestamp_millis(80000) AS issued_at")
        )
        send_and_wait_for(["b;90000", "c;120000"], "b")
    finally:
        steps.close()
        deliveries.close()
    assert collect_sorted_rows(other_client.entries()) == [("viewers", "b", 2, None)]
    assert spark.streams.active == []


def submit_commands(store, *commands):
    rows = [
        (command_id, at_ms, command)
        for command_id, (at_ms, command) in enumerate(commands)
    ]
    commands_df = store.folder.spark.createDataFrame(
        rows, "command_id long, at_ms long, command string"
    )
    issued_at_expr = "timestamp_millis(at_ms) AS issued_at"
    store.calls.file(commands_df.selectExpr("command_id", issued_at_expr, "command"))


def test_each_run_scans_only_its_own_unexpired_writes(spark, folder, monkeypatch):
    store = BoardStore(folder / "store")
    scanned_keys = []
    original_record = store.record

    def record_spy(writes_df):
        scanned_keys.append(
            collect_sorted_rows(spark.read.parquet(*writes_df.inputFiles()), "user_key")
        )
        original_record(writes_df)

    monkeypatch.setattr(store, "record", record_spy)
    submit_commands(store, (0, "expire"), (300_000, "flush"), (310_000, "flush"))
    lines = records(["expired;0", "first;200000", "last;400000", "open;600000"])
    append_and_run(SharedStoreConsumer(folder, store), TOPIC_LINES, lines)
    assert scanned_keys == [[("first",)] * 2, [("last",)] * 2]
    assert [store.boards(run).count() for run in range(store.run_count())] == [2, 0, 2]


@pytest.mark.parametrize(
    "calls", [[], [(None, "flush"), (1, None), (130_000, "flush")]]
)
def test_malformed_or_late_batches_do_not_lose_writes_or_rewind_event_time(
    folder, calls
):
    store = BoardStore(folder / "store")
    if calls:
        submit_commands(store, *calls)
    # Some of these lines are intentionally malformed.
    for lines in ([None], [";0", ";0", "a", "b;60000"], ["late;0"]):
        append_and_run(
            SharedStoreConsumer(folder, store), TOPIC_LINES, records(lines) * 2
        )
    assert collect_sorted_rows(store.boards()) == [
        ("engagement", "", 0),
        ("viewers", "", 4),
    ]
    append_and_run(
        SharedStoreConsumer(folder, store), TOPIC_LINES, records(["c;130000"])
    )
    assert collect_sorted_rows(store.boards(0).filter("user_key = 'b'"), "score") == [
        (0,),
        (2,),
    ]
    assert store.run_count() == (2 if calls else 1)


def test_continuous_producer_renews_expiry_when_ttl_elapses(folder):
    command_log, now = BoardStore(folder).calls, [0]

    def advance_clock():
        for now[0] in (0, 119, 120, 239):
            yield

    run_with_expiry_renewal(advance_clock(), command_log, clock=lambda: now[0])
    assert command_log.read().columns == [
        field.split()[0] for field in STORE_COMMANDS.schema.split(",")
    ]
    assert collect_sorted_rows(command_log.read(), "command") == [("expire",)] * 2


def test_ingested_clicks_preserve_arrival_order(
    spark, small_dir, awkward_dir, empty_dir
):
    truncated_ms_expr = inputs_sql.floor_to(inputs_sql.epoch_ms("visited_at"), 1000)
    expected_sql = f"""
        SELECT user_id::VARCHAR AS user_key,
               row_number() OVER (PARTITION BY user_id ORDER BY received_at, visited_at), {truncated_ms_expr}
        FROM page_visits WHERE user_id IS NOT NULL AND visited_at IS NOT NULL
        AND user_id::VARCHAR NOT IN (SELECT user_key FROM known_bots WHERE flag = 'True')"""

    def assert_arrival_order(session, data_dir):
        ingested_rows = collect_sorted_rows(topic.send_and_land_job(session, data_dir))
        positions_by_user = defaultdict(list)
        assert [row[:3] for row in ingested_rows] == sorted(
            fetch_sql_rows(data_dir, expected_sql)
        )
        assert len({row[3:] for row in ingested_rows}) == len(ingested_rows)
        for user_key, _, _, partition, offset in ingested_rows:
            assert 0 <= partition < 30 and offset >= 0
            positions_by_user[user_key].append((partition, offset))
        assert all(
            positions == sorted(positions) and positions[0][0] == positions[-1][0]
            for positions in positions_by_user.values()
        )

    check_concurrently(spark, assert_arrival_order, [small_dir, awkward_dir, empty_dir])
