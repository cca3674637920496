"""Tests for the command-line interface."""

import json

import pytest

from footfall.cli import TOPIC_JOBS, VISIT_JOBS, main
from footfall.sources.tables import PAGE_VISITS, TOPIC_LINES
from footfall.storage.board_store import BoardStore
from tests.helpers import (
    records,
    collect_sorted_rows,
    make_visit,
    write_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands VISITS, TOPIC, etc. into options with temporary paths."""
    clicks = [(1, 0), (1, 1_000), (1, 2_500), (2, 4_000), (2, 30_000)]
    write_tables(
        tmp_path,
        page_visits=[make_visit(*click) for click in clicks],
        known_bots=[("9", "True")],
        store_commands=[(1, 20_000_000, "flush")],
        board_entries=[("9", "viewers", 1.0), ("8", "viewers", 1.0)],
    )
    # Write the same rows again, one per file, in reverse event-time order.
    for i, (user, event_ms) in enumerate(reversed(clicks)):
        write_rows(
            tmp_path / f"visits/{i}.parquet", PAGE_VISITS, [make_visit(user, event_ms)]
        )
        topic_rows = records([f"{user};{event_ms}"], i)
        write_rows(tmp_path / f"lines/{i}.parquet", TOPIC_LINES, topic_rows)
    placeholders = {
        "TABLES": ["--tables", tmp_path],
        "VISITS": ["--visits", tmp_path / "visits"],
        "LINES": ["--topic", tmp_path / "lines"],
        "TOPIC": ["--topic", tmp_path / "topic"],
        "STORE": ["--store", tmp_path / "store"],
        "FOLDER": ["--folder", tmp_path / "job"],
        "OUTPUT": ["--output", tmp_path / "output"],
        "BOARDS": ["--boards", tmp_path / "board_entries.parquet"],
        "BOTS": ["--bot-set", tmp_path / "known_bots.parquet"],
        "CALLS": ["--calls", tmp_path / "store_commands.parquet"],
        "CONFIG": ["--config", tmp_path / "config.json"],
        "TIGHT": ["--window-ms", 10_000, "--gap-ms", 5_000, "--bot-threshold", 2],
    }
    return lambda command: main(
        [
            str(arg)
            for token in command.split()
            for arg in placeholders.get(token, [token])
        ]
    )


def test_producer_consumer_and_dashboard_end_to_end(run, capsys):
    run("send VISITS STORE TOPIC FOLDER")
    run("consume TOPIC STORE FOLDER TIGHT")
    run("dashboard STORE FOLDER")
    run("lookup 1 2 STORE")
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|rank|BotID|Blockedat|" in stdout and "|1|1|2|" in stdout
    assert stdout.endswith("1\tTrue\n2\tNone\n")


def test_loop_command_runs_full_pipeline(run, capsys):
    run("loop VISITS STORE FOLDER TIGHT")
    assert "|1|1|2|" in capsys.readouterr().out.replace(" ", "")


def test_query_command_applies_settings_and_writes_output(run, folder):
    run("query bot_set TABLES OUTPUT TIGHT")
    assert collect_sorted_rows((folder / "output").read("user_key string")) == [("1",)]


def test_config_file_sets_defaults_that_cli_options_override(run, tmp_path, folder):
    config = {"store": str(tmp_path / "store"), "window_ms": 10_000, "bot_threshold": 0}
    (tmp_path / "config.json").write_text(json.dumps(config))
    run("detect-bots VISITS CONFIG --bot-threshold 2")
    run("list-bots CONFIG OUTPUT")
    assert collect_sorted_rows((folder / "output").read("user_key string")) == [("1",)]


@pytest.mark.parametrize("text", ['{"treshold": 3}', "[1]", "{"])
def test_rejects_invalid_config_file(run, tmp_path, text):
    (tmp_path / "config.json").write_text(text)
    with pytest.raises(SystemExit):
        run("reset STORE CONFIG")


@pytest.mark.parametrize(
    ("command", "left"),
    [("replay-flushes", {"2"}), ("replay-expiry FOLDER", {"1", "2"})],
)
def test_replays_recorded_store_commands(run, folder, command, left):
    run(f"{command} VISITS CALLS STORE TIGHT")
    entries = collect_sorted_rows(
        BoardStore(folder / "store").boards(), "board", "user_key"
    )
    assert {key for _, key in entries} == left
    assert ("viewers", "1") not in entries


def test_store_maintenance(run, folder):
    def get_user_keys(board):
        entries_df = BoardStore(folder / "store").entries().filter(f"board = '{board}'")
        return "".join(key for (key,) in collect_sorted_rows(entries_df, "user_key"))

    run("seed STORE BOARDS BOTS")
    run("backfill LINES STORE FOLDER")
    run("detect-bots VISITS STORE TIGHT")
    assert (get_user_keys("viewers"), get_user_keys("bot_set")) == ("1289", "19")
    run("purge-bots VISITS STORE")
    assert get_user_keys("viewers") == "28"
    run("expire STORE")
    assert (get_user_keys("viewers"), get_user_keys("bot_set")) == ("", "19")
    run("reset STORE")
    assert get_user_keys("bot_set") == ""


# Maps each command to (output table, column schema, expected distinct values).
JOB_RESULTS = {
    "follow-visits windows VISITS": ("job/output", "visits bigint", [1, 3]),
    "follow-visits sessions VISITS": ("job/output", "duration_ms bigint", [0, 2_500]),
    "follow-visits late-windows VISITS": (
        "job/spans/*/status=closed",
        "visits bigint",
        [1, 3],
    ),
    "follow-visits late-sessions VISITS": (
        "job/spans/*/status=closed",
        "t_in bigint",
        [0, 4_000],
    ),
    "follow-visits totals VISITS": ("job/totals", "first_ms bigint", [0, 4_000]),
    "follow-visits alerts VISITS": ("job/alerts", "alert_ms bigint", [2_500]),
    "follow-topic spans LINES": (
        "job/output",
        "close_ms bigint",
        [7_500, 9_000, 10_000],
    ),
    "follow-topic floods LINES": ("job/output", "visits bigint", [3]),
    "follow-topic site-rate LINES": ("job/output", "visits bigint", [4]),
    "follow-topic slowest LINES --topic-partitions 1": (
        "job/output",
        "kept bigint",
        [1, 3],
    ),
    "follow-topic ingest LINES": ("job/clicks", "log_offset bigint", [0, 1, 2, 3, 4]),
    "consume LINES STORE": ("store/*/lasting/*", "score double", [2_500]),
    "filter-bots VISITS STORE": ("store/*/bot_set/*", "user_key string", ["1"]),
    "current-boards VISITS STORE": (
        "store/*/expiring/*",
        "score double",
        [0, 1, 3, 2_500],
    ),
    "load-sessions VISITS": ("job", "t_out bigint", [2_500, 4_000, 30_000]),
}


def test_every_job_has_an_expected_result():
    assert {*VISIT_JOBS, *TOPIC_JOBS} <= {command.split()[1] for command in JOB_RESULTS}


@pytest.mark.parametrize("delivery_bytes", [2_000, 2**40])
@pytest.mark.parametrize("command", JOB_RESULTS)
def test_job_handles_out_of_order_input_without_data_loss(
    run, folder, command, delivery_bytes
):
    run(f"{command} FOLDER TIGHT --delivery-bytes {delivery_bytes}")
    table, schema, expected = JOB_RESULTS[command]
    assert (
        sorted({row[0] for row in (folder / table).read(schema).collect()}) == expected
    )


def test_records_sent_to_folder_can_be_ingested(run, folder):
    run("send VISITS STORE TOPIC FOLDER --flush")
    run("follow-topic ingest TOPIC FOLDER")
    assert (folder / "job/clicks").read("event_ms bigint").count() == 5
    run("call expire STORE")
    run("send-calls CALLS STORE FOLDER")
    commands_df = BoardStore(folder / "store").calls.read()
    assert collect_sorted_rows(commands_df, "command") == [
        ("expire",),
        ("flush",),
        ("flush",),
    ]


def test_clicks_are_stored_and_archived(run, tmp_path, folder):
    table_options = f"--clicks {tmp_path}/clicks --archive {tmp_path}/archive"
    run(f"store-clicks VISITS {table_options}")
    run(f"archive-clicks {table_options} --cut 1970-01-02")
    assert collect_sorted_rows(
        (folder / "archive").read("visits bigint"), "visits"
    ) == [(2,), (3,)]


def test_list_bots_prints_all_rows(run, spark, folder, capsys):
    bots_df = spark.range(50).selectExpr("string(id) AS user_key", "'True' AS flag")
    BoardStore(folder / "store").put_flags(bots_df)
    run("list-bots STORE")
    assert len(capsys.readouterr().out.splitlines()) == 1 + 50


@pytest.mark.parametrize(("option", "seconds"), [("--every", 2), ("CONFIG", 0.5)])
def test_dashboard_refreshes_at_configured_interval(
    run, tmp_path, monkeypatch, capsys, option, seconds
):
    def tick_twice(tick, interval, stop):
        assert interval == seconds
        tick()
        tick()

    (tmp_path / "config.json").write_text('{"every": "500 milliseconds"}')
    monkeypatch.setattr("footfall.cli.repeat", tick_twice)
    run(f"dashboard STORE FOLDER {option}")
    assert capsys.readouterr().out.count("Bot ID") == 1
