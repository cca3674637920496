"""Command-line interface. Each subcommand is a method whose parameter names define its options."""

import argparse
import inspect
import json
import logging
import threading
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import fields, replace
from datetime import date
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from footfall.jobs import maintenance
from footfall.jobs.archive import ClickArchive, to_epoch_day
from footfall.jobs.dashboard import REFRESH_SECONDS, Dashboard, repeat
from footfall.jobs.loop import LiveLoop, run_closed_loop
from footfall.jobs.session_table import SessionTable
from footfall.operators.boards import SESSION, WINDOW
from footfall.operators.clicks import visits_to_clicks
from footfall.operators.expiry import EXPIRE, FLUSH
from footfall.plans.catalog import all_queries
from footfall.session import build_session
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import (
    BOARD_ENTRIES,
    KNOWN_BOTS,
    PAGE_VISITS,
    STORE_COMMANDS,
    Table,
)
from footfall.sources.topic import open_topic
from footfall.storage.board_store import BoardStore
from footfall.storage.folder import Folder
from footfall.streaming import feeds
from footfall.streaming.consumer import ExpiringLeaderboardJob, SharedStoreConsumer
from footfall.streaming.guard import BotFilterJob, EarlyAlertJob
from footfall.streaming.ingest import IngestJob
from footfall.streaming.late import LateAwareSpanJob
from footfall.streaming.sender import (
    CommandProducer,
    VisitProducer,
    run_with_expiry_renewal,
)
from footfall.streaming.slowest import PartitionAlignedCountJob
from footfall.streaming.totals import UserTotalsJob


def _create_slowest_partition_counts(
    folder: Folder, settings: Settings
) -> PartitionAlignedCountJob:
    partitions = folder.spark.range(settings.topic_partitions).toDF("partition_no")
    return PartitionAlignedCountJob(folder, partitions, settings)


VISIT_JOBS = {
    "windows": feeds.WindowCountJob,
    "sessions": feeds.SessionizationJob,
    "late-windows": partial(LateAwareSpanJob, kind=WINDOW),
    "late-sessions": partial(LateAwareSpanJob, kind=SESSION),
    "totals": UserTotalsJob,
    "alerts": EarlyAlertJob,
}
TOPIC_JOBS = {
    "spans": feeds.SpanArchiveJob,
    "floods": feeds.BurstDetectionJob,
    "site-rate": feeds.SiteRateJob,
    "slowest": _create_slowest_partition_counts,
    "ingest": IngestJob,
}

OPTIONS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "visit_job": {"choices": VISIT_JOBS},
    "topic_job": {"choices": TOPIC_JOBS},
    "command": {"choices": [FLUSH, EXPIRE]},
    "keys": {"nargs": "+", "help": "user keys"},
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--visits": {"required": True, "help": "Parquet file or folder of page visits"},
    "--topic": {
        "required": True,
        "help": "Parquet file or folder, or kafka://host:port/name",
    },
    "--store": {"required": True, "help": "folder of the boards and the bot set"},
    "--folder": {
        "required": True,
        "help": "folder for this job's tables and checkpoints",
    },
    "--calls": {
        "required": True,
        "help": "Parquet table of recorded flush and expire calls",
    },
    "--clicks": {"required": True, "help": "folder of the click table"},
    "--archive": {"required": True, "help": "folder of the archived sessions"},
    "--cut": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first UTC date to keep whole",
    },
    "--output": {"help": "new folder for the result; without it all rows are printed"},
    "--boards": {"help": "Parquet table of board entries"},
    "--bot-set": {"help": "Parquet table of known bots"},
    "--every": {
        "nargs": "?",
        "const": f"{REFRESH_SECONDS} seconds",
        "help": "keep running, and look for news this often (default: %(const)s)",
    },
    "--flush": {
        "action": "store_true",
        "help": "have the consumer empty the store first",
    },
    "--strict": {"action": "store_true", "help": "fail on a malformed line"},
}


class Commands:
    """CLI subcommands that share a Spark session and settings."""

    def __init__(self, spark: SparkSession, overrides: dict[str, int]) -> None:
        self._spark = spark
        self._chosen = overrides
        self._settings = Settings(**overrides)

    def query(self, name: str, tables: str, output: str | None) -> None:
        """Run a predefined query on a folder of tables."""
        query_fn = all_queries()[name]
        settings_param = inspect.signature(query_fn).parameters.get("settings")
        settings = (
            [replace(settings_param.default, **self._chosen)] if settings_param else []
        )
        self._emit(query_fn(self._spark, tables, *settings), output)

    def send(
        self,
        visits: str,
        store: str,
        topic: str,
        folder: str,
        every: str | None,
        flush: bool,
    ) -> None:
        """Produce non-bot visits as keyed lines. When running continuously, also renew expiry."""
        target_topic = open_topic(self._spark, topic)
        board_store = self._store(store)
        producer = VisitProducer(
            self._folder(folder),
            target_topic,
            board_store.bot_set,
            self._settings,
            board_store.bot_set_version,
        )
        if flush:
            board_store.calls.call(FLUSH)
        if every is None:
            producer.run(self._visits(visits))
            return
        with (
            closing(producer.intake.deliveries(self._visits(visits), every)) as batches,
            closing(producer.steps(batches)) as steps,
        ):
            run_with_expiry_renewal(steps, board_store.calls, self._settings)

    def call(self, command: str, store: str) -> None:
        """Enqueue a flush or expire command, which the consumer applies in event time."""
        self._store(store).calls.call(command)

    def send_calls(
        self, calls: str, store: str, folder: str, every: str | None
    ) -> None:
        """Enqueue recorded flush and expire commands for the consumer."""
        job = CommandProducer(
            self._folder(folder), self._store(store).calls, self._settings
        )
        job.run(STORE_COMMANDS.stream(self._folder(calls)), every)

    def consume(
        self, topic: str, store: str, folder: str, every: str | None, strict: bool
    ) -> None:
        """Consume the topic into the three leaderboards and bot set, applying queued commands."""
        job = SharedStoreConsumer(
            self._folder(folder), self._store(store), self._settings, strict
        )
        job.run(open_topic(self._spark, topic).stream(), every)

    def dashboard(self, store: str, folder: str, every: str | None) -> None:
        """Publish and print the dashboard tables, once or whenever the store changes."""
        dashboard = Dashboard(self._folder(folder), self._settings)
        board_store = self._store(store)

        def show_if_changed() -> None:
            if dashboard.update(board_store):
                for table in dashboard.tables.values():
                    table.read().orderBy("rank").show(
                        self._settings.top_n, truncate=False
                    )

        if every is None:
            show_if_changed()
        else:
            repeat(show_if_changed, self._seconds(every), threading.Event())

    def loop(self, visits: str, store: str, folder: str) -> None:
        """Rebuild the store and the dashboard from recorded visits, blocking bots at the source."""
        visits_df = self._read(PAGE_VISITS, visits)
        run_closed_loop(
            visits_df, self._folder(folder), self._store(store), self._settings
        )
        self.dashboard(store, f"{folder}/dashboard", every=None)

    def live(self, visits: str, store: str, topic: str, folder: str) -> None:
        """Run the producer, consumer and dashboard together until stopped."""
        target_topic = open_topic(self._spark, topic)
        loop = LiveLoop(
            self._folder(folder), target_topic, self._store(store), self._settings
        )
        loop.run(self._visits(visits))

    def follow_visits(
        self, visit_job: str, visits: str, folder: str, every: str | None
    ) -> None:
        """Run a streaming job on visits."""
        job = VISIT_JOBS[visit_job](self._folder(folder), settings=self._settings)
        job.run(self._visits(visits), every)

    def follow_topic(
        self, topic_job: str, topic: str, folder: str, every: str | None
    ) -> None:
        """Run a streaming job on the topic."""
        job = TOPIC_JOBS[topic_job](self._folder(folder), settings=self._settings)
        job.run(open_topic(self._spark, topic).stream(), every)

    def filter_bots(
        self, visits: str, store: str, folder: str, every: str | None
    ) -> None:
        """Filter visits against the stored bot set, and add newly detected bots to it."""
        board_store = self._store(store)
        job = BotFilterJob(
            self._folder(folder),
            board_store.bot_set,
            self._settings,
            board_store.put_flags,
        )
        job.run(self._visits(visits), every)

    def current_boards(
        self, visits: str, store: str, folder: str, every: str | None
    ) -> None:
        """Maintain leaderboards that expire by event time."""
        job = ExpiringLeaderboardJob(
            self._folder(folder), self._store(store), self._settings
        )
        job.run(self._visits(visits), every)

    def load_sessions(self, visits: str, folder: str) -> None:
        """Apply pending daily loads to the session table."""
        table = SessionTable(self._folder(folder), self._settings)
        for day in table.load(self._read(PAGE_VISITS, visits)):
            print(f"loaded {day}")

    def store_clicks(self, visits: str, clicks: str, archive: str) -> None:
        """Append recorded visits to the click table."""
        self._archive(clicks, archive).add(self._clicks(visits))

    def archive_clicks(self, clicks: str, archive: str, cut: date) -> None:
        """Roll up clicks into session rows for sessions that closed before the cutoff date."""
        self._archive(clicks, archive).archive(to_epoch_day(cut))

    def backfill(self, topic: str, store: str, folder: str) -> None:
        """Merge the topic's retained records into the leaderboards in one batch."""
        lines = open_topic(self._spark, topic).read()
        quarantine = self._folder(folder).new_child("backfill") / "quarantine"
        merged = maintenance.backfill(
            lines, self._store(store), quarantine, self._settings
        )
        merged.groupBy("board", "outcome").count().orderBy("board", "outcome").show()

    def seed(self, store: str, boards: str | None, bot_set: str | None) -> None:
        """Load existing leaderboards or an existing bot set into the store."""
        if boards is not None:
            self._store(store).put_scores(self._read(BOARD_ENTRIES, boards))
        if bot_set is not None:
            self._store(store).put_flags(self._read(KNOWN_BOTS, bot_set))

    def detect_bots(self, visits: str, store: str) -> None:
        """Detect bots in recorded visits and add them to the bot set."""
        maintenance.extend_bot_set(
            self._clicks(visits), self._store(store), self._settings
        )

    def purge_bots(self, visits: str, store: str) -> None:
        """Delete known and newly detected bots from the viewer and engagement leaderboards."""
        maintenance.purge_bots(self._clicks(visits), self._store(store), self._settings)

    def lookup(self, keys: list[str], store: str) -> None:
        """Print the bot flag of each user, or None."""
        flags = dict(
            self._store(store).bot_set().filter(col("user_key").isin(keys)).collect()
        )
        for key in keys:
            print(f"{key}\t{flags.get(key)}")

    def list_bots(self, store: str, output: str | None) -> None:
        """Print or export the whole bot set."""
        self._emit(self._store(store).bot_set(), output)

    def replay_expiry(self, visits: str, calls: str, store: str, folder: str) -> None:
        """Replay recorded visits and expire commands, saving snapshots of the cleared entries."""
        clicks = self._clicks(visits)
        commands = self._read(STORE_COMMANDS, calls)
        board_store = self._store(store)
        history = self._folder(folder)
        maintenance.replay_expiry(
            clicks, commands, board_store, history, self._settings
        ).show()

    def replay_flushes(self, visits: str, calls: str, store: str) -> None:
        """Replay recorded visits and the flush commands issued on producer restarts."""
        clicks = self._clicks(visits)
        commands = self._read(STORE_COMMANDS, calls)
        maintenance.replay_flushes(clicks, commands, self._store(store), self._settings)

    def expire(self, store: str) -> None:
        """Clear the viewer and engagement leaderboards now. Use 'call' if a consumer is running."""
        self._store(store).expire()

    def reset(self, store: str) -> None:
        """Clear all leaderboards and the bot set immediately."""
        self._store(store).reset()

    def _emit(self, result: DataFrame, output: str | None) -> None:
        if output is None:
            print(*result.columns, sep="\t")
            for row in result.toLocalIterator():
                print(*row, sep="\t")
        else:
            self._folder(output).publish(result)

    def _folder(self, path: str) -> Folder:
        return Folder(self._spark, path)

    def _store(self, path: str) -> BoardStore:
        return BoardStore(self._folder(path))

    def _read(self, table: Table, path: str) -> DataFrame:
        return self._folder(path).read(table.schema)

    def _clicks(self, visits_path: str) -> DataFrame:
        return visits_to_clicks(self._read(PAGE_VISITS, visits_path))

    def _visits(self, path: str) -> DataFrame:
        return PAGE_VISITS.stream(self._folder(path))

    def _archive(self, clicks_path: str, archive_path: str) -> ClickArchive:
        return ClickArchive(
            self._folder(clicks_path), self._folder(archive_path), self._settings
        )

    def _seconds(self, interval: str) -> float:
        epoch_plus_interval = timestamp_millis(lit(0)) + lit(interval).cast("interval")
        return (
            self._spark.range(1).select(epoch_plus_interval.cast("double")).first()[0]
        )


def _add_command(
    subparsers: argparse.Action,
    name: str,
    method: Callable[..., None],
    config: dict[str, Any],
) -> None:
    def get_config_kwargs(key: str) -> dict[str, Any]:
        return {"default": config[key], "required": False} if key in config else {}

    parser = subparsers.add_parser(
        name.replace("_", "-"), help=method.__doc__, description=method.__doc__
    )
    parser.set_defaults(method=method)
    for parameter in list(inspect.signature(method).parameters)[1:]:
        option = parameter if parameter in OPTIONS else _to_cli_flag(parameter)
        parser.add_argument(option, **OPTIONS[option] | get_config_kwargs(parameter))
    parser.add_argument(
        "--config", help="JSON file with values for options and settings"
    )
    settings = parser.add_argument_group("settings")
    for field in fields(Settings):
        kwargs = {
            "type": int,
            "metavar": "N",
            "help": f"default: {getattr(DEFAULTS, field.name)}",
        }
        settings.add_argument(
            _to_cli_flag(field.name), **kwargs | get_config_kwargs(field.name)
        )


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _read_config(argv: Sequence[str] | None) -> dict[str, Any]:
    """Load the ``--config`` file and validate its keys. All commands can share one file."""
    parser = argparse.ArgumentParser("footfall", add_help=False, allow_abbrev=False)
    parser.add_argument("--config", type=Path)
    path = parser.parse_known_args(argv)[0].config
    try:
        config = (
            {} if path is None else dict(json.loads(path.read_text(encoding="utf-8")))
        )
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot read {path}: {error}")
    settings = {field.name for field in fields(Settings)}
    for key in config:
        if key not in settings and ("-" in key or _to_cli_flag(key) not in OPTIONS):
            parser.error(f"unknown key in {path}: {key}")
    return config


def build_parser(config: dict[str, Any]) -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Command-line options override those in ``config``."""
    parser = argparse.ArgumentParser(
        "footfall", description="Click-stream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            _add_command(subparsers, name, method, config)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, creating a session if needed."""
    parser = build_parser(_read_config(argv))
    args = vars(parser.parse_args(argv))
    del args["config"]
    setting_args = {field.name: args.pop(field.name) for field in fields(Settings)}
    overrides = {
        name: value for name, value in setting_args.items() if value is not None
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session("footfall")
    args.pop("method")(Commands(spark, overrides), **args)
