"""Streaming jobs that maintain the leaderboards and the bot set."""

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.epoch import MIN_EPOCH_MS, period_index
from footfall.operators.boards import (
    BOTS,
    ENGAGEMENT,
    build_leaderboard_updates,
    survives_expiry,
)
from footfall.operators.clicks import visits_to_clicks
from footfall.operators.expiry import get_runs_until, build_store_schedule
from footfall.settings import DAY_MS, DEFAULTS, Settings
from footfall.storage.batch_table import BatchStateTable
from footfall.storage.board_store import BoardStore
from footfall.storage.folder import Folder
from footfall.storage.scratch import VersionedCache, materialize, create_scratch_folder
from footfall.streaming.closing import aggregate_closed_spans
from footfall.streaming.job import LineJob, StreamJob
from footfall.streaming.sinks import batch_sink


class _LeaderboardJob(StreamJob):
    """Base leaderboard job. Scores are absolute, so replaying a micro-batch is idempotent."""

    def __init__(
        self, folder: Folder, store: BoardStore, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(folder, settings)
        self.store = store

    def _writes(self, clicks: DataFrame) -> DataFrame:
        return build_leaderboard_updates(
            aggregate_closed_spans(clicks, self.settings), self.settings
        )


class LeaderboardConsumer(_LeaderboardJob, LineJob):
    """Consumes topic lines to update the three leaderboards and the bot set.

    Malformed lines are quarantined, or fail the job if ``strict`` is set.
    """

    def __init__(
        self,
        folder: Folder,
        store: BoardStore,
        settings: Settings = DEFAULTS,
        strict: bool = False,
    ) -> None:
        super().__init__(folder, store, settings)
        self.strict = strict

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "boards": batch_sink(
                self._writes(df), lambda batch, _: self.store.record(batch)
            )
        }


class _TimedLeaderboardJob(_LeaderboardJob):
    """A job that updates the store as event time advances, even if no window or session closes.

    Spark does not expose the watermark to sinks, so click event times are unioned with the updates.
    """

    @abstractmethod
    def _update(self, updates: DataFrame, watermark_ms: int) -> None:
        """Apply the updates that are due as of ``watermark_ms``.

        Evaluating ``updates`` executes the micro-batch, so do it exactly once, by writing them out.
        """

    def _timed_sinks(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        max_time_state = BatchStateTable(self.folder / "latest", "t_out bigint")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            observation = Observation()
            observed = batch.observe(observation, F.max("t_out").alias("t_out"))
            updates = observed.filter(isnotnull("board"))
            prev_state = max_time_state.read_batch(batch_id - 1)
            prev_ms = next((row.t_out for row in prev_state.take(1)), None)
            if prev_ms is None:
                # No updates can be due yet, but the batch must run to populate the state store.
                materialize(updates)
            else:
                self._update(
                    updates, max(MIN_EPOCH_MS, prev_ms - self.settings.allowed_delay_ms)
                )
            max_event_ms = greatest(F.max("t_out"), lit(observation.get["t_out"]))
            max_time_state.append(prev_state.agg(max_event_ms.alias("t_out")), batch_id)

        event_times = clicks.select(col("event_ms").alias("t_out"))
        combined = self._writes(clicks).unionByName(
            event_times, allowMissingColumns=True
        )
        return {"boards": batch_sink(combined, process_batch)}


class ExpiringLeaderboardJob(_TimedLeaderboardJob):
    """Builds leaderboards from visits and clears expiring ones every event-time ``expiry_ms``."""

    _cleared_ms: int | None = None

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return self._timed_sinks(visits_to_clicks(df))

    def _update(self, updates: DataFrame, watermark_ms: int) -> None:
        period_start_ms = watermark_ms - watermark_ms % self.settings.expiry_ms
        if period_start_ms != self._cleared_ms:
            self.store.expire(period_start_ms)
            self._cleared_ms = period_start_ms
        self.store.record(materialize(updates.filter(survives_expiry(period_start_ms))))


class SharedStoreConsumer(LeaderboardConsumer, _TimedLeaderboardJob):
    """A consumer that also applies the calls that other processes submit to the store.

    This keeps the store single-writer. A call takes effect when event time reaches its timestamp,
    before updates with the same timestamp, or immediately if it is submitted late. Open windows and
    sessions are unaffected.
    """

    _cleared_ms: int | None = None

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        calls = self.store.calls
        self._schedule = VersionedCache(
            lambda: build_store_schedule(calls.read(), self.settings), calls.version
        )
        return self._timed_sinks(df)

    def _update(self, updates: DataFrame, watermark_ms: int) -> None:
        if not self.store.calls.version():
            self.store.record(materialize(updates))
            return
        pending = self._pending_runs(watermark_ms)
        # Partition by run so that each reads only its own updates. Expired updates are dropped.
        run_no = coalesce(*(when(predicate, run.run_no) for run, predicate in pending))
        assigned = updates.withColumn("run_no", run_no).filter(isnotnull("run_no"))
        staging = (
            create_scratch_folder(updates.sparkSession, "writes") / "runs"
        ).publish(assigned, ["run_no"])
        for run, _ in pending:
            if run.cleared_ms not in (None, self._cleared_ms):
                self.store.expire(run.cleared_ms)
                self._cleared_ms = run.cleared_ms
            partition = staging / f"run_no={run.run_no}"
            if partition.exists():
                self.store.record(partition.read(updates.schema))
            if run.flush_id is not None:
                self.store.reset(run.flush_id)

    def _pending_runs(self, watermark_ms: int) -> list[tuple[Row, Column]]:
        """Return the runs not yet flushed, each with a predicate that selects its updates."""
        applied = self.store.applied_flushes()
        written_ms = col("written_ms")
        start_ms = MIN_EPOCH_MS
        pending = []
        for run in get_runs_until(
            self._schedule.read(), watermark_ms
        ).toLocalIterator():
            if run.flush_id not in applied:
                predicate = written_ms >= start_ms
                if run.flush_id is not None:
                    predicate &= written_ms < run.flush_ms
                if run.cleared_ms is not None:
                    predicate &= survives_expiry(run.cleared_ms)
                pending.append((run, predicate))
            start_ms = run.flush_ms
        return pending


class DailyLeaderboardJob(_LeaderboardJob):
    """Builds the page's two leaderboards from visits, committing each UTC date separately.

    This lets readers see every end-of-day state, even while processing a backlog. After each
    commit, ``on_commit`` is called with the date as days since the Unix epoch.
    """

    def __init__(
        self,
        folder: Folder,
        store: BoardStore,
        on_commit: Callable[[int], None],
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(folder, store, settings)
        self._on_commit = on_commit

    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "boards": batch_sink(
                self._writes(visits_to_clicks(df)), self._commit_by_date
            )
        }

    def _commit_by_date(self, updates: DataFrame, _: int) -> None:
        page_updates = updates.filter(col("board").isin(BOTS, ENGAGEMENT))
        dated = page_updates.withColumn("day", period_index("written_ms", DAY_MS))
        staging = (
            create_scratch_folder(updates.sparkSession, "writes") / "days"
        ).publish(dated, ["day"])
        for day in sorted(
            int(name.removeprefix("day=")) for name in staging.names("day=")
        ):
            self.store.record((staging / f"day={day}").read(updates.schema))
            self._on_commit(day)
