"""Leaderboard expiry, derived by replaying the commands the producer sends to the store.

``expire`` schedules a clear ``expiry_ms`` later, unless one is already pending. ``flush`` clears
immediately and cancels any pending expiry. All other commands are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.functions.epoch import floor_to, to_epoch_ms
from footfall.operators.boards import EXPIRING_BOARDS, get_latest_writes
from footfall.operators.ordering import asof_join
from footfall.settings import DEFAULTS, Settings
from footfall.storage.scratch import materialize

FLUSH = "flush"
EXPIRE = "expire"
NEVER_CLEARED = -1

_EXPIRY_PERIODS_PER_CHUNK = 720


def _last_element(values: Column | str) -> Column:
    return element_at(values, -1)


def _chunk_commands(commands: DataFrame, chunk_ms: int) -> DataFrame:
    """Collect a sorted ``calls`` array per time ``chunk``, at most one entry per millisecond."""
    is_flush = col("command") == FLUSH
    return (
        commands.filter(col("command").isin(FLUSH, EXPIRE))
        .groupBy(to_epoch_ms("issued_at").alias("at_ms"))
        .agg(
            bool_or(is_flush).alias("flushes"),
            max_by(~is_flush, "command_id").alias("arms"),
        )
        .groupBy(floor_to("at_ms", chunk_ms).alias("chunk"))
        .agg(
            sort_array(collect_list(struct("at_ms", "flushes", "arms"))).alias("calls")
        )
    )


def _replay_chunk(initial_state: Column, expiry_ms: int) -> Column:
    """Replay a chunk's commands and return its clear times.

    ``initial_state`` is the last clear time carried over from earlier chunks, and may be null. Only
    the final element of the result can still be pending, so only it can be cancelled later.
    """

    def apply_command(clear_times: Column, cmd: Column) -> Column:
        after_flush = array_append(
            F.filter(clear_times, lambda ts: ts <= cmd.at_ms), cmd.at_ms
        )
        sets_expiry = cmd.arms & (
            cmd.flushes | coalesce(_last_element(clear_times) <= cmd.at_ms, lit(True))
        )
        return concat(
            when(cmd.flushes, after_flush).otherwise(clear_times),
            when(sets_expiry, array(cmd.at_ms + expiry_ms)).otherwise(array()),
        )

    return aggregate("calls", array(initial_state).cast("array<bigint>"), apply_command)


def _compute_clear_events(commands: DataFrame, settings: Settings) -> DataFrame:
    """Return a ``cleared_ms`` row for each expiry that fires and each millisecond with a flush.

    A command's effect depends on all earlier commands, but the log is replayed in parallel chunks,
    one day each by default. Prior state only determines how many of a chunk's leading commands are
    ignored, so each chunk is first replayed for each of those few candidate states. A sequential
    scan over the resulting transitions, a few numbers per chunk, then resolves every chunk's actual
    initial state.
    """
    ttl_ms = settings.expiry_ms
    chunks = materialize(_chunk_commands(commands, ttl_ms * _EXPIRY_PERIODS_PER_CHUNK))
    first_ttl_end = col("chunk") + ttl_ms
    chunk_end = col("chunk") + ttl_ms * _EXPIRY_PERIODS_PER_CHUNK

    def compute_transition(candidate: Column) -> Column:
        last_clear = _last_element(_replay_chunk(candidate, ttl_ms))
        return struct(
            candidate.alias("case"),
            when(last_clear >= chunk_end, last_clear).alias("ahead"),
        )

    def propagate_state(states: Column, chunk: Column) -> Column:
        pending_ms = _last_element(states)
        matches = F.filter(
            chunk.outcomes,
            lambda result: pending_ms.isNull() | (result.case >= pending_ms),
        )
        return array_append(states, matches[0].ahead)

    candidates = array_append(
        F.filter("calls.at_ms", lambda ts: ts < first_ttl_end), first_ttl_end
    )
    summary = struct(
        "chunk", transform(candidates, compute_transition).alias("outcomes")
    )
    no_pending_expiry = array(lit(None).cast("bigint"))
    # There is one more state than there are chunks: the expiry still pending when the log ends.
    initial_states = (
        chunks.agg(sort_array(collect_list(summary)).alias("log"))
        .select(
            "log.chunk",
            aggregate("log", no_pending_expiry, propagate_state).alias("inherited"),
        )
        .select(inline(arrays_zip("chunk", "inherited")))
    )
    chunk_clears = F.filter(
        _replay_chunk(col("inherited"), ttl_ms), lambda ts: ts < chunk_end
    )
    clear_times = when(col("chunk").isNull(), array("inherited")).otherwise(
        chunk_clears
    )
    joined = initial_states.join(chunks, "chunk", "left")
    return joined.select(explode(clear_times).alias("cleared_ms")).dropna()


def get_clear_times(commands: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the distinct times at which the expiring boards are cleared, as ``cleared_ms``."""
    return _compute_clear_events(commands, settings).distinct()


def build_store_schedule(
    commands: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the store's timeline of flushes and expiries by ``at_ms``.

    ``flush_id`` is null for expiries, and ``run_no`` counts the preceding flushes. An expiry sorts
    before flushes in the same millisecond. The schedule needs a global sort, but contains at most
    one expiry per ``expiry_ms``.
    """
    flushes = commands.filter(col("command") == FLUSH).select(
        to_epoch_ms("issued_at").alias("at_ms"), col("command_id").alias("flush_id")
    )
    clear_events = _compute_clear_events(commands, settings).toDF("at_ms")
    expiries = clear_events.exceptAll(flushes.select("at_ms").distinct())
    preceding_rows = Window.orderBy("at_ms", "flush_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    events = flushes.unionByName(expiries, allowMissingColumns=True)
    return events.withColumn("run_no", count("flush_id").over(preceding_rows))


def get_runs_until(schedule: DataFrame, now_ms: int) -> DataFrame:
    """Return store runs up to ``now_ms`` in order, each with its last expiry and closing flush."""
    past_events = schedule.filter(col("at_ms") <= now_ms)
    is_flush = isnotnull("flush_id")
    current_run = past_events.agg(count("flush_id").alias("run_no"))
    return (
        past_events.unionByName(current_run, allowMissingColumns=True)
        .groupBy("run_no")
        .agg(
            F.max(when(~is_flush, col("at_ms"))).alias("cleared_ms"),
            F.max(when(is_flush, col("at_ms"))).alias("flush_ms"),
            F.max("flush_id").alias("flush_id"),
        )
        .orderBy("run_no")
    )


def last_flush_ms(commands: DataFrame) -> int | None:
    """Return the last flush time in epoch milliseconds, or None if there is no flush.

    The time is rounded up, so writes at or after it are unaffected by any flush.
    """
    rounded_up = to_epoch_ms(F.max("issued_at") + expr("INTERVAL 999 MICROSECONDS"))
    return commands.filter(col("command") == FLUSH).agg(rounded_up).first()[0]


def get_board_epoch_snapshots(writes: DataFrame, clear_times: DataFrame) -> DataFrame:
    """Snapshot the expiring boards at the end of each epoch. An epoch starts at ``cleared_ms``."""
    expiring_writes = writes.filter(col("board").isin(*EXPIRING_BOARDS))
    epoch_writes = asof_join(expiring_writes, "written_ms", clear_times, "cleared_ms")
    return get_latest_writes(
        epoch_writes.fillna(NEVER_CLEARED, "cleared_ms"), "cleared_ms"
    )


def summarize_board_epochs(snapshots: DataFrame) -> DataFrame:
    """Compute the member count, top score and total score for each leaderboard and epoch."""
    return snapshots.groupBy("board", "cleared_ms").agg(
        count("*").alias("members"),
        F.max("score").alias("top_score"),
        F.sum("score").alias("score_sum"),
    )
