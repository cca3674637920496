"""Replay a stored table into a streaming job, one delivery (batch of files) at a time.

Each replay iterator moves the next delivery into an inbox directory and yields a stream over that
directory. The caller processes all available input before advancing, so each delivery is one
micro-batch regardless of its file count. Progress is persisted in the ``work`` directory, so an
interrupted replay can resume.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from footfall.functions.epoch import MIN_EPOCH_MS, floor_to, period_index, to_epoch_ms
from footfall.settings import DAY_MS, DEFAULTS, SECOND_MS, Settings
from footfall.sources.shares import small_file_write_options, has_small_splits
from footfall.sources.tables import PAGE_VISITS, TOPIC_LINES, Table
from footfall.storage.folder import Folder

# Without rebalancing by delivery, every task may write a small file to every delivery.
GATHER_ABOVE_BYTES = 4 * 2**30


def visit_time() -> Column:
    """Return a visit's event time in epoch milliseconds, floored to the second.

    This matches the wire format and prevents one second from being split across deliveries.
    """
    return floor_to(to_epoch_ms("visited_at"), SECOND_MS)


def arrival_time() -> Column:
    """Return a visit's arrival time in epoch milliseconds."""
    return to_epoch_ms("received_at")


def append_time() -> Column:
    """Return a topic record's append time in epoch milliseconds."""
    return to_epoch_ms("appended_at")


def replay_visits_by_event_time(
    source: Folder, work: Folder, settings: Settings = DEFAULTS, at_least: int = 1
) -> Iterator[DataFrame]:
    """Replay visits in batches ordered by event time, so that none arrives late."""
    return _replay_in_order(PAGE_VISITS, visit_time(), source, work, settings, at_least)


def replay_visits_by_arrival_time(
    source: Folder, work: Folder, settings: Settings = DEFAULTS, at_least: int = 1
) -> Iterator[DataFrame]:
    """Replay visits in batches ordered by arrival time."""
    return _replay_in_order(
        PAGE_VISITS, arrival_time(), source, work, settings, at_least
    )


def replay_lines_by_append_time(
    source: Folder, work: Folder, settings: Settings = DEFAULTS, at_least: int = 1
) -> Iterator[DataFrame]:
    """Replay topic records in batches ordered by append time, keeping ties in the same batch."""
    return _replay_in_order(
        TOPIC_LINES, append_time(), source, work, settings, at_least
    )


def replay_visits_by_arrival_date(source: Folder, work: Folder) -> Iterator[DataFrame]:
    """Replay visits in one batch per UTC arrival date, including late visits."""
    stage_fn = partial(
        cut, PAGE_VISITS, source, time=arrival_time(), count=1, step_ms=DAY_MS
    )
    return _deliver(PAGE_VISITS, work, stage_fn)


def slice_count(source: Folder, settings: Settings, at_least: int = 1) -> int:
    """Return the number of deliveries needed to keep each within ``delivery_bytes``."""
    return max(at_least, math.ceil(source.size_bytes() / settings.delivery_bytes))


def cut(
    table: Table,
    source: Folder,
    waiting: Folder,
    time: Column,
    count: int,
    step_ms: int | None,
) -> None:
    """Copy rows into time-ordered ``delivery=STEP_SLICE`` partitions, with null times first.

    Rows are split into ``count`` quantile buckets of ``time`` and at every multiple of ``step_ms``.
    """
    df = table.read_below(source)
    time = coalesce(time, lit(MIN_EPOCH_MS))
    sliced_df = df.withColumn("slice", lit(0))
    if count > 1:
        time_df = df.withColumn("time", time.cast("double"))
        bounds = time_df.approxQuantile(
            "time", [i / count for i in range(1, count)], 0.05 / count
        )
        splits = [-math.inf, *sorted(set(bounds or [0.0])), math.inf]
        sliced_df = Bucketizer(
            splits=splits, inputCol="time", outputCol="slice"
        ).transform(time_df)
    step = lit(0) if step_ms is None else period_index(time, step_ms)
    delivery = concat_ws("_", step, col("slice").cast("int")).alias("delivery")
    output_df = sliced_df.select(*df.columns, delivery)
    if source.size_bytes() > GATHER_ABOVE_BYTES:
        output_df = output_df.hint("rebalance", "delivery")
    waiting.publish(output_df, ["delivery"], small_file_write_options())


def list_pending_deliveries(waiting: Folder) -> list[tuple[int, int, str]]:
    """Return sorted (step, slice, directory name) tuples for the deliveries staged by ``cut``."""
    names = waiting.names("delivery=")
    return sorted(
        (*map(int, name.partition("=")[2].split("_")), name) for name in names
    )


def _replay_in_order(
    table: Table,
    time: Column,
    source: Folder,
    work: Folder,
    settings: Settings,
    at_least: int,
) -> Iterator[DataFrame]:
    """Replay a table in time order, in place if it fits in one delivery and has small splits."""
    count = slice_count(source, settings, at_least)
    if count == 1 and not work.exists() and has_small_splits(table.read_below(source)):
        return iter([table.stream(source)])
    return _deliver(
        table, work, partial(cut, table, source, time=time, count=count, step_ms=None)
    )


def _deliver(
    table: Table, work: Folder, stage_fn: Callable[[Folder], None]
) -> Iterator[DataFrame]:
    waiting = work / "waiting"
    inbox = (work / "inbox").create()
    if not waiting.exists():
        stage_fn(waiting)
    deliveries = list_pending_deliveries(waiting)
    stream_df = table.stream(inbox)
    # Let the job finish an interrupted delivery first, or set up its output if there is no input.
    if inbox.names("delivery=") or not deliveries:
        yield stream_df
    for *_, name in deliveries:
        (waiting / name).move_to(inbox / name)
        yield stream_df
