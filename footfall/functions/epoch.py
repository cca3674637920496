"""Arithmetic on epoch milliseconds.

Timestamps are plain 64-bit integers throughout the library, so results do not depend on the session
time zone. An input line may contain any 64-bit value, so these helpers are overflow-safe.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    try_add,
    unix_millis,
    when,
)

from footfall.settings import DAY_MS

MIN_EPOCH_MS = -(2**63)


def to_epoch_ms(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return unix_millis(timestamp)


def floor_to(ms: Column | str, step_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``step_ms``, including negative values."""
    ms = col(ms) if isinstance(ms, str) else ms
    min_multiple = MIN_EPOCH_MS + -MIN_EPOCH_MS % step_ms
    return when(ms < min_multiple, MIN_EPOCH_MS).otherwise(ms - pmod(ms, lit(step_ms)))


def try_add_ms(ms: Column | str, delta_ms: int) -> Column:
    """Add ``delta_ms`` to a timestamp, returning null (meaning "never") on overflow."""
    return try_add(ms, lit(delta_ms))


def period_index(ms: Column | str, period_ms: int) -> Column:
    """Return the index of the epoch-aligned period that contains a timestamp."""
    ms = col(ms) if isinstance(ms, str) else ms
    return call_function("div", ms, lit(period_ms)) - (ms % period_ms < 0).cast("int")


def utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_index(ms, DAY_MS).cast("int"))
