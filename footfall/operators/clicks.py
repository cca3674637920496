"""Batch and streaming conversions between clicks and raw visits, events or topic lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    format_string,
    raise_error,
)

from footfall.functions.epoch import to_epoch_ms
from footfall.functions.lines import (
    encode_line,
    get_parse_error,
    parse_event_ms,
    parse_user_key,
    partition_for_key,
    user_key,
)


def _prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in a generator so Spark does not inline it into every filter on it."""
    return explode(array(expr))


def visits_to_clicks(
    visits: DataFrame, *extra_cols: Column | str, time: str = "visited_at"
) -> DataFrame:
    """Convert visits with a non-null user and timestamp to clicks, retaining ``extra_cols``."""
    valid_visits = visits.filter(col("user_id").isNotNull() & col(time).isNotNull())
    return valid_visits.select(
        "user_id", to_epoch_ms(time).alias("event_ms"), *extra_cols
    )


def parse_records(
    records: DataFrame, *extra_cols: Column | str, strict: bool = False
) -> DataFrame:
    """Parse each ``line`` into ``user_id`` and ``event_ms``, retaining ``extra_cols``.

    A malformed line yields a null ``event_ms``, or fails the job if ``strict`` is set.
    """
    event_ms = parse_event_ms("line")
    if strict:
        message = format_string(
            "malformed line (%s): %s", get_parse_error("line"), "line"
        )
        event_ms = coalesce(event_ms, raise_error(message))
    return records.select(
        parse_user_key("line").alias("user_id"),
        _prevent_inlining(event_ms).alias("event_ms"),
        *extra_cols,
    )


def lines_to_clicks(
    records: DataFrame, *extra_cols: Column | str, strict: bool = False
) -> DataFrame:
    """Like ``parsed_lines``, but only the clicks: malformed lines are skipped."""
    return parse_records(records, *extra_cols, strict=strict).filter(
        col("event_ms").isNotNull()
    )


def filter_malformed(records: DataFrame) -> DataFrame:
    """Return the records whose line cannot be parsed, with the parse error added as ``reason``."""
    tagged = records.withColumn(
        "is_malformed", _prevent_inlining(parse_event_ms("line").isNull())
    )
    reason = get_parse_error("line").alias("reason")
    return tagged.filter("is_malformed").select(*records.columns, reason)


def encode_topic_records(
    clicks: DataFrame, num_partitions: int, *extra_cols: str
) -> DataFrame:
    """Encode clicks as topic records: ``partition_no``, ``msg_key`` and ``line``."""
    return clicks.select(
        partition_for_key(user_key(), num_partitions).alias("partition_no"),
        user_key().alias("msg_key"),
        encode_line(user_key(), "event_ms").alias("line"),
        *extra_cols,
    )


def count_clicks_per_ms(clicks: DataFrame, *extra_keys: str) -> DataFrame:
    """Count clicks per user and millisecond as ``visits``.

    This leaves at most 60,000 rows per user and minute, few enough to sort in a single task.
    """
    return clicks.groupBy("user_id", "event_ms", *extra_keys).agg(
        count("*").alias("visits")
    )


def count_visits_per_user(visits: DataFrame) -> DataFrame:
    """Count rows per non-null ``user_id`` as ``visits``, including rows without a timestamp."""
    identified_visits = visits.filter(col("user_id").isNotNull())
    return identified_visits.groupBy("user_id").agg(count("*").alias("visits"))
