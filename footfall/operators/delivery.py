"""Click topic health checks: malformed lines, partition skew, out-of-order data and redelivery.

A *record* is identified by its partition and offset. The topic may deliver it more than once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    raise_error,
    shiftright,
    struct,
    try_subtract,
    when,
)

from footfall.functions.epoch import try_add_ms
from footfall.operators.bots import is_flagged
from footfall.operators.clicks import lines_to_clicks, filter_malformed
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import BLOCK_BITS, with_prefix_max, with_prefix_sum
from footfall.operators.tuning import sweep_parameter
from footfall.operators.windows import duration_ms, window_start
from footfall.settings import DAY_MS, DEFAULTS, HOUR_MS, MINUTE_MS, SECOND_MS, Settings
from footfall.storage.scratch import materialize

RECORD_ID = ("partition_no", "log_offset")
DELAYS_MS = (0, SECOND_MS, 10 * SECOND_MS, MINUTE_MS, 10 * MINUTE_MS, HOUR_MS, DAY_MS)

_MAX_DUPLICATES_PER_BLOCK = 10_000
# A single user may account for every record in an offset block.
_USER_BLOCK_BITS = (12, 20)


def required_offset() -> Column:
    """Return ``log_offset``, raising on null so such records are not mistaken for duplicates."""
    return coalesce(
        "log_offset", raise_error("records without offsets cannot be told apart")
    )


def with_click_numbers(clicks: DataFrame) -> DataFrame:
    """Add ``click_no``, a 1-based sequence number per ``user_key`` in offset order."""
    with_counts = with_prefix_sum(
        clicks.withColumn("one", lit(1)),
        "one",
        "user_key",
        "log_offset",
        _USER_BLOCK_BITS,
    )
    return with_counts.select(
        *clicks.columns, (col("sum_before") + 1).alias("click_no")
    )


def summarize_malformed_records(records: DataFrame) -> DataFrame:
    """Return each malformed record with its ``reason`` and number of ``deliveries``."""
    grouped = filter_malformed(records).groupBy(*RECORD_ID, "line", "reason")
    return grouped.agg(count("*").alias("deliveries"))


def find_first_parse_failures(records: DataFrame) -> DataFrame:
    """Per partition, the first malformed line, where a strict consumer would fail."""
    failures = materialize(
        filter_malformed(records)
        .groupBy("partition_no")
        .agg(
            F.min("log_offset").alias("stop_offset"),
            min_by("line", "log_offset").alias("stop_line"),
        )
    )
    is_pending = coalesce(col("log_offset") >= col("stop_offset"), lit(False))
    counts = (
        lookup_join(
            records.select(*RECORD_ID),
            failures.drop("stop_line"),
            ["partition_no"],
            "left",
        )
        .groupBy("partition_no")
        .agg(
            count_if(~is_pending).alias("rows_before"),
            count_if(is_pending).alias("rows_left"),
        )
    )
    return failures.join(counts, "partition_no", "right")


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Compute each partition's share of rows, key counts and most frequent key."""
    has_key = col("msg_key").isNotNull()
    row_count = col("rows")
    partition_stats = (
        records.groupBy("partition_no", "msg_key")
        .agg(count("*").alias("rows"))
        .withColumn("partitions", count("*").over(Window.partitionBy("msg_key")))
        .groupBy("partition_no")
        .agg(
            F.sum(row_count).alias("records"),
            F.sum(when(has_key, 0).otherwise(row_count)).alias("keyless"),
            count("msg_key").alias("distinct_keys"),
            count_if(has_key & (col("partitions") > 1)).alias("stray_keys"),
            F.max(when(has_key, struct(row_count, "msg_key"))).alias("top"),
        )
    )
    return partition_stats.select(
        "partition_no",
        "records",
        (col("records") / F.sum("records").over(Window.partitionBy())).alias(
            "record_share"
        ),
        "keyless",
        "distinct_keys",
        "stray_keys",
        col("top.msg_key").alias("top_key"),
        coalesce("top.rows", lit(0)).alias("top_key_records"),
    )


def windows_in_arrival_order(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build windows that take ``t_in`` and ``t_out`` from the first and last clicks to arrive.

    ``distorted`` marks windows whose resulting duration differs from their true event-time span.
    """
    arrival_order = struct("appended_at", *RECORD_ID)
    return (
        lines_to_clicks(records, "appended_at", *RECORD_ID)
        .groupBy("user_id", window_start(settings))
        .agg(
            min_by("event_ms", arrival_order).alias("t_in"),
            max_by("event_ms", arrival_order).alias("t_out"),
            count("*").alias("visits"),
            (F.max("event_ms") - F.min("event_ms")).alias("span_ms"),
        )
        .withColumn("distorted", duration_ms() != col("span_ms"))
    )


def _deduplicate_clicks(records: DataFrame) -> DataFrame:
    """Return one click per well-formed record, with its number of ``deliveries``."""
    grouped = lines_to_clicks(records, *RECORD_ID).groupBy(
        *RECORD_ID, "user_id", "event_ms"
    )
    return grouped.agg(count("*").alias("deliveries"))


def _has_excessive_duplicates(records: DataFrame) -> bool:
    """Return whether any offset block's row count far exceeds the size of its offset range."""
    offset_span = F.max("log_offset") - F.min("log_offset") + 1
    blocks = records.groupBy("partition_no", shiftright("log_offset", BLOCK_BITS[0]))
    excess_counts = blocks.agg((count("*") - 2 * offset_span).alias("surplus"))
    return (
        excess_counts.agg(F.max("surplus")).first()[0] or 0
    ) > _MAX_DUPLICATES_PER_BLOCK


def _get_clicks_with_watermark(records: DataFrame) -> DataFrame:
    """Return clicks with a watermark, ``mark``: the maximum prior event time in their partition.

    Each row represents ``deliveries`` topic rows. Deduplication costs a shuffle, so it runs only if
    duplicates could overload a task. Otherwise a duplicate's watermark may be its own event time,
    which is harmless.
    """
    if _has_excessive_duplicates(records):
        clicks = _deduplicate_clicks(records)
    else:
        clicks = lines_to_clicks(records, *RECORD_ID).withColumn("deliveries", lit(1))
    return with_prefix_max(clicks, "event_ms", *RECORD_ID).withColumnRenamed(
        "max_before", "mark"
    )


def _is_late(settings: Settings, delay_ms: int) -> Column:
    """Return whether a click's watermark is at or past its window end plus ``delay_ms``."""
    window_close = try_add_ms(window_start(settings), settings.window_ms + delay_ms)
    return coalesce(window_close <= col("mark"), lit(False))


def find_out_of_order_records(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find records whose event time precedes that of an earlier record in the same partition."""
    return (
        _get_clicks_with_watermark(records)
        .filter(col("event_ms") < col("mark"))
        .select(
            *RECORD_ID,
            "user_id",
            "event_ms",
            try_subtract("mark", "event_ms").alias("behind_ms"),
            _is_late(settings, 0).alias("window_closed"),
        )
        .distinct()
    )


def compare_delays(
    records: DataFrame,
    settings: Settings = DEFAULTS,
    delays_ms: Sequence[int] = DELAYS_MS,
) -> DataFrame:
    """Count the late clicks dropped and the bot detections missed for each watermark delay."""
    on_time_counts = [
        F.sum(when(_is_late(settings, delay), 0).otherwise(col("deliveries")))
        for delay in delays_ms
    ]
    windows = (
        _get_clicks_with_watermark(records)
        .groupBy("user_id", window_start(settings))
        .agg(
            F.sum("deliveries").alias("visits"),
            *[
                total.alias(f"kept_{delay}")
                for delay, total in zip(delays_ms, on_time_counts)
            ],
        )
    )

    def build_metrics(delay: int) -> dict[str, Column]:
        on_time_col = f"kept_{delay}"
        dropped = col("visits") - col(on_time_col)
        return {
            "kept": F.sum(on_time_col),
            "dropped": F.sum(dropped),
            "windows_changed": count_if(dropped > 0),
            "flags_lost": count_if(
                is_flagged(settings) & ~is_flagged(settings, on_time_col)
            ),
        }

    return sweep_parameter(windows, "delay_ms", "bigint", delays_ms, build_metrics)


def find_inflated_windows(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find windows inflated by redelivery, marking those flagged only because of duplicates."""
    return (
        _deduplicate_clicks(records)
        .groupBy("user_id", window_start(settings))
        .agg(F.sum("deliveries").alias("delivered"), count("*").alias("records"))
        .filter(col("delivered") > col("records"))
        .withColumn(
            "false_flag",
            is_flagged(settings, "delivered") & ~is_flagged(settings, "records"),
        )
    )
