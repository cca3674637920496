"""Bot traffic over time: attack detection, rolling click rates, and expiring blocks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    transform,
    try_element_at,
    when,
)

from footfall.functions.epoch import period_index
from footfall.operators.bots import get_flagged_windows, is_flagged
from footfall.operators.clicks import count_clicks_per_ms
from footfall.operators.joins import lookup_join
from footfall.operators.sessions import merge_spans, user_time_window
from footfall.operators.windows import tumbling_windows, window_start
from footfall.settings import DEFAULTS, Settings
from footfall.storage.scratch import materialize

CHUNK_WINDOWS = 256


def _runs(flagged_windows: DataFrame, settings: Settings) -> DataFrame:
    """Merge consecutive flagged windows into runs bounded by ``t_in`` and ``t_out``."""
    bounds = {"t_in": col("win_start"), "t_out": col("win_start") + settings.window_ms}
    return merge_spans(
        flagged_windows.withColumns(bounds), 0, F.max("visits").alias("peak_visits")
    )


def detect_attacks(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per maximal run of consecutive flagged windows for each user."""
    return _runs(get_flagged_windows(clicks, settings), settings).select(
        "user_id",
        col("t_in").alias("start_ms"),
        col("t_out").alias("end_ms"),
        "visits",
        "peak_visits",
        (col("t_in") - lag("t_out").over(user_time_window())).alias("pause_before_ms"),
    )


def detect_rolling_rate_bots(
    clicks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the users who exceed the bot threshold in any sliding window of ``window_ms``.

    The rolling rate at a click is the previous tumbling window's count, plus the clicks that have
    entered the sliding window since then, minus those that have left it. It can only exceed the
    threshold where two adjacent tumbling windows together do, so only their clicks are sorted.
    """
    window_ms = settings.window_ms
    window_keys = ["user_id", "win_start"]
    user_window = Window.partitionBy("user_id").orderBy("win_start")

    def visits_at_offset(offset: int) -> Column:
        return coalesce(
            F.sum("visits").over(user_window.rangeBetween(offset, offset)), lit(0)
        )

    candidate_windows = materialize(
        tumbling_windows(clicks, settings)
        .withColumns(
            {
                "before": visits_at_offset(-window_ms),
                "after": visits_at_offset(window_ms),
            }
        )
        .filter(col("visits") + greatest("before", "after") > settings.bot_threshold)
        .select(*window_keys, "before", is_flagged(settings).alias("flagged"))
    )
    candidate_clicks = lookup_join(
        clicks.select("*", window_start(settings)), candidate_windows, window_keys
    )
    is_entry = col("delay") == 0
    rate_deltas = (
        count_clicks_per_ms(candidate_clicks, "before", "flagged")
        .withColumn("delay", explode(lit([0, window_ms])))
        .withColumn("at_ms", col("event_ms") + col("delay"))
        .withColumn("step", when(is_entry, col("visits")).otherwise(-col("visits")))
        .select("*", window_start(settings, "at_ms"))
    )
    cumulative_delta = F.sum("step").over(
        Window.partitionBy(*window_keys).orderBy("at_ms")
    )
    rate = when(is_entry, col("before") + cumulative_delta)
    return (
        rate_deltas.withColumn("rate", rate)
        .filter(is_flagged(settings, "rate"))
        .groupBy("user_id")
        .agg(
            F.min("at_ms").alias("first_over_ms"),
            F.max("rate").alias("peak_rate"),
            (~bool_or("flagged")).alias("missed_by_minutes"),
        )
    )


def _select_block_triggers(
    flagged_windows: DataFrame, stride: int, chunk_windows: int
) -> DataFrame:
    """Greedily select each user's windows, in ``number`` order, at least ``stride`` apart.

    A chunk's only input state is how many of its leading windows are still blocked, which is less
    than ``stride``. Simulating each chunk for every input state gives a small transition table to
    the next chunk's state. The tables are then composed with a prefix scan (recursive doubling).
    """
    chunks = materialize(
        flagged_windows.groupBy(
            "user_id", period_index("number", chunk_windows).alias("chunk")
        ).agg(sort_array(collect_list("number")).alias("numbers"))
    )
    max_chunks = chunks.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    user_window = Window.partitionBy("user_id").orderBy("chunk")
    first_index = col("numbers")[0]

    def compute_next_state(state: Column) -> Column:
        def update_expiry(expiry: Column, index: Column) -> Column:
            return when(index >= expiry, index + stride).otherwise(expiry)

        expiry = aggregate("numbers", first_index + state, update_expiry)
        return greatest(expiry - col("next_first"), lit(0)).cast("int")

    transitions = chunks.withColumn(
        "next_first", lead(first_index).over(user_window)
    ).withColumn(
        "table", transform(sequence(lit(0), lit(stride - 1)), compute_next_state)
    )
    for level in range(max(0, max_chunks - 2).bit_length()):
        composed = transform("earlier", lambda state: col("table")[state])
        transitions = transitions.withColumn(
            "earlier", lag("table", 2**level).over(user_window)
        )
        transitions = transitions.withColumn("table", coalesce(composed, "table"))

    def add_trigger(triggers: Column, index: Column) -> Column:
        expiry = coalesce(
            try_element_at(triggers, lit(-1)) + stride, first_index + col("case")
        )
        return when(index >= expiry, array_append(triggers, index)).otherwise(triggers)

    input_state = coalesce(lag(col("table")[0]).over(user_window), lit(0))
    triggers = aggregate("numbers", array().cast("array<bigint>"), add_trigger)
    return transitions.withColumn("case", input_state).select(
        "user_id", explode(triggers).alias("number")
    )


def simulate_expiring_blocks(
    clicks: DataFrame, settings: Settings = DEFAULTS, chunk_windows: int = CHUNK_WINDOWS
) -> DataFrame:
    """Simulate blocks that expire after ``expiry_ms``, which must be a multiple of ``window_ms``.

    A flagged window triggers a block unless one is already active, so each decision depends on the
    previous one. Even so, no array holds more than ``chunk_windows`` windows of a user's history.
    """
    if settings.expiry_ms % settings.window_ms:
        raise ValueError("expiry_ms must be a multiple of window_ms")
    user_window = Window.partitionBy("user_id").orderBy("win_start")
    blocked_visits = F.sum("visits").over(
        user_window.rangeBetween(1, settings.expiry_ms)
    )
    flagged_windows = materialize(
        tumbling_windows(clicks, settings)
        .withColumn("blocked_visits", coalesce(blocked_visits, lit(0)))
        .filter(is_flagged(settings))
        .withColumn("number", period_index("win_start", settings.window_ms))
    )
    triggers = _select_block_triggers(
        flagged_windows, 1 + settings.expiry_ms // settings.window_ms, chunk_windows
    )
    return flagged_windows.join(triggers, ["user_id", "number"]).select(
        "user_id",
        count("*").over(user_window).alias("block_no"),
        (col("win_start") + settings.window_ms).alias("blocked_from_ms"),
        col("visits").alias("trigger_visits"),
        "blocked_visits",
    )
