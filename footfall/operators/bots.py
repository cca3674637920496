"""Bot detection and blocking.

A window whose click count exceeds the threshold is *flagged*, and its user is classified as a bot.
A bot is blocked permanently from the end of its first flagged window. A block cannot affect that
window or an earlier one, so the feedback from detector to producer needs no iteration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from footfall.functions.epoch import try_add_ms
from footfall.functions.lines import parse_user_id, user_key
from footfall.operators.joins import lookup_join
from footfall.operators.sessions import merge_spans
from footfall.operators.windows import (
    build_activity_cells,
    duration_ms,
    merged_span_aggregates,
    tumbling_windows,
    window_start,
)
from footfall.settings import DEFAULTS, Settings
from footfall.storage.scratch import materialize

# The two window tags, and the flag value that marks a bot-set entry as a bot.
SPIDER = "spider"
LEGIT = "legit"
BOT_FLAG = "True"


def is_flagged(settings: Settings, count_col: str = "visits") -> Column:
    """Return whether a click count is strictly greater than the bot threshold."""
    return col(count_col) > settings.bot_threshold


def is_blocked(time: str) -> Column:
    """Return whether ``time`` is at or after ``blocked_from_ms`` (null for unblocked users)."""
    return coalesce(col(time) >= col("blocked_from_ms"), lit(False))


def tag_windows(windows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a ``tag`` to each window independently, so a user may get both tags."""
    return windows.withColumn(
        "tag", when(is_flagged(settings), SPIDER).otherwise(LEGIT)
    )


def get_flagged_windows(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the windows in which a user exceeded the bot threshold."""
    return tumbling_windows(clicks, settings).filter(is_flagged(settings))


def detect_bots(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one bot-set entry (``user_key``, ``flag``) per user with a flagged window."""
    keys = (
        get_flagged_windows(clicks, settings)
        .select(user_key().alias("user_key"))
        .distinct()
    )
    return keys.withColumn("flag", lit(BOT_FLAG))


def get_blocked_keys(bot_set: DataFrame) -> DataFrame:
    """Return the keys marked with ``BOT_FLAG``. Other flags, e.g. manual edits, do not block."""
    return bot_set.filter(col("flag") == BOT_FLAG).select("user_key")


def get_blocked_user_ids(bot_set: DataFrame) -> DataFrame:
    """Return the numeric ``user_id`` of each blocked key, dropping unparseable keys."""
    return get_blocked_keys(bot_set).select(parse_user_id().alias("user_id")).dropna()


def with_bot_status(users: DataFrame, bot_set: DataFrame) -> DataFrame:
    """Add ``flag`` and ``is_blocked`` from the bot set to a table with one row per user."""
    joined = users.withColumn("user_key", user_key()).join(bot_set, "user_key", "left")
    return joined.select(
        *users.columns, "flag", col("flag").eqNullSafe(BOT_FLAG).alias("is_blocked")
    )


def get_block_starts(windows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per bot, with its block start time as ``blocked_from_ms``."""
    block_start = try_add_ms(F.min("win_start"), settings.window_ms).alias(
        "blocked_from_ms"
    )
    return windows.filter(is_flagged(settings)).groupBy("user_id").agg(block_start)


def tag_blocked_clicks(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``is_blocked`` to every click."""
    block_starts = materialize(
        get_block_starts(tumbling_windows(clicks, settings), settings)
    )
    joined = lookup_join(clicks, block_starts, ["user_id"], "left")
    return joined.select(*clicks.columns, is_blocked("event_ms").alias("is_blocked"))


def get_unblocked_clicks(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter out blocked clicks."""
    return (
        tag_blocked_clicks(clicks, settings)
        .filter(~col("is_blocked"))
        .drop("is_blocked")
    )


def build_cells_with_block_status(
    clicks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build activity cells with a per-user ``blocked_from_ms`` and a per-cell ``is_blocked``.

    Blocks start on window boundaries, so a cell is never partially blocked. This lets aggregations
    avoid the second pass over the clicks that ``tag_blocked_clicks`` needs.
    """
    flagged_start = when(is_flagged(settings, "window_visits"), col("win_start"))
    first_flagged_start = F.min(flagged_start).over(Window.partitionBy("user_id"))
    return (
        build_activity_cells(clicks, settings)
        .withColumn(
            "blocked_from_ms", try_add_ms(first_flagged_start, settings.window_ms)
        )
        .withColumn("is_blocked", is_blocked("t_in"))
    )


def get_unblocked_windows(
    clicks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate unblocked clicks into windows. Only a bot's last window is flagged."""
    unblocked = build_cells_with_block_status(clicks, settings).filter(
        ~col("is_blocked")
    )
    return unblocked.groupBy("user_id", "win_start").agg(*merged_span_aggregates())


def get_unblocked_sessions(
    clicks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize unblocked clicks and add ``is_bot``. Includes a bot's sessions up to its block."""
    unblocked = build_cells_with_block_status(clicks, settings).filter(
        ~col("is_blocked")
    )
    is_bot = F.max("blocked_from_ms").isNotNull().alias("is_bot")
    return merge_spans(unblocked, settings.gap_ms, is_bot).withColumn(
        "duration_ms", duration_ms()
    )


def get_human_sessions(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the sessions of users who are never flagged."""
    return (
        get_unblocked_sessions(clicks, settings).filter(~col("is_bot")).drop("is_bot")
    )


def compute_block_totals(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each user's block start time, if any, and unblocked and blocked click counts."""
    blocked = col("is_blocked")
    visits = col("visits")
    return (
        build_cells_with_block_status(clicks, settings)
        .groupBy("user_id", "blocked_from_ms")
        .agg(
            F.sum(when(blocked, 0).otherwise(visits)).alias("passed_visits"),
            F.sum(when(blocked, visits).otherwise(0)).alias("blocked_visits"),
            F.max(when(blocked, col("t_out"))).alias("last_blocked_ms"),
        )
    )


def with_threshold_crossing(
    flagged: DataFrame, counts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``crossed_ms``, the time at which each flagged window first exceeded the bot threshold.

    Each row of ``counts`` represents ``visits`` clicks at ``event_ms``. Rows are filtered to the
    given windows and pre-aggregated per millisecond before they are sorted.
    """
    window_keys = ["user_id", "win_start"]
    flagged = materialize(flagged)
    running_total = F.sum("visits").over(
        Window.partitionBy(*window_keys).orderBy("event_ms")
    )
    crossings = (
        lookup_join(
            counts.select("*", window_start(settings)),
            flagged.select(window_keys),
            window_keys,
        )
        .groupBy(*window_keys, "event_ms")
        .agg(F.sum("visits").alias("visits"))
        .withColumn("so_far", running_total)
        .filter(is_flagged(settings, "so_far"))
        .groupBy(window_keys)
        .agg(F.min("event_ms").alias("crossed_ms"))
    )
    return flagged.join(crossings, window_keys)


def build_block_report(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each bot's block totals, with the ``crossed_ms`` of its first flagged window."""
    bots = compute_block_totals(clicks, settings).filter(
        col("blocked_from_ms").isNotNull()
    )
    first_flagged = bots.withColumn(
        "win_start", col("blocked_from_ms") - settings.window_ms
    )
    return with_threshold_crossing(
        first_flagged, clicks.withColumn("visits", lit(1)), settings
    ).select(
        "user_id",
        "blocked_from_ms",
        "crossed_ms",
        "passed_visits",
        "blocked_visits",
        "last_blocked_ms",
    )


def audit_bot_set(
    clicks: DataFrame, bot_set: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each bot-set entry against current traffic, since blocks never expire automatically.

    The ``finding`` is 'ineffective' if the entry blocks no user because of its flag or a malformed
    key. Otherwise it is 'flooding' (over the threshold), 'calm' (within it) or 'absent' (no clicks).
    """
    user_stats = (
        tumbling_windows(clicks, settings)
        .groupBy(user_key().alias("user_key"))
        .agg(
            F.sum("visits").alias("visits"),
            F.max("visits").alias("peak_visits"),
            F.max("t_out").alias("last_ms"),
        )
    )
    finding = (
        when((col("flag") != BOT_FLAG) | parse_user_id().isNull(), "ineffective")
        .when(col("visits") == 0, "absent")
        .when(is_flagged(settings, "peak_visits"), "flooding")
        .otherwise("calm")
    )
    entries = bot_set.join(user_stats, "user_key", "left").fillna(
        0, ["visits", "peak_visits"]
    )
    return entries.withColumn("finding", finding)


def compute_confusion_matrix(
    clicks: DataFrame, labels: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the detector's confusion matrix against manual labels (``user_id``, ``is_bot``)."""
    label = (
        when(col("is_bot"), "bot").when(~col("is_bot"), "human").otherwise("unknown")
    )
    return (
        compute_block_totals(clicks, settings)
        .join(labels, "user_id", "left")
        .groupBy(
            label.alias("verdict"),
            col("blocked_from_ms").isNotNull().alias("is_blocked"),
        )
        .agg(
            count("*").alias("users"),
            F.sum(col("passed_visits") + col("blocked_visits")).alias("visits"),
            F.sum("blocked_visits").alias("blocked_visits"),
        )
    )
