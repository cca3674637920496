"""Point-in-time top-N snapshots of a leaderboard whose entries never expire."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    when,
)

from footfall.functions.epoch import period_index
from footfall.functions.lines import user_key
from footfall.operators.boards import SESSION, board_sort_order, close_ms
from footfall.operators.ordering import top_n_per_group
from footfall.operators.windows import duration_ms
from footfall.settings import DEFAULTS, HOUR_MS, Settings
from footfall.storage.scratch import materialize

# 2**32 hours exceeds the range of a timestamp.
_MAX_LEVEL = 32
_OPEN_END_HOUR = 2**_MAX_LEVEL


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("level", explode(sequence(lit(0), lit(_MAX_LEVEL))))


def _block_index(hour: Column) -> Column:
    """Return the index of the aligned block of ``2**level`` hours that contains ``hour``."""
    return call_function("shiftright", hour, col("level"))


def _split_into_dyadic_blocks(intervals: DataFrame) -> DataFrame:
    """Cover each interval [``hour``, ``until``) with at most two aligned blocks per level."""
    start = -_block_index(-col("hour"))
    end = _block_index(col("until"))
    boundary_blocks = array(when(start % 2 != 0, start), when(end % 2 != 0, end - 1))
    return (
        _explode_levels(intervals)
        .filter(start < end)
        .select("user_key", "score", "level", explode(boundary_blocks).alias("block"))
        .filter(col("block").isNotNull())
    )


def compute_hourly_top_engagement(
    sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the engagement leaderboard's top N at the end of each hour in which a session closes.

    A score is valid from its hour until the user's next score, possibly a lower one, replaces it.
    Expanding every score to every hour would produce O(users * hours) rows. Instead, each interval
    is split into aligned blocks of 1, 2, 4, ... hours, as in a segment tree. Only the top N of each
    block are kept, and an hour's top N are selected from the blocks that contain it.
    """

    def select_top_n(df: DataFrame, *group_cols: str) -> DataFrame:
        return top_n_per_group(df, board_sort_order(), settings.top_n, group_cols)

    next_hour = lead("hour", 1, _OPEN_END_HOUR).over(
        Window.partitionBy("user_id").orderBy("hour")
    )
    intervals = (
        sessions.groupBy(
            "user_id", period_index(close_ms(SESSION, settings), HOUR_MS).alias("hour")
        )
        .agg(max_by(duration_ms(), "t_out").alias("score"))
        .select(user_key().alias("user_key"), "score", "hour", next_hour.alias("until"))
    )
    candidates = materialize(select_top_n(intervals, "hour", "until"))
    top_per_block = select_top_n(
        _split_into_dyadic_blocks(candidates), "level", "block"
    )
    hour_levels = _explode_levels(candidates.select("hour").distinct())
    hour_blocks = hour_levels.withColumn("block", _block_index(col("hour")))
    return select_top_n(
        hour_blocks.join(top_per_block, ["level", "block"]), "hour"
    ).select(
        ((col("hour") + 1) * HOUR_MS).alias("as_of_ms"),
        "rank",
        col("user_key").alias("name"),
        col("score").alias("score_ms"),
    )
