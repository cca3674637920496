"""Analyses for tuning the session gap, bot threshold and block propagation lag."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    floor,
    get,
    inline,
    lead,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from footfall.operators.bots import get_block_starts
from footfall.operators.joins import lookup_join
from footfall.operators.sessions import (
    preceding_spans_window,
    session_pieces,
    user_time_window,
)
from footfall.operators.windows import tumbling_windows
from footfall.settings import DEFAULTS, Settings
from footfall.storage.scratch import materialize

GAPS_MS = (10_000, 30_000, 60_000, 120_000, 300_000, 1_800_000)
THRESHOLDS = (20, 40, 60, 80, 90, 120, 200)
BLOCK_LAGS_MS = (0, 200, 1_000, 5_000, 30_000, 60_000, 600_000)


def sweep_parameter(
    df: DataFrame,
    param_name: str,
    data_type: str,
    values: Sequence[int],
    build_metrics: Callable[[int], dict[str, Column]],
) -> DataFrame:
    """Compute one row of metrics per parameter value in a single pass over ``df``."""

    def build_result(value: int) -> Column:
        metrics = [
            coalesce(agg, lit(0)).alias(key)
            for key, agg in build_metrics(value).items()
        ]
        return struct(lit(value).cast(data_type).alias(param_name), *metrics)

    return df.agg(array(*map(build_result, values)).alias("results")).select(
        inline("results")
    )


def compare_gaps(clicks: DataFrame, gaps_ms: Sequence[int] = GAPS_MS) -> DataFrame:
    """Compute session counts and durations for each candidate gap.

    Partial sessions are built once with the smallest gap and reused for all candidates.
    """

    def is_boundary(idle_col: str, gap: int) -> Column:
        return coalesce(col(idle_col) > gap, lit(True))

    def session_start(gap: int) -> Column:
        return F.max(when(is_boundary("pause_before", gap), col("t_in"))).over(
            user_time_window()
        )

    idle_times = {
        "pause_before": col("t_in") - F.lag("t_out").over(user_time_window()),
        "pause_after": lead("t_in").over(user_time_window()) - col("t_out"),
    }
    partial_sessions = (
        session_pieces(clicks, min(gaps_ms))
        .withColumns(idle_times)
        .withColumns({f"start_{gap}": session_start(gap) for gap in gaps_ms})
    )

    def build_metrics(gap: int) -> dict[str, Column]:
        is_start = is_boundary("pause_before", gap)
        is_end = is_boundary("pause_after", gap)
        duration = when(is_end, col("t_out") - col(f"start_{gap}"))
        return {
            "sessions": count_if(is_start),
            "single_visit_sessions": count_if(is_start & is_end & (col("visits") == 1)),
            "active_ms": F.sum(duration),
            "longest_ms": F.max(duration),
        }

    return sweep_parameter(partial_sessions, "gap_ms", "bigint", gaps_ms, build_metrics)


def compare_thresholds(
    clicks: DataFrame,
    settings: Settings = DEFAULTS,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Count the users and visits that each candidate threshold would block.

    A window is blocked if any of the user's earlier windows exceeds the threshold.
    """
    earlier_peak = coalesce(F.max("visits").over(preceding_spans_window()), lit(0))
    windows = tumbling_windows(clicks, settings).withColumn(
        "earlier_peak", earlier_peak
    )

    def build_metrics(threshold: int) -> dict[str, Column]:
        is_flagged = col("visits") > threshold
        is_blocked = col("earlier_peak") > threshold
        return {
            "flagged_windows": count_if(is_flagged),
            "bot_users": count_if(is_flagged & ~is_blocked),
            "blocked_visits": F.sum(when(is_blocked, col("visits"))),
            "passed_visits": F.sum(when(~is_blocked, col("visits"))),
        }

    return sweep_parameter(windows, "threshold", "int", thresholds, build_metrics)


def compare_block_lags(
    clicks: DataFrame,
    settings: Settings = DEFAULTS,
    lags_ms: Sequence[int] = BLOCK_LAGS_MS,
) -> DataFrame:
    """Count blocked and leaked bot visits for each lag in propagating a block to the producer."""
    blocks = materialize(get_block_starts(tumbling_windows(clicks, settings), settings))
    ms_since_block = col("event_ms") - col("blocked_from_ms")
    bot_visit_counts = (
        lookup_join(clicks, blocks, ["user_id"])
        .filter(ms_since_block >= 0)
        .groupBy("user_id")
        .agg(
            count("*").alias("due"),
            *[count_if(ms_since_block < lag).alias(f"leaked_{lag}") for lag in lags_ms],
        )
    )

    def build_metrics(lag: int) -> dict[str, Column]:
        leaked_visits = col(f"leaked_{lag}")
        return {
            "blocked_visits": F.sum(col("due") - leaked_visits),
            "leaked_visits": F.sum(leaked_visits),
            "leaking_bots": count_if(leaked_visits > 0),
        }

    return sweep_parameter(bot_visit_counts, "lag_ms", "bigint", lags_ms, build_metrics)


def trim_outliers(windows: DataFrame, num_stddevs: int = 6) -> DataFrame:
    """Derive a click threshold by sigma clipping, returning one row per iteration.

    Each iteration removes counts above ``floor(mean + num_stddevs * sd)`` until no outliers remain.
    The retained counts are always the lowest, so cumulative sums over the count histogram give the
    statistics for every possible iteration, and one descending scan selects the actual ones. The
    histogram is small: n clicks produce fewer than ``sqrt(2 * n)`` distinct counts.
    """
    cumulative_window = Window.orderBy("visits")
    frequency = col("count")
    visits_decimal = col("visits").cast("decimal(19, 0)")
    window_count = col("windows")
    total = col("total")
    # window_count * sd, computed from exact sums so a count equal to the threshold is retained.
    scaled_stddev = sqrt(window_count * col("squares") - total * total)
    candidates = (
        windows.groupBy("visits")
        .count()
        .select(
            "visits",
            F.sum(frequency).over(cumulative_window).alias("windows"),
            F.sum(visits_decimal * frequency).over(cumulative_window).alias("total"),
            F.sum(visits_decimal * visits_decimal * frequency)
            .over(cumulative_window)
            .alias("squares"),
        )
        .select(
            struct(
                "visits",
                "windows",
                (total.cast("double") / window_count).alias("mean_visits"),
                (scaled_stddev / window_count).alias("sd_visits"),
                floor((total + num_stddevs * scaled_stddev) / window_count).alias(
                    "threshold"
                ),
            ).alias("candidate")
        )
    )

    def append_iteration(acc: Column, candidate: Column) -> Column:
        last = element_at(acc, -1)
        is_next = (last.visits > last.threshold) & (candidate.visits <= last.threshold)
        return when(is_next, array_append(acc, candidate)).otherwise(acc)

    next_window_count = get("passes", col("index") + 1).windows
    return (
        candidates.agg(
            sort_array(collect_list("candidate"), asc=False).alias("falling")
        )
        .select(
            aggregate("falling", F.slice("falling", 1, 1), append_iteration).alias(
                "passes"
            )
        )
        .select("passes", posexplode("passes").alias("index", "this"))
        .select(
            (col("index") + 1).alias("round_no"),
            "this.windows",
            "this.mean_visits",
            "this.sd_visits",
            "this.threshold",
            coalesce(col("this.windows") - next_window_count, lit(0)).alias("removed"),
        )
    )
