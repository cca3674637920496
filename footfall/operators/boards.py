"""Leaderboards.

Every closed window or session upserts a score for its user, with last-write-wins semantics. A
leaderboard therefore shows each user's latest score, not their highest:

* ``viewers``: the click count of the latest window;
* ``engagement``: the duration of the latest session, in milliseconds;
* ``bots``: the timestamp of the last click in the latest flagged window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    desc,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from footfall.functions.epoch import floor_to, try_add_ms
from footfall.functions.lines import user_key
from footfall.operators.bots import is_flagged
from footfall.operators.ordering import top_n_per_group
from footfall.operators.sessions import number_sessions
from footfall.operators.windows import (
    build_activity_cells,
    duration_ms,
    merged_span_aggregates,
)
from footfall.settings import DEFAULTS, SECOND_MS, Settings

VIEWERS = "viewers"
ENGAGEMENT = "engagement"
BOTS = "bots"
EXPIRING_BOARDS = (VIEWERS, ENGAGEMENT)

# Maps each leaderboard to its dashboard panel.
PANELS = {BOTS: "recent_bots", ENGAGEMENT: "top_engaged", VIEWERS: "top_viewed"}

# The two kinds of span that update the leaderboards.
WINDOW = "window"
SESSION = "session"


def close_ms(kind: str, settings: Settings) -> Column:
    """Return a span's close time: the window end, or a session's last click plus the gap."""
    if kind == WINDOW:
        return try_add_ms(floor_to("t_in", settings.window_ms), settings.window_ms)
    return try_add_ms("t_out", settings.gap_ms)


def normalise_spans(
    spans: DataFrame, kind: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project windows or sessions onto a common schema that includes ``kind`` and ``close_ms``."""
    return spans.select(
        lit(kind).alias("kind"),
        "user_id",
        "t_in",
        "t_out",
        "visits",
        close_ms(kind, settings).alias("close_ms"),
    )


def build_windows_and_sessions(
    clicks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build windows and sessions in the common span schema.

    Each activity cell contributes to one window and one session.
    """
    cells = number_sessions(build_activity_cells(clicks, settings), settings.gap_ms)
    span_ids = create_map(
        lit(WINDOW), col("win_start"), lit(SESSION), col("session_no")
    )
    window_close = when(col("kind") == WINDOW, close_ms(WINDOW, settings))
    return (
        cells.select("*", explode(span_ids).alias("kind", "place"))
        .groupBy("kind", "user_id", "place")
        .agg(*merged_span_aggregates())
        .withColumn("close_ms", window_close.otherwise(close_ms(SESSION, settings)))
        .drop("place")
    )


def build_leaderboard_updates(
    spans: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert spans to updates with ``board``, ``user_key``, ``score`` and ``written_ms``.

    ``written_ms`` is the span's close time.
    """
    is_window = col("kind") == WINDOW
    scores = {
        VIEWERS: when(is_window, col("visits")),
        ENGAGEMENT: when(~is_window, duration_ms()),
        BOTS: when(is_window & is_flagged(settings), col("t_out")),
    }
    updates = [
        struct(lit(board).alias("board"), score.alias("score"))
        for board, score in scores.items()
    ]
    return spans.select(
        inline(array(*updates)),
        user_key().alias("user_key"),
        col("close_ms").alias("written_ms"),
        "t_out",
    ).filter(col("score").isNotNull())


def survives_expiry(cleared_ms: int) -> Column:
    """Return whether a write is retained when expiring boards are cleared at ``cleared_ms``."""
    return ~col("board").isin(*EXPIRING_BOARDS) | (col("written_ms") >= cleared_ms)


def get_latest_writes(writes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest write for each leaderboard and user."""
    return writes.groupBy("board", "user_key", *extra_keys).agg(
        max_by("score", "t_out").alias("score"), F.max("written_ms").alias("written_ms")
    )


def get_latest_scores(spans: DataFrame, score: Column, *extra_keys: str) -> DataFrame:
    """Return the ``score`` of the latest span for each ``user_key``."""
    latest = spans.groupBy("user_id", *extra_keys).agg(
        max_by(score, "t_out").alias("score")
    )
    return latest.select(
        *extra_keys, user_key().alias("user_key"), col("score").cast("double")
    )


def build_viewer_board(windows: DataFrame, *extra_keys: str) -> DataFrame:
    """Score each user by the click count of their latest window."""
    return get_latest_scores(windows, col("visits"), *extra_keys)


def build_engagement_board(sessions: DataFrame, *extra_keys: str) -> DataFrame:
    """Score each user by the duration of their latest session."""
    return get_latest_scores(sessions, duration_ms(), *extra_keys)


def build_bot_board(flagged_windows: DataFrame) -> DataFrame:
    """Score each bot by the timestamp of the last click in its latest flagged window."""
    return get_latest_scores(flagged_windows, col("t_out"))


def with_epoch(spans: DataFrame, kind: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``epoch_start``, the start of the expiry period in which each span closes."""
    return spans.withColumn(
        "epoch_start", floor_to(close_ms(kind, settings), settings.expiry_ms)
    )


def board_sort_order() -> list[Column]:
    """Return the descending sort order: score, then key lexicographically ('9' before '10')."""
    return [desc("score"), desc("user_key")]


def _format_score(board: Column) -> Column:
    """Format a score as a click count for the viewer board, or as whole seconds otherwise."""
    display_score = when(board == VIEWERS, col("score")).otherwise(
        col("score") / SECOND_MS
    )
    return display_score.cast("bigint").cast("string").alias("description")


def rank_board(
    entries: DataFrame,
    board: str,
    settings: Settings = DEFAULTS,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top N entries of one leaderboard as ``rank``, ``name`` and ``description``."""
    top = top_n_per_group(entries, board_sort_order(), settings.top_n, group_keys)
    return top.select(
        *group_keys, "rank", col("user_key").alias("name"), _format_score(lit(board))
    )


def panels(entries: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the top N entries of all three leaderboards, labelled by dashboard ``panel``."""
    panel_by_board = create_map(
        *[lit(name) for pair in PANELS.items() for name in pair]
    )
    panel_entries = entries.filter(col("board").isin(*PANELS))
    return top_n_per_group(
        panel_entries, board_sort_order(), settings.top_n, ["board"]
    ).select(
        panel_by_board[col("board")].alias("panel"),
        "rank",
        col("user_key").alias("name"),
        _format_score(col("board")),
    )


def with_upsert_outcome(
    before: DataFrame, after: DataFrame, join_keys: list[str], value_col: str
) -> DataFrame:
    """Add the upsert ``outcome`` to each row of ``after``: 'inserted', 'updated' or 'kept'."""
    old, new = col("old"), col(value_col)
    outcome = (
        when(old.isNull(), "inserted").when(old != new, "updated").otherwise("kept")
    )
    joined = after.join(
        before.select(*join_keys, col(value_col).alias("old")), join_keys, "left"
    )
    return joined.select(*after.columns, outcome.alias("outcome"))
