"""What each user did over time: earlier sessions, profiles, and each click's place."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from footfall.functions.epoch import floor_to, period_index
from footfall.operators.bots import is_flagged
from footfall.operators.clicks import count_clicks_per_ms
from footfall.operators.joins import MAX_HOT_KEYS, lookup_join
from footfall.operators.sessions import (
    preceding_spans_window,
    merge_spans,
    number_sessions,
    session_pieces,
    user_time_window,
)
from footfall.operators.windows import build_activity_cells, duration_ms
from footfall.settings import DAY_MS, DEFAULTS, Settings
from footfall.storage.scratch import materialize

COPIES_PER_ROW = 10_000
# A window operator holds so many rows of one user in a plain list, and needs a sorter for more.
HOT_USER_CLICKS = 4_096

_PARTIAL_SESSION_KEY = ["user_id", "stretch"]


def _sum_before(value: Column | str) -> Column:
    return coalesce(F.sum(value).over(preceding_spans_window()), lit(0))


def _over_session(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("user_id", "session_no"))


def with_session_history(sessions: DataFrame) -> DataFrame:
    """Add to each session the pause before it and the totals of the user's earlier sessions."""
    return sessions.select(
        "user_id",
        "session_no",
        "t_in",
        "t_out",
        "visits",
        (col("t_in") - lag("t_out").over(user_time_window())).alias("idle_before_ms"),
        lag(duration_ms()).over(user_time_window()).alias("previous_duration_ms"),
        _sum_before("visits").alias("earlier_visits"),
        _sum_before(duration_ms()).alias("earlier_active_ms"),
    )


def build_user_profiles(clicks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per user that sums up their sessions and click rates."""
    first_day = period_index("t_in", DAY_MS)
    last_day = period_index("t_out", DAY_MS)
    continues_day = first_day.eqNullSafe(lag(last_day).over(user_time_window()))
    cells = build_activity_cells(clicks, settings).withColumn(
        "new_days", last_day - first_day + when(continues_day, 0).otherwise(1)
    )
    sessions = merge_spans(
        cells,
        settings.gap_ms,
        F.sum("new_days").alias("new_days"),
        F.max("window_visits").alias("peak_visits"),
    )
    per_user = sessions.groupBy("user_id").agg(
        F.min("t_in").alias("first_ms"),
        F.max("t_out").alias("last_ms"),
        F.sum("visits").alias("visits"),
        count("*").alias("sessions"),
        F.sum("new_days").alias("active_days"),
        F.sum(duration_ms()).alias("active_ms"),
        F.max(duration_ms()).alias("longest_ms"),
        max_by(duration_ms(), "t_in").alias("latest_duration_ms"),
        F.max("peak_visits").alias("peak_visits"),
    )
    return per_user.withColumn("is_bot", is_flagged(settings, "peak_visits"))


def _assign_partials_to_sessions(clicks: DataFrame, gap_ms: int) -> DataFrame:
    """Session pieces, each with its session and with the clicks ``before`` it in that session."""
    in_session = Window.partitionBy("user_id", "session_no").orderBy("t_in")
    return number_sessions(session_pieces(clicks, gap_ms), gap_ms).select(
        *_PARTIAL_SESSION_KEY,
        "session_no",
        col("visits").alias("piece_visits"),
        _over_session(F.min("t_in")).alias("session_start_ms"),
        _over_session(F.sum("visits")).alias("session_visits"),
        (F.sum("visits").over(in_session) - col("visits")).alias("before"),
        lag("t_out").over(in_session).alias("previous_ms"),
    )


def _assign_click_counts_to_sessions(counts: DataFrame, pieces: DataFrame) -> DataFrame:
    """The instants of the given pieces, with ``before`` and ``previous_ms`` brought up to each."""
    in_piece = Window.partitionBy(*_PARTIAL_SESSION_KEY).orderBy("event_ms")
    # Numbered before the join, the instants are sorted once for both steps.
    numbered = counts.select(
        "*",
        (F.sum("visits").over(in_piece) - col("visits")).alias("before_in_piece"),
        lag("event_ms").over(in_piece).alias("previous_in_piece"),
    )
    return numbered.join(pieces, _PARTIAL_SESSION_KEY).withColumns(
        {
            "before": col("before") + col("before_in_piece"),
            "previous_ms": coalesce("previous_in_piece", "previous_ms"),
        }
    )


def sessionize_clicks(
    clicks: DataFrame,
    settings: Settings = DEFAULTS,
    copies_per_row: int = COPIES_PER_ROW,
) -> DataFrame:
    """Attach to every click its session, its number within it, and the pause before it.

    Most clicks are shuffled once, by user. Those of hot users are set apart and spread over the
    cluster instead, with the same result. At most the ``HOT_KEYS`` hottest users are treated so,
    which bounds the broadcast.
    """
    clicks = clicks.select("user_id", "event_ms")
    most = min(HOT_USER_CLICKS, copies_per_row)
    busy = clicks.groupBy("user_id").count().filter(col("count") > most)
    hot_users = materialize(
        busy.orderBy(desc("count")).limit(MAX_HOT_KEYS).select("user_id")
    )
    hot = materialize(lookup_join(clicks, hot_users, ["user_id"], "semi"))
    ordinary = lookup_join(clicks, hot_users, ["user_id"], "anti")
    return _sessionize_by_user(ordinary, settings).unionByName(
        _sessionize_skewed_clicks(hot, settings, copies_per_row)
    )


def _sessionize_by_user(clicks: DataFrame, settings: Settings) -> DataFrame:
    """Place clicks with one shuffle and one sort, as every window follows the user's timeline."""
    spans = clicks.repartition("user_id").select(
        "user_id", col("event_ms").alias("t_in"), col("event_ms").alias("t_out")
    )
    so_far = user_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = user_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = number_sessions(spans, settings.gap_ms).withColumns(
        {
            "click_no": count("*").over(so_far),
            "user_clicks": count("*").over(whole),
            "previous_ms": lag("t_in").over(user_time_window()),
            "opens": lag("session_no", default=0).over(user_time_window())
            != col("session_no"),
        }
    )
    opens = col("opens")
    pause = when(~opens, col("t_in") - col("previous_ms"))
    first_no = F.max(when(opens, col("click_no"))).over(so_far)
    # A session ends where the next begins. A window per session would need a second sort.
    next_first_no = expr("lead(if(opens, click_no, NULL)) IGNORE NULLS").over(
        user_time_window()
    )
    return numbered.select(
        "user_id",
        "session_no",
        (col("click_no") - first_no + 1).alias("visit_no"),
        col("t_in").alias("event_ms"),
        F.max(when(pause.isNull(), col("t_in"))).over(so_far).alias("session_start_ms"),
        (coalesce(next_first_no, col("user_clicks") + 1) - first_no).alias(
            "session_visits"
        ),
        pause.alias("gap_ms"),
    ).filter(isnotnull("user_id") & isnotnull("event_ms"))


def _sessionize_skewed_clicks(
    clicks: DataFrame, settings: Settings, copies_per_row: int
) -> DataFrame:
    """Place clicks without gathering those of one user in one task.

    Only session pieces are ordered per user. Clicks are reduced to instants, which are numbered
    within their piece and then expanded again. An instant with very many copies is expanded in
    lots, and all but its first lot are spread over the cluster.
    """
    pieces = materialize(_assign_partials_to_sessions(clicks, settings.gap_ms))
    stretched = clicks.withColumn("stretch", floor_to("event_ms", settings.gap_ms))
    lots = _assign_click_counts_to_sessions(
        count_clicks_per_ms(stretched, "stretch"), pieces
    ).withColumn("lot", lit(0))

    large = pieces.filter(col("piece_visits") > copies_per_row)
    if not large.isEmpty():
        counts = count_clicks_per_ms(
            lookup_join(
                stretched, large.select(_PARTIAL_SESSION_KEY), _PARTIAL_SESSION_KEY
            ),
            "stretch",
        )
        further = sequence(lit(copies_per_row), col("visits") - 1, lit(copies_per_row))
        tasks = clicks.sparkSession.sparkContext.defaultParallelism
        lots = lots.unionByName(
            _assign_click_counts_to_sessions(counts, large)
            .filter(col("visits") > copies_per_row)
            .withColumn("lot", explode(further))
            .repartition(tasks, "user_id", "event_ms", "lot")
        )

    copies = sequence("lot", least(col("lot") + copies_per_row, "visits") - 1)
    pause = when(col("copy_no") > 0, 0).otherwise(col("event_ms") - col("previous_ms"))
    return lots.withColumn("copy_no", explode(copies)).select(
        "user_id",
        "session_no",
        (col("before") + col("copy_no") + 1).alias("visit_no"),
        "event_ms",
        "session_start_ms",
        "session_visits",
        pause.alias("gap_ms"),
    )


def compute_trailing_activity(
    clicks: DataFrame, settings: Settings = DEFAULTS, look_back_ms: int = DAY_MS
) -> DataFrame:
    """At the start of each session, the user's activity during the period before it.

    Session pieces that begin within the period count whole. Where the period begins in the middle
    of a piece, which is rare, that piece's clicks are counted one by one.
    """
    gap = settings.gap_ms
    before_period = user_time_window().rangeBetween(
        Window.unboundedPreceding, -look_back_ms - 1
    )

    def recent(value: Column | str) -> Column:
        return _sum_before(value) - coalesce(F.sum(value).over(before_period), lit(0))

    opens = col("t_in") == _over_session(F.min("t_in"))
    length = when(opens, _over_session(F.max("t_out")) - col("t_in"))
    since = col("t_in") - look_back_ms
    starts = materialize(
        number_sessions(session_pieces(clicks, gap), gap)
        .withColumns({"opens": opens, "length": length})
        .select(
            "user_id",
            "t_in",
            "opens",
            recent("visits").alias("recent_visits"),
            recent(col("opens").cast("bigint")).alias("recent_sessions"),
            recent("length").alias("recent_active_ms"),
            (F.max("t_out").over(before_period) >= since).alias("cuts_piece"),
        )
        .filter("opens")
    )
    cut_stretch = floor_to(since, gap).alias("stretch")
    cuts = starts.filter("cuts_piece").select("user_id", "t_in", cut_stretch)
    in_stretch = clicks.withColumn("stretch", floor_to("event_ms", gap))
    cut_off = (
        lookup_join(in_stretch, cuts, ["user_id", "stretch"])
        .groupBy("user_id", "t_in")
        .agg(count_if(col("event_ms") >= since).alias("cut_visits"))
    )
    return starts.join(cut_off, ["user_id", "t_in"], "left").select(
        "user_id",
        "t_in",
        (col("recent_visits") + coalesce("cut_visits", lit(0))).alias("recent_visits"),
        "recent_sessions",
        "recent_active_ms",
    )


def aggregate_session_actions(
    clicks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """One row per session and ``action``, with the number of earlier sessions that held it too."""
    pieces = session_pieces(clicks, settings.gap_ms, "action")
    same_action = Window.partitionBy("user_id", "action").orderBy("session_start_ms")
    return (
        number_sessions(pieces, settings.gap_ms)
        .withColumn("session_start_ms", _over_session(F.min("t_in")))
        .groupBy("user_id", "session_start_ms", "action")
        .agg(
            F.sum("visits").alias("event_count"),
            F.min("t_in").alias("first_ms"),
            F.max("t_out").alias("last_ms"),
        )
        .withColumn("earlier_sessions", count("*").over(same_action) - 1)
    )
