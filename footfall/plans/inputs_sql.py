"""DuckDB subqueries shared by the reference SQL queries.

They favour readability over scalability and are written independently of the Spark plans.
"""


def floor_to(ms: str, step: int = 60000) -> str:
    """Return SQL that floors an epoch time to a multiple of ``step``, including pre-1970 times."""
    return f"({ms} - (({ms}) % {step} + {step}) % {step})"


def utc_date(ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"(DATE '1970-01-01' + ({floor_to(ms, 86400000)} // 86400000)::INT)"


def epoch_ms(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds, rounding down."""
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"


def windows_of(clicks: str, window_ms: int = 60000) -> str:
    """Return SQL that aggregates clicks by user and tumbling window."""
    return f"""(
        SELECT user_id, {floor_to("ms", window_ms)} AS win_start,
               min(ms) AS t_in, max(ms) AS t_out, count(*) AS visits
        FROM {clicks} GROUP BY ALL)"""


def sliding_windows_of(clicks: str) -> str:
    """Return SQL that aggregates clicks by user and sliding window."""
    return f"""(
        SELECT user_id, {floor_to("ms", 20000)} - back AS win_start,
               min(ms) AS t_in, max(ms) AS t_out, count(*) AS visits
        FROM (SELECT *, unnest([0, 20000, 40000]) AS back FROM {clicks}) GROUP BY ALL)"""


def sessionized(clicks: str, gap_ms: int = 60000) -> str:
    """Return SQL that adds ``session_no`` and ``pause`` (time since the user's previous click)."""
    return f"""(
        SELECT *, sum(if(pause <= {gap_ms}, 0, 1)) OVER (
                      PARTITION BY user_id ORDER BY ms, pause DESC NULLS FIRST
                      ROWS UNBOUNDED PRECEDING)::BIGINT AS session_no
        FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS pause
              FROM {clicks}))"""


def sessions_of(clicks: str, gap_ms: int = 60000) -> str:
    """Return SQL that aggregates clicks into one row per session."""
    return f"""(
        SELECT user_id, session_no, min(ms) AS t_in, max(ms) AS t_out,
               max(ms) - min(ms) AS duration_ms, count(*) AS visits
        FROM {sessionized(clicks, gap_ms)} GROUP BY ALL)"""


def with_block_status(clicks: str, window_ms: int = 60000, threshold: int = 80) -> str:
    """Return SQL that adds the user's ``blocked_from_ms`` and a ``blocked`` flag to each click."""
    return f"""(
        SELECT *, coalesce(ms >= blocked_from_ms, false) AS blocked
        FROM {clicks} LEFT JOIN (
            SELECT user_id, min(win_start) + {window_ms} AS blocked_from_ms
            FROM {windows_of(clicks, window_ms)} WHERE visits > {threshold} GROUP BY ALL
        ) USING (user_id))"""


def board_writes_of(clicks: str) -> str:
    """Return SQL for the timestamped leaderboard writes produced by windows and sessions."""
    return f"""(
        SELECT 'viewers' AS board, user_id, visits AS score, win_start + 60000 AS written_ms
        FROM {windows_of(clicks)}
        UNION ALL
        SELECT 'bots', user_id, t_out, win_start + 60000 FROM {windows_of(clicks)} WHERE visits > 80
        UNION ALL
        SELECT 'engagement', user_id, duration_ms, t_out + 60000 FROM {sessions_of(clicks)})"""


def boards_of(clicks: str, predicate: str = "true") -> str:
    """Return SQL for the leaderboard state after applying the writes that match ``predicate``."""
    return f"""(
        SELECT board, user_id, user_id::VARCHAR AS user_key,
               arg_max(score, written_ms)::DOUBLE AS score
        FROM {board_writes_of(clicks)} WHERE {predicate} GROUP BY ALL)"""


def ranked(entries: str, partition_by: str = "board") -> str:
    """Return SQL for each top ten, with ``panel``, ``rank``, ``name`` and ``description``."""
    return f"""(
        SELECT *, user_key AS name,
               CASE board WHEN 'bots' THEN 'recent_bots' WHEN 'engagement' THEN 'top_engaged'
                          WHEN 'viewers' THEN 'top_viewed' END AS panel,
               trunc(score / if(board = 'viewers', 1, 1000))::BIGINT::VARCHAR AS description,
               row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, user_key DESC)::INT AS rank
        FROM {entries} WHERE panel IS NOT NULL QUALIFY rank <= 10)"""


VISITS = f"""(
    SELECT user_id, {epoch_ms("visited_at")} AS ms,
           {utc_date(epoch_ms("received_at"))} AS load_date
    FROM page_visits WHERE user_id IS NOT NULL AND visited_at IS NOT NULL)"""

EVENTS = f"""(
    SELECT user_id, {epoch_ms("ts")} AS ms, coalesce(event_type, 'unknown') AS action, event_id
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)"""

LINES = """(
    SELECT *, split_part(line, ';', 1) AS user_id, split_part(line, ';', 2) AS time_text,
           CASE WHEN regexp_full_match(time_text, '[+-]?[0-9]+')
                THEN try_cast(time_text AS BIGINT) END AS ms
    FROM topic_lines)"""

CLICKS = f"(SELECT * FROM {LINES} WHERE ms IS NOT NULL)"
WINDOWS = windows_of(VISITS)
FLAGGED = f"(SELECT * FROM {WINDOWS} WHERE visits > 80)"
SESSIONS = sessions_of(VISITS)
UNBLOCKED = f"(SELECT * FROM {with_block_status(VISITS)} WHERE NOT blocked)"
LAST_VISIT_MS = f"(SELECT max(ms) FROM {VISITS})"
LAST_CLICK_MS = f"(SELECT max(ms) FROM {CLICKS})"

FIRST_CROSSINGS = f"""(
    SELECT user_id, min(ms) AS crossed_ms
    FROM (SELECT * FROM {VISITS}
          QUALIFY row_number() OVER (PARTITION BY user_id, {floor_to("ms")} ORDER BY ms) = 81)
    GROUP BY ALL)"""
