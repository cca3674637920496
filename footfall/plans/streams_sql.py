"""DuckDB reference SQL for the final output of the streaming jobs."""

from footfall.plans.inputs_sql import (
    CLICKS,
    FIRST_CROSSINGS,
    LAST_CLICK_MS,
    LAST_VISIT_MS,
    UNBLOCKED,
    SESSIONS,
    VISITS,
    WINDOWS,
    boards_of,
    epoch_ms,
    floor_to,
    ranked,
    sessions_of,
    sliding_windows_of,
    utc_date,
    windows_of,
    board_writes_of,
)

CLOSED_WINDOWS = f"SELECT * FROM {WINDOWS} WHERE win_start + 60000 <= {LAST_VISIT_MS}"

CLOSED_SESSIONS = f"""
SELECT user_id, t_in, t_out, duration_ms, visits
FROM {SESSIONS} WHERE t_out + 60000 <= {LAST_VISIT_MS}
"""

SLIDING_FLOODS = f"""
SELECT user_id AS user_key, win_start, visits, t_out
FROM {sliding_windows_of(CLICKS)} WHERE visits > 80 AND win_start + 60000 <= {LAST_CLICK_MS}
"""

_RECORDS = f"(SELECT DISTINCT partition_no, log_offset, user_id, ms FROM {CLICKS})"

SITE_RATE = f"""
SELECT win_start, sum(visits)::BIGINT AS visits, count(*) AS users,
       count(*) FILTER (visits > 80) AS bot_users, max(visits) AS peak_user_visits
FROM {windows_of(_RECORDS)} WHERE win_start + 60000 <= {LAST_CLICK_MS} GROUP BY ALL
"""

CLOSED_SPANS = f"""
SELECT * FROM (
    SELECT 'window' AS kind, user_id AS user_key, t_in, t_out, visits, win_start + 60000 AS close_ms
    FROM {windows_of(CLICKS)}
    UNION ALL
    SELECT 'session', user_id, t_in, t_out, visits, t_out + 60000 FROM {sessions_of(CLICKS)})
WHERE close_ms <= {LAST_CLICK_MS}
"""

_ON_TIME_VISITS = f"""(
    SELECT user_id, ms
    FROM {VISITS} JOIN (
        SELECT load_date, max(max(ms)) OVER earlier AS mark FROM {VISITS} GROUP BY load_date
        WINDOW earlier AS (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) USING (load_date)
    WHERE mark IS NULL OR {floor_to("ms")} + 60000 > mark)"""

WINDOWS_WITHOUT_LATE_VISITS = f"""
SELECT * FROM {windows_of(_ON_TIME_VISITS)} WHERE win_start + 60000 <= {LAST_VISIT_MS}
"""

USER_TOTALS = f"""
SELECT user_id, min(t_in) AS first_ms, count(*) FILTER (closed) AS closed_sessions,
       sum(if(closed, visits, 0))::BIGINT AS closed_visits,
       sum(if(closed, duration_ms, 0))::BIGINT AS active_ms,
       min(t_in) FILTER (NOT closed) AS open_since_ms,
       sum(if(closed, 0, visits))::BIGINT AS open_visits
FROM (SELECT *, t_out + 60000 <= {LAST_VISIT_MS} AS closed FROM {SESSIONS}) GROUP BY ALL
"""

FILTERED_WINDOWS = f"""
SELECT user_id, win_start, visits AS passed_visits, visits > 80 AS starts_block
FROM {windows_of(UNBLOCKED)}
WHERE user_id::VARCHAR NOT IN (SELECT user_key FROM known_bots WHERE flag = 'True')
"""

EARLY_ALERTS = f"""
SELECT user_id, {floor_to("crossed_ms")} AS win_start, crossed_ms AS alert_ms,
       win_start + 60000 - crossed_ms AS lead_ms
FROM {FIRST_CROSSINGS}
"""

CONSUMER_STORE = f"""
WITH boards AS {boards_of(CLICKS, f"written_ms <= {LAST_CLICK_MS}")}
SELECT board, user_key, score, NULL::VARCHAR AS flag FROM boards
UNION ALL
SELECT 'bot_set', user_key, NULL, 'True' FROM boards WHERE board = 'bots'
"""

_IS_CURRENT = f"""
    written_ms <= {LAST_VISIT_MS}
    AND (board = 'bots' OR written_ms >= {floor_to(LAST_VISIT_MS, 120000)})"""

CURRENT_BOARDS = f"SELECT board, user_id, score FROM {boards_of(VISITS, _IS_CURRENT)}"

CLOSED_LOOP_PANELS = f"""
WITH sent AS MATERIALIZED (SELECT user_id, {floor_to("ms", 1000)} AS ms FROM {UNBLOCKED})
SELECT panel, rank, name, description
FROM {ranked(boards_of("sent", "written_ms <= (SELECT max(ms) FROM sent)"))}
"""

WINDOWS_AT_THE_SLOWEST_PACE = f"""
WITH clicks AS (SELECT *, {floor_to("ms")} AS win_start FROM {CLICKS}),
passings AS (
    SELECT windows.win_start, partition_no, min(appended_at) AS passed
    FROM (SELECT DISTINCT win_start FROM clicks) AS windows
    JOIN (SELECT partition_no, win_start, min(appended_at) AS appended_at FROM clicks GROUP BY ALL)
        AS later ON later.win_start > windows.win_start
    GROUP BY ALL),
closings AS (
    SELECT win_start, min(passed) AS first_passed, max(passed) AS closed FROM passings GROUP BY ALL
    HAVING count(*) = (SELECT count(DISTINCT partition_no) FROM topic_lines))
SELECT user_id AS user_key, win_start, {epoch_ms("closed")} AS closed_ms,
       count(*) FILTER (appended_at <= closed) AS kept,
       count(*) FILTER (appended_at > closed) AS dropped,
       count(*) FILTER (appended_at <= closed AND appended_at > first_passed) AS saved
FROM clicks JOIN closings USING (win_start) GROUP BY ALL
"""

DAILY_DASHBOARD_PAGES = f"""
WITH writes AS (
    SELECT board, user_id::VARCHAR AS user_key, score::DOUBLE AS score, written_ms,
           {utc_date("written_ms")} AS written_date
    FROM {board_writes_of(VISITS)} WHERE board <> 'viewers' AND written_ms <= {LAST_VISIT_MS}),
history AS (
    FROM writes UNION ALL BY NAME FROM board_entries WHERE board IN ('bots', 'engagement')),
shown AS (
    SELECT shown_date, board, user_key, last(score ORDER BY written_ms NULLS FIRST) AS score
    FROM (SELECT DISTINCT written_date AS shown_date FROM writes)
    JOIN history ON coalesce(written_date <= shown_date, true) GROUP BY ALL)
SELECT shown_date, board, rank, name, description FROM {ranked("shown", "shown_date, board")}
"""
