"""DuckDB reference SQL for the session queries."""

from footfall.plans.inputs_sql import (
    EVENTS,
    FLAGGED,
    SESSIONS,
    VISITS,
    WINDOWS,
    sessionized,
    sessions_of,
    utc_date,
)

SESSION_SUMMARY = f"SELECT user_id, t_in, t_out, duration_ms, visits FROM {SESSIONS}"

SESSIONS_WITH_LOAD_DATES = f"""
SELECT user_id, min(ms) AS t_in, max(ms) AS t_out, count(*) AS visits,
       min(load_date) AS first_load, max(load_date) AS last_load
FROM {sessionized(VISITS)} GROUP BY user_id, session_no
"""

MERGED_SESSION_PIECES = """
WITH spans AS (
    SELECT user_key, least(t_in, t_out) AS lo, greatest(t_in, t_out) AS hi, visits
    FROM session_pieces
    WHERE user_key IS NOT NULL AND t_in IS NOT NULL AND t_out IS NOT NULL AND visits IS NOT NULL),
paused AS (
    SELECT *, lo::HUGEINT - max(hi) OVER (PARTITION BY user_key ORDER BY lo
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pause
    FROM spans),
numbered AS (
    SELECT *, count(*) FILTER (pause > 60000) OVER (PARTITION BY user_key ORDER BY lo) AS session_no
    FROM paused)
SELECT user_key, min(lo) AS t_in, max(hi) AS t_out, sum(visits)::BIGINT AS visits,
       count(*) AS pieces
FROM numbered GROUP BY user_key, session_no
"""

SESSION_HISTORY = f"""
SELECT user_id, session_no, t_in, t_out, visits,
       t_in - lag(t_out) OVER so_far AS idle_before_ms,
       lag(duration_ms) OVER so_far AS previous_duration_ms,
       (sum(visits) OVER so_far - visits)::BIGINT AS earlier_visits,
       (sum(duration_ms) OVER so_far - duration_ms)::BIGINT AS earlier_active_ms
FROM {SESSIONS} WINDOW so_far AS (PARTITION BY user_id ORDER BY session_no)
"""

TRAILING_DAY_HISTORY = f"""
WITH moments AS (
    SELECT user_id, ms AS t_in, NULL AS duration_ms FROM {VISITS}
    UNION ALL
    SELECT user_id, t_in, duration_ms FROM {SESSIONS})
SELECT user_id, t_in, count(*) FILTER (duration_ms IS NULL) OVER look_back AS recent_visits,
       count(duration_ms) OVER look_back AS recent_sessions,
       coalesce(sum(duration_ms) OVER look_back, 0)::BIGINT AS recent_active_ms
FROM moments
WINDOW look_back AS (PARTITION BY user_id ORDER BY t_in
                     RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING)
QUALIFY duration_ms IS NOT NULL
"""

VISITS_IN_SESSIONS = f"""
SELECT user_id, session_no, row_number() OVER in_order AS visit_no, ms AS event_ms,
       min(ms) OVER whole AS session_start_ms, count(*) OVER whole AS session_visits,
       ms - lag(ms) OVER in_order AS gap_ms
FROM {sessionized(VISITS)}
WINDOW whole AS (PARTITION BY user_id, session_no),
       in_order AS (PARTITION BY user_id, session_no ORDER BY ms)
"""

USER_PROFILES = f"""
SELECT user_id, min(t_in) AS first_ms, max(t_out) AS last_ms, sum(visits)::BIGINT AS visits,
       count(*) AS sessions, active_days, sum(duration_ms)::BIGINT AS active_ms,
       max(duration_ms) AS longest_ms, arg_max(duration_ms, t_in) AS latest_duration_ms,
       peak_visits, peak_visits > 80 AS is_bot
FROM {SESSIONS} JOIN (
    SELECT user_id, count(DISTINCT {utc_date("t_in")}) AS active_days, max(visits) AS peak_visits
    FROM {WINDOWS} GROUP BY ALL
) USING (user_id)
GROUP BY ALL
"""

CLICK_GAP_STATS = f"""
SELECT user_id, count(*) AS gaps, avg(pause) AS mean_ms, stddev_pop(pause) AS sd_ms,
       list(pause ORDER BY pause)[(count(*) + 1) // 2] AS median_ms
FROM {sessionized(VISITS)} WHERE pause <= 60000 GROUP BY user_id
"""

_HUMAN_SESSIONS = f"""(
    SELECT *, {utc_date("t_in")} AS session_date
    FROM {SESSIONS} WHERE user_id NOT IN (SELECT user_id FROM {FLAGGED}))"""

DAILY_ENGAGEMENT = f"""
SELECT session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (session_no = 1) AS new_users,
       count(*) FILTER (visits = 1) / count(*) AS bounce_rate, avg(duration_ms) AS mean_ms,
       list(duration_ms ORDER BY duration_ms)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(duration_ms ORDER BY duration_ms)[(count(*) * 95 + 99) // 100] AS p95_ms
FROM {_HUMAN_SESSIONS} GROUP BY session_date
"""

RETENTION_BY_FIRST_DAY = f"""
SELECT *, users / max(users) OVER (PARTITION BY first_date) AS retained_share
FROM (SELECT first_date, (session_date - first_date)::INT AS days_later,
             count(DISTINCT user_id) AS users
      FROM (SELECT *, min(session_date) OVER (PARTITION BY user_id) AS first_date
            FROM {_HUMAN_SESSIONS})
      GROUP BY ALL)
"""

LONGEST_SESSIONS_PER_DAY = f"""
SELECT session_date,
       row_number() OVER (PARTITION BY session_date
                          ORDER BY duration_ms DESC, user_id::VARCHAR DESC, t_in)::INT AS rank,
       user_id, t_in, duration_ms, visits
FROM {_HUMAN_SESSIONS} QUALIFY rank <= 10
"""

SESSION_GAP_SWEEP = " UNION ALL ".join(f"""
    SELECT {gap_ms}::BIGINT AS gap_ms, count(*) AS sessions,
           count(*) FILTER (visits = 1) AS single_visit_sessions,
           coalesce(sum(duration_ms), 0)::BIGINT AS active_ms,
           coalesce(max(duration_ms), 0) AS longest_ms
    FROM {sessions_of(VISITS, gap_ms)}
    """ for gap_ms in (10000, 30000, 60000, 120000, 300000, 1800000))

EVENTS_SESSION_ACTIONS = f"""
SELECT user_id, session_start_ms, action, count(*) AS event_count,
       min(ms) AS first_ms, max(ms) AS last_ms,
       row_number() OVER (PARTITION BY user_id, action ORDER BY session_start_ms) - 1
           AS earlier_sessions
FROM (SELECT *, min(ms) OVER (PARTITION BY user_id, session_no) AS session_start_ms
      FROM {sessionized(EVENTS, 21600000)})
GROUP BY user_id, session_start_ms, action
"""

CLICKS_AND_ARCHIVED_SESSIONS = f"""
WITH cut AS (SELECT (max(load_date) - DATE '1970-01-01' - 6) * 86400000 AS ms FROM {VISITS}),
clicks AS (
    SELECT *, max(ms) OVER (PARTITION BY user_id, session_no) + 60000 < (FROM cut) AS archived
    FROM {sessionized(VISITS)})
SELECT 'session' AS tier, user_id, min(ms) AS t_in, max(ms) AS t_out, count(*) AS visits
FROM clicks WHERE archived GROUP BY user_id, session_no
UNION ALL
SELECT 'click', user_id, ms, ms, 1 FROM clicks WHERE NOT archived
"""

PURCHASE_FUNNEL = f"""
WITH times AS (
    SELECT user_id, {utc_date("min(ms)")} AS session_date,
           min(ms) FILTER (action = 'view') AS viewed,
           list(ms) FILTER (action = 'click') AS clicks,
           list(ms) FILTER (action = 'purchase') AS purchases
    FROM {sessionized(EVENTS, 21600000)} GROUP BY user_id, session_no),
clicked AS (SELECT *, list_min([ms FOR ms IN clicks IF ms > viewed]) AS clicked FROM times),
steps AS (
    SELECT *, [0, viewed, clicked, list_min([ms FOR ms IN purchases IF ms > clicked])] AS reached
    FROM clicked, (VALUES (1, 'view'), (2, 'click'), (3, 'purchase')) AS step(step_no, action))
SELECT session_date, step_no, action, count(reached[step_no + 1]) AS sessions,
       count(DISTINCT user_id) FILTER (reached[step_no + 1] IS NOT NULL) AS users,
       sessions / nullif(count(reached[step_no]), 0) AS conversion
FROM steps GROUP BY session_date, step_no, action
"""

ACTION_FLOWS = f"""
WITH placed AS (
    SELECT *, ms - lag(ms) OVER own AS before, lead(ms) OVER own - ms AS after,
           lead(action) OVER own AS following
    FROM {EVENTS} WINDOW own AS (PARTITION BY user_id ORDER BY ms, event_id, action)),
moves AS (
    SELECT user_id, 'entry' AS kind, '' AS from_action, action AS to_action, NULL AS gap
    FROM placed WHERE coalesce(before > 21600000, true)
    UNION ALL
    SELECT user_id, 'next', action, following, after FROM placed WHERE after <= 21600000
    UNION ALL
    SELECT user_id, 'exit', action, '', NULL FROM placed WHERE coalesce(after > 21600000, true))
SELECT kind, from_action, to_action, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / if(kind = 'entry', (SELECT count(*) FROM {sessions_of(EVENTS, 21600000)}),
                     (SELECT count(*) FROM placed WHERE action = from_action)) AS share,
       avg(gap) AS mean_gap_ms
FROM moves GROUP BY kind, from_action, to_action
"""
