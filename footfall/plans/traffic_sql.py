"""DuckDB SQL equivalents of the traffic queries."""

from footfall.plans.inputs_sql import (
    FLAGGED,
    SESSIONS,
    VISITS,
    WINDOWS,
    epoch_ms,
    floor_to,
    sliding_windows_of,
    utc_date,
)

TUMBLING_COUNTS = f"SELECT * FROM {WINDOWS}"

SLIDING_COUNTS = f"SELECT * FROM {sliding_windows_of(VISITS)}"

SITE_TRAFFIC_PER_MINUTE = f"""
WITH timed AS (
    SELECT user_id, {epoch_ms("visited_at")} AS ms FROM page_visits WHERE visited_at IS NOT NULL),
counted AS (
    SELECT user_id, {floor_to("ms")} AS win_start,
           count(user_id) OVER (PARTITION BY user_id, {floor_to("ms")}) > 80 AS is_bot,
           count(*) OVER (PARTITION BY {floor_to("ms", 1000)}) AS in_second
    FROM timed)
SELECT win_start, count(*) AS visits, count(*) - count(user_id) AS anonymous_visits,
       count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (is_bot) AS bot_users,
       count(*) FILTER (is_bot) AS bot_visits, max(in_second) AS peak_second_visits
FROM counted GROUP BY ALL
"""

ARRIVAL_DELAYS = f"""
SELECT {utc_date("arrival")} AS load_date, count(*) AS visits,
       count(*) FILTER (arrival >= {floor_to("ms")} + 60000) AS overdue_visits,
       max(delay) AS longest_ms,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_ms,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_ms
FROM (SELECT {epoch_ms("visited_at")} AS ms, {epoch_ms("received_at")} AS arrival,
             arrival - ms AS delay
      FROM page_visits WHERE visited_at IS NOT NULL)
GROUP BY load_date
"""

TRAFFIC_ROLLUP = f"""
WITH tagged AS (
    SELECT *, unnest([if(visits > 80, 'spider', 'legit'), 'all']) AS tag FROM {WINDOWS}),
periods AS (
    SELECT *, unnest(['hour', 'day', 'total']) AS grain,
           unnest([{floor_to("win_start", 3600000)}, {floor_to("win_start", 86400000)}, 0])
               AS period_ms
    FROM tagged)
SELECT grain, period_ms, tag, sum(visits)::BIGINT AS visits, count(DISTINCT user_id) AS users
FROM periods GROUP BY ALL
"""

CONCURRENT_SESSIONS = f"""
WITH spans AS (SELECT t_in, t_out + 60000 AS closes FROM {SESSIONS}),
touched AS (
    SELECT t_in, unnest(range({floor_to("t_in")}, closes, 60000)) AS win_start FROM spans),
levels AS (
    SELECT ms, sum(sum(step)) OVER (ORDER BY ms) AS level
    FROM (SELECT unnest([t_in, closes]) AS ms, unnest([1, -1]) AS step FROM spans) GROUP BY ms)
SELECT win_start, count(*) AS open_sessions, count(*) FILTER (t_in >= win_start) AS started,
       max(level)::BIGINT AS peak_open
FROM touched ASOF JOIN levels ON greatest(t_in, win_start) >= ms GROUP BY ALL
"""

COHORT_ACTIVITY = f"""
SELECT coalesce(cohort, 'other') AS cohort, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM {FLAGGED})) AS bot_users,
       sum(visits)::BIGINT AS visits, count(*) AS sessions, avg(duration_ms) AS mean_duration_ms
FROM {SESSIONS} LEFT JOIN id_cohorts ON id_lo <= user_id AND user_id < id_hi GROUP BY 1
"""

COHORT_LOAD_VS_PLAN = f"""
SELECT cohort, win_start, sum(visits)::BIGINT AS visits, count(*) AS users,
       visits_per_user::BIGINT * users_per_window AS planned_visits,
       sum(visits) / nullif(planned_visits, 0) AS load_ratio,
       count(*) FILTER (visits > visits_per_user) AS users_over_plan
FROM {WINDOWS} JOIN id_cohorts ON id_lo <= user_id AND user_id < id_hi
GROUP BY cohort, win_start, visits_per_user, users_per_window
"""
