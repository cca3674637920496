"""DuckDB reference SQL for the bot queries."""

from footfall.plans.inputs_sql import (
    CLICKS,
    FIRST_CROSSINGS,
    FLAGGED,
    UNBLOCKED,
    VISITS,
    WINDOWS,
    with_block_status,
    sessions_of,
    windows_of,
)

ROUTED_WINDOWS = f"""
SELECT user_id AS user_key, win_start, t_in, t_out, visits,
       if(visits > 80, 'spider', 'legit') AS tag
FROM {windows_of(CLICKS)}
"""

BOT_WINDOWS = f"SELECT * FROM {FLAGGED}"

LEGIT_WINDOWS = f"SELECT * FROM {WINDOWS} WHERE visits <= 80"

BOT_SET = f"SELECT DISTINCT user_id::VARCHAR AS user_key, 'True' AS flag FROM {FLAGGED}"

EXTENDED_BOT_SET = f"""
SELECT user_key, coalesce(found.flag, known.flag) AS flag,
       CASE WHEN known.flag IS NULL THEN 'inserted'
            WHEN known.flag <> found.flag THEN 'updated' ELSE 'kept' END AS outcome
FROM known_bots AS known FULL JOIN ({BOT_SET}) AS found USING (user_key)
"""

BOT_LOOKUP = """
SELECT user_id, count(*) AS visits, flag, flag IS NOT DISTINCT FROM 'True' AS is_blocked
FROM page_visits LEFT JOIN known_bots ON user_key = user_id::VARCHAR
WHERE user_id IS NOT NULL GROUP BY ALL
"""

BOT_SET_AUDIT = f"""
SELECT user_key, flag, coalesce(sum(visits), 0)::BIGINT AS visits,
       coalesce(max(visits), 0) AS peak_visits, max(t_out) AS last_ms,
       CASE WHEN flag <> 'True' OR try_cast(user_key AS BIGINT) IS NULL
                 OR NOT regexp_full_match(user_key, '0|-?[1-9][0-9]*') THEN 'ineffective'
            WHEN last_ms IS NULL THEN 'absent'
            WHEN peak_visits > 80 THEN 'flooding' ELSE 'calm' END AS finding
FROM known_bots LEFT JOIN {WINDOWS} ON user_key = user_id::VARCHAR GROUP BY user_key, flag
"""

UNBLOCKED_VISITS = f"SELECT user_id, ms AS event_ms FROM {UNBLOCKED}"

BLOCKED_VISITS = (
    f"SELECT user_id, ms AS event_ms FROM {with_block_status(VISITS)} WHERE blocked"
)

UNBLOCKED_WINDOWS = f"SELECT * FROM {windows_of(UNBLOCKED)}"

UNBLOCKED_SESSIONS = f"""
SELECT user_id, t_in, t_out, visits, user_id IN (SELECT user_id FROM {FLAGGED}) AS is_bot
FROM {sessions_of(UNBLOCKED)}
"""

BLOCKED_TRAFFIC = f"""
SELECT user_id, blocked_from_ms, crossed_ms, count(*) FILTER (NOT blocked) AS passed_visits,
       count(*) FILTER (blocked) AS blocked_visits, max(ms) FILTER (blocked) AS last_blocked_ms
FROM {with_block_status(VISITS)} JOIN {FIRST_CROSSINGS} USING (user_id) GROUP BY ALL
"""

EXPIRING_BLOCKS = f"""
WITH RECURSIVE flagged AS MATERIALIZED {FLAGGED},
blocks AS (
    SELECT user_id, 1::BIGINT AS block_no, min(win_start) AS trigger_ms FROM flagged GROUP BY 1
    UNION ALL
    SELECT user_id, block_no + 1, min(win_start) FROM blocks JOIN flagged USING (user_id)
    WHERE win_start >= trigger_ms + 180000 GROUP BY 1, 2)
SELECT user_id, block_no, trigger_ms + 60000 AS blocked_from_ms,
       sum(if(win_start = trigger_ms, visits, 0))::BIGINT AS trigger_visits,
       sum(if(win_start > trigger_ms, visits, 0))::BIGINT AS blocked_visits
FROM blocks JOIN {WINDOWS} USING (user_id)
WHERE win_start BETWEEN trigger_ms AND trigger_ms + 120000 GROUP BY ALL
"""

BOT_ATTACK_RUNS = f"""
SELECT *, start_ms - lag(end_ms) OVER (PARTITION BY user_id ORDER BY start_ms) AS pause_before_ms
FROM (SELECT user_id, min(win_start) AS start_ms, max(win_start) + 60000 AS end_ms,
             sum(visits)::BIGINT AS visits, max(visits) AS peak_visits
      FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY win_start) AS n
            FROM {FLAGGED})
      GROUP BY user_id, win_start - 60000 * n)
"""

ROLLING_RATE_BOTS = f"""
SELECT user_id, min(ms) AS first_over_ms, max(rate) AS peak_rate,
       user_id NOT IN (SELECT user_id FROM {FLAGGED}) AS missed_by_minutes
FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY ms RANGE 59999 PRECEDING) AS rate
      FROM {VISITS})
WHERE rate > 80 GROUP BY user_id
"""

BOT_RINGS = f"""
WITH RECURSIVE flagged AS MATERIALIZED {FLAGGED},
linked AS (
    SELECT a.user_id AS one, b.user_id AS other
    FROM flagged AS a JOIN flagged AS b ON a.win_start = b.win_start AND a.user_id <> b.user_id
    GROUP BY ALL HAVING count(*) >= 2),
reached AS (
    SELECT user_id, user_id AS one FROM flagged
    UNION
    SELECT user_id, other FROM reached JOIN linked USING (one))
SELECT user_id, min(one) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM linked WHERE linked.one = user_id) AS links
FROM reached GROUP BY user_id
"""

BOT_RULE_VS_LABELS = f"""
SELECT CASE is_bot WHEN true THEN 'bot' WHEN false THEN 'human' ELSE 'unknown' END AS verdict,
       blocked_from_ms IS NOT NULL AS is_blocked, count(DISTINCT user_id) AS users,
       count(*) AS visits, count(*) FILTER (blocked) AS blocked_visits
FROM {with_block_status(VISITS)} LEFT JOIN user_labels USING (user_id) GROUP BY ALL
"""

BOT_THRESHOLD_SWEEP = " UNION ALL ".join(f"""
    SELECT {threshold} AS threshold,
           (SELECT count(*) FROM {WINDOWS} WHERE visits > {threshold}) AS flagged_windows,
           count(DISTINCT user_id) FILTER (blocked_from_ms IS NOT NULL) AS bot_users,
           count(*) FILTER (blocked) AS blocked_visits,
           count(*) FILTER (NOT blocked) AS passed_visits
    FROM {with_block_status(VISITS, threshold=threshold)}
    """ for threshold in (20, 40, 60, 80, 90, 120, 200))

BLOCK_LAG_SWEEP = " UNION ALL ".join(f"""
    SELECT {lag}::BIGINT AS lag_ms, count(*) FILTER (NOT leaks) AS blocked_visits,
           count(*) FILTER (leaks) AS leaked_visits,
           count(DISTINCT user_id) FILTER (leaks) AS leaking_bots
    FROM (SELECT *, ms < blocked_from_ms + {lag} AS leaks FROM {with_block_status(VISITS)} WHERE blocked)
    """ for lag in (0, 200, 1000, 5000, 30000, 60000, 600000))

THRESHOLD_CALIBRATION = f"""
WITH RECURSIVE counts AS MATERIALIZED (SELECT visits FROM {WINDOWS}),
passes AS (
    SELECT 1 AS round_no, count(*) AS windows, avg(visits) AS mean_visits,
           stddev_pop(visits) AS sd_visits, max(visits) AS most,
           floor(avg(visits) + 6 * stddev_pop(visits))::BIGINT AS threshold
    FROM counts HAVING count(*) > 0
    UNION ALL
    SELECT round_no + 1, count(*), avg(visits), stddev_pop(visits), max(visits),
           floor(avg(visits) + 6 * stddev_pop(visits))::BIGINT
    FROM passes JOIN counts ON visits <= threshold WHERE most > threshold GROUP BY round_no)
SELECT round_no, windows, mean_visits, sd_visits, threshold,
       coalesce(windows - lead(windows) OVER (ORDER BY round_no), 0) AS removed
FROM passes
"""
