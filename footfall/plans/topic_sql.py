"""DuckDB SQL equivalents of the topic queries."""

from footfall.plans.inputs_sql import (
    CLICKS,
    LINES,
    VISITS,
    epoch_ms,
    floor_to,
    utc_date,
)

ENCODE_LINES = f"""
SELECT user_id::VARCHAR AS msg_key, user_id || ';' || {floor_to("ms", 1000)} AS line FROM {VISITS}
"""

PARSE_LINES = f"""
SELECT partition_no, log_offset, user_id AS user_key, ms AS t_in, ms AS t_out, 1::BIGINT AS visits
FROM {CLICKS}
"""

MALFORMED_LINES = f"""
SELECT partition_no, log_offset, line,
       CASE WHEN line IS NULL THEN 'null_line'
            WHEN time_text = '' THEN 'no_time'
            WHEN NOT regexp_full_match(time_text, '[+-]?[0-9]+') THEN 'not_integer'
            ELSE 'out_of_range' END AS reason,
       count(*) AS deliveries
FROM {LINES} WHERE ms IS NULL GROUP BY ALL
"""

STRICT_PARSE_STOPS = f"""
SELECT partition_no, stop_offset, min(line) FILTER (log_offset = stop_offset) AS stop_line,
       count(*) FILTER (stop_offset IS NULL OR log_offset < stop_offset) AS rows_before,
       count(*) FILTER (log_offset >= stop_offset) AS rows_left
FROM (SELECT *, min(log_offset) FILTER (ms IS NULL) OVER (PARTITION BY partition_no) AS stop_offset
      FROM {LINES})
GROUP BY ALL
"""

LOAD_REPORT = f"""
SELECT {utc_date(epoch_ms("appended_at"))} AS load_date, partition_no, count(*) AS delivered,
       count(DISTINCT log_offset) FILTER (ms IS NOT NULL) AS stored,
       count(DISTINCT log_offset) FILTER (ms IS NULL) AS quarantined,
       count(*) - count(DISTINCT log_offset) AS redelivered,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM {LINES} GROUP BY ALL
"""

PARTITION_BALANCE = """
WITH keys AS (
    SELECT partition_no, msg_key, count(*) AS n,
           count(*) OVER (PARTITION BY msg_key) AS partitions
    FROM topic_lines GROUP BY partition_no, msg_key)
SELECT partition_no, sum(n)::BIGINT AS records,
       sum(n) / (SELECT count(*) FROM topic_lines) AS record_share,
       coalesce(sum(n) FILTER (msg_key IS NULL), 0)::BIGINT AS keyless,
       count(msg_key) AS distinct_keys,
       count(msg_key) FILTER (partitions > 1) AS stray_keys,
       first(msg_key ORDER BY n DESC, msg_key DESC) FILTER (msg_key IS NOT NULL) AS top_key,
       coalesce(max(n) FILTER (msg_key IS NOT NULL), 0) AS top_key_records
FROM keys GROUP BY partition_no
"""

ARRIVAL_ORDER_WINDOWS = f"""
SELECT *, t_out - t_in <> span_ms AS distorted
FROM (SELECT user_id AS user_key, {floor_to("ms")} AS win_start,
             first(ms ORDER BY appended_at, partition_no, log_offset) AS t_in,
             last(ms ORDER BY appended_at, partition_no, log_offset) AS t_out,
             count(*) AS visits, max(ms) - min(ms) AS span_ms
      FROM {CLICKS} GROUP BY ALL)
"""

_WATERMARKED_CLICKS = f"""(
    SELECT partition_no, log_offset, user_id, ms, {floor_to("ms")} + 60000 AS win_end,
           max(ms) OVER (PARTITION BY partition_no ORDER BY log_offset
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM {CLICKS})"""

OUT_OF_ORDER_LINES = f"""
SELECT DISTINCT partition_no, log_offset, user_id AS user_key, ms AS event_ms,
       mark - ms AS behind_ms, win_end <= mark AS window_closed
FROM {_WATERMARKED_CLICKS} WHERE ms < mark
"""

ALLOWED_DELAY_SWEEP = f"""
WITH delays AS (
    SELECT unnest([0, 1000, 10000, 60000, 600000, 3600000, 86400000])::BIGINT AS delay_ms),
losses AS (
    SELECT delay_ms, user_id, win_end, count(*) AS n,
           count(*) FILTER (win_end + delay_ms <= mark) AS lost
    FROM (SELECT *, unnest((SELECT list(delay_ms) FROM delays)) AS delay_ms FROM {_WATERMARKED_CLICKS})
    GROUP BY ALL)
SELECT delay_ms, coalesce(sum(n - lost), 0)::BIGINT AS kept,
       coalesce(sum(lost), 0)::BIGINT AS dropped,
       count(*) FILTER (lost > 0) AS windows_changed,
       count(*) FILTER (n > 80 AND n - lost <= 80) AS flags_lost
FROM delays LEFT JOIN losses USING (delay_ms) GROUP BY ALL
"""

REDELIVERY_EFFECTS = f"""
SELECT *, delivered > 80 AND records <= 80 AS false_flag
FROM (SELECT user_id AS user_key, {floor_to("ms")} AS win_start, count(*) AS delivered,
             count(DISTINCT (partition_no, log_offset)) AS records
      FROM {CLICKS} GROUP BY ALL)
WHERE delivered > records
"""

HOURLY_PARTITION_LAG = f"""
WITH lines AS (
    SELECT partition_no, ms, {floor_to(epoch_ms("appended_at"), 3600000)} AS hour_ms FROM {LINES}),
seen AS (
    SELECT partitions.partition_no, hours.hour_ms, ms
    FROM (SELECT DISTINCT partition_no FROM lines) AS partitions
    CROSS JOIN (SELECT DISTINCT hour_ms FROM lines) AS hours
    LEFT JOIN lines
        ON lines.partition_no = partitions.partition_no AND lines.hour_ms <= hours.hour_ms),
marks AS (SELECT partition_no, hour_ms, max(ms) AS mark_ms FROM seen GROUP BY ALL),
extremes AS (
    SELECT hour_ms, max(mark_ms) AS fastest, first(mark_ms ORDER BY mark_ms NULLS FIRST) AS slowest
    FROM marks GROUP BY ALL)
SELECT partition_no, hour_ms, mark_ms, try_cast(fastest::HUGEINT - mark_ms AS BIGINT) AS behind_ms,
       mark_ms IS NOT DISTINCT FROM slowest AS is_slowest,
       count(ms) FILTER (coalesce({floor_to("ms::HUGEINT")} + 60000 > slowest, true)) AS waiting
FROM seen JOIN marks USING (partition_no, hour_ms) JOIN extremes USING (hour_ms) GROUP BY ALL
"""
