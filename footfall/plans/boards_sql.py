"""DuckDB reference SQL for the leaderboard queries."""

from footfall.plans.inputs_sql import (
    CLICKS,
    EVENTS,
    FLAGGED,
    UNBLOCKED,
    SESSIONS,
    VISITS,
    boards_of,
    epoch_ms,
    floor_to,
    ranked,
    with_block_status,
    sessions_of,
    board_writes_of,
)


def _board_sql(board: str) -> str:
    return f"SELECT user_key, score FROM {boards_of(VISITS)} WHERE board = '{board}'"


def _top_entries_sql(entries: str, board: str) -> str:
    return (
        f"SELECT rank, name, description FROM {ranked(entries)} WHERE board = '{board}'"
    )


def _top_per_epoch_sql(board: str) -> str:
    entries = f"""(
        SELECT board, {floor_to("written_ms", 120000)} AS epoch_start,
               user_id::VARCHAR AS user_key, arg_max(score, written_ms) AS score
        FROM {board_writes_of(VISITS)} WHERE board = '{board}' GROUP BY ALL)"""
    return f"SELECT epoch_start, rank, name, description FROM {ranked(entries, 'epoch_start')}"


VIEWER_BOARD = _board_sql("viewers")
ENGAGEMENT_BOARD = _board_sql("engagement")
BOT_BOARD = _board_sql("bots")

TOP_VIEWED = _top_entries_sql(boards_of(VISITS), "viewers")
TOP_ENGAGED = _top_entries_sql(boards_of(VISITS), "engagement")
RECENT_BOTS = _top_entries_sql(boards_of(VISITS), "bots")
UNBLOCKED_TOP_ENGAGED = _top_entries_sql(boards_of(UNBLOCKED), "engagement")

EPOCH_TOP_VIEWED = _top_per_epoch_sql("viewers")
EPOCH_TOP_ENGAGED = _top_per_epoch_sql("engagement")

_UNBLOCKED_EVENTS = (
    f"(SELECT * FROM {with_block_status(EVENTS, 86400000, 6)} WHERE NOT blocked)"
)

EVENTS_TOP_ENGAGED = _top_entries_sql(
    f"""(SELECT 'engagement' AS board, user_id::VARCHAR AS user_key,
                arg_max(duration_ms, t_in) AS score
         FROM {sessions_of(_UNBLOCKED_EVENTS, 21600000)} GROUP BY ALL)""",
    "engagement",
)

HOURLY_BOARD_HISTORY = f"""
WITH scores AS (
    SELECT user_id::VARCHAR AS name, duration_ms AS score_ms, t_out + 60000 AS closes,
           lead(t_out + 60000) OVER (PARTITION BY user_id ORDER BY t_in) AS next_closes
    FROM {SESSIONS}),
hours AS (SELECT DISTINCT {floor_to("closes", 3600000)} + 3600000 AS as_of_ms FROM scores)
SELECT as_of_ms,
       row_number() OVER (PARTITION BY as_of_ms ORDER BY score_ms DESC, name DESC)::INT AS rank,
       name, score_ms
FROM hours JOIN scores ON closes < as_of_ms AND (next_closes IS NULL OR next_closes >= as_of_ms)
QUALIFY rank <= 10
"""

DASHBOARD_PANELS = (
    f"SELECT panel, rank, name, description FROM {ranked('board_entries')}"
)

BACKFILLED_BOARDS = f"""
SELECT board, user_key, coalesce(found.score, known.score) AS score,
       CASE WHEN known.score IS NULL THEN 'inserted'
            WHEN known.score <> found.score THEN 'updated' ELSE 'kept' END AS outcome
FROM board_entries AS known FULL JOIN {boards_of(CLICKS)} AS found USING (board, user_key)
"""

PURGED_BOARDS = f"""
SELECT board, user_key, score FROM board_entries
WHERE board NOT IN ('viewers', 'engagement') OR user_key NOT IN (
    SELECT user_id::VARCHAR FROM {FLAGGED}
    UNION
    SELECT user_key FROM known_bots WHERE flag = 'True')
"""

BOARD_LIVES = f"""
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT command, {epoch_ms("issued_at")} AS ms, row_number() OVER (ORDER BY ms, command_id) AS n
    FROM store_commands WHERE command IN ('flush', 'expire')),
played AS (
    SELECT 0::BIGINT AS n, NULL::BIGINT AS ahead, []::BIGINT[] AS cleared
    UNION ALL
    SELECT calls.n,
           CASE WHEN command = 'flush' THEN NULL WHEN ahead > ms THEN ahead ELSE ms + 120000 END,
           [if(ahead <= ms, ahead, NULL), if(command = 'flush', ms, NULL)]
    FROM played JOIN calls ON calls.n = played.n + 1),
clearings AS (
    SELECT unnest(cleared) AS cleared_ms FROM played
    UNION
    SELECT ahead FROM played WHERE n = (SELECT max(n) FROM played)),
lives AS (
    SELECT board, coalesce(cleared_ms, -1) AS cleared_ms, user_id,
           arg_max(score, written_ms) AS score
    FROM {board_writes_of(VISITS)} ASOF LEFT JOIN clearings ON written_ms >= cleared_ms
    WHERE board <> 'bots' GROUP BY ALL)
SELECT board, cleared_ms, count(*) AS members, max(score) AS top_score,
       sum(score)::BIGINT AS score_sum
FROM lives GROUP BY ALL
"""

_SURVIVES_FLUSHES = """NOT EXISTS (
    SELECT 1 FROM store_commands
    WHERE command = 'flush' AND written_ms * 1000 < epoch_us(issued_at))"""

BOARDS_AFTER_FLUSHES = (
    f"SELECT board, user_id, score FROM {boards_of(VISITS, _SURVIVES_FLUSHES)}"
)
