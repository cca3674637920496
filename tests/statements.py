"""Map each query to its DuckDB reference SQL."""

from footfall.plans import (
    boards,
    boards_sql,
    bots,
    bots_sql,
    sessions,
    sessions_sql,
    streams,
    streams_sql,
    topic,
    topic_sql,
    traffic,
    traffic_sql,
)

STATEMENTS = {
    topic.encode_lines: topic_sql.ENCODE_LINES,
    topic.parse_lines: topic_sql.PARSE_LINES,
    topic.malformed_lines: topic_sql.MALFORMED_LINES,
    topic.strict_parse_stops: topic_sql.STRICT_PARSE_STOPS,
    topic.ingest_lines_job: topic_sql.LOAD_REPORT,
    topic.partition_balance: topic_sql.PARTITION_BALANCE,
    topic.partition_lag: topic_sql.HOURLY_PARTITION_LAG,
    topic.arrival_order_windows: topic_sql.ARRIVAL_ORDER_WINDOWS,
    topic.out_of_order_lines: topic_sql.OUT_OF_ORDER_LINES,
    topic.allowed_delay_sweep: topic_sql.ALLOWED_DELAY_SWEEP,
    topic.redelivery_effects: topic_sql.REDELIVERY_EFFECTS,
    traffic.tumbling_counts: traffic_sql.TUMBLING_COUNTS,
    traffic.sliding_counts: traffic_sql.SLIDING_COUNTS,
    traffic.site_traffic_per_minute: traffic_sql.SITE_TRAFFIC_PER_MINUTE,
    traffic.arrival_delays: traffic_sql.ARRIVAL_DELAYS,
    traffic.traffic_rollup: traffic_sql.TRAFFIC_ROLLUP,
    traffic.concurrent_sessions: traffic_sql.CONCURRENT_SESSIONS,
    traffic.cohort_activity: traffic_sql.COHORT_ACTIVITY,
    traffic.cohort_load_vs_plan: traffic_sql.COHORT_LOAD_VS_PLAN,
    sessions.session_summary: sessions_sql.SESSION_SUMMARY,
    sessions.daily_session_upsert_job: sessions_sql.SESSIONS_WITH_LOAD_DATES,
    sessions.archive_clicks_job: sessions_sql.CLICKS_AND_ARCHIVED_SESSIONS,
    sessions.merge_session_pieces: sessions_sql.MERGED_SESSION_PIECES,
    sessions.session_history: sessions_sql.SESSION_HISTORY,
    sessions.trailing_day_history: sessions_sql.TRAILING_DAY_HISTORY,
    sessions.visits_in_sessions: sessions_sql.VISITS_IN_SESSIONS,
    sessions.user_profiles: sessions_sql.USER_PROFILES,
    sessions.click_gap_stats: sessions_sql.CLICK_GAP_STATS,
    sessions.daily_engagement: sessions_sql.DAILY_ENGAGEMENT,
    sessions.retention_by_first_day: sessions_sql.RETENTION_BY_FIRST_DAY,
    sessions.longest_sessions_per_day: sessions_sql.LONGEST_SESSIONS_PER_DAY,
    sessions.session_gap_sweep: sessions_sql.SESSION_GAP_SWEEP,
    sessions.events_session_actions: sessions_sql.EVENTS_SESSION_ACTIONS,
    sessions.events_session_funnel: sessions_sql.PURCHASE_FUNNEL,
    sessions.events_session_flows: sessions_sql.ACTION_FLOWS,
    bots.route_windows: bots_sql.ROUTED_WINDOWS,
    bots.bot_windows: bots_sql.BOT_WINDOWS,
    bots.legit_windows: bots_sql.LEGIT_WINDOWS,
    bots.bot_set: bots_sql.BOT_SET,
    bots.bot_set_upsert: bots_sql.EXTENDED_BOT_SET,
    bots.bot_lookup: bots_sql.BOT_LOOKUP,
    bots.bot_set_audit: bots_sql.BOT_SET_AUDIT,
    bots.unblocked_visits: bots_sql.UNBLOCKED_VISITS,
    bots.blocked_visits: bots_sql.BLOCKED_VISITS,
    bots.unblocked_tumbling: bots_sql.UNBLOCKED_WINDOWS,
    bots.unblocked_sessions: bots_sql.UNBLOCKED_SESSIONS,
    bots.blocked_traffic: bots_sql.BLOCKED_TRAFFIC,
    bots.expiring_blocks: bots_sql.EXPIRING_BLOCKS,
    bots.bot_attack_runs: bots_sql.BOT_ATTACK_RUNS,
    bots.rolling_rate_bots: bots_sql.ROLLING_RATE_BOTS,
    bots.bot_rings: bots_sql.BOT_RINGS,
    bots.bot_rule_vs_labels: bots_sql.BOT_RULE_VS_LABELS,
    bots.bot_threshold_sweep: bots_sql.BOT_THRESHOLD_SWEEP,
    bots.block_lag_sweep: bots_sql.BLOCK_LAG_SWEEP,
    bots.calibrate_bot_threshold: bots_sql.THRESHOLD_CALIBRATION,
    boards.viewer_count: boards_sql.VIEWER_BOARD,
    boards.engagement: boards_sql.ENGAGEMENT_BOARD,
    boards.bot_last_seen: boards_sql.BOT_BOARD,
    boards.top_viewed: boards_sql.TOP_VIEWED,
    boards.top_engaged: boards_sql.TOP_ENGAGED,
    boards.recent_bots: boards_sql.RECENT_BOTS,
    boards.unblocked_top_engaged: boards_sql.UNBLOCKED_TOP_ENGAGED,
    boards.events_top_engaged: boards_sql.EVENTS_TOP_ENGAGED,
    boards.epoch_top_viewed: boards_sql.EPOCH_TOP_VIEWED,
    boards.epoch_top_engaged: boards_sql.EPOCH_TOP_ENGAGED,
    boards.hourly_board_history: boards_sql.HOURLY_BOARD_HISTORY,
    boards.dashboard_job: boards_sql.DASHBOARD_PANELS,
    boards.backfill_boards_job: boards_sql.BACKFILLED_BOARDS,
    boards.purge_bots_from_boards: boards_sql.PURGED_BOARDS,
    boards.expire_boards_job: boards_sql.BOARD_LIVES,
    boards.reset_store_job: boards_sql.BOARDS_AFTER_FLUSHES,
    streams.stream_tumbling: streams_sql.CLOSED_WINDOWS,
    streams.stream_sessions: streams_sql.CLOSED_SESSIONS,
    streams.stream_sliding_bots: streams_sql.SLIDING_FLOODS,
    streams.stream_site_rate: streams_sql.SITE_RATE,
    streams.resume_after_stop_job: streams_sql.CLOSED_SPANS,
    streams.stream_late_windows: streams_sql.WINDOWS_WITHOUT_LATE_VISITS,
    streams.stream_user_totals: streams_sql.USER_TOTALS,
    streams.stream_block_filter: streams_sql.FILTERED_WINDOWS,
    streams.stream_early_bot_alerts: streams_sql.EARLY_ALERTS,
    streams.stream_boards_job: streams_sql.CONSUMER_STORE,
    streams.stream_current_boards: streams_sql.CURRENT_BOARDS,
    streams.closed_loop_job: streams_sql.CLOSED_LOOP_PANELS,
    streams.slowest_partition_job: streams_sql.WINDOWS_AT_THE_SLOWEST_PACE,
    streams.dashboard_refresh_job: streams_sql.DAILY_DASHBOARD_PAGES,
}
