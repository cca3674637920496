"""Tests for reports on a small synthetic dataset with hand-calculated expected results."""

from datetime import date

import pytest

from footfall import Settings
from footfall.plans import boards, bots, sessions, streams, topic, traffic
from footfall.settings import DAY_MS, HOUR_MS
from tests.helpers import collect_sorted_rows, make_visit, write_tables

LOW_THRESHOLD_SETTINGS = Settings(bot_threshold=2)
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)

# User 1 exceeds the low bot threshold in minutes 0, 1 and 3. User 9 is inactive for exactly
# the session gap, and user 10 for 1 ms longer.
VISITS = {
    1: [0, 0, 500, 60_000, 61_000, 62_000, 63_000, 180_000, 180_000, 180_000],
    9: [10_000, 70_000, DAY_MS],
    10: [10_000, 70_001],
    None: [100, 200, 300],
}
# (partition, offset, key, line, append hour). The line 'a;x' is intentionally malformed.
RECORDS = [
    (0, 1, "a", "a;5000", 0),
    *[(0, 2, "a", "a;1000", 0)] * 2,
    (0, 3, "b", "b;61000", 0),
    (0, 4, None, "a;x", 1),
    (0, 9, "b", "b;200", 1),
    (1, 1, "a", None, 0),
    (1, 2, "c", "c;100", 1),
    (1, 3, "c", "c;200", 1),
    (1, 4, "d", "d;70000", 2),
    (1, 5, "d", "c;300", 3),
    (2, 7, None, "e;60000", 0),
]
# (user, time, action). User 1's last event misses their first session by 1 ms.
EVENTS = [
    (1, 0, "view"),
    (1, 0, "click"),
    (1, 10, None),
    (1, 20, "click"),
    (1, 20 + 6 * HOUR_MS, "purchase"),
    (1, 21 + 12 * HOUR_MS, "click"),
    (2, 5, "view"),
    (2, 5, "click"),
    (2, DAY_MS, "purchase"),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("by-hand"),
        page_visits=[
            make_visit(user, time) for user in VISITS for time in [*VISITS[user], None]
        ],
        topic_lines=[
            (offset, partition, key, line, hour * HOUR_MS * 1000)
            for partition, offset, key, line, hour in RECORDS
        ],
        events=[
            (n, time * 1000, user, action)
            for n, (user, time, action) in enumerate(EVENTS)
        ],
        id_cohorts=[("low", 1, 10, 3, 2), ("unplanned", 10, 11, 0, 5)],
        user_labels=[(1, False), (9, True), (10, None), (77, True)],
        known_bots=[
            ("1", "True"),
            ("9", "True"),
            ("10", "true"),
            ("09", "True"),
            ("5", "True"),
        ],
        board_entries=[
            ("1", "viewers", 1.0),
            ("1", "bot_set", 5.0),
            ("10", "viewers", 2.0),
        ],
    )
    return lambda query, *settings: collect_sorted_rows(
        query(spark, data_dir, *settings)
    )


def test_partition_balance(report):
    assert report(topic.partition_balance) == [
        (0, 6, 6 / 12, 1, 2, 1, "a", 3),
        (1, 5, 5 / 12, 0, 3, 1, "d", 2),
        (2, 1, 1 / 12, 1, 0, 0, None, 0),
    ]


def test_arrival_order_windows(report):
    assert report(topic.arrival_order_windows) == [
        ("a", 0, 5_000, 1_000, 3, 4_000, True),
        ("b", 0, 200, 200, 1, 0, False),
        ("b", 60_000, 61_000, 61_000, 1, 0, False),
        ("c", 0, 100, 300, 3, 200, False),
        ("d", 60_000, 70_000, 70_000, 1, 0, False),
        ("e", 60_000, 60_000, 60_000, 1, 0, False),
    ]


def test_redelivery_effects(report):
    assert report(topic.redelivery_effects, LOW_THRESHOLD_SETTINGS) == [
        ("a", 0, 3, 2, True)
    ]
    assert report(topic.redelivery_effects, Settings(bot_threshold=1)) == [
        ("a", 0, 3, 2, False)
    ]


def test_allowed_delay_sweep(report):
    assert report(topic.allowed_delay_sweep, LOW_THRESHOLD_SETTINGS) == [
        (0, 8, 2, 2, 1),
        (1_000, 8, 2, 2, 1),
        (10_000, 9, 1, 1, 1),
        *[(delay, 10, 0, 0, 0) for delay in (60_000, 600_000, HOUR_MS, DAY_MS)],
    ]


def test_strict_parse_stops(report):
    expected = [(0, 4, "a;x", 4, 2), (1, 1, None, 0, 5), (2, None, None, 1, 0)]
    assert report(topic.strict_parse_stops) == expected


def test_partition_lag(report):
    expected_by_hour = [
        [(61_000, 0, False, 4), (None, None, True, 0), (60_000, 1_000, False, 1)],
        [(61_000, 0, False, 5), (200, 60_800, True, 2), (60_000, 1_000, False, 1)],
        *[[(61_000, 9_000, False, 1), (70_000, 0, False, 1), (60_000, 10_000, True, 1)]]
        * 2,
    ]
    assert report(topic.partition_lag) == [
        (partition, hour * HOUR_MS, *expected_by_hour[hour][partition])
        for partition in range(3)
        for hour in range(4)
    ]


def test_slowest_partition_job(report):
    assert report(streams.slowest_partition_job) == [
        ("a", 0, 2 * HOUR_MS, 3, 0, 0),
        ("b", 0, 2 * HOUR_MS, 1, 0, 1),
        ("c", 0, 2 * HOUR_MS, 2, 1, 2),
    ]


def test_site_traffic_per_minute(report):
    assert report(traffic.site_traffic_per_minute, LOW_THRESHOLD_SETTINGS) == [
        (0, 8, 3, 3, 1, 3, 6),
        (60_000, 6, 0, 3, 1, 4, 2),
        (180_000, 3, 0, 1, 1, 3, 3),
        (DAY_MS, 1, 0, 1, 0, 0, 1),
    ]


def test_traffic_rollup(report):
    first_day = [("all", 14, 3), ("legit", 4, 2), ("spider", 10, 1)]
    second_day = [("all", 1, 1), ("legit", 1, 1)]
    periods = [(0, *row) for row in first_day] + [(DAY_MS, *row) for row in second_day]
    assert report(traffic.traffic_rollup, LOW_THRESHOLD_SETTINGS) == [
        *[(grain, *row) for grain in ("day", "hour") for row in periods],
        ("total", 0, "all", 15, 3),
        ("total", 0, "legit", 5, 2),
        ("total", 0, "spider", 10, 1),
    ]


def test_concurrent_sessions(report):
    assert report(traffic.concurrent_sessions) == [
        (0, 3, 3, 3),
        (60_000, 4, 1, 3),
        (120_000, 3, 0, 3),
        (180_000, 1, 1, 1),
        (DAY_MS, 1, 1, 1),
    ]


def test_cohort_load_vs_plan(report):
    assert report(traffic.cohort_load_vs_plan) == [
        ("low", 0, 4, 2, 6, 4 / 6, 0),
        ("low", 60_000, 5, 2, 6, 5 / 6, 1),
        ("low", 180_000, 3, 1, 6, 3 / 6, 0),
        ("low", DAY_MS, 1, 1, 6, 1 / 6, 0),
        ("unplanned", 0, 1, 1, 0, None, 1),
        ("unplanned", 60_000, 1, 1, 0, None, 1),
    ]


def test_session_history(report):
    assert report(sessions.session_history) == [
        (1, 1, 0, 63_000, 7, None, None, 0, 0),
        (1, 2, 180_000, 180_000, 3, 117_000, 63_000, 7, 63_000),
        (9, 1, 10_000, 70_000, 2, None, None, 0, 0),
        (9, 2, DAY_MS, DAY_MS, 1, DAY_MS - 70_000, 60_000, 2, 60_000),
        (10, 1, 10_000, 10_000, 1, None, None, 0, 0),
        (10, 2, 70_001, 70_001, 1, 60_001, 0, 1, 0),
    ]


def test_click_gap_stats(report):
    # User 1's in-session click gaps are 0, 0, 0, 500, 1000, 1000, 1000 and 59500 ms.
    stddev = ((500**2 + 3 * 1_000**2 + 59_500**2) / 8 - 7_875**2) ** 0.5
    assert report(sessions.click_gap_stats) == [
        (1, 8, 7_875, pytest.approx(stddev), 500),
        (9, 1, 60_000, 0, 60_000),
    ]


def test_retention_by_first_day(report):
    expected = [(FIRST_DAY, 0, 2, 1.0), (FIRST_DAY, 1, 1, 0.5)]
    assert report(sessions.retention_by_first_day, LOW_THRESHOLD_SETTINGS) == expected


def test_longest_sessions_per_day(report):
    assert report(
        sessions.longest_sessions_per_day, Settings(bot_threshold=2, top_n=2)
    ) == [
        (FIRST_DAY, 1, 9, 10_000, 60_000, 2),
        (FIRST_DAY, 2, 10, 10_000, 0, 1),
        (SECOND_DAY, 1, 9, DAY_MS, 0, 1),
    ]
    tied_sessions = report(
        sessions.longest_sessions_per_day, Settings(bot_threshold=2, gap_ms=1)
    )
    assert [row[2] for row in tied_sessions] == [9, 9, 10, 10, 9]


def test_session_gap_sweep(report):
    assert report(sessions.session_gap_sweep) == [
        (10_000, 8, 5, 3_500, 3_000),
        (30_000, 8, 5, 3_500, 3_000),
        (60_000, 6, 3, 123_000, 63_000),
        *[(gap, 4, 1, 300_001, 180_000) for gap in (120_000, 300_000, 1_800_000)],
    ]


def test_events_session_actions(report):
    purchase_ms = 20 + 6 * HOUR_MS
    second_session_ms = 21 + 12 * HOUR_MS
    assert report(sessions.events_session_actions) == [
        (1, 0, "click", 2, 0, 20, 0),
        (1, 0, "purchase", 1, purchase_ms, purchase_ms, 0),
        (1, 0, "unknown", 1, 10, 10, 0),
        (1, 0, "view", 1, 0, 0, 0),
        (1, second_session_ms, "click", 1, second_session_ms, second_session_ms, 1),
        (2, 5, "click", 1, 5, 5, 0),
        (2, 5, "view", 1, 5, 5, 0),
        (2, DAY_MS, "purchase", 1, DAY_MS, DAY_MS, 0),
    ]


def test_events_session_funnel(report):
    assert report(sessions.events_session_funnel) == [
        (FIRST_DAY, 1, "view", 2, 2, 2 / 3),
        (FIRST_DAY, 2, "click", 1, 1, 1 / 2),
        (FIRST_DAY, 3, "purchase", 1, 1, 1.0),
        (SECOND_DAY, 1, "view", 0, 0, 0.0),
        (SECOND_DAY, 2, "click", 0, 0, None),
        (SECOND_DAY, 3, "purchase", 0, 0, None),
    ]


def test_events_session_flows(report):
    assert report(sessions.events_session_flows) == [
        ("entry", "", "click", 1, 1, 1 / 4, None),
        ("entry", "", "purchase", 1, 1, 1 / 4, None),
        ("entry", "", "view", 2, 2, 2 / 4, None),
        ("exit", "click", "", 2, 2, 2 / 4, None),
        ("exit", "purchase", "", 2, 2, 1.0, None),
        ("next", "click", "purchase", 1, 1, 1 / 4, 6 * HOUR_MS),
        ("next", "click", "unknown", 1, 1, 1 / 4, 10),
        ("next", "unknown", "click", 1, 1, 1.0, 10),
        ("next", "view", "click", 2, 2, 1.0, 0),
    ]


def test_bot_attack_runs(report):
    expected = [(1, 0, 120_000, 7, 4, None), (1, 180_000, 240_000, 3, 3, 60_000)]
    assert report(bots.bot_attack_runs, LOW_THRESHOLD_SETTINGS) == expected


def test_bot_rule_vs_labels(report):
    expected = [
        ("bot", False, 1, 3, 0),
        ("human", True, 1, 10, 7),
        ("unknown", False, 1, 2, 0),
    ]
    assert report(bots.bot_rule_vs_labels, LOW_THRESHOLD_SETTINGS) == expected


def test_bot_threshold_sweep(spark, tmp_path):
    clicks = (
        [(1, 0)] * 21
        + [(1, 60_000)] * 81
        + [(1, 120_000)]
        + [(2, 0)] * 40
        + [(2, 60_000)]
    )
    data_dir = write_tables(
        tmp_path, page_visits=[make_visit(*click) for click in clicks]
    )
    assert collect_sorted_rows(bots.bot_threshold_sweep(spark, data_dir)) == [
        (20, 3, 2, 83, 61),
        *[(threshold, 1, 1, 1, 143) for threshold in (40, 60, 80)],
        *[(threshold, 0, 0, 0, 144) for threshold in (90, 120, 200)],
    ]


def test_block_lag_sweep(report):
    ms_since_block_start = [0, 1_000, 2_000, 3_000, 120_000, 120_000, 120_000]
    actual = report(bots.block_lag_sweep, LOW_THRESHOLD_SETTINGS)
    leaked_by_lag = {
        lag: sum(time < lag for time in ms_since_block_start) for lag, *_ in actual
    }
    assert actual == [
        (lag, 7 - leaked, leaked, min(leaked, 1))
        for lag, leaked in leaked_by_lag.items()
    ]
    assert {0, 1, 4} <= set(leaked_by_lag.values())


def test_bot_set_audit(report):
    assert report(bots.bot_set_audit, LOW_THRESHOLD_SETTINGS) == [
        ("09", "True", 0, 0, None, "ineffective"),
        ("1", "True", 10, 4, 180_000, "flooding"),
        ("10", "true", 2, 1, 70_001, "ineffective"),
        ("5", "True", 0, 0, None, "absent"),
        ("9", "True", 3, 1, DAY_MS, "calm"),
    ]


def test_purge_bots_from_boards(report):
    assert report(boards.purge_bots_from_boards) == [
        ("bot_set", "1", 5),
        ("viewers", "10", 2),
    ]


def test_epoch_top_viewed(report):
    assert report(boards.epoch_top_viewed, Settings(top_n=2)) == [
        (0, 1, "1", "3"),
        (0, 2, "9", "1"),
        (120_000, 1, "1", "4"),
        (120_000, 2, "9", "1"),
        (240_000, 1, "1", "3"),
        (DAY_MS, 1, "9", "1"),
    ]


def test_epoch_top_engaged(report):
    assert report(boards.epoch_top_engaged) == [
        (0, 1, "10", "0"),
        (120_000, 1, "1", "63"),
        (120_000, 2, "9", "60"),
        (120_000, 3, "10", "0"),
        (240_000, 1, "1", "0"),
        (DAY_MS, 1, "9", "0"),
    ]
