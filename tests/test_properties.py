"""Property-based tests comparing operators with brute force on generated clicks and settings."""

import time
from collections import Counter
from itertools import pairwise
from statistics import median_low

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from footfall import Settings
from footfall.operators import bots, floods, history
from footfall.operators.sessions import merge_partial_sessions, build_sessions
from footfall.operators.windows import sliding_windows, tumbling_windows
from tests import brute_force
from tests.helpers import create_clicks_df, collect_sorted_rows, table_to_tuples

SPAN_COLUMNS = ["user_id", "t_in", "t_out", "visits"]

# Small windows over a short time range often hit window boundaries, ties and exact session gaps.
any_clicks = st.lists(
    st.tuples(st.integers(0, 5), st.integers(-60, 60)), min_size=150, max_size=300
)
any_settings = st.builds(
    lambda window, lives, **kwargs: Settings(
        window_ms=window, expiry_ms=lives * window, **kwargs
    ),
    window=st.integers(3, 12),
    lives=st.integers(1, 3),
    slide_ms=st.integers(2, 8),
    gap_ms=st.integers(1, 9),
    bot_threshold=st.integers(1, 6),
)


def for_any_traffic(test):
    apply_settings = hypothesis_settings(
        max_examples=15,
        deadline=None,
        derandomize=True,
        database=None,
        suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow],
    )
    return apply_settings(given(clicks=any_clicks, settings=any_settings)(test))


@for_any_traffic
def test_windows_match_brute_force(spark, clicks, settings):
    clicks_df = create_clicks_df(spark, clicks)
    window_ms = settings.window_ms
    assert collect_sorted_rows(
        tumbling_windows(clicks_df, settings)
    ) == brute_force.windows(clicks, window_ms)
    expected_sliding = brute_force.windows(clicks, window_ms, settings.slide_ms)
    assert collect_sorted_rows(sliding_windows(clicks_df, settings)) == expected_sliding


@for_any_traffic
def test_sessions_match_brute_force(spark, clicks, settings):
    actual = build_sessions(create_clicks_df(spark, clicks), settings)
    assert collect_sorted_rows(actual, *SPAN_COLUMNS) == brute_force.summarize_sessions(
        clicks, settings.gap_ms
    )


@for_any_traffic
def test_merged_partial_sessions_match_single_worker_result(spark, clicks, settings):
    gap_ms = settings.gap_ms
    partial_sessions = [
        span
        for worker in range(3)
        for span in brute_force.summarize_sessions(clicks[worker::3], gap_ms)
    ]
    merged_df = merge_partial_sessions(
        spark.createDataFrame(partial_sessions, SPAN_COLUMNS), settings
    )
    assert collect_sorted_rows(
        merged_df, *SPAN_COLUMNS
    ) == brute_force.summarize_sessions(clicks, gap_ms)


@for_any_traffic
def test_bot_blocking_matches_feedback_loop(spark, clicks, settings):
    clicks_df = create_clicks_df(spark, clicks)
    unblocked_clicks = brute_force.passed_clicks(
        clicks, settings.window_ms, settings.bot_threshold
    )
    assert (
        collect_sorted_rows(bots.get_unblocked_clicks(clicks_df, settings))
        == unblocked_clicks
    )
    expected = brute_force.summarize_sessions(unblocked_clicks, settings.gap_ms)
    assert (
        collect_sorted_rows(
            bots.get_unblocked_sessions(clicks_df, settings), *SPAN_COLUMNS
        )
        == expected
    )


@for_any_traffic
def test_expiring_blocks_match_brute_force(spark, clicks, settings):
    expected = brute_force.compute_expiring_blocks(
        clicks, settings.window_ms, settings.bot_threshold, settings.expiry_ms
    )
    actual = floods.simulate_expiring_blocks(
        create_clicks_df(spark, clicks), settings, chunk_windows=3
    )
    assert collect_sorted_rows(actual) == expected


def test_expiring_blocks_replay_year_of_floods_in_linear_time(spark):
    floods_per_year = 365 * 720
    clicks = spark.range(floods_per_year).selectExpr(
        "7L AS user_id", "id * 120000 AS event_ms"
    )
    start_time = time.monotonic()
    actual = (
        floods.simulate_expiring_blocks(clicks, Settings(bot_threshold=0))
        .toArrow()
        .sort_by("block_no")
    )
    assert time.monotonic() - start_time < 60
    # Floods are two minutes apart, so each block suppresses only the next flood.
    assert table_to_tuples(actual) == [
        (7, block + 1, block * 240_000 + 60_000, 1, 1)
        for block in range(floods_per_year // 2)
    ]


def test_block_expiry_must_be_multiple_of_window_size(spark):
    with pytest.raises(ValueError, match="multiple"):
        floods.simulate_expiring_blocks(
            create_clicks_df(spark, []), Settings(expiry_ms=90_000)
        )


@for_any_traffic
def test_rolling_rate_bots_match_brute_force(spark, clicks, settings):
    expected = brute_force.find_rolling_window_bots(
        clicks, settings.window_ms, settings.bot_threshold
    )
    assert (
        collect_sorted_rows(
            floods.detect_rolling_rate_bots(create_clicks_df(spark, clicks), settings)
        )
        == expected
    )


@for_any_traffic
def test_sessionization_matches_brute_force_for_hot_and_regular_keys(
    spark, clicks, settings
):
    expected, session_counts = [], Counter()
    for user, times in brute_force.split_into_sessions(clicks, settings.gap_ms):
        session_counts[user] += 1
        gaps = [None, *(later - earlier for earlier, later in pairwise(times))]
        expected += [
            (user, session_counts[user], visit_no, ts, times[0], len(times), gap)
            for visit_no, (ts, gap) in enumerate(zip(times, gaps), 1)
        ]
    median_click_count = median_low(Counter(user for user, _ in clicks).values())
    sessionized_df = history.sessionize_clicks(
        create_clicks_df(spark, clicks), settings, copies_per_row=median_click_count
    )
    assert collect_sorted_rows(sessionized_df) == expected


@for_any_traffic
def test_sessionization_handles_duplicates_split_across_rows(spark, clicks, settings):
    clicks = clicks + clicks[:1] * 7
    expected = [
        (user, times[0], i + 1, ts, len(times), ts - times[i - 1] if i else None)
        for user, times in brute_force.split_into_sessions(clicks, settings.gap_ms)
        for i, ts in enumerate(times)
    ]
    sessionized_df = history.sessionize_clicks(
        create_clicks_df(spark, clicks), settings, copies_per_row=2
    )
    columns = [
        "user_id",
        "session_start_ms",
        "visit_no",
        "event_ms",
        "session_visits",
        "gap_ms",
    ]
    assert collect_sorted_rows(sessionized_df, *columns) == expected


@for_any_traffic
def test_trailing_activity_matches_brute_force(spark, clicks, settings):
    sessions = brute_force.summarize_sessions(clicks, settings.gap_ms)
    expected = []
    for user, start, _, _ in sessions:
        visit_count = sum(
            click_user == user and start - 17 <= ts < start for click_user, ts in clicks
        )
        durations = [
            t_out - t_in
            for session_user, t_in, t_out, _ in sessions
            if session_user == user and start - 17 <= t_in < start
        ]
        expected.append((user, start, visit_count, len(durations), sum(durations)))
    actual = history.compute_trailing_activity(
        create_clicks_df(spark, clicks), settings, look_back_ms=17
    )
    assert collect_sorted_rows(actual) == expected
