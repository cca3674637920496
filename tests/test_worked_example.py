"""Tests for operators on two small examples with hand-calculated expected results."""

import pytest

from footfall import Settings
from footfall.operators import boards, bots
from footfall.operators.cohorts import activity_by_cohort
from footfall.operators.sessions import build_sessions
from footfall.operators.windows import tumbling_windows
from tests.helpers import create_clicks_df, collect_sorted_rows

SETTINGS = Settings(bot_threshold=3)
TIMES = {
    "u1": [0, 10_000, 70_000, 130_001],
    "u2": [5_000, 5_000, 59_999, 60_000, 61_000],
    "u3": [119_999, 120_000],
    "9": [20_000, 50_000],
    "10": [20_000, 50_000],
    "b7": [1_000, 2_000, 3_000, 4_000, 65_000, 200_000],
    "end": [400_000],
}


@pytest.fixture
def clicks(spark):
    return create_clicks_df(
        spark, [(user, ms) for user in TIMES for ms in TIMES[user]], "string"
    )


def format_ranking(entries_df, board):
    return " ".join(
        f"{user_key}:{score}"
        for _, user_key, score in collect_sorted_rows(
            boards.rank_board(entries_df, board)
        )
    )


def test_click_on_boundary_belongs_to_later_window(clicks):
    assert collect_sorted_rows(tumbling_windows(clicks).filter("user_id = 'u2'")) == [
        ("u2", 0, 5_000, 59_999, 3),
        ("u2", 60_000, 60_000, 61_000, 2),
    ]


def test_session_gap_is_inclusive(clicks):
    sessions_df = build_sessions(clicks).filter("user_id = 'u1'")
    assert collect_sorted_rows(sessions_df, "t_in", "t_out", "visits") == [
        (0, 70_000, 3),
        (130_001, 130_001, 1),
    ]


def test_blocks_only_users_above_bot_threshold(clicks):
    blocked_df = bots.tag_blocked_clicks(clicks, SETTINGS).filter("is_blocked")
    assert collect_sorted_rows(blocked_df, "user_id", "event_ms") == [
        ("b7", 65_000),
        ("b7", 200_000),
    ]


def test_boards_rank_latest_scores_and_break_ties_lexicographically(clicks):
    engagement_df = boards.build_engagement_board(build_sessions(clicks))
    assert (
        format_ranking(engagement_df, boards.ENGAGEMENT)
        == "u2:56 9:30 10:30 u3:0 u1:0 end:0 b7:0"
    )
    viewers_df = boards.build_viewer_board(tumbling_windows(clicks))
    assert (
        format_ranking(viewers_df, boards.VIEWERS)
        == "u2:2 9:2 10:2 u3:1 u1:1 end:1 b7:1"
    )
    assert (
        format_ranking(
            boards.build_bot_board(bots.get_flagged_windows(clicks, SETTINGS)),
            boards.BOTS,
        )
        == "b7:4"
    )


def test_boards_retain_last_unblocked_score_for_blocked_bot(clicks):
    engagement_df = boards.build_engagement_board(
        bots.get_unblocked_sessions(clicks, SETTINGS)
    )
    assert (
        format_ranking(engagement_df, boards.ENGAGEMENT)
        == "u2:56 9:30 10:30 b7:3 u3:0 u1:0 end:0"
    )
    viewers_df = boards.build_viewer_board(bots.get_unblocked_windows(clicks, SETTINGS))
    assert (
        format_ranking(viewers_df, boards.VIEWERS)
        == "b7:4 u2:2 9:2 10:2 u3:1 u1:1 end:1"
    )


def test_only_automated_cohort_is_flagged(spark):
    cohort_specs = [
        ("one_off", 1, 10),
        ("brief", 5, 10),
        ("regular", 9, 10),
        ("automated", 1000, 1),
    ]
    clicks = [
        (100 * index + user, click * 60_000 // num_visits)
        for index, (_, num_visits, num_users) in enumerate(cohort_specs)
        for user in range(num_users)
        for click in range(num_visits)
    ]
    cohorts_df = spark.createDataFrame(
        [
            (name, 100 * index, 100 * index + 100)
            for index, (name, _, _) in enumerate(cohort_specs)
        ],
        "cohort string, id_lo bigint, id_hi bigint",
    )
    activity_df = activity_by_cohort(create_clicks_df(spark, clicks), cohorts_df)
    assert collect_sorted_rows(
        activity_df, "cohort", "users", "bot_users", "visits"
    ) == [
        ("automated", 1, 1, 1000),
        ("brief", 10, 0, 50),
        ("one_off", 10, 0, 10),
        ("regular", 10, 0, 90),
    ]
