"""Tests for click sessionization: shuffle behavior and edge cases."""

import re

import pytest

from footfall.operators.history import COPIES_PER_ROW, sessionize_clicks
from footfall.plans.sessions import visits_in_sessions
from tests.helpers import (
    create_clicks_df,
    collect_sorted_rows,
    make_visit,
    write_tables,
)


def test_sessionization_shuffles_and_sorts_once_without_hot_keys(spark, tmp_path):
    clicks = [(1, 0), (1, 0), (1, 60_000), (1, 120_001), (1, None), (None, 0), (2, -1)]
    data_dir = write_tables(tmp_path, page_visits=[make_visit(*row) for row in clicks])
    sessionized_df = visits_in_sessions(spark, data_dir)
    assert sorted(sessionized_df.collect()) == [
        (1, 1, 1, 0, 0, 3, None),
        (1, 1, 2, 0, 0, 3, 0),
        (1, 1, 3, 60_000, 0, 3, 60_000),
        (1, 2, 1, 120_001, 120_001, 1, None),
        (2, 1, 1, -1, -1, 1, None),
    ]
    plan = (
        sessionized_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert re.findall(r" (Exchange|Sort) ", plan) == ["Sort", "Exchange"]


@pytest.mark.parametrize("copies_per_row", [1, COPIES_PER_ROW])
def test_handles_nulls_and_boundary_timestamps_with_and_without_hot_keys(
    spark, copies_per_row
):
    min_ms, max_ms = -(2**63), 2**63 - 1
    clicks = [
        (None, 0),
        (None, 0),
        (1, None),
        (1, 5),
        (2, min_ms),
        (2, max_ms),
        (2, max_ms),
    ]
    assert collect_sorted_rows(
        sessionize_clicks(
            create_clicks_df(spark, clicks), copies_per_row=copies_per_row
        )
    ) == [
        (1, 1, 2, 5, 5, 2, None),
        (2, 1, 1, min_ms, min_ms, 1, None),
        (2, 2, 1, max_ms, max_ms, 2, None),
        (2, 2, 2, max_ms, max_ms, 2, 0),
    ]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert collect_sorted_rows(visits_in_sessions(spark, empty_dir)) == []
