"""No query lets a hot user, a hot minute or a heap of copies pile up in one task."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest

from footfall.plans.catalog import all_queries
from tests.lopsided import BOTNET_SIZE, HOT_ROWS, run_all_queries

FORBIDDEN_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
}


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    # An event log belongs to a whole application, so this one gets its own process.
    with ProcessPoolExecutor(1, get_context("spawn")) as process:
        return process.submit(
            run_all_queries, tmp_path_factory.mktemp("lopsided")
        ).result()


def test_a_hot_user_in_one_task_is_noticed(work):
    assert work["sort_by_user"].most_shuffled_rows_in_a_task >= HOT_ROWS


def test_rings_shuffle_far_fewer_rows_than_they_have_links(work):
    assert work["botnet"].error is None
    assert work["botnet"].shuffled_rows < BOTNET_SIZE**2 / 2 / 20


@pytest.mark.parametrize("name", all_queries())
def test_hot_groups_are_spread_and_results_stay_whole(work, name):
    assert work[name].error is None
    assert work[name].most_shuffled_rows_in_a_task < 0.75 * HOT_ROWS
    assert work[name].operators and not work[name].operators & FORBIDDEN_OPERATORS
