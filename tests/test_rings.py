"""Tests for bot ring detection and connected components."""

import random

import pytest

from footfall.operators.components import find_connected_components
from footfall.operators.rings import detect_rings
from tests import brute_force
from tests.helpers import collect_sorted_rows


@pytest.mark.parametrize("tile_users", [3, 4096])
def test_rings_are_independent_of_tile_size(spark, tile_users):
    rng = random.Random(4)
    windows = {
        user: set(rng.sample(range(40), rng.randint(1, 6))) for user in range(-10, 50)
    }
    windows |= {100 + user: windows[user % 5] for user in range(12)}
    flagged_df = spark.createDataFrame(
        [(user, start) for user in windows for start in windows[user]],
        "user_id bigint, win_start bigint",
    )
    assert collect_sorted_rows(
        detect_rings(flagged_df, tile_users)
    ) == brute_force.find_bot_rings(windows)


def test_counts_billion_link_botnet_without_materializing_links(spark):
    num_users = 50_000
    flagged_df = spark.range(num_users).selectExpr(
        "id AS user_id", "explode(array(-1L, -2L, id div 2)) AS win_start"
    )
    summary_df = (
        detect_rings(flagged_df).groupBy("ring_id", "ring_size", "links").count()
    )
    assert collect_sorted_rows(summary_df) == [(0, num_users, num_users - 1, num_users)]


def test_avoids_pairwise_comparison_for_active_bots_in_one_skewed_window(spark):
    num_users = 40_000
    pair_windows_expr = "sequence(id div 2 * 8, id div 2 * 8 + 7)"
    flagged_df = spark.range(num_users).selectExpr(
        "id AS user_id", f"explode(array_append({pair_windows_expr}, -1L)) AS win_start"
    )
    summary_df = detect_rings(flagged_df).groupBy("ring_size", "links").count()
    assert collect_sorted_rows(summary_df) == [(2, 1, num_users)]


def test_avoids_pairwise_comparison_for_botnet_with_many_shared_windows(spark):
    num_users = 20_000
    flagged_df = spark.range(num_users).selectExpr(
        "id AS user_id",
        "explode(array_append(sequence(-10L, -1L), id div 2)) AS win_start",
    )
    summary_df = (
        detect_rings(flagged_df).groupBy("ring_id", "ring_size", "links").count()
    )
    assert collect_sorted_rows(summary_df) == [(0, num_users, num_users - 1, num_users)]


def test_counts_are_exact_in_dense_windows(spark):
    rng = random.Random(7)
    windows = {
        user: set(rng.sample(range(14), rng.randint(1, 8))) for user in range(500)
    }
    flagged_df = spark.createDataFrame(
        [(user, start) for user in windows for start in windows[user]],
        "user_id bigint, win_start bigint",
    )
    assert collect_sorted_rows(detect_rings(flagged_df)) == brute_force.find_bot_rings(
        windows
    )


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(5).sample(range(1000), 200)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (-5, -4), (-9, -9)], "a long, b long"
    )
    expected = [(-4, -5)] + [(node, min(nodes)) for node in sorted(nodes)[1:]]
    assert (
        collect_sorted_rows(find_connected_components(edges_df, "a", "b")) == expected
    )
