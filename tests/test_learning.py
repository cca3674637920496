"""Tests that the models are accurate on held-out data and free of data leakage."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from footfall.learning.bot_score import compute_bot_scores
from footfall.learning.return_chance import predict_return_probabilities
from footfall.learning.session_gap import fit_gap_mixture
from footfall.learning.user_groups import cluster_users
from footfall.plans import estimates, inputs_sql, sessions_sql
from footfall.plans.inputs import read_page_clicks
from footfall.settings import DAY_MS
from footfall.sources.tables import USER_LABELS
from tests import brute_force
from tests.helpers import create_clicks_df, collect_sorted_rows, fetch_sql_rows


def read_all_clicks(data_dir):
    return fetch_sql_rows(data_dir, f"SELECT user_id, ms FROM {inputs_sql.VISITS}")


def test_bot_scores_rank_held_out_bots_first_without_label_leakage(spark, medium_dir):
    labels = USER_LABELS.read(spark, medium_dir)
    labels_by_user = dict(collect_sorted_rows(labels.dropna()))
    actual = collect_sorted_rows(estimates.learn_bot_score(spark, medium_dir))
    times_by_user = brute_force.group_times_by_user(read_all_clicks(medium_dir))
    assert [row[:3] for row in actual] == [
        (user, len(times_by_user[user]), user % 5 == 0) for user in times_by_user
    ]
    held_out_scores = [
        (score, labels_by_user[user])
        for user, _, is_held_out, score in actual
        if is_held_out and user in labels_by_user
    ]
    assert brute_force.compute_roc_auc(held_out_scores) >= 0.8

    flipped_labels = labels.withColumn(
        "is_bot", col("is_bot") != (col("user_id") % 5 == 0)
    )
    rescored = collect_sorted_rows(
        compute_bot_scores(read_page_clicks(spark, medium_dir), flipped_labels)
    )
    assert [row[3] for row in rescored] == pytest.approx(
        [row[3] for row in actual], abs=1e-9
    )


def test_bot_scores_are_constant_for_single_class_training_data(spark, awkward_dir):
    labels = spark.createDataFrame(
        [(2, True), (5, False), (7, None)], USER_LABELS.schema
    )
    scores = collect_sorted_rows(
        compute_bot_scores(read_page_clicks(spark, awkward_dir), labels), "bot_score"
    )
    assert len(set(scores)) == 1 and 0 <= scores[0][0] <= 1


def test_return_probabilities_are_calibrated_without_temporal_leakage(
    spark, medium_dir
):
    times_by_user = brute_force.group_times_by_user(read_all_clicks(medium_dir))
    cutoff_ms = (
        max(times[-1] for times in times_by_user.values()) // DAY_MS - 2
    ) * DAY_MS
    expected = [
        (
            user,
            len(past_times),
            cutoff_ms - past_times[-1],
            any(cutoff_ms <= ts < cutoff_ms + 2 * DAY_MS for ts in times),
        )
        for user, times in times_by_user.items()
        if (past_times := [ts for ts in times if ts < cutoff_ms])
    ]
    actual = collect_sorted_rows(estimates.learn_return_chance(spark, medium_dir))
    assert [row[:4] for row in actual] == expected
    labels = [row[3] for row in actual]
    probabilities = [row[4] for row in actual]
    assert brute_force.compute_roc_auc(list(zip(probabilities, labels))) >= 0.62
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.1)

    past_clicks = read_page_clicks(spark, medium_dir).filter(
        col("event_ms") < cutoff_ms
    )
    rescored = collect_sorted_rows(
        predict_return_probabilities(
            past_clicks.union(create_clicks_df(spark, [(1, cutoff_ms + 2 * DAY_MS)]))
        )
    )
    assert [row[4] for row in rescored] == pytest.approx(probabilities, abs=1e-9)


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_user_clusters_have_low_within_cluster_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_sorted_rows(estimates.learn_user_groups(spark, data_dir))
    counts_sql = f"SELECT user_id, visits, sessions, peak_visits FROM ({sessions_sql.USER_PROFILES})"
    assert [row[:4] for row in actual] == sorted(fetch_sql_rows(data_dir, counts_sql))
    features = np.log(
        [(sessions, visits / sessions, peak) for _, visits, sessions, peak, _ in actual]
    )
    cluster_ids = np.array([row[4] for row in actual]) - 1
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.97
    assert (
        squared_distances[range(len(cluster_ids)), cluster_ids].sum()
        <= 0.35 * len(features) * features.var(0).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, kinds):
    visit_counts = [1] * 500 + list(range(2, kinds + 1))
    clicks = [
        (user, 0)
        for user, visit_count in enumerate(visit_counts)
        for _ in range(visit_count)
    ]
    actual = set(
        collect_sorted_rows(
            cluster_users(create_clicks_df(spark, clicks)), "visits", "group_no"
        )
    )
    assert len(actual) == len({cluster_id for _, cluster_id in actual}) == kinds


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_gap_mixture_matches_reference_em(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clicks = read_all_clicks(data_dir)
    bots = {
        user for user, *_, count in brute_force.windows(clicks, 60_000) if count > 80
    }
    non_bot_times = brute_force.group_times_by_user(
        [click for click in clicks if click[0] not in bots]
    )
    log_gaps = [
        math.log(gap)
        for times in non_bot_times.values()
        for gap in np.diff(times)
        if gap > 0
    ]
    expected = brute_force.fit_gaussian_mixture(
        log_gaps, np.log([3_600_000, 5_000]), 20
    )
    actual = collect_sorted_rows(estimates.learn_session_gap(spark, data_dir))
    assert [row[0] for row in actual] == ["between", "within"]
    assert np.array([row[1:] for row in actual]) == pytest.approx(
        np.transpose(expected), rel=1e-9
    )


def test_gap_mixture_uses_min_stddev_for_identical_gaps(spark):
    clicks = create_clicks_df(spark, [(1, 5_000 * step) for step in range(5)])
    within_component = collect_sorted_rows(fit_gap_mixture(clicks, iterations=3))[1]
    assert within_component[1:] == pytest.approx((1.0, math.log(5_000), 0.01))


@pytest.mark.parametrize(
    "query",
    [
        estimates.learn_bot_score,
        estimates.learn_user_groups,
        estimates.learn_return_chance,
        estimates.learn_session_gap,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
