"""Tests for order-dependent operators, using inputs that span many of their internal buckets."""

import math
import random
from collections import Counter

import pytest

from footfall import Settings
from footfall.operators.board_history import compute_hourly_top_engagement
from footfall.operators.expiry import get_clear_times, last_flush_ms
from footfall.operators.ordering import exact_percentiles, asof_join, with_prefix_max
from footfall.operators.tuning import trim_outliers
from footfall.settings import HOUR_MS
from footfall.sources.tables import STORE_COMMANDS
from tests import brute_force
from tests.helpers import collect_sorted_rows, write_tables


def test_prefix_max_propagates_across_blocks(spark):
    rng = random.Random(1)
    positions = rng.sample(range(-200, 200), 150) + [-(2**63), 2**63 - 1]
    rows = [
        (rng.randrange(3), position, rng.randrange(-500, 500)) for position in positions
    ]
    df = spark.createDataFrame(rows, "part int, position bigint, value bigint")
    expected = [
        (
            part,
            pos,
            max(
                (v for p, other_pos, v in rows if p == part and other_pos < pos),
                default=None,
            ),
        )
        for part, pos, _ in sorted(rows)
    ]
    actual = with_prefix_max(df, "value", "part", "position", block_bits=(3, 2))
    assert collect_sorted_rows(actual, "part", "position", "max_before") == expected


def test_percentiles_are_exact_across_buckets(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([0, rng.randrange(10**6)]) for _ in range(size)]
        for size in (1, 20, 333)
    }
    histogram = spark.createDataFrame(
        [
            (group, *entry)
            for group, values in groups.items()
            for entry in Counter(values).items()
        ],
        "part int, value bigint, times bigint",
    )
    percentiles = (1, 50, 95, 100)
    expected = [
        (
            group,
            *[
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles
            ],
        )
        for group, values in groups.items()
    ]
    assert (
        collect_sorted_rows(
            exact_percentiles(histogram, "part", "value", "times", percentiles)
        )
        == expected
    )


def test_asof_join_matches_across_empty_buckets(spark):
    right_times = [-35, 0, 3, 9, 10, 70]
    left_df = spark.range(-50, 100).toDF("at")
    right_df = spark.createDataFrame(right_times, "long")
    actual = asof_join(left_df, "at", right_df, "value", bucket_ms=10)
    expected = [
        (left_ts, max((ts for ts in right_times if ts <= left_ts), default=None))
        for left_ts in range(-50, 100)
    ]
    assert collect_sorted_rows(actual) == expected


@pytest.mark.parametrize("calls_made", [0, 40, 4000, 20_000])
def test_clear_times_match_sequential_replay(spark, tmp_path, calls_made):
    rng = random.Random(calls_made)
    commands = rng.choices(
        ["expire", "flush", "other"], weights=[300, 1, 5], k=calls_made
    )
    command_rows = [
        (i, rng.randrange(-9000, 9000), command) for i, command in enumerate(commands)
    ]
    write_tables(
        tmp_path,
        store_commands=[(i, ms * 1000, command) for i, ms, command in command_rows],
    )
    sorted_commands = [
        (ms, command) for _, ms, command in sorted(command_rows, key=lambda row: row[1])
    ]
    actual = get_clear_times(
        STORE_COMMANDS.read(spark, tmp_path), Settings(expiry_ms=5)
    )
    assert [
        ms for (ms,) in collect_sorted_rows(actual)
    ] == brute_force.compute_store_resets(sorted_commands, 5)


def test_flush_cancels_expiry_scheduled_in_previous_chunk(spark, tmp_path):
    commands = [
        (-1, "expire"),
        (1, "flush"),
        (3599, "expire"),
        (3604, "flush"),
        (7199, "expire"),
    ]
    write_tables(
        tmp_path, store_commands=[(ms, ms * 1000, command) for ms, command in commands]
    )
    actual = get_clear_times(
        STORE_COMMANDS.read(spark, tmp_path), Settings(expiry_ms=5)
    )
    assert collect_sorted_rows(actual) == [(1,), (3604,), (7204,)]


@pytest.mark.parametrize(
    ("micros", "expected"), [(60_000_000, 60_000), (60_000_001, 60_001)]
)
def test_last_flush_time_rounds_up_to_milliseconds(spark, tmp_path, micros, expected):
    write_tables(
        tmp_path, store_commands=[(1, micros, "flush"), (2, micros * 2, "expire")]
    )
    assert last_flush_ms(STORE_COMMANDS.read(spark, tmp_path)) == expected


def test_older_scores_reenter_hourly_top_n_when_leading_scores_drop(spark):
    rng = random.Random(3)
    scores = [
        (user, hour, rng.randrange(30))
        for user in range(40)
        for hour in sorted(rng.sample(range(-20, 20), rng.randint(1, 6)))
    ]
    spans = spark.createDataFrame(
        [
            (user, hour * HOUR_MS, hour * HOUR_MS + score)
            for user, hour, score in scores
        ],
        "user_id bigint, t_in bigint, t_out bigint",
    )
    expected = []
    for snapshot_hour in sorted({hour for _, hour, _ in scores}):
        leaderboard = {
            str(user): score for user, hour, score in scores if hour <= snapshot_hour
        }
        top_entries = sorted(
            leaderboard.items(), key=lambda entry: entry[::-1], reverse=True
        )[:2]
        expected += [
            ((snapshot_hour + 1) * HOUR_MS, rank, *entry)
            for rank, entry in enumerate(top_entries, 1)
        ]
    assert (
        collect_sorted_rows(compute_hourly_top_engagement(spans, Settings(top_n=2)))
        == expected
    )


def test_trim_outliers_keeps_count_equal_to_threshold(spark):
    windows = spark.createDataFrame([1] * 36 + [38], "long").toDF("visits")
    assert collect_sorted_rows(trim_outliers(windows)) == [(1, 37, 2.0, 6.0, 38, 0)]


def test_trim_outliers_iterates_until_convergence(spark):
    outliers = [4**power for power in range(1, 16)]
    windows = spark.createDataFrame([1] * 50 + outliers, "long").toDF("visits")
    expected = [
        (round_no, 66 - round_no, int(round_no <= 15)) for round_no in range(1, 17)
    ]
    assert (
        collect_sorted_rows(trim_outliers(windows), "round_no", "windows", "removed")
        == expected
    )
