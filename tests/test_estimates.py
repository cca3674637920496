"""Tests that approximate queries stay within their documented error bounds."""

import bisect
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from footfall.operators import bloom, sketches
from footfall.plans import bots_sql, estimates, inputs_sql
from footfall.settings import DAY_MS, HOUR_MS
from tests.helpers import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users(spark, data_dir):
    users_by_hour = defaultdict(list)
    for user, event_ms, _ in fetch_sql_rows(data_dir, f"FROM {inputs_sql.VISITS}"):
        users_by_hour[event_ms - event_ms % HOUR_MS].append(user)
    expected = []
    for hour in sorted(users_by_hour):
        trailing_day_users = {
            user
            for past_hour in users_by_hour
            if hour - DAY_MS < past_hour <= hour
            for user in users_by_hour[past_hour]
        }
        distinct_counts = [
            pytest.approx(len(users), rel=0.05, abs=2)
            for users in (set(users_by_hour[hour]), trailing_day_users)
        ]
        expected.append((hour, len(users_by_hour[hour]), *distinct_counts))
    assert (
        collect_sorted_rows(estimates.approx_active_users(spark, data_dir)) == expected
    )


def test_user_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    clicks_df = spark.range(600_000).selectExpr(
        "id % 400000 AS user_id", f"(id div 300000) * {HOUR_MS} AS event_ms"
    )
    hourly_df = sketches.build_hourly_user_sketches(clicks_df)
    assert all(
        len(sketch) < 17_000 for (sketch,) in collect_sorted_rows(hourly_df, "sketch")
    )
    last_row = collect_sorted_rows(sketches.estimate_active_users(hourly_df))[-1]
    assert last_row[2:] == pytest.approx((300_000, 400_000), rel=0.03)


def test_session_quantiles(spark, data_dir):
    durations = defaultdict(list)
    for cohort, duration in fetch_sql_rows(
        data_dir,
        f"""SELECT coalesce(cohort, 'other'), duration_ms FROM {inputs_sql.SESSIONS}
            LEFT JOIN id_cohorts ON id_lo <= user_id AND user_id < id_hi ORDER BY 2""",
    ):
        durations[cohort].append(duration)
    actual = collect_sorted_rows(estimates.approx_session_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (cohort, pct, len(durations[cohort]))
        for cohort in sorted(durations)
        for pct in (50, 90, 99)
    ]
    for cohort, pct, count, value in actual:
        min_rank = durations[cohort].index(value) + 1
        max_rank = bisect.bisect(durations[cohort], value)
        tolerance = 0.005 * count + 1
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def check_heavy_hitters(actual, exact_counts):
    daily_totals = Counter()
    for (day, _), count in exact_counts.items():
        daily_totals[day] += count
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * daily_totals[key[0]]
    } <= {row[:2] for row in actual}
    for day, key, total, estimate in actual:
        assert total == daily_totals[day]
        assert exact_counts[day, key] >= 0.001 * total
        assert abs(estimate - exact_counts[day, key]) <= 0.001 * total


def test_heavy_hitters(spark, data_dir):
    day_expr = inputs_sql.utc_date(inputs_sql.epoch_ms("appended_at"))
    keys = fetch_sql_rows(
        data_dir,
        f"SELECT {day_expr}, msg_key FROM topic_lines WHERE msg_key IS NOT NULL",
    )
    check_heavy_hitters(
        collect_sorted_rows(estimates.approx_heavy_users(spark, data_dir)),
        Counter(keys),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 500 = 0 THEN '' WHEN id % 1001 = 1 THEN 'light' ELSE string(id) END"
    lines_df = spark.range(300_000).selectExpr(
        f"{key_expr} AS msg_key", "timestamp(0) AS appended_at"
    )
    ((_, heavy_hitter, total, estimate),) = collect_sorted_rows(
        sketches.find_heavy_hitters(lines_df)
    )
    assert (heavy_hitter, total, estimate) == ("", 300_000, pytest.approx(600, abs=300))


def test_bot_bloom_filter_has_no_false_negatives(spark, data_dir):
    actual = collect_sorted_rows(estimates.approx_bot_gate(spark, data_dir))
    exact = fetch_sql_rows(
        data_dir, f"SELECT user_id, visits, is_blocked FROM ({bots_sql.BOT_LOOKUP})"
    )
    assert [row[:3] for row in actual] == sorted(exact)
    assert all(is_hit for *_, is_blocked, is_hit in actual if is_blocked)
    false_positive_flags = [
        is_hit for *_, is_blocked, is_hit in actual if not is_blocked
    ]
    assert sum(false_positive_flags) <= 5 + 0.01 * len(false_positive_flags)


@pytest.mark.parametrize("members", [0, 40, 400, 50_000])
def test_stored_bloom_filter_is_small_with_low_false_positive_rate(
    spark, folder, members
):
    key = col("id").cast("string")
    filter_folder = folder / "filter"
    filter_folder.publish(bloom.build_bloom_filter(spark.range(members), key))
    size_bytes = sum(
        path.stat().st_size for path in Path(filter_folder.path).glob("*.parquet")
    )
    assert size_bytes <= 1024 + 4 * members
    candidates_df = spark.range(members + 50_000)
    probed_df = bloom.probe_bloom_filter(
        candidates_df, key, filter_folder.read(bloom.SCHEMA), "hit"
    )
    hits = [row_id for (row_id,) in collect_sorted_rows(probed_df.filter("hit"), "id")]
    assert hits[:members] == list(range(members))
    assert len(hits) - members <= 250
