"""Tests that topic streams handle any 64-bit event time, e.g. from a client sending nanoseconds."""

import pytest

from footfall import Settings
from footfall.plans import streams, topic
from footfall.settings import DAY_MS, HOUR_MS
from footfall.sources.tables import TOPIC_LINES
from footfall.streaming.clock import NEAR_MS
from footfall.streaming.feeds import SpanArchiveJob
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    check_concurrently,
    append_and_run,
    records,
    collect_sorted_rows,
    write_tables,
)
from tests.statements import STATEMENTS

FAR_FUTURE_TIMESTAMP = 1_740_000_000_000_000_000
TRAFFIC_CASES = {
    "flood in the far future": [
        *[("a", FAR_FUTURE_TIMESTAMP)] * 81,
        ("a", FAR_FUTURE_TIMESTAMP + 600_000),
        ("b", FAR_FUTURE_TIMESTAMP + 6_000_000),
    ],
    "slow clicks in the far past": [
        *[("a", hour * HOUR_MS - FAR_FUTURE_TIMESTAMP) for hour in range(81)],
        ("b", 0),
    ],
}
QUERIES = [
    streams.stream_boards_job,
    streams.resume_after_stop_job,
    streams.stream_sliding_bots,
    streams.stream_site_rate,
    streams.slowest_partition_job,
    topic.partition_lag,
]


def make_topic_records(clicks):
    return records([f"{user};{event_ms}" for user, event_ms in clicks])


@pytest.mark.parametrize("traffic", TRAFFIC_CASES)
def test_topic_streams_match_reference_sql(spark, tmp_path, traffic):
    data_dir = write_tables(
        tmp_path, topic_lines=make_topic_records(TRAFFIC_CASES[traffic])
    )

    def check_query(session, query):
        assert_matches_sql(query(session, data_dir), data_dir, STATEMENTS[query])

    check_concurrently(spark, check_query, QUERIES)


@pytest.mark.parametrize(
    "starts",
    [[100_000 - 2**63, -NEAR_MS - 70_000, 0], [0, NEAR_MS - 70_000, 2**63 - 200_000]],
)
def test_windows_and_sessions_survive_restarts_at_extreme_timestamps(folder, starts):
    clicks = [
        ("a", start + offset_ms)
        for start in starts
        for offset_ms in (0, 59_999, 119_999, 180_000)
    ]
    late_clicks = [("late", -(2**63))]
    for batch_start in range(-2, len(clicks), 4):
        batch = clicks[max(0, batch_start) : batch_start + 4] + late_clicks * (
            batch_start > 0
        )
        job = append_and_run(
            SpanArchiveJob(folder), TOPIC_LINES, make_topic_records(batch)
        )
    windows = [
        (*span[2:], span[1] + 60_000) for span in brute_force.windows(clicks, 60_000)
    ]
    sessions = [
        (*span[1:], span[2] + 60_000)
        for span in brute_force.summarize_sessions(clicks, 60_000)
    ]
    closed_spans = sorted(
        span for span in windows + sessions if span[-1] <= clicks[-1][1]
    )
    assert (
        collect_sorted_rows(job.output(), "t_in", "t_out", "visits", "close_ms")
        == closed_spans
    )


@pytest.mark.parametrize("start", [20_000 * DAY_MS, FAR_FUTURE_TIMESTAMP])
def test_watermark_delay_can_change_between_runs(folder, start):
    long_delay_job = SpanArchiveJob(folder, Settings(allowed_delay_ms=30 * DAY_MS))
    append_and_run(long_delay_job, TOPIC_LINES, make_topic_records([("a", start)]))
    next_batch = make_topic_records([("a", start + 1), ("b", start + DAY_MS)])
    job = append_and_run(SpanArchiveJob(folder), TOPIC_LINES, next_batch)
    assert (
        collect_sorted_rows(job.output(), "t_in", "t_out", "visits")
        == [(start, start + 1, 2)] * 2
    )
