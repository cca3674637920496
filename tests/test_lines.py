"""Tests for line encoding, line parsing and timestamp arithmetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from footfall import Settings
from footfall.functions.epoch import floor_to, try_add_ms, utc_date
from footfall.operators.clicks import (
    encode_topic_records,
    lines_to_clicks,
    filter_malformed,
)
from footfall.operators.sessions import build_sessions
from footfall.operators.windows import tumbling_windows
from tests.helpers import create_clicks_df, collect_sorted_rows

LEAST, GREATEST = -(2**63), 2**63 - 1


def create_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_parsing_valid_lines_preserves_user_key(spark):
    expected_by_line = {
        "7;1000": ("7", 1000),
        "7;1001;x;;": ("7", 1001),
        ";5": ("", 5),
        " 7 ;+12": (" 7 ", 12),
        "07;-0012": ("07", -12),
        f"a;{GREATEST}": ("a", GREATEST),
        f"A;{LEAST}": ("A", LEAST),
    }
    lines = create_lines_df(spark, expected_by_line)
    assert collect_sorted_rows(lines_to_clicks(lines, strict=True)) == sorted(
        expected_by_line.values()
    )
    assert collect_sorted_rows(filter_malformed(lines)) == []


@pytest.mark.parametrize("ansi_mode", [True, False])
def test_malformed_lines_are_rejected_with_reason(spark, ansi_mode):
    spark = spark.newSession()
    spark.conf.set("spark.sql.ansi.enabled", ansi_mode)
    # Synthetic test data: these lines are intentionally malformed.
    expected_reasons = {
        None: "null_line",
        "": "no_time",
        "7": "no_time",
        "7;;1": "no_time",
        "7；1": "no_time",
        "a;b;1": "not_integer",
        "7; 12": "not_integer",
        "7;12\n": "not_integer",
        "7;1.0": "not_integer",
        "7;\x7f1": "not_integer",
        "7;1\x00": "not_integer",
        "7;1 2": "not_integer",
        "7;+-1": "not_integer",
        "7;.5": "not_integer",
        "7;-": "not_integer",
        "7;１２": "not_integer",
        f"7;{GREATEST + 1}": "out_of_range",
    }
    lines = create_lines_df(spark, expected_reasons)
    assert dict(collect_sorted_rows(filter_malformed(lines))) == expected_reasons
    assert collect_sorted_rows(lines_to_clicks(lines)) == []


def test_strict_parsing_raises_on_malformed_line_even_for_count(spark):
    with pytest.raises(
        SparkRuntimeException, match=r"malformed line \(not_integer\): 7;x"
    ):
        lines_to_clicks(create_lines_df(spark, ["7;1", "7;x"]), strict=True).count()


def test_encode_parse_round_trip_floors_to_seconds(spark):
    clicks = [(7, 1999), (2**53 + 1, 2000), (-3, -1), (7, 1999)]
    parsed_df = lines_to_clicks(
        encode_topic_records(create_clicks_df(spark, clicks), 30)
    )
    assert collect_sorted_rows(parsed_df) == sorted(
        (str(user), ms // 1000 * 1000) for user, ms in clicks
    )


def test_keys_are_evenly_distributed_across_partitions(spark):
    clicks = spark.range(30_000).selectExpr("id * 30 AS user_id", "0L AS event_ms")
    partition_sizes = dict(
        collect_sorted_rows(
            encode_topic_records(clicks, 30).groupBy("partition_no").count()
        )
    )
    assert sorted(partition_sizes) == list(range(30))
    assert all(850 < size < 1150 for size in partition_sizes.values())


def test_timestamp_arithmetic_floors_and_never_overflows(spark):
    timestamps = spark.createDataFrame(
        [(LEAST,), (-1,), (0,), (GREATEST,), (None,)], "ms bigint"
    )
    assert collect_sorted_rows(
        timestamps, floor_to("ms", 1000), try_add_ms("ms", 5)
    ) == [
        (LEAST, LEAST + 5),
        (-1000, 4),
        (0, 5),
        (GREATEST - 807, None),
        (None, None),
    ]
    assert collect_sorted_rows(timestamps.filter("ms = -1"), utc_date("ms")) == [
        (date(1969, 12, 31),)
    ]


def test_windows_and_sessions_handle_int64_boundary_timestamps(spark):
    clicks = create_clicks_df(
        spark, [(1, LEAST), (1, 0), (1, GREATEST - 1), (1, GREATEST)]
    )
    expected = [(LEAST, LEAST, 1), (0, 0, 1), (GREATEST - 1, GREATEST, 2)]
    assert (
        collect_sorted_rows(tumbling_windows(clicks), "t_in", "t_out", "visits")
        == expected
    )
    assert (
        collect_sorted_rows(build_sessions(clicks), "t_in", "t_out", "visits")
        == expected
    )


@pytest.mark.parametrize(
    "setting", [{"window_ms": 0}, {"gap_ms": -1}, {"bot_threshold": -1}]
)
def test_invalid_settings_raise_value_error(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Settings(**setting)
