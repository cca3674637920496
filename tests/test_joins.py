"""Tests that both lookup join strategies and the range join match a plain join."""

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from footfall.operators.cohorts import with_cohort
from footfall.operators.joins import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_SLICE_CONF,
    estimate_size_bytes,
    lookup_join,
    salted_join,
)
from tests.helpers import collect_sorted_rows


@pytest.fixture
def spark(spark):
    """Return a new Spark session so config changes do not leak between tests."""
    return spark.newSession()


@pytest.fixture
def rows(spark):
    skewed_key = when(col("id") % 3 == 0, 7).when(col("id") % 11 != 0, col("id") % 50)
    return spark.range(0, 600, numPartitions=8).select(
        skewed_key.alias("key"), lit("copy").alias("x")
    )


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(
        [(7, "a"), (7, "b"), (8, "c"), (99, "d")], "key long, y string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_all_join_strategies_match_plain_join(spark, rows, lookup, how):
    expected = collect_sorted_rows(rows.join(lookup, "key", how))
    assert collect_sorted_rows(lookup_join(rows, lookup, ["key"], how)) == expected
    spark.conf.set(BROADCAST_BYTES_CONF, 0)
    assert collect_sorted_rows(lookup_join(rows, lookup, ["key"], how)) == expected
    spark.conf.set(ROWS_PER_SLICE_CONF, 20)
    assert collect_sorted_rows(salted_join(rows, lookup, ["key"], how)) == expected


def test_salted_join_matches_hot_keys_across_integer_types(spark, rows, lookup):
    spark.conf.set(ROWS_PER_SLICE_CONF, 20)
    int_key_lookup = lookup.withColumn("key", col("key").cast("int"))
    joined_df = salted_join(rows, int_key_lookup, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup, "key")
    )


def test_size_estimate_uses_uncompressed_size(spark):
    compressible_df = spark.range(1000).select(repeat(lit("x"), 10_000).alias("key"))
    assert estimate_size_bytes(compressible_df) > 10_000_000
    assert estimate_size_bytes(compressible_df.limit(0)) == 0


def test_cohorts_can_span_full_int64_range(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    cohorts = spark.createDataFrame(
        [("all", min_id, max_id), ("zero", 0, 1)],
        "cohort string, id_lo long, id_hi long",
    )
    users = spark.createDataFrame([min_id, -1, 0, max_id], "long").toDF("user_id")
    assert collect_sorted_rows(with_cohort(users, cohorts)) == [
        (min_id, "all"),
        (-1, "all"),
        (0, "all"),
        (0, "zero"),
        (max_id, "other"),
    ]
