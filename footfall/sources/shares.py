"""Limit the size of each task's input split, regardless of the delivery size.

To merge sessions before the shuffle, a task buffers and sorts all of its clicks. In memory a click
takes about 25 times its Parquet size, so Spark's default 128 MB split would need gigabytes.
A byte limit is not enough for large or highly compressed row groups, so row counts are capped too.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from footfall.session import size_at_most

# Per-task memory budget for merging, and approximate hash table and sort memory per click.
_MERGE_MEMORY_BYTES = 256 * 2**20
_BYTES_PER_CLICK = 256

MAX_SPLIT_BYTES = 16 * 2**20
SHARE_ROWS = _MERGE_MEMORY_BYTES // _BYTES_PER_CLICK

# Spark assumes an open cost of 4 MB per file, regardless of compression.
_FILES_PER_SPLIT = 4


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size of file scans at ``MAX_SPLIT_BYTES``."""
    return size_at_most(spark, "spark.sql.files.maxPartitionBytes", MAX_SPLIT_BYTES)


def has_small_splits(df: DataFrame) -> bool:
    """Return whether every task would read at most ``SHARE_ROWS`` rows.

    A row group cannot be split across tasks, so the byte limit alone does not guarantee this.
    """
    split_counts_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    with limit_split_size(df.sparkSession):
        return split_counts_df.filter(col("count") > SHARE_ROWS).isEmpty()


def small_file_write_options() -> dict[str, str]:
    """Return writer options that cap the records per file to keep input splits small."""
    return {"maxRecordsPerFile": str(SHARE_ROWS // _FILES_PER_SPLIT)}
