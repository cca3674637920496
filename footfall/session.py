"""Spark session setup and configuration."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SIZE_UNITS = ["", "k", "m", "g", "t", "p"]


def build_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any caller-provided session."""
    config = {**SESSION_OPTIONS, **(options or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply config defaults without overriding options that are already set."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def size_at_most(spark: SparkSession, key: str, most_bytes: int) -> Iterator[None]:
    """Temporarily cap a byte-size config option at ``most_bytes``."""
    size, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    if int(size) * 1024 ** _SIZE_UNITS.index(unit) <= most_bytes:
        yield
        return
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, str(most_bytes))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)
